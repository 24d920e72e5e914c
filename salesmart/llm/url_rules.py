"""URL filter: prefix rules first, gradient-boosted trees on lexical features for what no rule fits.

The trees learn from URLs that carry a verdict, which by default are those that the rules judge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side
from salesmart.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "mark_ratio",
            "host_hyphens", "host_entropy", "parameters", "has_fragment", "secure", "suffix_blocked", "suffix_share"]


def host_of(url: Column) -> Column:
    """What lies between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls. A rule is a verdict and a host with a path prefix."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, prefix in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = prefix.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, prefix).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of the letters, digits and marks that host names consist of."""
    size = F.greatest(F.length(text), F.lit(1))
    shares = [(F.length(text) - F.length(F.translate(text, c, ""))) / size for c in _LOWER + "0123456789-."]
    return sum((F.when(share > 0, -share * F.log2(share)).otherwise(0.0) for share in shares), F.lit(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """All features but those of the suffix; a null url is an empty one."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return [c.cast("double").alias(name) for name, c in zip(FEATURES, [
        F.length(url), F.length(host), F.length(path), count(host, r"\."), count(path, "/+[^/]"),
        count(url, "[0-9]") / size, count(url, "[^A-Za-z0-9]") / size, count(host, "-"), _entropy(host),
        count(query, "[^&]+"), url.contains("#"), F.lower(url).startswith("https")], strict=False)]


def suffix_statistics(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """`suffix_blocked` and `suffix_share` of every `suffix`, the last label of a host, in either table.

    They are the smoothed share of blocked rows among all of `labelled` (`url`, `verdict`) with the suffix, 0.5 if there are
    none, and the share of all `pages` (`host`) that have it.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    suffix = lambda host: F.substring_index(host, ".", -1).alias("suffix")
    seen = pages.groupBy(suffix(F.col("host"))).agg(F.count("*").alias("n"))
    known = labelled.groupBy(suffix(host_of(F.col("url")))).agg(F.count("*").alias("known"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
    counts = seen.join(known, "suffix", "full").fillna(0, ["n", "known", "blocked"]).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.select("suffix", ((F.col("blocked") + 1) / (F.col("known") + 2)).alias("suffix_blocked"),
                         (F.col("n") / total).alias("suffix_share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None,
               max_examples: int = 20_000, rounds: int = 20, depth: int = 4) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` to rows with a `url`.

    The longest fitting rule gives the verdict. Where none fits, `rule` is null and the trees decide: `block` from
    a `block_score` of 0.5. They are trained on `labelled` (`url`, `verdict`), or else on the URLs that rules
    judge: of each verdict, about half of `max_examples` different URLs, drawn by hash. Suffix statistics (the
    share of blocked URLs and of all URLs by the host's last label) count all labelled URLs and all rows. With examples of one verdict only, that verdict holds everywhere, and without any, all is allowed. A null
    url or one without `://` has empty host and path, fits no rule and is judged like any other. Equal URLs are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "_ruled": ruled})
    known = (judged.select("url", F.col("_ruled").alias("verdict")) if labelled is None else labelled.select("url", "verdict"))
    known = known.where("url is not null and verdict is not null")
    found = {row["verdict"]: row["n"] for row in known.groupBy("verdict").agg(F.approx_count_distinct("url").alias("n")).collect()}
    if not (found.get(ALLOW) and found.get(BLOCK)):
        only = BLOCK if found.get(BLOCK) else ALLOW
        return judged.withColumns({"verdict": F.coalesce("_ruled", F.lit(only)),
                                   "block_score": F.lit(float(only == BLOCK))}).drop("_ruled")

    drawn = F.lit(0.0)
    for verdict, n in found.items():
        drawn = F.when(F.col("verdict") == verdict, min(1.0, max_examples / 2 / n)).otherwise(drawn)
    unit = F.shiftrightunsigned(F.xxhash64("url"), 11) / 2**53
    examples = known.where(unit < drawn).groupBy("url").agg(F.min("verdict").alias("verdict"))
    examples = examples.withColumns({"host": host, "path": path, "label": (F.col("verdict") == BLOCK).cast("double")})
    suffix = F.substring_index("host", ".", -1)
    # Both verdicts weigh the same in training, however many examples each has.
    drawn_of = {row["label"]: row["n"] for row in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(drawn_of.values())
    examples = examples.withColumn("weight", F.when(F.col("label") == 1.0, total / drawn_of.get(1.0, 1)).otherwise(total / drawn_of.get(0.0, 1)))
    suffixes = small_side(suffix_statistics(judged, known))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="_features")

    def with_features(rows: DataFrame, *extra: str) -> DataFrame:
        # The row travels in one column, so its own columns may have the features' names.
        kept = rows.select(F.struct("*").alias("_row"), "url", "host", "path", *extra)
        featured = (kept.select("*", suffix.alias("suffix"), *lexical_features(F.col("url"), F.col("host"), F.col("path")))
                    .join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_share": 0.0}))
        return assemble.transform(featured)

    trees = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=depth, seed=7)
    model = trees.fit(with_features(examples, "label", "weight").select("_features", "label", "weight"))
    scored = model.transform(with_features(judged)).select("_row.*", vector_to_array("probability")[1].alias("block_score"))
    verdict = F.coalesce("_ruled", F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.withColumn("verdict", verdict).drop("_ruled")
