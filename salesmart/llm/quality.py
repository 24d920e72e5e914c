"""Quality rules for documents, with lines that recur across the documents of a host taken out.

All steps are DataFrame expressions. Per-text figures are computed inside each row; only hashes of lines
are shuffled, grouped with partial sums, so that a line found everywhere is no burden to any one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import WORD, bind, word_count

SYMBOL = "[#*$%&|<>]"
ADDED = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_common_words", "kept", "clean_text"}


@dataclass(frozen=True)
class LineLimits:
    """A line is common on a host when more than `documents` different texts and more than `share` of all hold it.

    A document is depleted when fewer than `kept_words` words or less than `kept_share` of them are left.
    """

    documents: int = 20
    share: float = 0.05
    kept_words: int = 50
    kept_share: float = 0.3


def _repeat_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice in `words`."""
    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next one's start, three at most.
        return F.aggregate(
            F.transform(starts, lambda at, n: F.least(
                F.lit(3), F.coalesce(F.try_element_at(starts, n + 2), at + 3) - at)),
            F.lit(0).cast("long"), lambda total, more: total + more)

    def repeated(windows: Column) -> Column:
        same = lambda n, key: F.coalesce(F.try_element_at(windows, n)["key"] == key, F.lit(False))
        twice = F.filter(windows, lambda w, n: same(n + 2, w["key"]) | ((n > 0) & same(F.greatest(n, F.lit(1)), w["key"])))
        return bind(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def windows(hashes: Column) -> Column:
        each = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, n: F.struct(
            F.xxhash64(h, F.element_at(hashes, n + 2), F.element_at(hashes, n + 3)).alias("key"),
            n.cast("long").alias("at")))
        return bind(F.sort_array(each), repeated)

    return bind(F.transform(words, lambda w: F.xxhash64(w)), windows)


def _lines(text: Column) -> Column:
    """Lines of the text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def text_figures(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    return [word_count(text).alias("n_words"),
            F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            bind(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            bind(words, _repeat_words).alias("n_repeat_words")]


def _line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and white space."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", ""))


def common_lines(documents: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """(doc_id, text_key, line_keys, common_words, all_words): each document's common lines, where it has any.

    Exact copies of a text count once, and the document with the smallest id among those that share a line keeps
    it, so that no passage is lost from the corpus. A null host is a host of its own.
    """
    texts = documents.select("doc_id", F.coalesce(F.xxhash64("source"), F.lit(0)).alias("host"),
                             F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = (texts.groupBy("host", "text_key").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("*").alias("host_texts")))
    lines = (texts.select("doc_id", "host", "text_key", F.explode(_lines(F.col("text"))).alias("line"))
             .select("doc_id", "host", "text_key", _line_key(F.col("line")).alias("line_key"), word_count(F.col("line")).alias("words")))
    spread = (lines.groupBy("host", "line_key", "text_key").agg(F.min("doc_id").alias("first_doc"))
              .groupBy("host", "line_key").agg(F.count("*").alias("texts"), F.min("first_doc").alias("first_doc"))
              .where(F.col("texts") > limits.documents))
    common = (spread.join(sizes, "host").where(F.col("texts") > limits.share * F.col("host_texts"))
              .select("host", "line_key", "first_doc"))
    hit = lines.join(common, ["host", "line_key"]).where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    return (hit.groupBy("doc_id", "text_key", "line_key").agg(F.sum("words").alias("words"))
            .groupBy("doc_id", "text_key").agg(F.collect_list("line_key").alias("line_keys"), F.sum("words").alias("common_words")))


def judge_quality(documents: DataFrame, limits: LineLimits = LineLimits(), min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Judge every document and take common lines out of its text.

    Adds the figures of `text_figures`; `base_failed` for texts of fewer than `min_words` words or with more than
    `max_repeat_percent` of them in repeated windows; `n_common_words` in lines above the limits; `kept`, false for
    failed and for depleted documents; and `clean_text`, the text without its common lines. Null and empty texts fail.
    A repeated row counts as a copy of its text. Other columns stay, but for those named like an added one, which it replaces.
    """
    others = [f"`{c}`" for c in documents.columns if c.lower() not in ADDED]
    figures = documents.select(*others, F.xxhash64("text").alias("_text_key"), *text_figures(F.col("text")))
    found = common_lines(documents, limits).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_found_key"), F.col("line_keys").alias("_line_keys"), F.col("common_words").alias("_common_words"))
    joined = figures.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_key") == F.col("_found_key")), "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    common = F.coalesce("_common_words", F.lit(0))
    left = F.col("n_words") - common
    depleted = (common > 0) & ((left < limits.kept_words) | (left < limits.kept_share * F.col("n_words")))
    clean = F.when(F.col("_line_keys").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains("_line_keys", _line_key(line))), "\n"))
    return (joined.withColumn("base_failed", failed).withColumn("n_common_words", common)
            .withColumn("kept", ~failed & ~depleted).withColumn("clean_text", clean)
            .drop("_text_key", "_doc_id", "_found_key", "_line_keys", "_common_words"))
