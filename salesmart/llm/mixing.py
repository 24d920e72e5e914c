"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal size. Slot number i lies at the i-th point of the golden-ratio sequence in
[0, 1), and the source whose share of the cumulative weights holds that point fills it, so every stretch of the
schedule has nearly the target proportions. The k-th slot of a source takes the k-th block of that source's
documents, laid end to end in shuffled order and repeated as often as its target asks for.

Only DataFrame expressions are used. Ranks and positions are summed in two levels, over many small groups and
then over the groups' totals, so a source that holds most rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.expressions import word_count
from salesmart.session import ensure_checkpoint_dir

GOLDEN_STEP = 2654435769  # 2^32 divided by the golden ratio
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: float = 3.0) -> list[tuple[str | None, int, float]]:
    """(source, size, target) of each source in code-point order, null last.

    Sources take the weights in turn and share the sum of all sizes. A target stops at `most_repeats` times its
    source's size; what is over is shared again by weight among the others until no target is too large.
    """
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weight = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[name] for name in names if name in free)
        full = [name for name in names if name in free and weight[name] * unit > most_repeats * sizes[name]]
        if not full:
            targets |= {name: weight[name] * unit for name in free}
            break
        for name in full:
            targets[name] = most_repeats * sizes[name]
            left -= targets[name]
            free.remove(name)
    return [(name, sizes[name], targets[name]) for name in names]


def running_total(rows: DataFrame, key: str, order: list[Column], value: str, group: str, out: str) -> DataFrame:
    """Add `out`, the sum of `value` over the rows of the same `key` before each row.

    `group` numbers small groups that follow each other in the wanted order; `order` sorts inside a group.
    """
    inside = Window.partitionBy(key, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, group).agg(F.sum(value).alias("_total"))
    carried = totals.select(key, group, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(carried, [key, group]).withColumn(out, F.col("_inside") + F.col("_before")).drop("_inside", "_before"))


def mix_schedule(documents: DataFrame, block_words: int = 1024, weights: tuple[float, ...] = WEIGHTS,
                 most_repeats: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """(sized, schedule) for documents with `doc_id`, `text` and `source`.

    `sized` has `doc_id`, `size` in words, `source_size` and `target` of every document. `schedule` has the parts of
    the mix: `slot`, `doc_id`, `copy`, `begin` (first word taken of that copy) and `words`. A source gets `target`
    words, rounded, in blocks of nearly `block_words`; one too small for the sequence to meet has one slot at
    the end. Documents without words are in `sized` only. The number of different sources is taken to be small
    enough for the driver, which computes their targets. Equal rows may swap places, with the same result.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    # Null sources are numbered like the others, so joins need not tell null from null.
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.xxhash64("doc_id", F.lit("mix")).alias("shuffle")).checkpoint()
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = source_targets({row["source"]: row["size"] for row in found}, weights, most_repeats)
    total = sum(target for _, _, target in targets)
    slots, shares, lows, low = max(1, round(total / block_words)), [], [], 0.0
    for number, (name, size, target) in enumerate(targets):
        shares.append((number, name, size, target))
        lows.append(int(low * 2**32))
        low += target / total if total else 0.0
    # Constants of the plan: a table made of Python rows would start Python workers.
    rows = [F.struct(F.lit(number).alias("number"), F.lit(name).cast("string").alias("name"), F.lit(size).cast("long").alias("source_size"),
                     F.lit(float(target)).alias("target")) for number, name, size, target in shares]
    none = "array<struct<number:int,name:string,source_size:bigint,target:double>>"
    sources = F.broadcast(spark.range(1).select(F.inline(F.array(*rows) if rows else F.array().cast(none))))
    sized = (sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
             .select("doc_id", "number", "size", "source_size", "target", "shuffle"))

    # Slots: the n-th point is n golden steps modulo 1, in units of 2^-32.
    point = (F.col("slot") % (1 << 31)) * GOLDEN_STEP % (1 << 32)
    width = max(1, round(slots**0.5))
    drawn = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("number", F.size(F.filter(F.lit(lows), lambda low: low <= F.col("point"))) - 1)
             .select("slot", "number", F.lit(1).alias("one"), F.floor(F.col("slot") / width).alias("stretch")))
    ranked = running_total(drawn, "number", [F.col("slot")], "one", "stretch", "rank").select("slot", "number", "rank")
    counts = ranked.groupBy("number").agg(F.count("*").alias("slots"))
    shared = (sources.where("target >= 1").join(F.broadcast(counts), "number", "left")
              .select("number", "source_size", F.floor(F.col("target") + 0.5).alias("aim"), F.coalesce("slots", F.lit(1)).alias("slots"),
                      F.col("slots").isNull().alias("missed")))
    late = shared.where("missed").select((F.lit(slots) + F.col("number")).alias("slot"), "number", F.lit(0).cast("long").alias("rank"))
    ranked = ranked.unionByName(late)

    # Documents: position on their source's line, then the blocks that each copy reaches into.
    groups = max(1, round(sum(row["n"] for row in found) ** 0.5))
    spread = sized.where("size > 0").withColumn("group", F.floor((F.shiftrightunsigned("shuffle", 32)) * groups / 2**32))
    placed = running_total(spread, "number", [F.col("shuffle"), F.col("doc_id"), F.col("size")], "size", "group", "position")
    # Block k of a source with n slots covers words floor(k * aim / n) to floor((k + 1) * aim / n) of the repeated line.
    begin = F.col("position") + F.col("copy") * F.col("source_size")
    block = lambda word: F.floor(((word + 1) * F.col("slots") - 1) / F.col("aim"))
    edge = lambda k: F.floor(k * F.col("aim") / F.col("slots"))
    copies = (placed.select("doc_id", "number", "size", "position").join(F.broadcast(shared), "number")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor(F.col("aim") / F.col("source_size")).cast("int"))))
              .withColumn("from", begin).withColumn("to", F.least(F.col("from") + F.col("size"), F.col("aim"))).where("from < to"))
    parts = (copies.withColumn("rank", F.explode(F.sequence(F.greatest(block(F.col("from")) - 1, F.lit(0)), block(F.col("to") - 1) + 1)))
             .withColumn("first", F.greatest(F.col("from"), edge(F.col("rank"))))
             .withColumn("words", F.least(F.col("to"), edge(F.col("rank") + 1)) - F.col("first")).where("words > 0")
             .select("doc_id", "number", "rank", "copy", (F.col("first") - F.col("from")).alias("begin"), "words"))
    schedule = ranked.join(parts, ["number", "rank"]).select("slot", "doc_id", "copy", "begin", "words")
    return sized.select("doc_id", "size", "source_size", "target"), schedule


def words_taken(documents: DataFrame, **options: object) -> DataFrame:
    """`doc_id`, `size`, `source_size`, `target` and `taken`, the words the mix takes of each document.

    Repeated rows with one id share what is taken of them evenly; a document that the mix leaves out has 0.
    """
    sized, schedule = mix_schedule(documents, **options)
    taken = schedule.groupBy("doc_id").agg(F.sum("words").alias("all_taken")).withColumnRenamed("doc_id", "_doc_id")
    rows = sized.groupBy("doc_id", "size", "source_size", "target").agg(F.count("*").alias("rows"))
    return (rows.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target",
                    F.floor(F.coalesce("all_taken", F.lit(0)) / F.col("rows")).alias("taken")))


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """Documents as often as the mix begins them, in no given order; all columns stay."""
    _, schedule = mix_schedule(documents, **options)
    begun = schedule.where("begin = 0").groupBy(F.col("doc_id").alias("_doc_id")).agg(F.count("*").alias("_copies"))
    return (documents.join(begun, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).drop("_doc_id", "_copies", "_copy"))
