"""Dense ranks 1..n over a sort key without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the key and sorted inside each partition, the result is
checkpointed so that the partitioning is fixed, each partition's row count is
taken (one number per partition), and a row's rank is the count of all earlier
partitions plus its place inside its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def dense_rank_ids(df: DataFrame, key: str, out: str, partitions: int | None = None,
                   dedupe: bool = False) -> DataFrame:
    """Number the rows of ``df`` 1..n in ascending ``key`` order.

    Keys must be distinct, or ``dedupe`` keeps one row per key (copies must be
    identical); the de-duplication reuses the range partitioning, so it costs
    no second shuffle.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, F.col(key))
    if dedupe:
        ranged = ranged.dropDuplicates([key])
    ordered = ranged.sortWithinPartitions(key).checkpoint(eager=True)
    positioned = ordered.select("*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_mono"))
    counts = dict(positioned.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    if not offsets:
        return ordered.withColumn(out, F.lit(None).cast("long"))
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    # monotonically_increasing_id() holds the partition in its upper 31 bits and
    # the row's place inside the partition in the lower 33 bits.
    place = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return positioned.withColumn(out, offset_of + place + 1).drop("_part", "_mono")
