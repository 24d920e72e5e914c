"""Running maxima over file order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def max_of_earlier_rows(df: DataFrame, order: str, value: str, out: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``order``.

    Rows are range-partitioned on ``order`` and checkpointed so the split is
    fixed. Each partition's maximum is one number; the carry into partition p
    is the maximum of partitions before p. Inside a partition a window ordered
    by ``order`` takes the running maximum of the rows before. The first row
    overall gets NULL. ``order`` must be unique.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, F.col(order)).checkpoint(eager=True)
              .withColumn("_part", F.spark_partition_id()))
    maxima = dict(ranged.groupBy("_part").agg(F.max(value)).collect())
    carries, running = [], None
    for part in range(max(maxima, default=-1) + 1):
        carries.append(running)
        part_max = maxima.get(part)
        if part_max is not None and (running is None or part_max > running):
            running = part_max
    if not carries:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    value_type = df.schema[value].dataType
    # As text, because a Python datetime would pass through the machine's time zone.
    carry = F.element_at(F.array(*[F.lit(None if c is None else str(c)).cast(value_type) for c in carries]), F.col("_part") + 1)
    inside = F.max(value).over(Window.partitionBy("_part").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    return ranged.withColumn(out, F.greatest(carry, inside)).drop("_part")
