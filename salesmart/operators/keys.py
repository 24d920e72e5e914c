"""Key checks: the first valid row per key in file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side
from salesmart.session import ensure_checkpoint_dir


def first_valid_row(df: DataFrame, key: str, valid: Column, order: str = "source_row",
                    out: str = "_first_row") -> DataFrame:
    """Attach, to every valid row, the smallest ``order`` among valid rows of its key.

    Keys alone are counted first (combined map-side, so a hot key costs one
    partial row per task); positions are compared only for keys that occur more
    than once. Both are checkpointed, measured, and broadcast when few (the
    usual case), so the full rows never cross a shuffle. Otherwise the joins
    are shuffle joins, where adaptive execution splits a hot key. Invalid rows
    get NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.where(valid)
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select(key)
    repeated = repeated.checkpoint(eager=True)
    firsts = rows.select(key, order).join(small_side(repeated), key).groupBy(key).agg(F.min(order).alias(out))
    joined = df.join(small_side(firsts.checkpoint(eager=True)), on=key, how="left")
    return joined.withColumn(out, F.when(valid, F.coalesce(F.col(out), F.col(order))))


def flag_first_by_key(df: DataFrame, key: str, order: str = "source_row",
                      out: str = "_is_first") -> DataFrame:
    """Flag the first row in ``order`` of each non-NULL key."""
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_min_order"))
    return (df.join(firsts, on=key, how="left")
            .withColumn(out, F.coalesce(F.col(order) == F.col("_min_order"), F.lit(False)))
            .drop("_min_order"))
