"""Broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds under which a join side is shipped to every executor.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 << 20


def _total_bytes(df: DataFrame) -> Column:
    """About what the rows take in memory: 16 bytes each, 8 per column, and the length of each value as text."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    return F.coalesce(F.sum(sum(texts, F.lit(16 + 8 * len(texts)).cast("long"))), F.lit(0))


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
               known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its rows are within ``max_rows`` and ``MAX_BROADCAST_BYTES``.

    Rows and bytes are measured in one pass; ``known_rows`` replaces that for
    short rows counted before. Beyond a bound the side is returned unchanged
    and Spark plans a shuffle join, where adaptive execution can still split
    skewed keys.
    """
    rows, size = (known_rows, 0) if known_rows is not None else df.agg(F.count(F.lit(1)), _total_bytes(df)).first()
    return F.broadcast(df) if rows <= max_rows and size <= MAX_BROADCAST_BYTES else df


def rows_with_keys(big: DataFrame, keys: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``keys``.

    Used before joining a large stored table to a small batch: the batch's
    distinct keys are broadcast (after their size is checked) and the large
    side is filtered while it is scanned, so it never crosses a shuffle. The
    smallest and largest key go into the scan as a range, which lets Parquet
    skip row groups. Beyond the bound this is an ordinary shuffle semi-join.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    rows, size, low, high = distinct.agg(F.count(F.lit(1)), _total_bytes(distinct), F.min(key), F.max(key)).first()
    if not rows:
        return big.where(F.lit(False))
    side = F.broadcast(distinct) if rows <= max_rows and size <= MAX_BROADCAST_BYTES else distinct
    return big.where(F.col(key).between(low, high)).join(side, key, "left_semi")
