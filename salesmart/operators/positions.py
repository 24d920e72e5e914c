"""File positions of rows: the 1-based place of each row in its input."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side


# Spark pads part numbers to five digits only, so names alone sort wrongly from part 100000 on.
_PART = r"part-(\d+)[^/]*$"


def file_order(path: str) -> tuple[str, int, str]:
    """Sort key of a file: its folder, its part number, its whole path."""
    part = re.search(_PART, path)
    return (path[:part.start()], int(part[1]), path) if part else (path, -1, path)


def file_order_column(path: Column) -> Column:
    """``file_order`` as a struct column."""
    part = F.regexp_extract(path, _PART, 1).try_cast("long")
    return F.struct(F.regexp_replace(path, _PART, "").alias("folder"), F.coalesce(part, F.lit(-1)).alias("part"),
                    path.alias("path"))


def number_by_file(scan: DataFrame, name: str = "source_row", start: int = 0) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in (``_file``, ``_row_index``) order.

    ``scan`` carries the file path and the row's index inside its file (for
    example one micro-batch of a file stream). Per-file counts are one small
    aggregate; each file is shifted by the rows of the files before it.
    """
    counts = {r["_file"]: r["n"] for r in scan.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], start
    for path in sorted(counts, key=file_order):
        offsets.append((path, running))
        running += counts[path]
    if not offsets:
        return scan.withColumn(name, F.lit(None).cast("long")).drop("_file", "_row_index")
    table = scan.sparkSession.createDataFrame(offsets, "_file string, _offset long")
    joined = scan.join(small_side(table, known_rows=len(offsets)), "_file")
    return (joined.withColumn(name, F.col("_offset") + F.col("_row_index") + 1)
            .drop("_file", "_row_index", "_offset"))


def with_source_row(df: DataFrame, name: str = "source_row") -> DataFrame:
    """Add the row's 1-based position in file order.

    ``df`` must be a direct file scan. The position inside each file comes from
    the scan's ``_metadata.row_index``; files are taken in the order of their parts, and each
    file is shifted by the row count of the files before it. The per-file counts
    are one small aggregate (one row per file), so no row ever crosses a shuffle.
    """
    files = df.inputFiles()
    scan = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row_index"))
    if len(files) <= 1:
        return scan.withColumn(name, F.col("_row_index") + 1).drop("_file", "_row_index")
    return number_by_file(scan, name)
