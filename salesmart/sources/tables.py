"""Input tables as delivered: one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.positions import with_source_row
from salesmart.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str,
               source_row: bool = False) -> DataFrame:
    """Read an input table with its declared schema.

    With ``source_row`` the 1-based file position of each row is added, which
    the load and ingest rules use to decide which of several copies came first.
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return with_source_row(df) if source_row else df
