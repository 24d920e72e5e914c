"""Input tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import INPUT_SCHEMAS
from salesmart.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of an input table, with each row's file and index in it.

    A table stored as a single file is streamed from its folder through a
    file-name filter; a table stored as a folder is streamed from the folder.
    """
    path = table_path(data_dir, name)
    files = spark.read.schema(INPUT_SCHEMAS[name]).parquet(path).inputFiles()
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    else:
        stream = reader.parquet(path)
    return stream.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row_index"))
