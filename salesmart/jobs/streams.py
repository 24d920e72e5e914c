"""Streaming jobs. Each runs its stream over everything available, then
returns the result it maintained; rerunning against the same checkpoint
resumes where the stream ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.jobs import context
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import monitors
from salesmart.streaming.ingest import BusiestTimesStream, LineStreamIngest, RequestStreamIngest
from salesmart.streaming.sources import stream_table


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything available now, with state such as all request ids seen on disk, not in executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop."""
    _run(stream.sparkSession, stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))


def ingest_lines_stream(wh: Warehouse, data_dir: str, handler: LineStreamIngest | None = None,
                        max_files_per_trigger: int | None = None) -> LineStreamIngest:
    handler = handler or LineStreamIngest(wh)
    stream = stream_table(wh.spark, data_dir, "incoming_lines", max_files_per_trigger)
    run_available(stream, handler, wh.path(f"_checkpoints/{handler.prefix}"))
    return handler


def ingest_requests_stream(wh: Warehouse, data_dir: str, max_files_per_trigger: int | None = None):
    handler = RequestStreamIngest(wh)
    stream = stream_table(wh.spark, data_dir, "order_requests", max_files_per_trigger)
    run_available(stream, handler, wh.path(f"_checkpoints/{handler.prefix}"))
    return handler


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir).overlay()
    return ingest_lines_stream(wh, data_dir).verdicts()


def stream_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir).overlay()
    return ingest_requests_stream(wh, data_dir).verdicts()


def stream_busiest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir).overlay()
    handler = ingest_lines_stream(wh, data_dir, BusiestTimesStream(wh))
    return handler.mart()


def dedup_requests_stream(wh: Warehouse, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First copy of every request id, appended once to a Parquet table."""
    out = wh.path("deduplicated_requests")
    stream = monitors.distinct_requests(stream_table(wh.spark, data_dir, "order_requests", max_files_per_trigger))
    _run(wh.spark, stream.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", wh.path("_checkpoints/dedup")))
    return wh.spark.read.schema(stream.schema).parquet(out)


def stream_dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_requests_stream(Warehouse.fresh(spark), data_dir)


def _complete_to_table(wh: Warehouse, aggregated: DataFrame, name: str) -> DataFrame:
    """Run a complete-mode aggregate; after each micro-batch the table holds
    the whole current result."""
    out = wh.path(name)

    def write(result: DataFrame, epoch_id: int) -> None:
        result.write.mode("overwrite").parquet(out)

    run_available(aggregated, write, wh.path(f"_checkpoints/{name}"), "complete")
    return wh.spark.read.parquet(out)


def hourly_sales_stream(wh: Warehouse, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(wh.spark, data_dir, "order_requests", max_files_per_trigger)
    judged = monitors.judged_requests(stream, context.kept(wh, "products"))
    table = _complete_to_table(wh, monitors.hourly_sales(judged), "hourly_sales")
    return table.select("window_start", "requests", "quantity", F.col("_revenue").cast("double").alias("revenue"))


def reject_monitor_stream(wh: Warehouse, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(wh.spark, data_dir, "order_requests", max_files_per_trigger)
    judged = monitors.judged_requests(stream, context.kept(wh, "products"))
    return _complete_to_table(wh, monitors.hourly_rejects(judged), "hourly_rejects").select(
        "window_start", "reason", "rejected")


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_sales_stream(context.with_products(spark, data_dir).overlay(), data_dir)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_monitor_stream(context.with_products(spark, data_dir).overlay(), data_dir)
