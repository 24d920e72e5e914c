"""Jobs that put stored data right: mistyped products, corrected order headers, and requests refused by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import context
from salesmart.jobs.ingest import apply_order_requests
from salesmart.operators.broadcast import rows_with_keys, small_side
from salesmart.plans import corrections, repair
from salesmart.plans.fact import MENU_COLUMNS, MONTH, order_dimension, with_menu
from salesmart.schemas import FACT_COLUMNS
from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse

PRODUCT_CORRECTIONS = "product_id_corrections"
ROW_TABLES = ("sales_lines", "order_requests", "incoming_lines")
INGEST, REPLAY = "ingest_order_requests", "replay_rejected_requests"


def repair_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the product meant by each mistyped id in exports and live input, with the rows that use it."""
    wh = context.loaded(spark, data_dir).overlay()
    tables = {name: read_input(spark, data_dir, name).select("product_id") for name in ROW_TABLES}
    stored = wh.save(repair.product_id_corrections(tables, context.kept(wh, "products")), PRODUCT_CORRECTIONS)
    wh.flush_manifest()
    return stored


def correct_headers(wh: Warehouse) -> DataFrame:
    """Apply the repeated headers of the loaded export to stored orders and fact rows; returns what changed.

    Orders as loaded stay as they are: readers take the final date and time from a small table of corrections. Of the
    fact table only the months that a corrected order leaves or enters are written anew, beside the old ones, and count
    once the list of these months is stored. A second run finds and writes the same.
    """
    found = corrections.header_corrections(wh.read_base(context.audit_table("sales_orders")))
    stored = wh.save(found, context.HEADER_CORRECTIONS)
    fact = wh.read_base(context.FACT).select(*FACT_COLUMNS)
    months = corrections.months_touched(fact, stored)
    touched = F.lit(False)
    for year, month in months.collect():
        touched |= F.col("order_year").eqNullSafe(year) & F.col("order_month").eqNullSafe(month)
    corrected = corrections.corrected_fact(fact.where(touched).drop(*MENU_COLUMNS), stored)
    menu = context.kept(wh, "products"), context.kept(wh, "product_types")
    wh.save(with_menu(corrected, *menu, by_month=True), context.CORRECTED_FACT, partition_by=MONTH)
    wh.save(months, context.CORRECTED_MONTHS)
    wh.flush_manifest()
    lines = rows_with_keys(context.fact_rows(wh).select("order_id"), stored, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    derived = order_dimension(stored).select("order_id", "season", "working_hours")
    return stored.join(derived, "order_id").join(lines, "order_id", "left").select(
        *stored.columns, "season", "working_hours", F.coalesce("lines", F.lit(0)).alias("lines"))


def apply_header_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return correct_headers(context.loaded(spark, data_dir).overlay())


def open_rejects(wh: Warehouse) -> DataFrame:
    """Order requests that count as rejected now: a replay settles earlier rejects and may reject for another reason."""
    rejects = wh.read_batches("order_request_rejects", wh.committed(INGEST))
    replayed = wh.committed(REPLAY)
    if not replayed:
        return rejects
    settled = wh.read_batches("order_request_verdicts", replayed).select("request_id")
    return rejects.join(settled, "request_id", "left_anti").unionByName(wh.read_batches("order_request_rejects", replayed))


def replay_rejects(wh: Warehouse, batch_id: str) -> DataFrame:
    """Take in the requests refused for a mistyped product, with the product that was meant; returns their verdicts.

    Ids count on from the largest stored ones. A batch id that is already committed adds nothing and returns its stored
    verdicts; under a new one only requests that still wait are taken.
    """
    if batch_id not in wh.committed():
        waiting = open_rejects(wh).where("reason = 'unknown_product'")
        meant = small_side(repair.suggest_products(waiting, context.kept(wh, "products")))
        requested_at = F.concat_ws(" ", F.col("order_date").cast("string"), "order_time").try_cast("timestamp_ntz")
        pending = waiting.join(meant, "product_id").select(
            "request_id", F.col("suggested_product_id").alias("product_id"), "quantity", requested_at.alias("requested_at"))
        apply_order_requests(wh, pending, batch_id, job=REPLAY)
    verdicts = wh.read_batches("order_request_verdicts", [batch_id])
    asked = wh.read_batches("order_request_verdicts", wh.committed(INGEST)).select(
        "request_id", F.col("product_id").alias("requested_product_id"))
    return verdicts.join(rows_with_keys(asked, verdicts, "request_id"), "request_id").select(
        "request_id", "requested_product_id", "product_id", "quantity", "order_id", "line_id", "order_date", "order_time", "status", "reason")


def replay_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all order requests, then give those refused for a mistyped product a second chance."""
    wh = context.loaded(spark, data_dir).overlay()
    apply_order_requests(wh, read_input(spark, data_dir, "order_requests"), "requests-order_requests")
    return replay_rejects(wh, "replay-order_requests")
