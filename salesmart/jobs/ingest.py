"""Ingest jobs: judge a batch, then append headers, lines, fact rows and rejects.

Every ingest follows the same order: the whole batch is judged and the verdict
is stored first; then the accepted headers, lines and fact rows and the
rejected rows are written as batch partitions; a commit row makes them
visible last. Replaying a batch id rewrites the same partitions, so nothing is
written twice, and the batch is judged against the state without itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.times import stamp_literal
from salesmart.jobs import context
from salesmart.operators.broadcast import rows_with_keys
from salesmart.plans import ingest
from salesmart.plans.fact import build_fact
from salesmart.plans.loads import LINE_COLUMNS, ORDER_COLUMNS
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse

INCOMING_COLUMNS = ["source_row", "line_id", "order_id", "order_date", "order_time", "status", "reason",
                    "new_header"]
REQUEST_COLUMNS = ["request_id", "order_id", "line_id", "product_id", "quantity", "order_date", "order_time",
                   "status", "reason"]


def _append_accepted(wh: Warehouse, accepted: DataFrame, headers: DataFrame, batch_id: str,
                     exclude: str) -> None:
    products = context.kept(wh, "products", exclude)
    types = context.kept(wh, "product_types", exclude)
    wh.save_batch(headers.select(*ORDER_COLUMNS), "sales_orders", batch_id)
    wh.save_batch(accepted.select(*LINE_COLUMNS), "sales_lines", batch_id)
    orders = accepted.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
    wh.save_batch(build_fact(orders, accepted.select(*LINE_COLUMNS), products, types), context.FACT, batch_id)


def apply_incoming_lines(wh: Warehouse, rows: DataFrame, batch_id: str,
                         history: DataFrame | None = None) -> DataFrame:
    """Judge and apply one batch of directly inserted lines; returns the verdicts.

    ``history`` is the verdicts of earlier batches of the same input stream."""
    judged = ingest.judge_incoming_lines(
        rows, context.kept(wh, "sales_orders", batch_id), context.kept(wh, "sales_lines", batch_id),
        context.kept(wh, "products", batch_id), history=history)
    wh.save_batch(judged, "incoming_lines_verdicts", batch_id)
    staged = wh.read_batch("incoming_lines_verdicts", batch_id)
    accepted = staged.where(F.col("status") == ingest.ACCEPTED)
    _append_accepted(wh, accepted, accepted.where(F.col("new_header")), batch_id, batch_id)
    wh.save_batch(staged.where(F.col("status") == ingest.REJECTED)
                  .select("source_row", "line_id", "order_id", "product_id", "quantity", "reason"),
                  "incoming_line_rejects", batch_id)
    wh.commit("ingest_incoming_lines", batch_id)
    return staged.select(*INCOMING_COLUMNS)


def apply_order_requests(wh: Warehouse, requests: DataFrame, batch_id: str, id_base: tuple | None = None,
                         numbered_before: int = 0, order: str = "request_id", job: str = "ingest_order_requests") -> DataFrame:
    """Judge and apply one batch of order requests, numbered by ``order``; returns the verdicts."""
    judged = ingest.judge_order_requests(
        requests, context.kept(wh, "sales_orders", batch_id), context.kept(wh, "sales_lines", batch_id),
        context.kept(wh, "products", batch_id), id_base=id_base, numbered_before=numbered_before, order=order)
    wh.save_batch(judged, "order_request_verdicts", batch_id)
    staged = wh.read_batch("order_request_verdicts", batch_id)
    accepted = staged.where(F.col("status") == ingest.ACCEPTED)
    _append_accepted(wh, accepted, accepted, batch_id, batch_id)
    wh.save_batch(staged.where(F.col("status") == ingest.REJECTED)
                  .select("request_id", "product_id", "quantity", "order_date", "order_time", "reason"),
                  "order_request_rejects", batch_id)
    wh.commit(job, batch_id)
    return staged.select(*REQUEST_COLUMNS)


def add_orders(wh: Warehouse, requests: DataFrame, batch_id: str, strict: bool = False) -> DataFrame:
    """Add a batch of order requests to a lasting warehouse; returns the batch's verdicts.

    Ids count on from all that earlier runs stored. A batch id that is already
    committed adds nothing and returns its stored verdicts, and requests that
    an earlier batch took or rejected are left out. Requests without a stamp get the
    current date and time. With ``strict``, one bad request raises a ``ValueError``
    before anything is written.
    """
    if batch_id in wh.committed():
        return wh.read_batches("order_request_verdicts", [batch_id]).select(*REQUEST_COLUMNS)
    ensure_checkpoint_dir(wh.spark)
    pending = requests.select("request_id", "product_id", "quantity", F.coalesce(
        "requested_at", F.localtimestamp()).alias("requested_at")).checkpoint()
    earlier = wh.read_batches("order_request_verdicts", wh.committed("ingest_order_requests"))
    if earlier is not None:
        pending = pending.join(rows_with_keys(earlier.select("request_id"), pending, "request_id"), "request_id",
                               "left_anti")
    if strict:
        judged = ingest.judge_order_requests(pending, context.kept(wh, "sales_orders"), context.kept(wh, "sales_lines"),
                                             context.kept(wh, "products"))
        bad = judged.where(F.col("status") == ingest.REJECTED).select("request_id", "reason").first()
        if bad:
            raise ValueError(f"request {bad['request_id']} is refused: {bad['reason']}; nothing was written")
    return apply_order_requests(wh, pending, batch_id)


def merge_new_headers(wh: Warehouse, rows: DataFrame, batch_id: str) -> DataFrame:
    """Insert-only merge of headers for orders the incoming rows name but the
    orders table lacks; existing headers are untouched."""
    headers = ingest.backfill_order_headers(rows, context.kept(wh, "sales_orders", batch_id))
    wh.save_batch(headers, "backfilled_headers", batch_id)
    staged = wh.read_batch("backfilled_headers", batch_id)
    wh.save_batch(staged.select(*ORDER_COLUMNS), "sales_orders", batch_id)
    wh.commit("backfill_order_headers", batch_id)
    return staged.select("order_id", "order_date", "order_time", "lines")


# --- jobs -----------------------------------------------------------------

def reject_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.with_products(spark, data_dir)
    return ingest.reject_unknown_products(read_input(spark, data_dir, "incoming_lines", source_row=True),
                                          context.kept(wh, "products"))


def reject_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir)
    return ingest.reject_off_hours(read_input(spark, data_dir, "incoming_lines", source_row=True),
                                   context.kept(wh, "sales_orders"))


def backfill_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir).overlay()
    return merge_new_headers(wh, read_input(spark, data_dir, "incoming_lines", source_row=True),
                             "backfill-incoming_lines")


def ingest_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir).overlay()
    return apply_incoming_lines(wh, read_input(spark, data_dir, "incoming_lines", source_row=True),
                                "lines-incoming_lines")


def ingest_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir).overlay()
    return apply_order_requests(wh, read_input(spark, data_dir, "order_requests"), "requests-order_requests")


MID_MONTH = dt.datetime(2024, 1, 16)


def add_orders_to_warehouse(spark: SparkSession, data_dir: str, cut: dt.datetime = MID_MONTH) -> DataFrame:
    """Requests stamped before ``cut`` and the rest, added for good by two runs
    that each open the stored warehouse anew; returns both batches' verdicts."""
    loaded = context.loaded(spark, data_dir)
    root = loaded.overlay().root
    requests = read_input(spark, data_dir, "order_requests")
    early = F.coalesce(F.col("requested_at") < stamp_literal(cut), F.lit(False))
    runs = []
    for number, rows in enumerate((requests.where(early), requests.where(~early)), 1):
        wh = Warehouse.open(spark, root, base=Warehouse.open(spark, loaded.root))
        runs.append(add_orders(wh, rows, f"orders-{number}").select(
            F.lit(number).alias("batch"), "request_id", "order_id", "line_id", "product_id", "quantity",
            "order_date", "order_time", "status", "reason"))
    return runs[0].unionByName(runs[1])


DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 12, 0, 0)


def generate_random_orders(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Generate ``n`` reproducible random requests and pass them through the
    order-request ingest; returns the generated requests."""
    wh = context.loaded(spark, data_dir).overlay()
    generated = ingest.generate_requests(spark, context.kept(wh, "products"), n, seed, as_of)
    wh.save(generated, "generated_requests")
    stored = wh.read_base("generated_requests")
    apply_order_requests(wh, stored, f"generated-{seed}-{n}")
    return stored.select("request_id", "product_id", "quantity", "requested_at")

