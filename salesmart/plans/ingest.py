"""Ingest rules for new order lines and order requests.

The rules judge a whole batch at once with joins and grouped minima instead
of the row-at-a-time checks of a trigger:

* a product is known when it equals a kept product id exactly;
* a line id is invalid when NULL, already stored, or used by an earlier row
  of the batch (file order);
* an order's date and time are those of its stored header, or, for an order
  not yet known, the date and time of the first arrival that passed the
  other checks; that arrival creates the header;
* a line is outside working hours when its order's time is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.times import CLOSE_TIME, OPEN_TIME, stamp_literal, stamp_time
from salesmart.operators.broadcast import rows_with_keys, small_side
from salesmart.operators.dense_ids import dense_rank_ids

ACCEPTED, REJECTED = "accepted", "rejected"


def _known_products(products: DataFrame) -> DataFrame:
    return small_side(products.select("product_id", F.lit(True).alias("_known")))


def _outside(time_col, open_time: str, close_time: str):
    return ~F.coalesce(time_col.between(F.lit(open_time), F.lit(close_time)), F.lit(False))


def reject_unknown_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Accept rows naming a kept product exactly; reject the rest."""
    flagged = rows.join(_known_products(products), "product_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return flagged.select(
        "source_row", "line_id", "product_id",
        F.when(known, ACCEPTED).otherwise(REJECTED).alias("status"),
        F.when(~known, F.lit("unknown_product")).alias("reason"))


def _first_arrival(rows: DataFrame, condition=None) -> DataFrame:
    """Per order: stamp and position of the earliest row (file order) meeting ``condition``."""
    chosen = rows.where(F.col("order_id").isNotNull())
    if condition is not None:
        chosen = chosen.where(condition)
    return chosen.groupBy("order_id").agg(
        F.min_by("requested_at", "source_row").alias("_first_at"),
        F.min("source_row").alias("_first_row"))


def _with_headers(rows: DataFrame, orders: DataFrame) -> DataFrame:
    headers = orders.select("order_id", F.col("order_date").alias("_h_date"),
                            F.col("order_time").alias("_h_time"), F.lit(True).alias("_has_header"))
    return rows.join(headers, "order_id", "left").withColumn(
        "_has_header", F.coalesce(F.col("_has_header"), F.lit(False)))


def reject_off_hours(rows: DataFrame, orders: DataFrame, open_time: str = OPEN_TIME,
                     close_time: str = CLOSE_TIME) -> DataFrame:
    """Judge each line by its order's time: the stored header's, else the
    time of the order's first arrival."""
    keyed = rows.where(F.col("order_id").isNotNull())
    firsts = _first_arrival(keyed)
    joined = _with_headers(keyed, rows_with_keys(orders, keyed, "order_id")).join(firsts, "order_id", "left")
    order_time = F.when(F.col("_has_header"), F.col("_h_time")).otherwise(stamp_time(F.col("_first_at")))
    out = joined.withColumn("order_time", order_time)
    bad = _outside(F.col("order_time"), open_time, close_time)
    return out.select("source_row", "line_id", "order_id", "order_time",
                      F.when(bad, REJECTED).otherwise(ACCEPTED).alias("status"),
                      F.when(bad, F.lit("outside_working_hours")).alias("reason"))


def backfill_order_headers(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Headers for orders named by incoming rows but absent from the orders table."""
    keyed = rows.where(F.col("order_id").isNotNull())
    per_order = keyed.groupBy("order_id").agg(
        F.min_by("requested_at", "source_row").alias("_first_at"), F.count(F.lit(1)).alias("lines"))
    known = rows_with_keys(orders.select("order_id"), per_order, "order_id")
    missing = per_order.join(known, "order_id", "left_anti")
    return missing.select("order_id", F.to_date("_first_at").alias("order_date"),
                          stamp_time(F.col("_first_at")).alias("order_time"), "lines")


def judge_incoming_lines(rows: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                         open_time: str = OPEN_TIME, close_time: str = CLOSE_TIME,
                         history: DataFrame | None = None) -> DataFrame:
    """One row per incoming row with the order's date and time, status, reason
    and whether the row creates a new header.

    ``history`` holds the verdicts of rows that arrived before this batch
    (``source_row``, ``line_id``, ``order_id``, ``requested_at``, ``reason``);
    they count as earlier rows for line-id reuse and first arrivals.

    Rows are matched to free line ids by their position, and rows without an
    order id stay out of the joins, so neither NULL ids nor one much-used line
    id gather in a task.
    """
    stored = rows_with_keys(lines.select("line_id"), rows, "line_id")
    uses = rows.select("line_id", "source_row")
    if history is not None:
        uses = uses.unionByName(history.select("line_id", "source_row"))
    free = (uses.where(F.col("line_id").isNotNull()).groupBy("line_id").agg(F.min("source_row").alias("source_row"))
            .join(stored, "line_id", "left_anti").select("source_row", F.lit(True).alias("_free_id")))
    checked = (rows.where(F.col("order_id").isNotNull()).join(_known_products(products), "product_id", "left")
               .join(free, "source_row", "left"))
    early = (F.when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown_product"))
             .when(~F.coalesce(F.col("_free_id"), F.lit(False)), F.lit("invalid_line_id")))
    checked = checked.withColumn("_early", early)
    passing = checked.where(F.col("_early").isNull()).select("order_id", "requested_at", "source_row")
    if history is not None:
        passed_before = F.col("reason").isNull() | (F.col("reason") == "outside_working_hours")
        passing = passing.unionByName(history.where(passed_before).select("order_id", "requested_at", "source_row"))
    firsts = _first_arrival(passing)
    joined = _with_headers(checked, rows_with_keys(orders, rows, "order_id")).join(firsts, "order_id", "left")
    has_header = F.col("_has_header")
    order_date = F.when(has_header, F.col("_h_date")).otherwise(F.to_date("_first_at"))
    order_time = F.when(has_header, F.col("_h_time")).otherwise(stamp_time(F.col("_first_at")))
    judged = joined.withColumn("order_date", order_date).withColumn("order_time", order_time)
    reason = F.coalesce(F.col("_early"), F.when(_outside(F.col("order_time"), open_time, close_time),
                                                F.lit("outside_working_hours")))
    judged = judged.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    without_order = rows.where(F.col("order_id").isNull()).select(
        "source_row", "line_id", "order_id", F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("string").alias("order_time"), F.lit(REJECTED).alias("status"),
        F.lit("null_order_id").alias("reason"), F.lit(False).alias("new_header"),
        "product_id", "quantity", "requested_at")
    return judged.select(
        "source_row", "line_id", "order_id", "order_date", "order_time",
        F.when(accepted, ACCEPTED).otherwise(REJECTED).alias("status"), "reason",
        (accepted & ~has_header & (F.col("source_row") == F.col("_first_row"))).alias("new_header"),
        "product_id", "quantity", "requested_at").unionByName(without_order)


def request_id_base(orders: DataFrame, lines: DataFrame) -> tuple:
    """The largest stored order id and line id (0 for empty tables), as scalar subqueries."""
    return (orders.agg(F.coalesce(F.max("order_id"), F.lit(0).cast("long"))).scalar(),
            lines.agg(F.coalesce(F.max("line_id"), F.lit(0).cast("long"))).scalar())


def judge_order_requests(requests: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                         open_time: str = OPEN_TIME, close_time: str = CLOSE_TIME,
                         id_base: tuple | None = None, numbered_before: int = 0,
                         order: str = "request_id") -> DataFrame:
    """Number distinct requests after the largest stored ids, and judge them.

    They are numbered in id order, or by another column ``order``; then each request must have one row.

    ``id_base`` (the largest order and line ids, see ``request_id_base``) fixes the ids the
    numbering starts from, and ``numbered_before`` how many requests earlier
    batches of the same stream already numbered.
    """
    numbered = dense_rank_ids(requests, order, "_r", dedupe=order == "request_id")
    if numbered_before:
        numbered = numbered.withColumn("_r", F.col("_r") + F.lit(numbered_before))
    max_order, max_line = id_base if id_base is not None else request_id_base(orders, lines)
    with_ids = numbered.join(_known_products(products), "product_id", "left")
    order_time = stamp_time(F.col("requested_at"))
    reason = (F.when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown_product"))
              .when(_outside(order_time, open_time, close_time), F.lit("outside_working_hours")))
    return with_ids.select(
        "request_id", (max_order + F.col("_r")).alias("order_id"),
        (max_line + F.col("_r")).alias("line_id"), "product_id", "quantity",
        F.to_date("requested_at").alias("order_date"), order_time.alias("order_time"),
        F.when(reason.isNull(), ACCEPTED).otherwise(REJECTED).alias("status"), reason.alias("reason"))


def generate_requests(spark, products: DataFrame, n: int, seed: int, as_of) -> DataFrame:
    """``n`` requests of a uniformly drawn product with quantity 1-5.

    Draws are hashes of (request id, seed), so the rows do not depend on how
    the work is partitioned. Products are numbered 0..k-1 in id order and a
    draw picks the number ``hash mod k``.
    """
    count = max(int(n), 0)
    indexed = dense_rank_ids(products.select("product_id").distinct(), "product_id", "_index")
    k = indexed.count()
    draws = spark.range(1, count + 1).withColumnRenamed("id", "request_id")
    if k == 0:
        return draws.where(F.lit(False)).select(
            "request_id", F.lit(None).cast("string").alias("product_id"),
            F.lit(None).cast("int").alias("quantity"), stamp_literal(as_of).alias("requested_at"))
    pick = F.pmod(F.xxhash64(F.col("request_id"), F.lit(seed), F.lit("product")), F.lit(k)) + 1
    qty = (F.pmod(F.xxhash64(F.col("request_id"), F.lit(seed), F.lit("quantity")), F.lit(5)) + 1).cast("int")
    catalogue = small_side(indexed, known_rows=k)
    return (draws.withColumn("_index", pick).join(catalogue, "_index")
            .select("request_id", "product_id", qty.alias("quantity"),
                    stamp_literal(as_of).alias("requested_at")))
