"""Live aggregates over the order-request stream.

Copies of a request are removed with streaming de-duplication on the request
id (the seen ids live in the checkpointed state store). Requests are judged by
the ingest rules against the kept products, a stream-static join with the
small menu. Hourly totals keep every hour in state with no watermark, because
a late request, however late, must still count in its own hour; the number of
hours grows with the calendar, not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numeric import line_revenue
from salesmart.operators.broadcast import small_side
from salesmart.functions.times import CLOSE_TIME, OPEN_TIME, stamp_hour, stamp_time


def distinct_requests(stream: DataFrame) -> DataFrame:
    return stream.select("request_id", "product_id", "quantity", "requested_at").dropDuplicates(["request_id"])


def judged_requests(stream: DataFrame, products: DataFrame, open_time: str = OPEN_TIME,
                    close_time: str = CLOSE_TIME) -> DataFrame:
    menu = small_side(products.select("product_id", F.col("price").alias("_price"), F.lit(True).alias("_known")))
    joined = distinct_requests(stream).join(menu, "product_id", "left")
    t = stamp_time(F.col("requested_at"))
    reason = (F.when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown_product"))
              .when(~F.coalesce(t.between(F.lit(open_time), F.lit(close_time)), F.lit(False)),
                    F.lit("outside_working_hours")))
    return joined.withColumn("reason", reason).withColumn(
        "window_start", stamp_hour(F.col("requested_at")))


def hourly_sales(judged: DataFrame) -> DataFrame:
    accepted = judged.where(F.col("reason").isNull())
    return accepted.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("quantity").alias("quantity"),
        F.sum(line_revenue(F.col("_price"), F.col("quantity"))).alias("_revenue"))


def hourly_rejects(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).groupBy("window_start", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))
