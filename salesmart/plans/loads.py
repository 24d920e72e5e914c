"""Load rules for the four exported tables.

Each load keeps one valid row per key and sets every other row aside with the
first reason that applies. The output has one row per input row, with the
row's 1-based file position, a ``status`` of ``kept`` or ``rejected`` and a
``reason``. Kept rows form the tables every later job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.times import hour_of, normalize_time, time_period, working_hours
from salesmart.operators.keys import first_valid_row
from salesmart.schemas import PRODUCT_TYPE_WIDTHS, PRODUCT_WIDTHS

KEPT, REJECTED = "kept", "rejected"


def _too_long(widths: dict[str, int]) -> Column:
    cond = F.lit(False)
    for column, width in widths.items():
        cond = cond | F.coalesce(F.length(F.col(column)) > width, F.lit(False))
    return cond


def validate_keys(rows: DataFrame, key: str, widths: dict[str, int] | None = None) -> DataFrame:
    """Add ``status`` and ``reason``: null_key, too_long, then duplicate_key.

    A row is a duplicate when an earlier valid row (in ``source_row`` order)
    has the same key; keys compare exactly. Rows read from text that did not
    fit the schema (a ``_malformed`` column holding their raw text) are
    rejected as ``malformed`` before any other check.
    """
    pre = F.when(F.col(key).isNull(), F.lit("null_key"))
    if "_malformed" in rows.columns:
        pre = F.when(F.col("_malformed").isNotNull(), F.lit("malformed")).when(F.col(key).isNull(), F.lit("null_key"))
    if widths:
        pre = pre.when(_too_long(widths), F.lit("too_long"))
    checked = rows.withColumn("_pre", pre)
    with_first = first_valid_row(checked, key, F.col("_pre").isNull() & F.col(key).isNotNull())
    reason = F.coalesce(F.col("_pre"),
                        F.when(F.col("source_row") != F.col("_first_row"), F.lit("duplicate_key")))
    return (with_first.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), KEPT).otherwise(REJECTED))
            .drop("_pre", "_first_row"))


def load_products_rows(raw: DataFrame) -> DataFrame:
    checked = validate_keys(raw, "product_id", PRODUCT_WIDTHS)
    return checked.select("source_row", "product_id", "type_id", "size", "price", "status", "reason")


def load_product_types_rows(raw: DataFrame) -> DataFrame:
    checked = validate_keys(raw, "type_id", PRODUCT_TYPE_WIDTHS)
    return checked.select("source_row", "type_id", "name", "category", "ingredients", "status", "reason")


def load_sales_orders_rows(raw: DataFrame) -> DataFrame:
    normalized = (raw.withColumnRenamed("order_time", "order_time_raw")
                  .withColumn("order_time", normalize_time(F.col("order_time_raw"))))
    checked = validate_keys(normalized, "order_id")
    return checked.select("source_row", "order_id", "order_date", "order_time_raw", "order_time",
                          "status", "reason")


def normalized_order_times(raw: DataFrame) -> DataFrame:
    """Every order header with its canonical time, hour, hours flag and meal period.

    ``parse_ok`` is false exactly when a time was typed but cannot be read.
    """
    t = normalize_time(F.col("order_time"))
    hour = hour_of(t)
    return raw.select(
        "source_row", "order_id", F.col("order_time").alias("order_time_raw"), t.alias("order_time"),
        hour.alias("order_hour"), working_hours(t).alias("working_hours"),
        time_period(hour).alias("time_period"),
        (~(F.col("order_time").isNotNull() & t.isNull())).alias("parse_ok"))


def load_sales_lines_rows(raw: DataFrame) -> DataFrame:
    checked = validate_keys(raw, "line_id")
    return checked.select("source_row", "line_id", "order_id", "product_id", "quantity", "status", "reason")


def kept(audit: DataFrame, columns: list[str]) -> DataFrame:
    return audit.where(F.col("status") == KEPT).select(*columns)


PRODUCT_COLUMNS = ["product_id", "type_id", "size", "price"]
PRODUCT_TYPE_COLUMNS = ["type_id", "name", "category", "ingredients"]
ORDER_COLUMNS = ["order_id", "order_date", "order_time"]
LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity"]
