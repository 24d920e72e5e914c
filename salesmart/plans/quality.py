"""Data-quality reports on the exported and loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.times import CLOSE_TIME, OPEN_TIME, seconds_between
from salesmart.operators.broadcast import small_side
from salesmart.operators.prefix import max_of_earlier_rows

LARGE_QUANTITY = 10
LATE_AFTER_SECONDS = 3600


def off_hours_order_audit(orders_audit: DataFrame, lines: DataFrame,
                          open_time: str = OPEN_TIME, close_time: str = CLOSE_TIME) -> DataFrame:
    """Kept orders whose time is missing, unreadable or outside opening hours."""
    t = F.col("order_time")
    issue = (F.when(F.col("order_time_raw").isNull(), "missing")
             .when(t.isNull(), "unparseable")
             .when(t < open_time, "before_open")
             .when(t > close_time, "after_close"))
    flagged = (orders_audit.where(F.col("status") == "kept")
               .select("order_id", "order_date", "order_time_raw", "order_time", issue.alias("issue"))
               .where(F.col("issue").isNotNull()))
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return flagged.join(per_order, "order_id", "left").select(
        "order_id", "order_date", "order_time_raw", "order_time", "issue",
        F.coalesce("_lines", F.lit(0)).cast("long").alias("lines"))


def quantity_anomaly_report(lines: DataFrame, large: int = LARGE_QUANTITY) -> DataFrame:
    q = F.col("quantity")
    issue = F.when(q.isNull(), "missing").when(q <= 0, "non_positive").when(q >= large, "large")
    return (lines.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("line_id", "order_id", "product_id", "quantity", "issue"))


def referential_integrity_report(orders: DataFrame, lines: DataFrame, products: DataFrame,
                                 types: DataFrame) -> DataFrame:
    """Counts of broken references; NULL references count as broken."""
    checks = [
        ("lines_without_order", lines.join(orders.select("order_id"), "order_id", "left_anti")),
        ("lines_unknown_product", lines.join(small_side(products.select("product_id")), "product_id", "left_anti")),
        ("orders_without_lines", orders.join(lines.select("order_id"), "order_id", "left_anti")),
        ("products_unknown_type", products.join(types.select("type_id"), "type_id", "left_anti")),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
              for name, df in checks]
    return reduce(DataFrame.unionByName, counts)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys occurring in two or more rows, with whether all copies agree.

    The copies are identical (NULLs equal) exactly when the smallest whole row
    is also the largest, so one grouping, combined before its shuffle, does.
    """
    row = F.struct(*df.columns)
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_least"), F.max(row).alias("_most"))
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        "copies", F.col("_least").eqNullSafe(F.col("_most")).alias("identical"))


def next_free_ids(orders: DataFrame, lines: DataFrame) -> DataFrame:
    next_line = lines.agg(F.coalesce(F.max("line_id"), F.lit(0).cast("long")) + 1).scalar()
    return orders.agg((F.coalesce(F.max("order_id"), F.lit(0).cast("long")) + 1).alias("next_order_id"),
                      next_line.alias("next_line_id"))


def late_rows(rows: DataFrame, table: str, id_column: str,
              late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows stamped more than ``late_after_seconds`` before the newest earlier stamp."""
    marked = max_of_earlier_rows(rows.select("source_row", id_column, "requested_at"),
                                 "source_row", "requested_at", "high_water")
    lateness = seconds_between(F.col("requested_at"), F.col("high_water"))
    return (marked.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > late_after_seconds)
            .select(F.lit(table).alias("table_name"), "source_row", F.col(id_column).alias("row_id"),
                    "requested_at", "high_water", "lateness_seconds"))
