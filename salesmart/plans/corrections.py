"""Corrections of order headers that arrive after the order itself.

An export may repeat an order id with a corrected date or time. The first row is the order as loaded; each later one, in
file order, replaces what it brings. A missing date or an unreadable time replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcast import rows_with_keys, small_side
from salesmart.plans.fact import order_dimension
from salesmart.schemas import FACT_COLUMNS

HEADER_COLUMNS = ["order_date", "order_time", "season", "working_hours", "order_year", "order_month"]


def header_corrections(audit: DataFrame) -> DataFrame:
    """Orders whose repeated headers change them: id, the loaded and the final date and time, from the load's audit rows."""
    repeats = audit.where((F.col("status") == "rejected") & (F.col("reason") == "duplicate_key"))
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("source_row")))
    latest = repeats.groupBy("order_id").agg(last("order_date").alias("_date"), last("order_time").alias("_time"))
    loaded = rows_with_keys(audit.where("status = 'kept'").select("order_id", "order_date", "order_time"), latest, "order_id")
    changed = loaded.join(latest, "order_id").select(
        "order_id", F.col("order_date").alias("old_order_date"), F.col("order_time").alias("old_order_time"),
        F.coalesce("_date", "order_date").alias("order_date"), F.coalesce("_time", "order_time").alias("order_time"))
    return changed.where(~(F.col("old_order_date").eqNullSafe(F.col("order_date"))
                           & F.col("old_order_time").eqNullSafe(F.col("order_time"))))


def corrected_orders(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Order headers with the corrected date and time where there is one."""
    final = small_side(corrections.select("order_id", F.struct("order_date", "order_time").alias("_final")))
    value = lambda c: F.when(F.col("_final").isNotNull(), F.col(f"_final.{c}")).otherwise(F.col(c)).alias(c)
    return orders.join(final, "order_id", "left").select("order_id", value("order_date"), value("order_time"))


def corrected_fact(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Fact rows with all that follows from a corrected header: date, time, season, hours flag, year and month."""
    final = order_dimension(corrections).select("order_id", F.struct(*HEADER_COLUMNS).alias("_final"))
    value = lambda c: F.when(F.col("_final").isNotNull(), F.col(f"_final.{c}")).otherwise(F.col(c)).alias(c)
    return fact.join(small_side(final), "order_id", "left").select(
        *(value(c) if c in HEADER_COLUMNS else c for c in FACT_COLUMNS if c in fact.columns))


def months_touched(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Years and months that corrected orders' fact rows leave or enter."""
    rows = rows_with_keys(fact.select("order_id", "order_year", "order_month"), corrections, "order_id")
    entered = rows.select("order_id").distinct().join(order_dimension(corrections), "order_id").select("order_year", "order_month")
    return rows.select("order_year", "order_month").unionByName(entered).distinct()
