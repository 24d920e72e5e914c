"""Sales totals that take rows back as well as in, and the published marts from them.

Rows carry a `weight`: 1 puts a fact row in, -1 takes it out. Totals of changed rows are differences that add up with all
totals before them, so a mart follows a change without another pass over the fact table. Money adds up as decimals;
doubles would not cancel out. Beside each sum stands the number of values in it, since a sum of no values is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import day_of_week
from salesmart.functions.numeric import line_revenue
from salesmart.functions.times import hour_of, time_period
from salesmart.plans import marts

SALES_KEYS = ["order_year", "order_month", "season", "name", "has_ingredient"]
HOUR_KEYS = ["day_of_week", "order_hour"]
# What the totals need of a fact row.
ROW_COLUMNS = ["order_id", "order_date", "order_time", "quantity", "price", "name", "season", "working_hours", "has_ingredient",
               "order_year", "order_month"]


def sales_totals(rows: DataFrame) -> DataFrame:
    """Units, prices and revenue in working hours per month and name."""
    weight = F.col("weight")
    measures = {"units": F.col("quantity").cast("long"), "prices": F.col("price").cast("decimal(24,10)"),
                "revenue": F.when(F.col("working_hours") == 1, line_revenue(F.col("price"), F.col("quantity")))}
    sums = [F.coalesce(F.sum(F.when(weight < 0, -value).otherwise(value)), F.lit(0)).alias(name) for name, value in measures.items()]
    counts = [F.coalesce(F.sum(F.when(value.isNotNull(), weight)), F.lit(0)).alias(f"n_{name}") for name, value in measures.items()]
    return rows.groupBy(*SALES_KEYS).agg(F.sum(weight).alias("lines"), *sums, *counts)


def hour_totals(rows: DataFrame) -> DataFrame:
    """Lines and orders per weekday and hour; right for changed rows only if they hold whole orders."""
    keyed = rows.select(day_of_week(F.col("order_date")).alias("day_of_week"), hour_of(F.col("order_time")).alias("order_hour"),
                        "order_id", "weight")
    orders = keyed.groupBy(*HOUR_KEYS, "order_id", "weight").agg(F.count(F.lit(1)).alias("n"))
    return orders.groupBy(*HOUR_KEYS).agg(F.sum(F.col("weight") * F.col("n")).alias("lines"), F.sum("weight").alias("orders"))


def summed(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Totals and differences added up; groups without a line left are gone."""
    measures = [c for c in totals.columns if c not in keys]
    return totals.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in measures)).where("lines > 0")


def _total(name: str) -> Column:
    return F.when(F.sum(f"n_{name}") > 0, F.sum(name))


def marts_from_totals(sales: DataFrame, hours: DataFrame) -> dict[str, DataFrame]:
    """The four published marts by name, each equal to the one computed from the fact table."""
    sales, hours = summed(sales, SALES_KEYS), summed(hours, HOUR_KEYS)
    # One row of units per group adds up like the lines themselves.
    units = sales.withColumn("quantity", F.when(F.col("n_units") > 0, F.col("units")))
    average = (_total("prices") / F.sum("n_prices")).cast("double")
    return {
        "ingredient_share_by_month": marts.ingredient_share_by_month(units),
        "busiest_times": hours.select(*HOUR_KEYS, time_period(F.col("order_hour")).alias("time_period"),
                                      F.col("lines").alias("order_count"), F.col("orders").alias("distinct_orders")),
        "seasonal_top_products": marts.seasonal_top_products(units),
        "price_quantity": sales.groupBy("name").agg(average.alias("average_price"), _total("units").alias("total_quantity")),
    }


def restated_figures(before: DataFrame, differences: DataFrame) -> DataFrame:
    """Units and revenue per month and name that the differences change, as they were and as they are."""
    was = before.withColumn("_old", F.lit(True)).unionByName(differences.withColumn("_old", F.lit(False)))
    old = lambda name: F.when(F.col("_old"), F.col(name))
    revenue = lambda value, n: F.when(F.sum(n) > 0, F.sum(value)).cast("double")
    figures = was.groupBy("order_year", "order_month", "name").agg(
        F.coalesce(F.sum(old("units")), F.lit(0)).alias("old_quantity"), F.sum("units").alias("quantity"),
        revenue(old("revenue"), old("n_revenue")).alias("old_revenue"), revenue(F.col("revenue"), F.col("n_revenue")).alias("revenue"))
    return figures.where(~(F.col("old_quantity").eqNullSafe(F.col("quantity")) & F.col("old_revenue").eqNullSafe(F.col("revenue"))))
