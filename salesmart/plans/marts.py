"""The four published marts and the scalar questions answered from them.

Every function takes the fact table (or another mart) and returns a lazy
DataFrame; nothing is collected. Sorting, where a result is ordered, is the
last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import day_of_week
from salesmart.functions.numeric import exact_money_sum, pct_half_up
from salesmart.functions.times import hour_of, time_period

TOP_NAMES = 5
SHARE_CEILING = 20.0


def ingredient_share_by_month(fact: DataFrame) -> DataFrame:
    """Each month's share of units with and without the ingredient (0-100)."""
    q = F.col("quantity")
    monthly = fact.groupBy("order_year", "order_month").agg(
        F.sum(F.when(F.col("has_ingredient") == 1, q)).alias("_with"),
        F.sum(F.when(F.col("has_ingredient") == 0, q)).alias("_without"),
        F.sum(q).alias("_total"),
    )
    return (monthly.select(
        "order_year", "order_month",
        pct_half_up(F.coalesce("_with", F.lit(0)), F.col("_total")).alias("pct_with"),
        pct_half_up(F.coalesce("_without", F.lit(0)), F.col("_total")).alias("pct_without"),
    ).orderBy(F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month")))


def busiest_times(fact: DataFrame) -> DataFrame:
    """Lines and distinct orders per weekday and hour, with the meal period."""
    keyed = fact.select(day_of_week(F.col("order_date")).alias("day_of_week"),
                        hour_of(F.col("order_time")).alias("order_hour"), "order_id")
    counts = keyed.groupBy("day_of_week", "order_hour").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    return (counts.select("day_of_week", "order_hour",
                          time_period(F.col("order_hour")).alias("time_period"),
                          "order_count", "distinct_orders")
            .orderBy(F.asc_nulls_first("day_of_week"), F.asc_nulls_first("order_hour")))


def top_names(fact: DataFrame, n: int = TOP_NAMES) -> DataFrame:
    """The ``n`` names with the largest total quantity (NULL name is a group)."""
    totals = fact.groupBy("name").agg(F.sum("quantity").alias("_total"))
    return totals.orderBy(F.desc_nulls_last("_total"), F.asc_nulls_first("name")).limit(n).select("name")


def seasonal_top_products(fact: DataFrame, n: int = TOP_NAMES) -> DataFrame:
    """Units per season for the ``n`` best-selling names, years pooled."""
    chosen = F.broadcast(top_names(fact, n))  # at most n rows
    picked = fact.join(chosen, "name", "left_semi")
    return (picked.groupBy("name", "season").agg(F.sum("quantity").alias("total_quantity"))
            .orderBy("name", "season"))


def price_quantity(fact: DataFrame) -> DataFrame:
    """Plain mean line price and total units per name; sizes pooled."""
    return fact.groupBy("name").agg(F.avg("price").alias("average_price"),
                                    F.sum("quantity").alias("total_quantity"))


def price_quantity_correlation(mart: DataFrame) -> DataFrame:
    """Population covariance over sample deviations, and the true Pearson r.

    ``n`` counts every row of the mart, NULLs included, while the means and
    deviations use non-NULL values, as the original coefficient did.
    """
    xy = mart.select(F.col("average_price").cast("double").alias("x"),
                     F.col("total_quantity").cast("double").alias("y"))
    mx, my = xy.agg(F.avg("x")).scalar(), xy.agg(F.avg("y")).scalar()
    stats = xy.agg(
        F.sum((F.col("x") - mx) * (F.col("y") - my)).alias("sxy_all"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    return stats.select(
        F.try_divide(F.try_divide(F.col("sxy_all"), F.col("n")), F.col("sx") * F.col("sy"))
        .alias("correlation_coefficient"),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))).alias("pearson"),
    )


def monthly_revenue(fact: DataFrame, month: int = 1, year: int = 2022) -> DataFrame:
    """Revenue of one month over working-hours lines; one row, NULL if none.

    The filter is on the partition columns of the stored fact table, so only
    that month's files are read.
    """
    rows = fact.where((F.col("order_year") == year) & (F.col("order_month") == month)
                      & (F.col("working_hours") == 1))
    return rows.agg(exact_money_sum(F.col("price"), F.col("quantity")).alias("total_revenue"))


def types_with_ingredient(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("has_ingredient") == 1).agg(F.count_distinct("type_id").alias("type_count"))


def share_ceiling(share: DataFrame, ceiling: float = SHARE_CEILING) -> DataFrame:
    pct = F.col("pct_with")
    return share.agg(F.max(pct).alias("max_pct_with"), F.count(pct).alias("months"),
                     F.bool_and(pct <= F.lit(ceiling)).alias("all_within"))


def period_comparison(busiest: DataFrame) -> DataFrame:
    grouped = busiest.groupBy("time_period").agg(
        F.sum("order_count").alias("total_lines"),
        F.count_distinct("order_hour").alias("hours"))
    return grouped.withColumn("lines_per_hour",
                              F.try_divide(F.col("total_lines").cast("double"), F.col("hours")))


def peak_season(seasonal: DataFrame) -> DataFrame:
    """Best season per name; ties go to the alphabetically first season."""
    w = Window.partitionBy("name").orderBy(F.desc_nulls_last("total_quantity"), F.asc("season"))
    return (seasonal.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select("name", "season", "total_quantity"))
