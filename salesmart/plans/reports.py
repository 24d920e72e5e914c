"""Sales reports over the fact table: calendars, baskets, menus and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import day_of_week, week_start
from salesmart.functions.numeric import exact_money_sum, line_revenue, pct_half_up
from salesmart.functions.text import ingredient_list
from salesmart.functions.times import hour_of, time_period

TOP_PRODUCTS = 5


def _revenue(alias: str = "revenue"):
    return exact_money_sum(F.col("price"), F.col("quantity")).alias(alias)


def monthly_revenue_series(fact: DataFrame) -> DataFrame:
    working = F.when(F.col("working_hours") == 1, line_revenue(F.col("price"), F.col("quantity")))
    return fact.groupBy("order_year", "order_month").agg(
        _revenue("revenue_all"),
        F.sum(working).cast("double").alias("revenue_working_hours"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    daily = fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"), _revenue())
    return daily.select("order_date", day_of_week(F.col("order_date")).alias("day_of_week"),
                        "orders", "lines", "quantity", "revenue")


def revenue_by_category_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_year", "order_month", "category").agg(
        F.sum("quantity").alias("quantity"), _revenue())


def _share_within(grouped: DataFrame, group: list[str], out: str, factor: int = 100) -> DataFrame:
    """Add ``out``: each row's quantity over its group's total (rows are aggregates)."""
    total = F.sum("quantity").over(Window.partitionBy(*group))
    return grouped.withColumn(out, pct_half_up(F.col("quantity"), total, factor=factor))


def size_mix_by_type(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy("type_id", "size").agg(F.sum("quantity").alias("quantity"))
    return _share_within(grouped, ["type_id"], "pct_of_type")


def category_share_by_season(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy("season", "category").agg(F.sum("quantity").alias("quantity"))
    return _share_within(grouped, ["season"], "pct_of_season")


def seasonal_index_by_type(fact: DataFrame) -> DataFrame:
    """Quantity over a quarter of the type's total: 4 * part / total."""
    grouped = (fact.where(F.col("type_id").isNotNull())
               .groupBy("type_id", "season").agg(F.sum("quantity").alias("quantity")))
    return _share_within(grouped, ["type_id"], "season_index", factor=4)


def revenue_by_time_period(fact: DataFrame) -> DataFrame:
    labelled = fact.withColumn("time_period", time_period(hour_of(F.col("order_time"))))
    return labelled.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"), _revenue())


def weekday_hour_revenue(fact: DataFrame) -> DataFrame:
    keyed = fact.select(day_of_week(F.col("order_date")).alias("day_of_week"),
                        hour_of(F.col("order_time")).alias("order_hour"), "quantity", "price")
    return keyed.groupBy("day_of_week", "order_hour").agg(F.sum("quantity").alias("quantity"), _revenue())


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per business day that has fact rows; 0 when no line has a price."""
    days = fact.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum(line_revenue(F.col("price"), F.col("quantity"))).alias("_rev"))
    return days.select("order_date", F.coalesce("_rev", F.lit(0).cast("decimal(38,2)")).alias("revenue_dec"))


def rolling_7day_revenue(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue and its total over the ``days`` calendar days ending that day.

    Each day's revenue is sent to the ``days`` dates it counts for and summed
    there, so missing dates count as 0 and no window runs over the whole
    calendar in one task.
    """
    daily = daily_revenue(fact)
    spread = daily.select(F.explode(F.sequence(F.col("order_date"),
                                               F.date_add(F.col("order_date"), days - 1))).alias("order_date"),
                          "revenue_dec")
    window = spread.groupBy("order_date").agg(F.sum("revenue_dec").alias("_7d"))
    return (daily.join(window, "order_date", "left")
            .select("order_date", F.col("revenue_dec").cast("double").alias("revenue"),
                    F.col("_7d").cast("double").alias("revenue_7d")))


def cumulative_revenue_by_year(fact: DataFrame) -> DataFrame:
    daily = daily_revenue(fact).withColumn("_year", F.year("order_date"))
    w = (Window.partitionBy("_year").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("order_date", F.col("revenue_dec").cast("double").alias("revenue"),
                        F.sum("revenue_dec").over(w).cast("double").alias("revenue_ytd"))


def month_over_month_type_growth(fact: DataFrame) -> DataFrame:
    monthly = (fact.where(F.col("type_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("type_id", "order_year", "order_month").agg(F.sum("quantity").alias("quantity"))
               .withColumn("_m", F.col("order_year") * 12 + F.col("order_month") - 1))
    previous = monthly.select("type_id", (F.col("_m") + 1).alias("_m"), F.col("quantity").alias("prev_quantity"))
    joined = monthly.join(previous, ["type_id", "_m"], "left")
    change = pct_half_up(F.col("quantity") - F.col("prev_quantity"), F.col("prev_quantity"))
    return joined.select("type_id", "order_year", "order_month", "quantity", "prev_quantity",
                         change.alias("change_pct"))


def weekly_type_quantity(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("week_start", week_start(F.col("order_date")))
    return dated.groupBy("type_id", "week_start").agg(F.sum("quantity").alias("quantity"),
                                                      F.count(F.lit(1)).alias("lines"))


def order_basket_stats(fact: DataFrame) -> DataFrame:
    """One row per order. Distinct products per order are bounded by the menu size."""
    return fact.groupBy("order_id").agg(
        F.first("order_date").alias("order_date"), F.first("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_products"),
        _revenue("order_value"))


def average_order_value_by_month(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy(F.year("order_date").alias("order_year"),
                           F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_value").alias("avg_order_value"),
        F.avg("lines").alias("avg_lines"), F.avg("quantity").alias("avg_quantity"))


def order_size_distribution(baskets: DataFrame) -> DataFrame:
    sizes = baskets.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    total = F.sum("orders").over(Window.partitionBy())  # One row per basket size.
    return sizes.select("lines", "orders", pct_half_up(F.col("orders"), total).alias("pct_orders"), "units")


def top_products_by_month(fact: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    monthly = (fact.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
               .groupBy("order_year", "order_month", "product_id").agg(F.sum("quantity").alias("quantity")))
    w = Window.partitionBy("order_year", "order_month").orderBy(F.desc_nulls_last("quantity"), "product_id")
    return (monthly.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= n)
            .select("order_year", "order_month", "product_rank", "product_id", "quantity"))


def type_rank_by_season(fact: DataFrame) -> DataFrame:
    grouped = (fact.where(F.col("type_id").isNotNull())
               .groupBy("season", "type_id").agg(F.sum("quantity").alias("quantity")))
    w = Window.partitionBy("season").orderBy(F.desc_nulls_last("quantity"))
    return grouped.withColumn("season_rank", F.rank().over(w))


def menu_coverage(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales of every kept product, including products that never sold."""
    sold = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.min("order_date").alias("first_sale"), F.max("order_date").alias("last_sale"))
    return products.join(sold, "product_id", "left").select(
        "product_id", "type_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"), "first_sale", "last_sale")


def _ingredient_rows(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("ingredient", F.explode(ingredient_list(F.col("ingredients"))))


def ingredient_demand(fact: DataFrame) -> DataFrame:
    """Units per ingredient. Lines are grouped per type first, so the list is
    split once per type rather than once per line."""
    per_type = (fact.where(F.col("ingredients").isNotNull())
                .groupBy("type_id", "ingredients")
                .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty")))
    return _ingredient_rows(per_type).groupBy("ingredient").agg(
        F.count_distinct("type_id").alias("types"), F.sum("_lines").alias("lines"),
        F.sum("_qty").alias("quantity"))


def ingredient_demand_by_month(fact: DataFrame) -> DataFrame:
    per_list = (fact.where(F.col("ingredients").isNotNull())
                .groupBy("order_year", "order_month", "ingredients")
                .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty")))
    return _ingredient_rows(per_list).groupBy("order_year", "order_month", "ingredient").agg(
        F.sum("_lines").alias("lines"), F.sum("_qty").alias("quantity"))


def peak_hour_per_weekday(busiest: DataFrame) -> DataFrame:
    rows = busiest.where(F.col("day_of_week").isNotNull() & F.col("order_hour").isNotNull())
    day = Window.partitionBy("day_of_week")
    ranked = rows.withColumn("_rank", F.row_number().over(
        day.orderBy(F.desc("order_count"), F.asc("order_hour")))).withColumn(
        "_day_total", F.sum("order_count").over(day))
    return ranked.where(F.col("_rank") == 1).select(
        "day_of_week", F.col("order_hour").alias("peak_hour"), F.col("order_count").alias("lines"),
        pct_half_up(F.col("order_count"), F.col("_day_total")).alias("share_pct"))


def price_quantity_fit(mart: DataFrame) -> DataFrame:
    """Least-squares line of total units on mean price across names."""
    xy = mart.select(F.col("average_price").cast("double").alias("x"),
                     F.col("total_quantity").cast("double").alias("y"))
    s = xy.agg(F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
               F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
               F.regr_avgx("y", "x").alias("ax"), F.regr_avgy("y", "x").alias("ay"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    return s.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("ay") - slope * F.col("ax")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
        .alias("r_squared"))
