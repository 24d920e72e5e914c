"""Report jobs over the stored fact table and the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs import context
from salesmart.plans import evidence, marts, quality, reports
from salesmart.sources.tables import read_input


def _fact(spark, data_dir):
    return context.fact(spark, data_dir)


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_series(_fact(spark, data_dir))


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales_summary(_fact(spark, data_dir))


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category_month(_fact(spark, data_dir))


def size_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_mix_by_type(_fact(spark, data_dir))


def category_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share_by_season(_fact(spark, data_dir))


def seasonal_index_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_index_by_type(_fact(spark, data_dir))


def revenue_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_time_period(_fact(spark, data_dir))


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_revenue(_fact(spark, data_dir))


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_7day_revenue(_fact(spark, data_dir))


def cumulative_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_revenue_by_year(_fact(spark, data_dir))


def month_over_month_type_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_over_month_type_growth(_fact(spark, data_dir))


def weekly_type_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_type_quantity(_fact(spark, data_dir))


def order_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_basket_stats(_fact(spark, data_dir))


def average_order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_order_value_by_month(reports.order_basket_stats(_fact(spark, data_dir)))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_size_distribution(reports.order_basket_stats(_fact(spark, data_dir)))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_month(_fact(spark, data_dir))


def type_rank_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_rank_by_season(_fact(spark, data_dir))


def menu_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir)
    return reports.menu_coverage(context.kept(wh, "products"), wh.read(context.FACT))


def ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingredient_demand(_fact(spark, data_dir))


def ingredient_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingredient_demand_by_month(_fact(spark, data_dir))


def peak_hour_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hour_per_weekday(marts.busiest_times(_fact(spark, data_dir)))


def price_quantity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_quantity_fit(marts.price_quantity(_fact(spark, data_dir)))


def off_hours_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir)
    return quality.off_hours_order_audit(context.ordered_audit(wh, "sales_orders"),
                                         context.kept(wh, "sales_lines"))


def quantity_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quantity_anomaly_report(context.kept(context.loaded(spark, data_dir), "sales_lines"))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir)
    return quality.referential_integrity_report(
        context.kept(wh, "sales_orders"), context.kept(wh, "sales_lines"),
        context.kept(wh, "products"), context.kept(wh, "product_types"))


# Key column of each exported table.
TABLE_KEYS = {"products": "product_id", "product_types": "type_id",
              "sales_orders": "order_id", "sales_lines": "line_id"}


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.duplicate_keys(read_input(spark, data_dir, table), table, key)
             for table, key in TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def next_free_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.next_free_ids(read_input(spark, data_dir, "sales_orders"),
                                 read_input(spark, data_dir, "sales_lines"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = quality.late_rows(read_input(spark, data_dir, "order_requests", source_row=True),
                                 "order_requests", "request_id")
    lines = quality.late_rows(read_input(spark, data_dir, "incoming_lines", source_row=True),
                              "incoming_lines", "line_id")
    return requests.unionByName(lines)


def season_preference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.season_preference_test(_fact(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = context.loaded(spark, data_dir)
    return evidence.revenue_reconciliation(wh.read_base(context.audit_table("sales_lines")), context.kept(wh, "sales_orders"),
                                           context.kept(wh, "products"))
