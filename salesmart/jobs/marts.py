"""Mart jobs over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import context
from salesmart.plans import marts
from salesmart.plans.fact import ingredient_flag_rows


def ingredient_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.ingredient_share_by_month(context.fact(spark, data_dir))


def busiest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.busiest_times(context.fact(spark, data_dir))


def seasonal_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.seasonal_top_products(context.fact(spark, data_dir))


def price_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.price_quantity(context.fact(spark, data_dir))


def price_quantity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.price_quantity_correlation(marts.price_quantity(context.fact(spark, data_dir)))


def monthly_revenue(spark: SparkSession, data_dir: str, month: int = 1, year: int | None = None) -> DataFrame:
    """Working-hours revenue of one month; by default January of the first year
    in the data. The year is resolved first so the month filter still prunes
    the fact table's partitions."""
    fact = context.fact(spark, data_dir)
    if year is None:
        year = fact.agg(F.min("order_year")).first()[0]
    return marts.monthly_revenue(fact, month, year)


def types_with_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.types_with_ingredient(context.fact(spark, data_dir))


def share_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.share_ceiling(marts.ingredient_share_by_month(context.fact(spark, data_dir)))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.period_comparison(marts.busiest_times(context.fact(spark, data_dir)))


def peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.peak_season(marts.seasonal_top_products(context.fact(spark, data_dir)))


def ingredient_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept product types flagged for the ingredient term."""
    return ingredient_flag_rows(context.kept(context.loaded(spark, data_dir), "product_types"))
