"""Approximate-answer jobs over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs import context
from salesmart.plans import approx, reports


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_product_reach(context.fact(spark, data_dir))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.order_value_quantiles(reports.order_basket_stats(context.fact(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(context.fact(spark, data_dir))


def sampled_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_monthly_revenue(context.fact(spark, data_dir))
