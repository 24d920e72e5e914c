"""Basket-analysis jobs over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs import context
from salesmart.jobs.ingest import apply_incoming_lines
from salesmart.operators.broadcast import rows_with_keys
from salesmart.plans import baskets
from salesmart.sources.tables import read_input


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_affinity(context.fact(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(context.fact(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(context.fact(spark, data_dir))


def co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.co_purchase_components(context.fact(spark, data_dir))


def co_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.co_purchase_rank(context.fact(spark, data_dir))


def addon_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further product types for every order with a newly accepted line, learned from the orders before."""
    loaded = context.loaded(spark, data_dir)
    wh = loaded.overlay()
    verdicts = apply_incoming_lines(wh, read_input(spark, data_dir, "incoming_lines", source_row=True), "lines-incoming_lines")
    live = rows_with_keys(context.fact_rows(wh), verdicts.where("status = 'accepted'"), "order_id")
    return baskets.addon_recommendations(live, context.fact_rows(loaded))


def addon_recommendations_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of types hidden from the baskets of the last four weeks, by recommendations and by popularity."""
    return baskets.addon_recommendations_accuracy(context.fact(spark, data_dir))


def menu_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.menu_trim(context.fact(spark, data_dir))
