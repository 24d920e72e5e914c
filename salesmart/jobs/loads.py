"""Load jobs: validate one export and store kept and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs import context
from salesmart.plans import loads
from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    context.run_load(spark, data_dir, wh, name)
    return context.ordered_audit(wh, name)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with status and reason; kept product ids are unique."""
    return _load(spark, data_dir, "products")


def load_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product types with status and reason; kept type ids are unique."""
    return _load(spark, data_dir, "product_types")


def load_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with the raw and normalized order time, status and reason."""
    return _load(spark, data_dir, "sales_orders")


def normalize_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical order times with hour, working-hours flag, meal period and parse flag."""
    return loads.normalized_order_times(read_input(spark, data_dir, "sales_orders", source_row=True))


def load_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with status and reason; kept line ids are unique."""
    return _load(spark, data_dir, "sales_lines")


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse, run the four loads and store the partitioned fact table."""
    wh = context.build_warehouse(spark, data_dir)
    return wh.read(context.FACT).select(*context.FACT_COLUMNS)
