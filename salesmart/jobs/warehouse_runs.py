"""Whole-warehouse jobs: mart refresh, the nightly run and the text round trip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import context
from salesmart.jobs.ingest import apply_incoming_lines, apply_order_requests
from salesmart.plans import marts
from salesmart.plans.fact import MONTH, build_fact
from salesmart.schemas import INPUT_SCHEMAS
from salesmart.sources import text_files
from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse

# Session-catalog database the nightly run publishes, and what it holds.
CATALOG_DATABASE = "salesmart"
CATALOG_TABLES = {"sales_fact": "sales_fact", "ingredient_share_by_month": "marts/ingredient_share_by_month",
                  "busiest_times": "marts/busiest_times", "seasonal_top_products": "marts/seasonal_top_products",
                  "price_quantity": "marts/price_quantity"}

MART_BUILDERS = {
    "ingredient_share_by_month": marts.ingredient_share_by_month,
    "busiest_times": marts.busiest_times,
    "seasonal_top_products": marts.seasonal_top_products,
    "price_quantity": marts.price_quantity,
}


def publish_marts(wh: Warehouse) -> DataFrame:
    """Store the four marts from the stored fact table and then register them as
    views, so that a mart that fails leaves all earlier views as they were;
    returns each mart's row count read from what was stored."""
    fact = context.fact_rows(wh)
    stored_marts = {name: wh.save(builder(fact), f"marts/{name}") for name, builder in MART_BUILDERS.items()}
    counts = []
    for name, stored in stored_marts.items():
        stored.createOrReplaceTempView(name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"),
                                                                               "row_count"))
    wh.flush_manifest()
    return reduce(DataFrame.unionByName, counts)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_marts(context.loaded(spark, data_dir).overlay())


def _stage(name: str, rows_in: DataFrame, outcome: DataFrame | None, ok: str = "kept") -> DataFrame:
    n_in = rows_in.agg(F.count(F.lit(1))).scalar()
    if outcome is None:
        counts = rows_in.sparkSession.range(1).select(F.lit(0).cast("long").alias("accepted"),
                                                      F.lit(0).cast("long").alias("rejected"))
    else:
        counts = outcome.agg(F.count(F.when(F.col("status") == ok, 1)).alias("accepted"),
                             F.count(F.when(F.col("status") != ok, 1)).alias("rejected"))
    return counts.select(F.lit(name).alias("stage"), n_in.alias("rows_in"), "accepted", "rejected")


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load, rebuild the fact table, ingest pending lines and requests,
    publish the marts, and report rows per stage. Each stage commits its
    output before the next starts; an exception stops the run there."""
    wh = Warehouse.fresh(spark)
    stages = []
    for name in context.LOAD_RULES:
        audit = context.run_load(spark, data_dir, wh, name)
        stages.append(_stage(f"load_{name}", read_input(spark, data_dir, name), audit))
    fact = build_fact(context.kept(wh, "sales_orders"), context.kept(wh, "sales_lines"),
                      context.kept(wh, "products"), context.kept(wh, "product_types"), by_month=True)
    wh.save(fact, context.FACT, partition_by=MONTH)
    stages.append(_stage("build_sales_fact", context.kept(wh, "sales_lines"), None))
    incoming = read_input(spark, data_dir, "incoming_lines", source_row=True)
    verdicts = apply_incoming_lines(wh, incoming, "lines-incoming_lines")
    stages.append(_stage("ingest_incoming_lines", incoming, verdicts, "accepted"))
    requests = read_input(spark, data_dir, "order_requests")
    verdicts = apply_order_requests(wh, requests, "requests-order_requests")
    stages.append(_stage("ingest_order_requests", requests, verdicts, "accepted"))
    publish_marts(wh)
    wh.publish_catalog(CATALOG_DATABASE, CATALOG_TABLES)
    wh.flush_manifest()
    empty = spark.range(0)
    stages.append(_stage("refresh_marts", empty, None))
    return reduce(DataFrame.unionByName, stages)


# File dialect of each text export.
TEXT_DIALECTS = {"products": text_files.PLAIN, "sales_orders": text_files.PLAIN,
                 "sales_lines": text_files.PLAIN, "product_types": text_files.QUOTED}


def csv_round_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as text, read them back and build the fact table."""
    wh = Warehouse.fresh(spark)
    for name, dialect in TEXT_DIALECTS.items():
        path = wh.path(f"text/{name}")
        text_files.export(read_input(spark, data_dir, name, source_row=True), path, dialect)
        back = text_files.read_back(spark, path, INPUT_SCHEMAS[name], dialect)
        wh.save(context.LOAD_RULES[name][0](back), context.audit_table(name), partition_by=["status"])
    fact = build_fact(context.kept(wh, "sales_orders"), context.kept(wh, "sales_lines"),
                      context.kept(wh, "products"), context.kept(wh, "product_types"), by_month=True)
    wh.save(fact, context.FACT, partition_by=MONTH)
    return wh.read_base(context.FACT).select(*context.FACT_COLUMNS)


def build_from_text_exports(spark: SparkSession, folder: str) -> Warehouse:
    """Load the four text exports found as ``<folder>/<table>/`` (files in the
    table's dialect) and build the fact table from them.

    Rows that do not fit the declared schema are rejected as ``malformed``
    with the other load rejects instead of failing the load.
    """
    wh = Warehouse.fresh(spark)
    for name, dialect in TEXT_DIALECTS.items():
        rows = text_files.read_tolerant(spark, f"{folder.rstrip('/')}/{name}", INPUT_SCHEMAS[name], dialect)
        wh.save(context.LOAD_RULES[name][0](rows), context.audit_table(name), partition_by=["status"])
    fact = build_fact(context.kept(wh, "sales_orders"), context.kept(wh, "sales_lines"),
                      context.kept(wh, "products"), context.kept(wh, "product_types"), by_month=True)
    wh.save(fact, context.FACT, partition_by=MONTH)
    wh.flush_manifest()
    return wh
