"""The loaded state shared by the reporting jobs of one session.

Loading the four exports and building the fact table is done once per session
and input folder; the reports then read the stored, partitioned fact table.
``build_sales_fact`` always rebuilds from scratch and becomes the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import loads
from salesmart.plans.corrections import corrected_fact, corrected_orders
from salesmart.plans.fact import MONTH, build_fact
from salesmart.schemas import FACT_COLUMNS as FACT_COLUMNS_DECLARED
from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse

LOAD_RULES = {
    "products": (loads.load_products_rows, loads.PRODUCT_COLUMNS),
    "product_types": (loads.load_product_types_rows, loads.PRODUCT_TYPE_COLUMNS),
    "sales_orders": (loads.load_sales_orders_rows, loads.ORDER_COLUMNS),
    "sales_lines": (loads.load_sales_lines_rows, loads.LINE_COLUMNS),
}
FACT = "sales_fact"
# Corrected headers, and whole months of the fact table as they are with them.
HEADER_CORRECTIONS, CORRECTED_MONTHS, CORRECTED_FACT = "header_corrections", "corrected_months", "corrected_fact"
FACT_COLUMNS = FACT_COLUMNS_DECLARED

_STATES: dict[tuple[str, str], tuple[list, Warehouse]] = {}


def _input_files(spark: SparkSession, data_dir: str) -> list:
    """Path, size and modification time of every file of the loaded exports."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{data_dir}/{name}.parquet" for name in LOAD_RULES])
    return sorted(map(tuple, files.select("path", "length", F.col("modificationTime").cast("double")).collect()))


def audit_table(name: str) -> str:
    return f"load_{name}"


def run_load(spark: SparkSession, data_dir: str, wh: Warehouse, name: str) -> DataFrame:
    """Load one export: every input row with status and reason, stored
    partitioned by status so the kept rows and the rejects are separate folders."""
    rule, _ = LOAD_RULES[name]
    audit = rule(read_input(spark, data_dir, name, source_row=True))
    return wh.save(audit, audit_table(name), partition_by=["status"])


def ordered_audit(wh: Warehouse, name: str) -> DataFrame:
    """The stored load output in its declared column order."""
    stored = wh.read_base(audit_table(name))
    columns = {"products": ["source_row", "product_id", "type_id", "size", "price"],
               "product_types": ["source_row", "type_id", "name", "category", "ingredients"],
               "sales_orders": ["source_row", "order_id", "order_date", "order_time_raw", "order_time"],
               "sales_lines": ["source_row", "line_id", "order_id", "product_id", "quantity"]}[name]
    return stored.select(*columns, "status", "reason")


def _included(wh: Warehouse, exclude: str | list[str] | None) -> list[str]:
    left_out = {exclude} if isinstance(exclude, str) else set(exclude or ())
    return [i for i in wh.committed() if i not in left_out]


def kept(wh: Warehouse, name: str, exclude: str | list[str] | None = None) -> DataFrame:
    """Kept rows of a load, read through partition pruning on ``status``.

    Lines and orders accepted by committed ingest batches are part of the table
    too, except those of the batches in ``exclude`` (so that a replayed batch
    is judged against the state before it, and a stream numbers from the state
    before its first batch). Orders have their corrected date and time, if corrections were applied."""
    _, columns = LOAD_RULES[name]
    base = wh.read_base(audit_table(name)).where("status = 'kept'").select(*columns)
    for frame in wh.batch_frames(name, _included(wh, exclude)):
        base = base.unionByName(frame.select(*columns))
    if name == "sales_orders" and wh.has(HEADER_CORRECTIONS):
        return corrected_orders(base, wh.read_base(HEADER_CORRECTIONS))
    return base


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Reset (a fresh namespace), run the four loads and store the fact table."""
    wh, files = Warehouse.fresh(spark), _input_files(spark, data_dir)
    for name in LOAD_RULES:
        run_load(spark, data_dir, wh, name)
    products = kept(wh, "products")
    fact = build_fact(kept(wh, "sales_orders"), kept(wh, "sales_lines"), products,
                      kept(wh, "product_types"), by_month=True)
    wh.save(fact, FACT, partition_by=MONTH)
    wh.flush_manifest()
    _STATES[(spark.sparkContext.applicationId, data_dir)] = (files, wh)
    return wh


def _current(spark: SparkSession, data_dir: str) -> Warehouse | None:
    """The session's loaded warehouse for ``data_dir``, unless an input file has changed since."""
    files, wh = _STATES.get((spark.sparkContext.applicationId, data_dir), (None, None))
    return wh if wh is not None and files == _input_files(spark, data_dir) else None


def loaded(spark: SparkSession, data_dir: str) -> Warehouse:
    """The session's loaded warehouse for ``data_dir``, built on first use and again when an input file changes."""
    return _current(spark, data_dir) or build_warehouse(spark, data_dir)


def with_products(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse for jobs that look up nothing but products: without a loaded one, only the products are loaded."""
    wh = _current(spark, data_dir)
    if wh is None:
        wh = Warehouse.fresh(spark)
        run_load(spark, data_dir, wh, "products")
    return wh


def stored_fact(wh: Warehouse) -> DataFrame:
    """The fact table without ingest batches; months that corrections touched are read from their corrected copy."""
    base = wh.read_base(FACT).select(*FACT_COLUMNS)
    if not wh.has(CORRECTED_MONTHS):
        return base
    # One row per month, so the months stand in the query and prune partitions.
    untouched = F.lit(True)
    for year, month in wh.read_base(CORRECTED_MONTHS).collect():
        untouched &= ~(F.col("order_year").eqNullSafe(year) & F.col("order_month").eqNullSafe(month))
    return base.where(untouched).unionByName(wh.read_base(CORRECTED_FACT).select(*FACT_COLUMNS))


def fact_rows(wh: Warehouse, exclude: str | list[str] | None = None) -> DataFrame:
    """The stored fact table plus committed ingest batches (but those in ``exclude``), corrections included."""
    base = stored_fact(wh)
    for frame in wh.batch_frames(FACT, _included(wh, exclude)):
        added = frame.select(*FACT_COLUMNS)
        if wh.has(HEADER_CORRECTIONS):
            added = corrected_fact(added, wh.read_base(HEADER_CORRECTIONS))
        base = base.unionByName(added)
    return base


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, data_dir).read(FACT)
