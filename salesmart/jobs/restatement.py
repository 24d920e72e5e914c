"""Marts that stay right while orders are added, corrected and replayed, without a rebuild from the whole fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import context
from salesmart.jobs.corrections import correct_headers, replay_rejects
from salesmart.jobs.ingest import apply_incoming_lines, apply_order_requests
from salesmart.operators.broadcast import rows_with_keys
from salesmart.plans import totals
from salesmart.plans.corrections import corrected_fact
from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse

UPDATE = "update_marts"
SALES, HOURS, CHANGED_ROWS, INCLUDED = "sales_totals", "hour_totals", "changed_fact_rows", "changes_in_totals"


def _changes(wh: Warehouse) -> set[str]:
    """Everything that has changed the loaded fact table: committed batches, and the corrected headers as one more."""
    corrected = {context.HEADER_CORRECTIONS} if wh.has(context.HEADER_CORRECTIONS) else set()
    return set(wh.committed()) - set(wh.committed(UPDATE)) | corrected


def _orders_in(wh: Warehouse, changes: set[str]) -> DataFrame:
    """Ids of the orders whose fact rows these changes add or alter."""
    frames = wh.batch_frames(context.FACT, sorted(changes))
    if context.HEADER_CORRECTIONS in changes:
        frames.append(wh.read_base(context.HEADER_CORRECTIONS))
    return reduce(DataFrame.unionByName, [f.select("order_id") for f in frames]).distinct()


def _fact_with(wh: Warehouse, changes: set[str], orders: DataFrame) -> DataFrame:
    """All fact rows of `orders` as they are with no other changes than these."""
    frames = [wh.read_base(context.FACT), *wh.batch_frames(context.FACT, sorted(changes))]
    rows = rows_with_keys(reduce(DataFrame.unionByName, [f.select(*context.FACT_COLUMNS) for f in frames]), orders, "order_id")
    return corrected_fact(rows, wh.read_base(context.HEADER_CORRECTIONS)) if context.HEADER_CORRECTIONS in changes else rows


def _publish(wh: Warehouse) -> None:
    """Store all four marts and then show them under their names, so that a failure leaves the earlier views."""
    found = totals.marts_from_totals(wh.read(SALES), wh.read(HOURS))
    stored = {name: wh.save(mart, f"marts/{name}") for name, mart in found.items()}
    for name, mart in stored.items():
        mart.createOrReplaceTempView(name)
    wh.flush_manifest()


def update_marts(wh: Warehouse) -> int:
    """Bring the published marts up to date with the fact table; returns the number of changes taken in.

    The first call totals the whole fact table. Later ones take each order that a change touched out as it was and put it
    in as it is. Which changes the totals hold is committed together with them, so a job that runs again, or a run lost
    between a job and its update, neither counts twice nor goes missing.
    """
    spark, changes = wh.spark, _changes(wh)
    rows = lambda names: spark.createDataFrame([(name,) for name in sorted(names)], "change string")
    if not wh.has(INCLUDED):
        fact = context.fact_rows(wh).select(*totals.ROW_COLUMNS, F.lit(1).alias("weight"))
        wh.save(totals.sales_totals(fact), SALES)
        wh.save(totals.hour_totals(fact), HOURS)
        wh.save(rows(changes), INCLUDED)
        _publish(wh)
        return len(changes)
    included = {row["change"] for row in wh.read(INCLUDED).collect()}  # One row per job run.
    new = changes - included
    if new:
        update = f"update-{len(wh.committed(UPDATE)) + 1}"
        orders = _orders_in(wh, new)
        states = [_fact_with(wh, state, orders).select(*totals.ROW_COLUMNS, F.lit(weight).alias("weight"))
                  for state, weight in ((included, -1), (changes, 1))]
        wh.save_batch(states[0].unionByName(states[1]), CHANGED_ROWS, update)
        changed = wh.read_batch(CHANGED_ROWS, update)
        wh.save_batch(totals.sales_totals(changed), SALES, update)
        wh.save_batch(totals.hour_totals(changed), HOURS, update)
        wh.save_batch(rows(new), INCLUDED, update)
        wh.commit(UPDATE, update)
    _publish(wh)
    return len(new)


def restate_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, run four jobs that change the warehouse, keep the marts up to date after each, and return every
    monthly sales figure that differs in the end."""
    wh = context.loaded(spark, data_dir).overlay()
    update_marts(wh)
    for job in (lambda: apply_incoming_lines(wh, read_input(spark, data_dir, "incoming_lines", source_row=True), "lines-incoming_lines"),
                lambda: apply_order_requests(wh, read_input(spark, data_dir, "order_requests"), "requests-order_requests"),
                lambda: correct_headers(wh),
                lambda: replay_rejects(wh, "replay-order_requests")):
        job()
        update_marts(wh)
    return totals.restated_figures(wh.read_base(SALES), wh.read_batches(SALES, wh.committed(UPDATE)))
