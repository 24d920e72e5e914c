"""Marts kept up to date by differences equal marts computed from the whole fact table."""

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import context, restatement
from salesmart.jobs.corrections import correct_headers, replay_rejects
from salesmart.jobs.ingest import apply_incoming_lines, apply_order_requests
from salesmart.jobs.warehouse_runs import MART_BUILDERS
from salesmart.sources.tables import read_input
from tests.compare import assert_same_rows


def assert_marts_fit_fact(wh):
    fact = context.fact_rows(wh)
    for name, builder in MART_BUILDERS.items():
        stored, expected = wh.spark.table(name), builder(fact)
        assert stored.columns == expected.columns and stored.dtypes == expected.dtypes
        assert_same_rows(stored.collect(), expected.collect(), expected.columns)


def figures(fact):
    paid = F.when((F.col("working_hours") == 1), F.col("price").cast("decimal(12,2)") * F.col("quantity"))
    rows = fact.groupBy("order_year", "order_month", "name").agg(F.coalesce(F.sum("quantity"), F.lit(0)), F.sum(paid)).collect()
    return {tuple(r)[:3]: (r[3], None if r[4] is None else float(r[4])) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marts_follow_every_job(spark, sf001, odd_dir, folder):
    data_dir = {"sf0.01": sf001, "odd": odd_dir}[folder]
    wh = context.loaded(spark, data_dir).overlay()
    restatement.update_marts(wh)
    assert_marts_fit_fact(wh)
    lines = lambda: apply_incoming_lines(wh, read_input(spark, data_dir, "incoming_lines", source_row=True), "lines")
    lines()
    assert restatement.update_marts(wh) == 1
    assert_marts_fit_fact(wh)
    lines()
    assert restatement.update_marts(wh) == 0, "the same batch again changes nothing"
    # Two changes taken in by one update, as after a run that was lost between a job and its update.
    apply_order_requests(wh, read_input(spark, data_dir, "order_requests"), "requests")
    correct_headers(wh)
    assert restatement.update_marts(wh) == 2
    assert_marts_fit_fact(wh)
    correct_headers(wh)
    replay_rejects(wh, "replay")
    assert restatement.update_marts(wh) == 1
    assert_marts_fit_fact(wh)


def test_restated_figures_are_those_that_differ(spark, odd_dir):
    wh = context.loaded(spark, odd_dir).overlay()
    before = figures(context.fact_rows(wh))
    apply_incoming_lines(wh, read_input(spark, odd_dir, "incoming_lines", source_row=True), "lines")
    apply_order_requests(wh, read_input(spark, odd_dir, "order_requests"), "requests")
    correct_headers(wh)
    replay_rejects(wh, "replay")
    after = figures(context.fact_rows(wh))
    none = (0, None)
    expected = [(*key, before.get(key, none)[0], after.get(key, none)[0], before.get(key, none)[1], after.get(key, none)[1])
                for key in before.keys() | after.keys() if before.get(key, none) != after.get(key, none)]
    got = restatement.restate_marts(spark, odd_dir)
    assert got.columns == ["order_year", "order_month", "name", "old_quantity", "quantity", "old_revenue", "revenue"]
    assert len(expected) > 10
    assert_same_rows(got.collect(), expected, got.columns)
