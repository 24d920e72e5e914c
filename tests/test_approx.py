"""Approximate queries stay within their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import approx, context
from salesmart.plans import reports
from salesmart.plans.approx import sampled_monthly_revenue


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return context.fact(spark, sf001)


def test_product_reach_error(spark, sf001, fact):
    got = approx.approx_product_reach(spark, sf001)
    exact = (fact.where("product_id IS NOT NULL AND order_date IS NOT NULL")
             .groupBy("product_id", "order_year", "order_month").agg(F.count_distinct("order_id").alias("exact")))
    rows = got.join(exact, ["product_id", "order_year", "order_month"], "full").collect()
    assert all(r["approx_orders"] is not None and r["exact"] is not None for r in rows)
    errors = [abs(r["approx_orders"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_rank_error(spark, sf001, fact):
    got = {(r["order_year"], r["order_month"]): r for r in approx.order_value_quantiles(spark, sf001).collect()}
    baskets = (reports.order_basket_stats(fact).where("order_date IS NOT NULL AND order_value IS NOT NULL")
               .select(F.year("order_date").alias("y"), F.month("order_date").alias("m"), "order_value").collect())
    values = {}
    for r in baskets:
        values.setdefault((r["y"], r["m"]), []).append(r["order_value"])
    assert set(got) == set(values)
    for key, vals in values.items():
        row = got[key]
        assert row["orders"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in vals
            assert sum(x < v for x in vals) / len(vals) <= q + 0.01
            assert sum(x <= v for x in vals) / len(vals) >= q - 0.01


def test_top_products_bounds(spark, sf001, fact):
    counts = {r["product_id"]: r["n"] for r in fact.where("product_id IS NOT NULL").groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = approx.approx_top_products(spark, sf001).orderBy("product_rank").collect()
    assert [r["product_rank"] for r in got] == list(range(1, 11))
    returned = {r["product_id"] for r in got}
    for r in got:
        assert abs(r["approx_lines"] - counts[r["product_id"]]) <= 0.001 * total
        assert counts[r["product_id"]] >= c10 - 0.002 * total
    assert {p for p, c in counts.items() if c > c10 + 0.002 * total} <= returned


def test_sample_is_the_same_under_any_partitioning(fact):
    one = {(r[0], r[1]): tuple(r) for r in sampled_monthly_revenue(fact.coalesce(1)).collect()}
    many = {(r[0], r[1]): tuple(r) for r in sampled_monthly_revenue(fact.repartition(13)).collect()}
    assert one == many


def test_sampled_revenue_within_three_standard_errors(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    fact = context.fact(spark, sf01)
    sizes = {(r["order_year"], r["order_month"]): r["n"] for r in
             fact.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact = {(r["order_year"], r["order_month"]): r["revenue_all"] for r in
             reports.monthly_revenue_series(fact).collect()}
    rows = [r for r in approx.sampled_monthly_revenue(spark, sf01).collect()
            if sizes[(r["order_year"], r["order_month"])] >= 10_000]
    assert rows
    inside = [abs(r["estimated_revenue"] - exact[(r["order_year"], r["order_month"])]) <= 3 * r["std_error"]
              for r in rows]
    assert sum(inside) >= 0.95 * len(inside)
