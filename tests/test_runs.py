"""Whole-warehouse runs: generator, mart refresh, nightly run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import context, ingest, loads, warehouse_runs
from salesmart.plans import marts
from salesmart.plans.ingest import generate_requests
from salesmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


def test_generator_ignores_partitioning(spark, sf001):
    products = context.kept(context.loaded(spark, sf001), "products")
    when = dt.datetime(2024, 2, 1, 12)
    a = generate_requests(spark, products.coalesce(1), 500, 11, when).collect()
    b = generate_requests(spark, products.repartition(7), 500, 11, when).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    known = {r["product_id"] for r in products.collect()}
    assert {r["product_id"] for r in a} <= known


def test_generator_is_near_uniform(spark, sf001):
    products = context.kept(context.loaded(spark, sf001), "products")
    k = products.count()
    rows = generate_requests(spark, products, 60_000, 5, dt.datetime(2024, 2, 1, 12))
    per_product = [r["count"] for r in rows.groupBy("product_id").count().collect()]
    per_qty = {r["quantity"]: r["count"] for r in rows.groupBy("quantity").count().collect()}
    assert len(per_product) == k
    expected = 60_000 / k
    assert max(abs(c - expected) for c in per_product) < 6 * expected ** 0.5
    assert set(per_qty) == {1, 2, 3, 4, 5}
    assert max(abs(c - 12_000) for c in per_qty.values()) < 6 * 12_000 ** 0.5


def test_refresh_marts_publishes_views(spark, sf001):
    counts = {r["mart"]: r["row_count"] for r in warehouse_runs.refresh_marts(spark, sf001).collect()}
    fact = context.fact(spark, sf001)
    assert counts["busiest_times"] == marts.busiest_times(fact).count()
    assert counts["price_quantity"] == spark.table("price_quantity").count()
    assert_same_rows(spark.table("seasonal_top_products").collect(), marts.seasonal_top_products(fact).collect(),
                     ["name", "season", "total_quantity"])


def test_nightly_run_counts_and_rerun(spark, sf001):
    first = {r["stage"]: (r["rows_in"], r["accepted"], r["rejected"])
             for r in warehouse_runs.nightly_warehouse_run(spark, sf001).collect()}
    assert list(first) == ["load_products", "load_product_types", "load_sales_orders", "load_sales_lines",
                           "build_sales_fact", "ingest_incoming_lines", "ingest_order_requests", "refresh_marts"]
    audit = loads.load_sales_orders(spark, sf001)
    assert first["load_sales_orders"] == (audit.count(), audit.where("status = 'kept'").count(),
                                          audit.where("status = 'rejected'").count())
    lines = ingest.ingest_incoming_lines(spark, sf001)
    assert first["ingest_incoming_lines"][1:] == (lines.where("status = 'accepted'").count(),
                                                  lines.where("status = 'rejected'").count())
    requests = ingest.ingest_order_requests(spark, sf001)
    assert first["ingest_order_requests"][1:] == (requests.where("status = 'accepted'").count(),
                                                  requests.where("status = 'rejected'").count())
    assert first["refresh_marts"] == (0, 0, 0)
    fact_rows = spark.table("salesmart.sales_fact").count()
    assert fact_rows == context.fact(spark, sf001).count() + first["ingest_incoming_lines"][1] + \
        first["ingest_order_requests"][1]
    assert spark.table("salesmart.busiest_times").count() > 0
    second = {r["stage"]: (r["rows_in"], r["accepted"], r["rejected"])
              for r in warehouse_runs.nightly_warehouse_run(spark, sf001).collect()}
    assert second == first


def test_nightly_requests_number_after_new_headers(spark, sf001):
    warehouse_runs.nightly_warehouse_run(spark, sf001)
    kept = context.kept(context.loaded(spark, sf001), "sales_orders")
    lines = ingest.ingest_incoming_lines(spark, sf001)
    created = lines.where("new_header").agg(F.max("order_id")).first()[0]
    numbers = ingest.ingest_order_requests(spark, sf001).where("status = 'accepted'").agg(
        F.min("order_id"), F.max("order_id")).first()
    top = max(created, kept.agg(F.max("order_id")).first()[0])
    shift = top - kept.agg(F.max("order_id")).first()[0]
    fact = spark.table("salesmart.sales_fact").where(F.col("order_id") > top)
    assert tuple(fact.agg(F.min("order_id"), F.max("order_id")).first()) == tuple(n + shift for n in numbers)


def test_added_orders_last_and_follow_each_other(spark, sf001):
    loaded = context.loaded(spark, sf001)
    root = loaded.overlay().root
    # Made-up requests: two good ones, then an unknown product, then one without a stamp.
    menu = [r[0] for r in context.kept(loaded, "products").select("product_id").limit(2).collect()]
    noon = dt.datetime(2024, 1, 5, 12)

    def requests(*rows):
        return spark.createDataFrame(rows, "request_id long, product_id string, quantity int, requested_at timestamp_ntz")

    def reopened():
        return Warehouse.open(spark, root, base=Warehouse.open(spark, loaded.root))

    first = ingest.add_orders(reopened(), requests((1, menu[0], 2, noon), (2, menu[1], 1, noon)), "a").collect()
    with pytest.raises(ValueError, match="unknown_product"):
        ingest.add_orders(reopened(), requests((3, menu[0], 1, noon), (4, "no such", 1, noon)), "b", strict=True)
    assert reopened().committed() == ["a"]
    second = ingest.add_orders(reopened(), requests((1, menu[0], 2, noon), (3, menu[0], 1, noon), (4, "no such", 1, noon),
                                                    (5, menu[0], 1, None)), "b").collect()
    again = ingest.add_orders(reopened(), requests((9, menu[0], 1, noon)), "b").collect()
    assert sorted(again) == sorted(second)
    assert {r["request_id"]: r["reason"] for r in second if r["request_id"] < 5} == {3: None, 4: "unknown_product"}
    assert all(r["order_date"] and r["order_time"] for r in second)
    accepted = [r for r in first + second if r["status"] == "accepted"]
    assert len({r["order_id"] for r in accepted}) == len({r["line_id"] for r in accepted}) == len(accepted)
    wh = reopened()
    for name in ("sales_orders", "sales_lines"):
        assert context.kept(wh, name).count() == context.kept(loaded, name).count() + len(accepted)
    assert context.fact_rows(wh).count() == context.fact_rows(loaded).count() + len(accepted)


def test_monthly_requests_in_two_batches(spark, sf001):
    rows = ingest.add_orders_to_warehouse(spark, sf001)
    once = ingest.ingest_order_requests(spark, sf001)
    assert rows.count() == once.count()
    assert rows.join(once, ["request_id", "status"]).count() == once.count()
    taken = rows.where("status = 'accepted'")
    assert taken.select("order_id").distinct().count() == taken.select("line_id").distinct().count() == taken.count()
    assert rows.where("batch = 2").agg(F.min("order_id")).first()[0] == \
        taken.where("batch = 1").agg(F.max("order_id")).first()[0] + 1
