"""Known answers on a tiny hand-made warehouse: NULL dates, boundary times,
unknown products, orphan lines and accented or capitalized ingredients."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import context, ingest, loads, marts
from salesmart.jobs.ingest import apply_incoming_lines, apply_order_requests
from salesmart.plans import ingest as rules
from tests.fixtures import EDGE_TABLES, write_tables


@pytest.fixture(scope="module")
def edge_dir():
    return write_tables(EDGE_TABLES)


@pytest.fixture(scope="module")
def fact_rows(spark, edge_dir):
    return {r["line_id"]: r for r in loads.build_sales_fact(spark, edge_dir).collect()}


def test_fact_rows(fact_rows):
    assert sorted(fact_rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert sorted(k for k, r in fact_rows.items() if r["working_hours"] == 1) == [2, 3, 4, 5, 8]
    assert sorted(k for k, r in fact_rows.items() if r["has_ingredient"] == 1) == [1, 2, 4, 6]
    assert fact_rows[7]["season"] == "autumn"
    assert fact_rows[8]["type_id"] is None and fact_rows[8]["price"] is None
    assert fact_rows[1]["order_time"] == "09:59:59"


def test_types_with_ingredient(spark, edge_dir):
    assert marts.types_with_ingredient(spark, edge_dir).first()["type_count"] == 2


def test_ingredient_share(spark, edge_dir):
    rows = {(r["order_year"], r["order_month"]): r["pct_with"]
            for r in marts.ingredient_share_by_month(spark, edge_dir).collect()}
    assert rows == {(2015, 1): 44.4444, (2015, 3): 0.0, (2015, 12): 100.0, (None, None): 0.0}


def test_busiest_times(spark, edge_dir):
    rows = [(r["day_of_week"], r["order_hour"], r["order_count"], r["distinct_orders"], r["time_period"])
            for r in marts.busiest_times(spark, edge_dir).collect()]
    assert rows == [(None, None, 1, 1, "Other"), (1, 9, 1, 1, "Other"), (1, 10, 2, 1, "Other"),
                    (1, 23, 1, 1, "Other"), (2, 14, 2, 1, "Lunch"), (3, 23, 1, 1, "Other")]


def test_seasonal_top_products(spark, edge_dir):
    rows = [(r["name"], r["season"], r["total_quantity"]) for r in marts.seasonal_top_products(spark, edge_dir).collect()]
    assert rows == [("Alpha", "winter", 4), ("Beta", "autumn", 1), ("Beta", "spring", 4), ("Beta", "winter", 3),
                    ("Gamma", "winter", 1)]


def test_seasonal_top_with_three_names_lets_null_take_a_slot(spark, edge_dir):
    from salesmart.plans.marts import seasonal_top_products
    names = {r["name"] for r in seasonal_top_products(context.fact(spark, edge_dir), n=3).collect()}
    assert names == {"Alpha", "Beta"}


def test_price_quantity_and_correlation(spark, edge_dir):
    rows = {r["name"]: (r["average_price"], r["total_quantity"]) for r in marts.price_quantity(spark, edge_dir).collect()}
    assert rows["Alpha"][0] == pytest.approx(13.3333, abs=1e-4) and rows["Alpha"][1] == 4
    assert rows["Beta"] == (12.5, 8) and rows["Gamma"] == (8.0, 1) and rows[None] == (None, 2)
    corr = marts.price_quantity_correlation(spark, edge_dir).first()
    assert corr["correlation_coefficient"] == pytest.approx(0.414396, abs=1e-6)
    assert corr["pearson"] == pytest.approx(0.730574, abs=1e-6)


@pytest.mark.parametrize("month, expected", [(1, 85.5), (3, 50.0), (2, None), (12, None)])
def test_monthly_revenue(spark, edge_dir, month, expected):
    assert marts.monthly_revenue(spark, edge_dir, month=month, year=2015).first()["total_revenue"] == expected


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, product_id string, quantity int, requested_at timestamp_ntz")


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "source_row long, line_id long, order_id long, product_id string, quantity int, requested_at timestamp_ntz")


def test_request_ingest_cases(spark, edge_dir):
    wh = context.loaded(spark, edge_dir).overlay()
    noon, late = dt.datetime(2015, 4, 2, 12, 0, 0), dt.datetime(2015, 4, 2, 23, 0, 1)
    out = {r["request_id"]: r for r in apply_order_requests(
        wh, _requests(spark, [(1, "a_s", 2, noon), (2, "nope", 1, noon), (3, "a_s", 1, late)]), "t1").collect()}
    assert (out[1]["order_id"], out[1]["line_id"], out[1]["status"]) == (8, 10, "accepted")
    assert out[2]["reason"] == "unknown_product" and out[3]["reason"] == "outside_working_hours"
    assert out[3]["order_id"] == 10  # rejected requests keep their numbers
    fact = context.fact_rows(wh).where(F.col("line_id") == 10).collect()
    assert len(fact) == 1 and fact[0]["season"] == "spring" and fact[0]["working_hours"] == 1
    assert context.kept(wh, "sales_orders").where("order_id > 7").count() == 1
    # Replaying the batch writes nothing twice.
    apply_order_requests(wh, _requests(spark, [(1, "a_s", 2, noon), (2, "nope", 1, noon), (3, "a_s", 1, late)]), "t1")
    assert context.fact_rows(wh).where(F.col("line_id") == 10).count() == 1


def test_line_ingest_cases(spark, edge_dir):
    wh = context.loaded(spark, edge_dir).overlay()
    noon = dt.datetime(2015, 4, 2, 12, 0, 0)
    out = {r["source_row"]: r for r in apply_incoming_lines(wh, _lines(spark, [
        (1, 100, 50, "a_s", 1, noon), (2, 101, 50, "b_m", 2, noon), (3, 102, 1, "a_s", 1, noon),
        (4, 100, 51, "a_s", 1, noon), (5, None, 52, "a_s", 1, noon), (6, 103, None, "a_s", 1, noon)]), "t2").collect()}
    assert out[1]["new_header"] and not out[2]["new_header"]
    assert out[1]["status"] == out[2]["status"] == "accepted"
    assert out[3]["reason"] == "outside_working_hours" and out[3]["order_time"] == "09:59:59"
    assert out[4]["reason"] == "invalid_line_id" and out[5]["reason"] == "invalid_line_id"
    assert out[6]["reason"] == "null_order_id"
    assert context.kept(wh, "sales_orders").where("order_id = 50").count() == 1
    assert context.fact_rows(wh).where("order_id = 50").count() == 2


def test_empty_tables_start_ids_at_one(spark, edge_dir):
    empty_orders = spark.createDataFrame([], "order_id long, order_date date, order_time string")
    empty_lines = spark.createDataFrame([], "line_id long, order_id long, product_id string, quantity int")
    products = spark.createDataFrame([("a_s", "t_a", "S", 10.0)], "product_id string, type_id string, size string, price double")
    out = rules.judge_order_requests(_requests(spark, [(5, "a_s", 1, dt.datetime(2015, 1, 1, 12))]),
                                     empty_orders, empty_lines, products).first()
    assert (out["order_id"], out["line_id"]) == (1, 1)


def test_generated_orders(spark, edge_dir):
    rows = ingest.generate_random_orders(spark, edge_dir, n=10, seed=3).collect()
    assert [r["request_id"] for r in sorted(rows, key=lambda r: r["request_id"])] == list(range(1, 11))
    assert {r["product_id"] for r in rows} <= {"a_s", "a_l", "b_m", "c_s"}
    assert all(1 <= r["quantity"] <= 5 for r in rows)
    assert ingest.generate_random_orders(spark, edge_dir, n=0).count() == 0
