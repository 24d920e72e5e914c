"""Corrections of stored data. Tables and typing errors are made up for the tests."""

import datetime as dt
import itertools

import pytest

from salesmart.jobs import context, corrections
from salesmart.jobs.ingest import apply_incoming_lines, apply_order_requests
from salesmart.plans.corrections import corrected_fact
from salesmart.plans.fact import MENU_COLUMNS, build_fact
from salesmart.plans.repair import suggest_products
from salesmart.sources.tables import read_input
from tests.compare import assert_same_rows
from tests.fixtures import EDGE_TABLES, write_tables

D = dt.date


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparison_with_every_product(spark):
    listed = ["ab_s", "abc_s", "AB_S ", "b_l", "bb_l", "dough", "long_name_of_a_dish_m", "a__l", "l"]
    typed = [*("".join(t) + end for n in range(4) for t in itertools.product("ab_", repeat=n) for end in ("_s", "_l", "")),
             "Long  name of\ta dish m\r", "long_nme_of_a_dihs_m", "long_name_of_a_dish_l", "dougj", "DOUGH", "x" * 300 + "_s", "_"]
    one = lambda t: "_".join(t.lower().split())
    expected = set()
    for text in set(typed):
        near = sorted((edit_distance(one(text), one(p)), p) for p in listed if one(p).split("_")[-1] == one(text).split("_")[-1])
        if near and near[0][0] <= 2 and sum(d == near[0][0] for d, _ in near) == 1:
            expected.add((text, near[0][1], near[0][0]))
    frame = lambda ids: spark.createDataFrame([(i,) for i in ids], "product_id string")
    got = {tuple(r) for r in suggest_products(frame(typed + typed), frame(listed)).collect()}
    assert got == expected and len(got) > 20


def test_suggestions_compare_no_pair_of_all_ids(spark, sf001):
    products = context.kept(context.loaded(spark, sf001), "products")
    plan = suggest_products(read_input(spark, sf001, "sales_lines"), products)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.fixture(scope="module")
def corrected_dir():
    rows, fields = EDGE_TABLES["sales_orders"]
    later = [(1, D(2015, 1, 4), "9:59:59"),            # An exact repeat changes nothing.
             (2, D(2015, 2, 1), None), (2, None, "11:0:0"),  # Date and time come in different rows.
             (3, D(2015, 4, 1), "15:00:00"), (3, D(2015, 5, 1), "noon"),  # The last date wins; the unreadable time does not.
             (4, D(2016, 3, 1), "23:00:00"),           # The only order of its month moves to another year.
             (6, D(2015, 1, 6), None),                 # A missing date is filled in.
             (7, None, None)]
    return write_tables({**EDGE_TABLES, "sales_orders": (rows + later, fields)})


def test_corrected_headers_reach_orders_and_fact(spark, corrected_dir):
    wh = context.loaded(spark, corrected_dir).overlay()
    changed = corrections.correct_headers(wh)
    assert sorted((r["order_id"], r["old_order_date"], r["order_date"], r["order_time"], r["season"], r["lines"]) for r in changed.collect()) == [
        (2, D(2015, 1, 4), D(2015, 2, 1), "11:00:00", "winter", 2), (3, D(2015, 1, 5), D(2015, 5, 1), "15:00:00", "spring", 2),
        (4, D(2015, 3, 1), D(2016, 3, 1), "23:00:00", "spring", 1), (6, None, D(2015, 1, 6), None, "winter", 1)]
    first = context.fact_rows(wh).collect()
    corrections.correct_headers(wh)
    assert_same_rows(context.fact_rows(wh).collect(), first, context.FACT_COLUMNS)
    # The shared state below keeps its rows.
    assert context.fact_rows(context.loaded(spark, corrected_dir)).where("order_year = 2016").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_fact_equals_rebuilt_fact(spark, sf001, odd_dir, folder):
    """Also for lines that an ingest added to the corrected orders before."""
    data_dir = {"sf0.01": sf001, "odd": odd_dir}[folder]
    wh = context.loaded(spark, data_dir).overlay()
    apply_incoming_lines(wh, read_input(spark, data_dir, "incoming_lines", source_row=True), "lines")
    changed = corrections.correct_headers(wh)
    assert changed.where("order_date <> old_order_date").count() + changed.where("order_time <> old_order_time").count() > 0
    fact = context.fact_rows(wh)
    assert fact.count() == context.fact_rows(context.loaded(spark, data_dir)).count() + wh.read_batch(context.FACT, "lines").count()
    # New headers may also give old lines an order, which only a rebuild takes in.
    rebuilt = build_fact(*(context.kept(wh, name) for name in ("sales_orders", "sales_lines", "products", "product_types")))
    assert_same_rows(fact.collect(), rebuilt.join(fact.select("line_id"), "line_id", "left_semi").select(*fact.columns).collect(), fact.columns)


def test_only_months_of_corrected_orders_are_written(spark, corrected_dir):
    wh = context.loaded(spark, corrected_dir).overlay()
    corrections.correct_headers(wh)
    months = {tuple(r) for r in wh.read_base(context.CORRECTED_MONTHS).collect()}
    # Orders 1 and 5 to 7 stay in January, December, no month and June 2015; of these only December and June hold no corrected order.
    assert months == {(2015, 1), (2015, 2), (2015, 5), (2015, 3), (2016, 3), (None, None)}


def test_corrections_need_no_menu_columns(spark, corrected_dir):
    """Months are written anew from rows without the menu's texts, which they get last."""
    wh = context.loaded(spark, corrected_dir).overlay()
    corrections.correct_headers(wh)
    fact, stored = wh.read_base(context.FACT), wh.read_base(context.HEADER_CORRECTIONS)
    bare = corrected_fact(fact.drop(*MENU_COLUMNS), stored)
    assert_same_rows(bare.collect(), corrected_fact(fact, stored).select(*bare.columns).collect(), bare.columns)


def test_replayed_requests_are_settled_once(spark, sf001):
    wh = context.loaded(spark, sf001).overlay()
    apply_order_requests(wh, read_input(spark, sf001, "order_requests"), "requests")
    before = {name: context.kept(wh, name).count() for name in ("sales_orders", "sales_lines")} | {"fact": context.fact_rows(wh).count()}
    rejected = corrections.open_rejects(wh).count()
    verdicts = corrections.replay_rejects(wh, "replay")
    accepted, refused = verdicts.where("status = 'accepted'").count(), verdicts.where("status = 'rejected'")
    assert accepted > 0
    for batch_id in ("replay", "another replay"):
        again = corrections.replay_rejects(wh, batch_id)
        assert again.count() == (verdicts.count() if batch_id == "replay" else 0)
        assert {name: context.kept(wh, name).count() for name in ("sales_orders", "sales_lines")} | {
            "fact": context.fact_rows(wh).count()} == {name: n + accepted for name, n in before.items()}
        rejects = corrections.open_rejects(wh)
        assert rejects.count() == rejects.select("request_id").distinct().count() == rejected - accepted
        assert rejects.join(refused.select("request_id"), "request_id").where("reason = 'outside_working_hours'").count() == refused.count()
