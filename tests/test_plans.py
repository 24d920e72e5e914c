"""Physical plans keep the properties the jobs are designed for."""

import contextlib
import io
import itertools

import pytest

from salesmart.jobs import approx, baskets, loads, marts, reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_monthly_revenue_reads_one_month(spark, sf001):
    plan = _plan(marts.monthly_revenue(spark, sf001))
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert "(order_month" in plan and "= 1)" in plan
    assert "ReadSchema: struct<quantity:int,price:double,working_hours:int>" in plan


JOBS = [loads.build_sales_fact, marts.busiest_times, marts.seasonal_top_products,
        marts.price_quantity_correlation, reports.order_basket_stats, reports.rolling_7day_revenue,
        reports.top_products_by_month, reports.ingredient_demand, reports.duplicate_key_report,
        baskets.product_pair_affinity, approx.approx_product_reach, approx.sampled_monthly_revenue]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cross_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_fact_joins_menu_by_broadcast_and_orders_by_sort_merge(spark, sf001):
    from salesmart.jobs import context
    from salesmart.plans.fact import build_fact
    wh = context.loaded(spark, sf001)
    plan = _plan(build_fact(context.kept(wh, "sales_orders"), context.kept(wh, "sales_lines"),
                            context.kept(wh, "products"), context.kept(wh, "product_types")))
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" in plan


def test_stored_fact_rows_move_without_menu_texts(spark, sf001):
    from salesmart.jobs import context
    from salesmart.plans.fact import build_fact
    wh = context.loaded(spark, sf001)
    tables = [context.kept(wh, name) for name in ("sales_orders", "sales_lines", "products", "product_types")]
    plan = build_fact(*tables, by_month=True)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    (at,) = [i for i, line in enumerate(plan) if "RebalancePartitions" in line]
    moved = list(itertools.takewhile(lambda line: depth(line) > depth(plan[at]), plan[at + 1:]))
    assert moved and not any("ingredients" in line for line in moved)
    assert any("ingredients" in line for line in plan[:at])


def test_stored_fact_rows_are_sorted_without_menu_texts(spark, sf001):
    from salesmart.jobs import context
    from salesmart.plans.fact import build_fact
    wh = context.loaded(spark, sf001)
    tables = [context.kept(wh, name) for name in ("sales_orders", "sales_lines", "products", "product_types")]
    plan = build_fact(*tables, by_month=True)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (moved,) = [i for i, line in enumerate(plan) if "RebalancePartitions" in line]
    (by_month,) = [i for i, line in enumerate(plan[:moved]) if "Sort [order_year" in line]
    assert any("Join LeftOuter" in line for line in plan[:by_month])
