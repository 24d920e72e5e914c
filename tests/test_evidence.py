"""Season tests and reconciliation on small made-up tables worked by hand."""

import datetime as dt

import pytest

from salesmart.jobs import context, marts, reports
from salesmart.plans.evidence import season_preference_test


def sales(spark, *cells):
    days = {"winter": dt.date(2022, 1, 1), "summer": dt.date(2022, 7, 1), "autumn": dt.date(2022, 10, 1)}
    rows = [(name, days.get(season), season) for name, season, n in cells for _ in range(n)]
    return spark.createDataFrame(rows, "name string, order_date date, season string")


def test_two_names_in_two_seasons(spark):
    fact = sales(spark, ("a", "winter", 30), ("a", "summer", 10), ("b", "winter", 30), ("b", "summer", 30), (None, "summer", 99))
    rows = {r["name"]: r for r in season_preference_test(fact).collect()}
    # Expected are 24 and 16 of the 40 rows of a, 36 and 24 of the 60 of b: 36 * (1/24 + 1/16 + 1/36 + 1/24).
    assert all(abs(r["chi_square"] - 6.25) < 1e-9 and r["significant"] for r in rows.values())
    assert (rows["a"]["peak_season"], rows["b"]["peak_season"], rows["a"]["lines"]) == ("winter", "summer", 40)


@pytest.mark.parametrize("cells", [[("a", "winter", 3), ("a", "summer", 9)], [("a", "winter", 3), ("b", "winter", 9)]])
def test_one_name_or_one_season_tells_nothing(spark, cells):
    assert {(r["chi_square"], r["significant"]) for r in season_preference_test(sales(spark, *cells)).collect()} == {(None, False)}
    assert season_preference_test(sales(spark, *cells).where("false")).collect() == []


def test_counted_revenue_is_that_of_all_months(spark, sf001):
    counted = reports.revenue_reconciliation(spark, sf001).where("outcome = 'counted'").first()["revenue"]
    months = context.fact(spark, sf001).select("order_year", "order_month").where("order_year IS NOT NULL").distinct().collect()
    assert abs(sum(marts.monthly_revenue(spark, sf001, m, y).first()[0] or 0 for y, m in months) - counted) < 0.005
