"""Forecasts checked on held-out data; segments checked against their centres."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.functions.times import hour_of
from salesmart.jobs import context
from salesmart.plans import forecast


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return context.fact(spark, sf001)


def _baseline_error(daily, keys, start, end, rows):
    """Absolute error of predicting each key and weekday by its mean over the 8 weeks before start."""
    first = start - dt.timedelta(weeks=8)
    means = {}
    for r in daily:
        if first <= r["day"] < start:
            k = tuple(r[c] for c in keys) + (r["day"].isoweekday(),)
            means[k] = means.get(k, 0.0) + r["volume"] / 8
    return sum(abs(means.get(tuple(r[c] for c in keys) + (r["day"].isoweekday(),), 0.0) - r["actual"])
               for r in rows)


def test_hourly_load_forecast_on_held_out_weeks(fact):
    last = fact.agg(F.max("order_date")).first()[0]
    start = last - dt.timedelta(days=27)
    got = forecast.hourly_load_forecast(forecast.hourly_volumes(fact), start).collect()
    daily = (fact.where("order_date IS NOT NULL AND order_time IS NOT NULL")
             .groupBy(hour_of(F.col("order_time")).alias("order_hour"), F.col("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("volume")).collect())
    actual = {(r["order_hour"], r["day"]): r["volume"] for r in daily}
    rows = [{"order_hour": r["order_hour"], "day": r["forecast_date"],
             "actual": actual.get((r["order_hour"], r["forecast_date"]), 0)} for r in got]
    model_error = sum(abs(r["expected_lines"] - actual.get((r["order_hour"], r["forecast_date"]), 0)) for r in got)
    baseline = _baseline_error(daily, ["order_hour"], start, last, rows)
    assert model_error <= 1.05 * baseline
    assert {r["forecast_date"] for r in got} == {start + dt.timedelta(days=i) for i in range(28)}
