"""Demand and load forecasts from the daily history.

The model is a seasonal weekday profile: for each series and weekday, the mean
daily volume over the last ``weeks`` weeks before the forecast start, scaled
by how much the whole restaurant's daily volume rose or fell from that same
stretch to the forecast period one year earlier. The scale is shrunk toward 1
and is exactly 1 when there is no year-earlier history. All work runs on
daily aggregates (series x days), never on order lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import day_of_week
from salesmart.functions.times import hour_of
from salesmart.session import ensure_checkpoint_dir

PROFILE_WEEKS = 8
SHRINK_DAYS = 14.0


def _one_year_earlier(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def seasonal_scale(daily_total: DataFrame, start: dt.date, end: dt.date, weeks: int = PROFILE_WEEKS,
                   shrink_days: float = SHRINK_DAYS):
    """Scalar column: ratio of year-earlier volume in [start, end] to the
    ``weeks`` weeks before it, shrunk toward 1. ``daily_total`` is (day, volume)."""
    ly_start, ly_end = _one_year_earlier(start), _one_year_earlier(end)
    ly_profile_start = ly_start - dt.timedelta(weeks=weeks)
    window = daily_total.where(F.col("day").between(F.lit(ly_start), F.lit(ly_end)))
    before = daily_total.where((F.col("day") >= F.lit(ly_profile_start)) & (F.col("day") < F.lit(ly_start)))
    span = (ly_end - ly_start).days + 1
    w_days, b_days = window.agg(F.count(F.lit(1))).scalar(), before.agg(F.count(F.lit(1))).scalar()
    w_rate = window.agg(F.sum("volume")).scalar() / F.lit(span)
    b_rate = before.agg(F.sum("volume")).scalar() / F.lit(weeks * 7)
    raw = F.try_divide(w_rate, b_rate)
    weight = F.least(w_days, b_days) / (F.least(w_days, b_days) + F.lit(shrink_days))
    return F.when((w_days > 0) & (b_days > 0) & raw.isNotNull(), weight * raw + (1 - weight)).otherwise(F.lit(1.0))


def weekday_profile(daily: DataFrame, keys: list[str], start: dt.date, weeks: int = PROFILE_WEEKS) -> DataFrame:
    """Mean daily volume per series key and weekday over the ``weeks`` weeks
    before ``start``; days without sales count as 0."""
    first = start - dt.timedelta(weeks=weeks)
    recent = daily.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(start)))
    per = recent.groupBy(*keys, day_of_week(F.col("day")).alias("weekday")).agg(F.sum("volume").alias("_sum"))
    return per.select(*keys, "weekday", (F.col("_sum") / F.lit(weeks)).alias("profile"))


def _calendar(series: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every series key paired with every day of [start, end] (a generator, not a join)."""
    return series.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def _stored(daily: DataFrame) -> DataFrame:
    """The small daily table, computed once for all that is derived from it."""
    ensure_checkpoint_dir(daily.sparkSession)
    return daily.checkpoint()


def demand_forecast(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily units per type for the days [start, end], from days before ``start``."""
    rows = fact.where(F.col("order_date").isNotNull() & F.col("type_id").isNotNull())
    daily = _stored(rows.groupBy("type_id", F.col("order_date").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("volume")))
    training = daily.where(F.col("day") < F.lit(start))
    totals = training.groupBy("day").agg(F.sum("volume").alias("volume"))
    scale = seasonal_scale(totals, start, end)
    profile = weekday_profile(training, ["type_id"], start)
    grid = _calendar(training.select("type_id").distinct(), start, end)
    actual = daily.where(F.col("day").between(F.lit(start), F.lit(end)))
    joined = (grid.withColumn("weekday", day_of_week(F.col("day")))
              .join(profile, ["type_id", "weekday"], "left")
              .join(actual, ["type_id", "day"], "left"))
    return joined.select(
        "type_id", F.col("day").alias("order_date"),
        F.greatest(F.coalesce("profile", F.lit(0.0)) * scale, F.lit(0.0)).alias("predicted_quantity"),
        F.coalesce("volume", F.lit(0)).cast("long").alias("actual_quantity"))


def hourly_volumes(fact: DataFrame) -> DataFrame:
    """Lines per hour of day and date, stored once."""
    rows = fact.where(F.col("order_date").isNotNull() & F.col("order_time").isNotNull())
    return _stored(rows.groupBy(hour_of(F.col("order_time")).alias("order_hour"), F.col("order_date").alias("day"))
                   .agg(F.count(F.lit(1)).alias("volume")))


def hourly_load_forecast(volumes: DataFrame, start: dt.date, weeks_ahead: int = 4) -> DataFrame:
    """Expected lines per day and hour for ``weeks_ahead`` weeks from ``start``, from earlier ``hourly_volumes``."""
    end = start + dt.timedelta(weeks=weeks_ahead) - dt.timedelta(days=1)
    daily = volumes.where(F.col("day") < F.lit(start))
    totals = daily.groupBy("day").agg(F.sum("volume").alias("volume"))
    scale = seasonal_scale(totals, start, end)
    profile = weekday_profile(daily, ["order_hour"], start)
    grid = _calendar(daily.select("order_hour").distinct(), start, end)
    joined = grid.withColumn("weekday", day_of_week(F.col("day"))).join(profile, ["order_hour", "weekday"], "left")
    expected = F.greatest(F.coalesce("profile", F.lit(0.0)) * scale, F.lit(0.0))
    return joined.select(F.col("day").alias("forecast_date"), F.col("weekday").alias("day_of_week"), "order_hour",
                         expected.alias("expected_lines"), F.coalesce("profile", F.lit(0.0)).alias("recent_mean"),
                         scale.alias("seasonal_scale"))


def hourly_load_backtest(volumes: DataFrame, last: dt.date, weeks: int = 4) -> DataFrame:
    """The load forecast for the ``weeks`` weeks that end on ``last``, beside what happened.

    One row per day and hour of day. The forecast sees only earlier days; the
    baseline is the plain mean of the same weekday and hour that it starts from.
    """
    start = last - dt.timedelta(days=7 * weeks - 1)
    grid = (_calendar(volumes.sparkSession.range(1), start, last)
            .select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("order_hour")))
    predicted = hourly_load_forecast(volumes, start, weeks).select(
        F.col("forecast_date").alias("day"), "order_hour", "expected_lines", "recent_mean")
    return grid.join(predicted, ["day", "order_hour"], "left").join(volumes, ["day", "order_hour"], "left").select(
        F.col("day").alias("order_date"), "order_hour", F.coalesce("volume", F.lit(0)).cast("long").alias("actual_lines"),
        F.coalesce("expected_lines", F.lit(0.0)).alias("predicted_lines"),
        F.coalesce("recent_mean", F.lit(0.0)).alias("baseline_lines"))


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Total absolute error of forecast and baseline, and their ratio."""
    errors = backtest.agg(*(F.sum(F.abs(F.col(f"{name}_lines") - F.col("actual_lines"))).alias(f"{name}_error")
                            for name in ("predicted", "baseline")))
    return errors.withColumn("ratio", F.try_divide("predicted_error", "baseline_error"))
