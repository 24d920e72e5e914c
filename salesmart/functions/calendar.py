"""Calendar columns: seasons, weekdays, months and weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons by calendar month; any other month, and a NULL date, is autumn.
SEASON_MONTHS = (("winter", (12, 1, 2)), ("spring", (3, 4, 5)), ("summer", (6, 7, 8)))
DEFAULT_SEASON = "autumn"


def season(date: Column) -> Column:
    month = F.month(date)
    expr = None
    for name, months in SEASON_MONTHS:
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_SEASON)


def day_of_week(date: Column) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(date)


def year_month(date: Column) -> tuple[Column, Column]:
    return F.year(date).alias("order_year"), F.month(date).alias("order_month")


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", date).cast("date")
