"""Column expressions shared by the plans: times, calendar, money and text."""

from salesmart.functions.calendar import day_of_week, season, week_start, year_month
from salesmart.functions.numeric import exact_money_sum, line_revenue, pct_half_up, to_double
from salesmart.functions.text import contains_folded, ingredient_list
from salesmart.functions.times import (
    CLOSE_TIME, OPEN_TIME, hour_of, normalize_time, stamp_time, time_period, working_hours,
)

__all__ = [
    "CLOSE_TIME", "OPEN_TIME", "contains_folded", "day_of_week", "exact_money_sum",
    "hour_of", "ingredient_list", "line_revenue", "normalize_time", "pct_half_up", "season",
    "stamp_time", "time_period", "to_double", "week_start", "working_hours", "year_month",
]
