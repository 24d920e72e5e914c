"""Order-time text: normalization, hour, working hours and meal periods.

Order times are kept as zero-padded ``HH:MM:SS`` text, so that the opening-hours
test is a plain string range comparison on one canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening hours of the restaurant, both ends included.
OPEN_TIME = "10:00:00"
CLOSE_TIME = "23:00:00"

# Meal periods by hour of day, both ends included; every other hour is 'Other'.
MEAL_PERIODS = (("Lunch", 12, 14), ("Dinner", 18, 20))
OTHER_PERIOD = "Other"

_TIME_TEXT = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"
# White space removed before parsing: blank, tab, line feed, vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\u000b\f\r"


def normalize_time(raw: Column) -> Column:
    """Canonical ``HH:MM:SS`` text of a typed time, or NULL when unreadable.

    All white space is removed first (blanks, tabs, carriage returns); then one
    or two digits each for hour (0-23), minute and second (0-59) are accepted.
    One pattern replacement pads every part with a leading zero (so a match
    always changes the text); the last two characters of each part are then
    the zero-padded value.
    """
    text = F.translate(raw, _WHITE_SPACE, "")
    padded = F.regexp_replace(text, _TIME_TEXT, "0$1:0$2:0$3")
    parts = F.split(padded, ":")
    hour, minute, second = [F.substring(F.element_at(parts, i), -2, 2) for i in (1, 2, 3)]
    valid = ((padded != text) & (hour.cast("int") <= 23) & (minute.cast("int") <= 59)
             & (second.cast("int") <= 59))
    return F.when(valid, F.concat_ws(":", hour, minute, second))


def stamp_time(ts: Column) -> Column:
    """Time of day of a zone-free timestamp as ``HH:MM:SS``, fraction dropped."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 12, 8)


def stamp_hour(ts: Column) -> Column:
    """Start of the hour of a zone-free timestamp."""
    return F.concat(F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def stamp_literal(value) -> Column:
    """A date and time as a zone-free constant; a Python datetime would pass through the machine's time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds from one zone-free timestamp to another, with fraction."""
    gap = later - earlier
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")


def hour_of(time_text: Column) -> Column:
    """Hour of a normalized time text; NULL for NULL."""
    return F.substring(time_text, 1, 2).cast("int")


def working_hours(time_text: Column, open_time: str = OPEN_TIME,
                  close_time: str = CLOSE_TIME) -> Column:
    """1 when the normalized time lies in opening hours (ends included), else 0."""
    inside = time_text.between(F.lit(open_time), F.lit(close_time))
    return F.when(inside, 1).otherwise(0).cast("int")


def time_period(hour: Column, periods=MEAL_PERIODS, other: str = OTHER_PERIOD) -> Column:
    """Meal period label of an hour of day; NULL hours fall to ``other``."""
    expr = None
    for label, first, last in periods:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)
