"""Money and percentage arithmetic that does not depend on row order.

Prices are doubles in the tables. Summing doubles gives totals that vary with
partitioning, so money is summed as a decimal of cents and turned back into a
double only at the end. Percentages are rounded half up from exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
WIDE = "decimal(38,0)"


def line_revenue(price: Column, quantity: Column) -> Column:
    """Price times quantity as an exact decimal; NULL when either is NULL."""
    return price.cast(MONEY) * quantity.cast("decimal(10,0)")


def exact_money_sum(price: Column, quantity: Column) -> Column:
    """Aggregate: sum of price times quantity, exact to the cent, as double."""
    return F.sum(line_revenue(price, quantity)).cast("double")


def to_double(col: Column) -> Column:
    return col.cast("double")


def pct_half_up(part: Column, total: Column, scale: int = 4, factor: int = 100) -> Column:
    """``factor * part / total`` rounded half away from zero to ``scale`` places.

    Computed with integer decimals so that the rounding is exact; NULL when the
    total is 0 or NULL.
    """
    num = part.cast(WIDE) * F.lit(factor * 10 ** scale).cast(WIDE)
    den = total.cast(WIDE)
    abs_num, abs_den = F.abs(num), F.abs(den)
    rem = abs_num % abs_den
    quotient = (abs_num - rem) / abs_den
    rounded = quotient + F.when(rem * 2 >= abs_den, 1).otherwise(0)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -rounded).otherwise(rounded)
    return F.when(den != 0, (signed / F.lit(10 ** scale)).cast("double"))
