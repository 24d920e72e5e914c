"""Evidence behind reported findings: whether seasonal differences exceed chance, and where exported revenue went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import DEFAULT_SEASON, SEASON_MONTHS
from salesmart.functions.numeric import line_revenue
from salesmart.operators.broadcast import small_side
from salesmart.plans.fact import order_dimension

SEASONS = sorted([DEFAULT_SEASON, *(name for name, _ in SEASON_MONTHS)])
# 5% critical values of the chi-square distribution for 1, 2 and 3 degrees of freedom.
CRITICAL = (3.841, 5.991, 7.815)
OUTCOMES = ("set_aside", "no_order", "unknown_product", "no_price", "no_quantity", "no_date", "outside_working_hours", "counted")


def season_preference_test(fact: DataFrame) -> DataFrame:
    """Chi-square test of each name's fact rows per season against those of all other names.

    Without a second name or season there is nothing to compare: ``chi_square`` is NULL and ``significant`` false.
    """
    counts = (fact.where(F.col("name").isNotNull() & F.col("order_date").isNotNull()).groupBy("name")
              .agg(F.count(F.lit(1)).alias("lines"), *(F.count_if(F.col("season") == s).alias(s) for s in SEASONS)))
    totals = counts.agg(F.struct(F.sum("lines").alias("_all"), *(F.sum(s).alias(f"_{s}") for s in SEASONS))).scalar()
    table = counts.withColumn("_totals", totals).select("*", "_totals.*")
    parts, leanings = [], []
    for place, s in enumerate(SEASONS):
        present, total = F.col(f"_{s}") > 0, F.col(f"_{s}")
        own = F.col("lines") * total / F.col("_all")
        others = (F.col("_all") - F.col("lines")) * total / F.col("_all")
        gap = (F.col(s) - own) * (F.col(s) - own)
        parts.append(F.when(present, F.try_divide(gap, own) + F.try_divide(gap, others)).otherwise(0.0))
        # Expected counts are in proportion to a season's total, so its share orders seasons alike, without rounding.
        leanings.append(F.when(present, F.struct((F.col(s) / total).alias("share"), F.lit(-place).alias("place"), F.lit(s).alias("season"))))
    n_seasons = reduce(lambda a, b: a + b, ((F.col(f"_{s}") > 0).cast("int") for s in SEASONS))
    chi_square = F.when(n_seasons > 1, reduce(lambda a, b: a + b, parts))
    critical = F.element_at(F.array(*map(F.lit, CRITICAL)), F.greatest(n_seasons - 1, F.lit(1)))
    return table.select("name", "lines", chi_square.alias("chi_square"),
                        F.coalesce(chi_square > critical, F.lit(False)).alias("significant"),
                        F.greatest(*leanings)["season"].alias("peak_season"))


def revenue_reconciliation(lines_audit: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every exported line under the first reason for which reported revenue lacks it, or as counted."""
    headers = order_dimension(orders).select("order_id", "order_date", "working_hours", F.lit(True).alias("_ordered")).hint("merge")
    menu = small_side(products.select("product_id", "price", F.lit(True).alias("_known")))
    # Lines without an order id need no order, and would all meet in one task of the join.
    columns = ["order_id", "product_id", "quantity", "status"]
    ordered = lines_audit.where("order_id IS NOT NULL").select(*columns).join(headers, "order_id", "left")
    others = lines_audit.where("order_id IS NULL").select(*columns)
    judged = ordered.unionByName(others, allowMissingColumns=True).join(menu, "product_id", "left")
    reasons = (F.col("status") != "kept", F.col("_ordered").isNull(), F.col("_known").isNull(), F.col("price").isNull(),
               F.col("quantity").isNull(), F.col("order_date").isNull(), F.col("working_hours") == 0)
    outcome = F.coalesce(*(F.when(reason, name) for reason, name in zip(reasons, OUTCOMES)), F.lit(OUTCOMES[-1]))
    sums = judged.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum(line_revenue(F.col("price"), F.col("quantity"))).cast("double").alias("revenue"))
    every = lines_audit.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    return every.join(sums, "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("quantity", F.lit(0)).alias("quantity"), "revenue")
