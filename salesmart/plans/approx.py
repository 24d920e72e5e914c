"""Approximate answers at sketch cost, for quick looks at very large data.

* distinct orders per product and month: a DataSketches HLL sketch per group
  (mergeable, at most a few KB); small groups stay in its exact coupon-list
  mode, large ones have a relative standard error of about 0.8%;
* order-value quantiles: Spark's quantile summaries, whose answers are
  actual values of the data with a bounded rank error;
* most frequent products: the frequent-items sketch behind ``approx_top_k``,
  one pass with a fixed number of tracked items per task;
* monthly revenue from a Bernoulli sample decided by a hash of the line id,
  so the sample is the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numeric import line_revenue

REACH_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_K = 10
TRACKED_ITEMS = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_product_reach(fact: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    rows = fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy("product_id", "order_year", "order_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("approx_orders"))


def order_value_quantiles(baskets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = baskets.where(F.col("order_date").isNotNull() & F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy(F.year("order_date").alias("order_year"),
                           F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return grouped.select("order_year", "order_month", "orders", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(fact: DataFrame, k: int = TOP_K, tracked: int = TRACKED_ITEMS) -> DataFrame:
    top = fact.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {int(tracked)})").alias("_top"))
    items = top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("product_id"), F.col("_t.count").cast("long").alias("approx_lines"))
    # At most k rows, so one ordered window is cheap.
    order = Window.orderBy(F.desc("approx_lines"), F.asc("product_id"))
    return items.select(F.row_number().over(order).cast("int").alias("product_rank"), "product_id",
                        "approx_lines")


def sampled_monthly_revenue(fact: DataFrame, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """Horvitz-Thompson estimate of each month's revenue from a ``fraction`` sample.

    A line is sampled when a uniform number derived from hashing its line id
    with the seed is below ``fraction``. The estimate is the sampled sum over
    ``fraction``; its standard error is sqrt((1 - f) * sum of squared sampled
    revenues) / f.
    """
    unit = (F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
            / float(1 << 53))
    revenue = line_revenue(F.col("price"), F.col("quantity"))
    picked = unit < F.lit(fraction)
    # Sums of exact decimals, so the estimate does not depend on row order.
    grouped = fact.groupBy("order_year", "order_month").agg(
        F.count(F.when(picked, 1)).alias("sample_lines"),
        F.sum(F.when(picked, revenue)).alias("_sum"),
        F.sum(F.when(picked, revenue * revenue)).alias("_sq"))
    total = F.coalesce(F.col("_sum").cast("double"), F.lit(0.0))
    squares = F.coalesce(F.col("_sq").cast("double"), F.lit(0.0))
    return grouped.select(
        "order_year", "order_month", F.col("sample_lines").cast("long").alias("sample_lines"),
        (total / fraction).alias("estimated_revenue"),
        (F.sqrt(F.lit(1.0 - fraction) * squares) / fraction).alias("std_error"))
