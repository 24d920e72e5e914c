"""Basket analysis: which product types are bought together.

An order's basket is its set of distinct, non-NULL type ids. Orders are first
reduced to distinct basket *patterns* with an order count each: the number of
patterns is bounded by the menu, not by the number of orders, so pair counts
are emitted per pattern and weighted, never per order.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side
from salesmart.operators.graph import connected_components, weighted_pagerank
from salesmart.session import ensure_checkpoint_dir

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2
MIN_LINK_SHARE = 0.005
DAMPING = 0.85


def baskets(fact: DataFrame) -> DataFrame:
    """One row per order with a non-empty basket: ``(order_id, items)``, items sorted.

    A basket holds at most one entry per menu type."""
    typed = fact.where(F.col("type_id").isNotNull() & F.col("order_id").isNotNull())
    return typed.groupBy("order_id").agg(F.array_sort(F.collect_set("type_id")).alias("items"))


def basket_patterns(fact: DataFrame) -> DataFrame:
    """Distinct baskets with the number of orders holding exactly that basket."""
    return baskets(fact).groupBy("items").agg(F.count(F.lit(1)).alias("n"))


def _pairs(patterns: DataFrame) -> DataFrame:
    positioned = patterns.select("items", "n", F.posexplode("items").alias("_pos", "type_a"))
    return positioned.select("n", "type_a", F.explode(
        F.slice("items", F.col("_pos") + 2, F.greatest(F.size("items"), F.lit(1)))).alias("type_b"))


def product_pair_affinity(fact: DataFrame) -> DataFrame:
    patterns = basket_patterns(fact)
    total = patterns.agg(F.sum("n")).scalar()
    singles = (patterns.select("n", F.explode("items").alias("type"))
               .groupBy("type").agg(F.sum("n").alias("_orders")))
    pairs = _pairs(patterns).groupBy("type_a", "type_b").agg(F.sum("n").alias("orders_together"))
    a = singles.select(F.col("type").alias("type_a"), F.col("_orders").alias("_oa"))
    b = singles.select(F.col("type").alias("type_b"), F.col("_orders").alias("_ob"))
    together = F.col("orders_together")
    return (pairs.join(a, "type_a").join(b, "type_b")
            .select("type_a", "type_b", together,
                    (together / total).alias("support"),
                    (together / F.col("_oa")).alias("confidence_a_b"),
                    (together / F.col("_ob")).alias("confidence_b_a"),
                    (together * total / (F.col("_oa") * F.col("_ob"))).alias("lift")))


def _fpgrowth(found: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(found)


def frequent_itemsets(fact: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every set of types held by at least ``min_support`` of the baskets
    (parallel FP-growth)."""
    ensure_checkpoint_dir(fact.sparkSession)
    found = baskets(fact).select("items").checkpoint()
    model, n = _fpgrowth(found, min_support, 1.0), F.lit(found.count())
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("item_count"),
        F.col("freq").alias("orders"), (F.col("freq") / n).alias("support"))


def association_rules(fact: DataFrame, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules A -> c from the frequent sets, with support, confidence and lift."""
    rules = _fpgrowth(baskets(fact), min_support, min_confidence).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.element_at("consequent", 1).alias("consequent"),
                        "support", "confidence", "lift")


def _type_nodes(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("type_id").isNotNull()).select(F.col("type_id").alias("node")).distinct()


def co_purchase_components(fact: DataFrame, min_share: float = MIN_LINK_SHARE) -> DataFrame:
    """Clusters of types linked by co-purchase in at least ``min_share`` of baskets."""
    pairs = product_pair_affinity(fact)
    links = pairs.where(F.col("support") >= min_share).select(F.col("type_a").alias("src"),
                                                              F.col("type_b").alias("dst"))
    labels = connected_components(_type_nodes(fact), links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("type_id"), "component", "component_size")


def co_purchase_rank(fact: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Weighted PageRank of types on the co-purchase graph, with its rank."""
    pairs = product_pair_affinity(fact).select("type_a", "type_b", "orders_together")
    edges = (pairs.select(F.col("type_a").alias("src"), F.col("type_b").alias("dst"),
                          F.col("orders_together").cast("double").alias("weight"))
             .unionByName(pairs.select(F.col("type_b").alias("src"), F.col("type_a").alias("dst"),
                                       F.col("orders_together").cast("double").alias("weight"))))
    scores = weighted_pagerank(_type_nodes(fact), edges, damping)
    # One row per menu type, so ranking them in one window is cheap.
    by_score = Window.orderBy(F.desc("score"))
    return scores.select(F.col("node").alias("type_id"), "score",
                         F.rank().over(by_score).cast("int").alias("score_rank"))


def _ranked_addons(live: DataFrame, past: DataFrame) -> DataFrame:
    """`items` and `ranked`, all further types best first, for each distinct basket of `live`, learned from fact rows `past`.

    Entries hold `below` (minus the score), `type_id` and `because_of`.
    """
    pairs = product_pair_affinity(past)
    rules = (pairs.select(F.col("type_a").alias("because_of"), F.col("type_b").alias("type_id"), F.col("confidence_a_b").alias("score"))
             .unionByName(pairs.select(F.col("type_b").alias("because_of"), F.col("type_a").alias("type_id"),
                                       F.col("confidence_b_a").alias("score"))))
    held = live.select("items").distinct().select("items", F.explode("items").alias("because_of"))
    found = (held.join(small_side(rules), "because_of").where(~F.array_contains("items", F.col("type_id")))
             .groupBy("items", "type_id").agg(F.min(F.struct((-F.col("score")).alias("below"), "because_of")).alias("best")))
    # At most one entry per menu type.
    return found.groupBy("items").agg(F.array_sort(F.collect_list(F.struct("best.below", "type_id", "best.because_of"))).alias("ranked"))


def addon_recommendations(orders: DataFrame, past: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` further types for each order, from fact rows of the live ``orders`` and of ``past`` ones.

    A type scores the largest confidence with which past baskets that hold one of the order's types hold it too;
    ``because_of`` is that type. Equal baskets are served once.
    """
    live = baskets(orders)
    chosen = _ranked_addons(live, past).select("items", F.slice("ranked", 1, n).alias("chosen"))
    return (live.join(chosen, "items").select("order_id", F.posexplode("chosen").alias("_place", "_add"))
            .select("order_id", (F.col("_place") + 1).alias("rank"), "_add.type_id", (-F.col("_add.below")).alias("score"), "_add.because_of"))


def addon_recommendations_accuracy(fact: DataFrame, days: int = 28) -> DataFrame:
    """Where recommendations and plain popularity rank each type hidden from a basket of the last ``days`` days.

    Both learn from the orders before these days. A rank is NULL if the type is not among those ranked.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    recent = F.col("order_date") > F.date_sub(dated.agg(F.max("order_date")).scalar(), days)
    past = dated.where(~recent)
    held = baskets(dated.where(recent)).where(F.size("items") > 1)
    hidden = held.select("order_id", F.explode("items").alias("hidden_type_id"), F.col("items").alias("_all")).select(
        "order_id", "hidden_type_id", F.array_remove("_all", F.col("hidden_type_id")).alias("items"))
    ranked = _ranked_addons(hidden, past).select("items", F.col("ranked.type_id").alias("_ranked"))
    orders = basket_patterns(past).select("n", F.explode("items").alias("type_id")).groupBy("type_id").agg(F.sum("n").alias("n"))
    # One entry per menu type.
    popular = orders.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("below"), "type_id"))).alias("types")).select("types.type_id").scalar()
    place = lambda types: F.nullif(F.array_position(types, F.col("hidden_type_id")), F.lit(0)).cast("int")
    return hidden.join(ranked, "items", "left").select(
        "order_id", "hidden_type_id", place(F.col("_ranked")).alias("rank"), place(F.array_except(popular, "items")).alias("baseline_rank"))


def hit_rates(ranks: DataFrame, n: int = 3) -> DataFrame:
    """Share of hidden types among the first ``n``, for recommendations and for plain popularity."""
    share = lambda rank: F.avg(F.coalesce((F.col(rank) <= n).cast("int"), F.lit(0)))
    return ranks.agg(share("rank").alias("recommended"), share("baseline_rank").alias("popular"))


def menu_trim(fact: DataFrame) -> DataFrame:
    """The order in which to drop types so that each step leaves as many past baskets as possible served in full.

    Each pass counts the baskets still served per type and drops the type in fewest of them, after all those in none. The
    menu bounds the passes and the rows that reach the driver.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    patterns = basket_patterns(fact).checkpoint()
    holding = lambda served: {r["type_id"]: r["n"] for r in served.select("n", F.explode("items").alias("type_id"))
                              .groupBy("type_id").agg(F.sum("n").alias("n")).collect()}
    total = served = patterns.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts, steps = holding(patterns), []
    left = sorted(counts)
    while left:
        unused = [t for t in left if t not in counts]
        for dropped in unused or [min(left, key=lambda t: (counts[t], t))]:
            lost = counts.get(dropped, 0)
            served -= lost
            left.remove(dropped)
            steps.append((len(steps) + 1, dropped, lost, served / total))
        if not unused:
            gone = F.array(*(F.lit(t) for _, t, _, _ in steps))
            counts = holding(patterns.where(~F.arrays_overlap("items", gone))) if served else {}
    return spark.createDataFrame(steps, "step int, type_id string, orders_lost long, served_share double")
