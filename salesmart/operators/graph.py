"""Graph algorithms as iterated DataFrame joins.

Both algorithms work on an edge table ``(src, dst, weight)`` and a node table
``(node)``; every iteration is a join and an aggregation, and the lineage is
cut with reliable checkpoints so long runs neither grow the plan nor depend
on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id reachable from it.

    Each round a node takes the smallest label among itself and its neighbours, and then the label which
    the node of that name has taken, so that labels travel twice as far each round and a long chain needs few
    rounds. Rounds go on until no label changes; each ends with a reliable checkpoint. Returns
    ``(node, component)``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = (edges.select("src", "dst")
             .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst")))
             .distinct().checkpoint(eager=True))
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    changed = True
    while changed:
        # A node's link to itself brings its own label.
        nearest = (links.join(labels, links.src == labels.node).groupBy(F.col("dst").alias("node"))
                   .agg(F.min("label").alias("label"), F.max(F.when(F.col("src") == F.col("dst"), F.col("label"))).alias("_old")))
        named = labels.select(F.col("node").alias("_name"), F.col("label").alias("_next"))
        stepped = (nearest.join(named, nearest.label == named._name)
                   .select("node", F.least("label", "_next").alias("label"), "_old").checkpoint(eager=True))
        changed = not stepped.where(F.col("label") != F.col("_old")).isEmpty()
        labels = stepped.select("node", "label")
    return labels.withColumnRenamed("label", "component")


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      rounds_per_checkpoint: int = 5,
                      max_broadcast_nodes: int = 5_000_000) -> DataFrame:
    """Stationary vector of the damped random walk on a weighted graph.

    From node a the walker moves to b with probability w(a,b) / sum_c w(a,c);
    a node without out-links moves to every node equally; with probability
    ``1 - damping`` it jumps to a uniformly chosen node.

    Because a node without out-links spreads its mass like the jump does, the
    answer is the solution of ``x = damping * P'x + (1 - damping) / n`` over
    the real links only, scaled to sum 1. The transition table is stored
    partitioned by destination, with a zero-weight move from every node to
    itself so that every node receives a row; a round then joins the score
    vector into it (broadcast while the node count is within
    ``max_broadcast_nodes``) and sums per destination without a shuffle.
    Rounds are chained ``rounds_per_checkpoint`` at a time between reliable
    checkpoints until the L1 change over such a chunk is below ``tol``.
    Returns ``(node, score)``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").checkpoint(eager=True)
    k = nodes.count()
    if k == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    linked = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    stay = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    all_moves = linked.unionByName(stay).checkpoint(eager=True)
    # About a hundred thousand moves per partition, at most one per core.
    parts = max(1, min(spark.sparkContext.defaultParallelism, -(-all_moves.count() // 100_000)))
    moves = all_moves.repartition(parts, "dst").checkpoint(eager=True)
    scores = nodes.select("node", F.lit(1.0 / k).alias("score")).checkpoint(eager=True)
    base = (1.0 - damping) / k

    def spread(vector: DataFrame) -> DataFrame:
        side = vector.select(F.col("node").alias("src"), F.col("score").alias("_s"))
        side = F.broadcast(side) if k <= max_broadcast_nodes else side
        flow = moves.join(side, "src").groupBy("dst").agg(F.sum(F.col("_s") * F.col("p")).alias("_in"))
        return flow.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("_in")).alias("score"))

    change = None
    while change is None or change >= tol:
        start = scores
        for _ in range(rounds_per_checkpoint):
            scores = spread(scores)
        scores = scores.checkpoint(eager=True)
        change = (scores.join(start.withColumnRenamed("score", "_old"), "node")
                  .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total).alias("score"))
