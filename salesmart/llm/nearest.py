"""Exact top-k search by inner product with two cover trees, one over queries and one over the data.

The data is dealt into cells by nearness, and a cell of many rows into parts. Every query first looks into the cell whose
centre fits it best; its k-th score there is a floor for all that follows. With a cell's centre c and covering radius r, no
product of a query q exceeds q.c + |q| r, so the query then goes to those cells alone where that reaches its floor.

Within a part, two cover trees are walked together, from the pairs with the largest possible product down: with centres a
and b and covering radii r and s, no product exceeds a.b + |a| s + |b| r + r s. A pair of nodes is left out when that is
below the worst k-th score of the query node. The parts' best are then ranked per query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

EXACT = 2.0**53
LOWEST = np.iinfo(np.int64).min
QUERY_LEAF_ROWS = 32
# Rows compared with all centres at a time.
SLICE_ROWS = 1024


@dataclass
class Node:
    """Rows within `radius` of `centre`; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int = 256) -> Node:
    """Nested cover: the centres below a node lie more than half its radius apart and cover its rows within that."""
    centre = vectors[rows[0]]
    distances = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(distances.max()), float(np.sqrt((centre**2).sum())))
    if len(rows) <= leaf_rows or node.radius == 0:
        return node
    left, loose = rows, []
    while len(left):
        near = np.sqrt(((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1)) <= node.radius / 2
        part = left[near]
        if len(part) * 16 < leaf_rows:
            loose.append(part)
        else:
            node.children.append(cover_tree(vectors, part, leaf_rows))
        left = left[~near]
        if len(loose) > 64 and not node.children:
            # Nothing lies close together at this scale: the rest is cut into leaves as it is.
            loose.append(left)
            break
    stray = np.concatenate(loose) if loose else rows[:0]
    for first in range(0, len(stray), leaf_rows):
        part = stray[first : first + leaf_rows]
        middle = vectors[part].mean(axis=0)
        reach = float(np.sqrt(((vectors[part] - middle) ** 2).sum(axis=1)).max())
        node.children.append(Node(part, middle, reach, float(np.sqrt((middle**2).sum()))))
    return node


def best_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int,
                  floors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """(ids, scores, products) of the k data rows with the largest product for each query, its own id left out.

    The first two have k columns, best first and ties by smaller id; places that no row fills have id -1. Rows below a
    query's floor may be missing. `products` tells how many pairs were multiplied.
    """
    size = max(np.abs(queries).max(initial=0), 1) * max(np.abs(data).max(initial=0), 1) * queries.shape[1]
    kind = np.float64 if size < EXACT else np.int64
    left, right = queries.astype(kind), data.astype(kind)
    scores = np.full((len(queries), k), LOWEST)
    ids = np.full((len(queries), k), -1, np.int64)
    least = np.full(len(queries), LOWEST) if floors is None else floors.astype(np.int64)
    products = 0

    def bound(a: Node, b: Node) -> float:
        most = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return most + 1e-9 * (abs(most) + (a.norm + a.radius) * (b.norm + b.radius)) + 1

    roots = [cover_tree(v.astype(np.float64), np.arange(len(v)), rows) for v, rows in ((queries, QUERY_LEAF_ROWS), (data, 256))]
    heap, serial = [(-bound(*roots), 0, *roots)], 1
    while heap:
        most, _, a, b = heapq.heappop(heap)
        if -most < least[a.rows].min():
            continue
        if a.children or b.children:
            open_left = bool(a.children) and (not b.children or a.radius >= b.radius)
            for pair in ([(c, b) for c in a.children] if open_left else [(a, c) for c in b.children]):
                heapq.heappush(heap, (-bound(*pair), serial, *pair))
                serial += 1
            continue
        found = (left[a.rows] @ right[b.rows].T).astype(np.int64)
        products += found.size
        names = np.broadcast_to(data_ids[b.rows], found.shape)
        better = ((found >= least[a.rows, None]) & (names != query_ids[a.rows, None])).any(axis=1)
        rows, found, names = a.rows[better], found[better], names[better]
        own = names == query_ids[rows, None]
        all_scores = np.hstack([scores[rows], np.where(own, LOWEST, found)])
        all_ids = np.hstack([ids[rows], np.where(own, -1, names)])
        order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
        scores[rows], ids[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        least[rows] = np.maximum(least[rows], scores[rows, -1])
    return ids, scores, products


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(len(vectors), width)


@dataclass
class Cells:
    """Centres of the data's cells and, once the data is dealt, the radius within which each covers its rows."""

    centres: np.ndarray
    radii: np.ndarray | None = None

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and its distance from the centre."""
        half_norms = (self.centres**2).sum(axis=1) / 2
        cells = np.concatenate([np.argmax(vectors[n : n + SLICE_ROWS] @ self.centres.T - half_norms, axis=1)
                                for n in range(0, max(len(vectors), 1), SLICE_ROWS)])
        return cells, np.sqrt(((vectors - self.centres[cells]) ** 2).sum(axis=1))

    def first(self, queries: np.ndarray) -> np.ndarray:
        """The cell with rows whose centre has the largest product with each query."""
        return np.argmax(np.where(self.radii >= 0, queries @ self.centres.T, -np.inf), axis=1)

    def reaching(self, query: np.ndarray, floor: int) -> np.ndarray:
        """Cells that may hold a product of at least `floor`."""
        norm = np.sqrt((query**2).sum())
        most = self.centres @ query + norm * self.radii
        slack = 1e-9 * norm * (np.sqrt((self.centres**2).sum(axis=1)) + self.radii) + 1
        return np.flatnonzero((self.radii >= 0) & (most + slack >= floor))


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """`vec_id` and `vector`, each component x as floor(scale * x); null, empty or non-finite vectors are left out."""
    finite = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _search(wanted: DataFrame, parts: DataFrame, k: int, width: int, query_rows: int) -> DataFrame:
    """The best rows of each part for the queries sent there; parts that too many queries want are sent out repeatedly."""
    crowds = F.broadcast(wanted.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / query_rows).cast("int").alias("crowds"))
                         .groupBy("cell").agg(F.max("crowds").alias("crowds")))  # One row per cell.
    left = wanted.join(crowds, "cell").withColumn("crowd", F.pmod(F.xxhash64("query_id"), "crowds").cast("int"))
    right = parts.join(crowds, "cell").withColumn("crowd", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)))
    # Queries may be rows of the data; names of their own tell the columns of both sides apart.
    left = left.select("cell", "part", "crowd", "query_id", F.col("vector").alias("query"), "floor")
    right = right.select(*(F.col(c).alias(c) for c in ("cell", "part", "crowd", "vec_id", "vector")))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        names = a["query_id"].to_numpy()
        ids, scores, _ = best_products(_matrix(a["query"], width), names, _matrix(b["vector"], width), b["vec_id"].to_numpy(), k,
                                       a["floor"].to_numpy())
        found = (ids >= 0) & (scores >= a["floor"].to_numpy()[:, None])
        return pd.DataFrame({"query_id": np.repeat(names, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

    keys = ["cell", "part", "crowd"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")


def top_products(queries: DataFrame, data: DataFrame, k: int = 10, data_rows: int = 8192, query_rows: int = 16384,
                 most_cells: int = 4096) -> DataFrame:
    """The k rows of `data` with the largest inner product for each row of `queries`, all of them if fewer.

    Both have `vec_id` and an integer `vector`; shorter vectors count as filled up with zeros. A row is never its own
    neighbour. Returns `query_id`, `rank` from 1, `vec_id` and `score`, ties ranked by smaller id. A repeated data row
    can appear again, and a repeated query row is searched once. Without queries or data the result is empty.

    At most `most_cells` data rows, drawn by hash, serve as centres; every row is searched wherever they lie.
    """
    spark = data.sparkSession
    ensure_checkpoint_dir(spark)
    queries = queries.dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "vector")
    rows, width = data.select("vector").unionByName(queries.select("vector")).agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    drawn = data.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(min(most_cells, max(1, -(-rows // data_rows)))).toPandas()
    if not len(drawn):
        return queries.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    cells = Cells(np.unique(_matrix(drawn["vector"], width), axis=0).astype(np.float64))

    @F.pandas_udf("cell int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("cell", "distance"), cells.nearest(_matrix(vectors, width).astype(np.float64)), strict=True)))

    dealt = data.select("vec_id", "vector", nearest("vector").alias("near")).select("vec_id", "vector", "near.*").checkpoint()
    sizes = dealt.groupBy("cell").agg(F.max("distance").alias("radius"), F.ceil(F.count(F.lit(1)) / data_rows).cast("int").alias("parts")).toPandas()
    radii = np.full(len(cells.centres), -1.0)
    radii[sizes["cell"]] = sizes["radius"]
    filled = Cells(cells.centres, radii)
    # One row per cell.
    sizes = F.broadcast(spark.createDataFrame(sizes[["cell", "parts"]], "cell int, parts int"))
    parts = dealt.join(sizes, "cell").select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id", "vector"), "parts").cast("int").alias("part"))

    @F.pandas_udf("int")
    def first(vectors: pd.Series) -> pd.Series:
        return pd.Series(filled.first(_matrix(vectors, width).astype(np.float64)))

    @F.pandas_udf("array<int>")
    def reaching(vectors: pd.Series, floors: pd.Series) -> pd.Series:
        return pd.Series([filled.reaching(v, f) for v, f in zip(_matrix(vectors, width).astype(np.float64), floors, strict=True)])

    no_floor = F.lit(int(LOWEST)).cast("long")
    opened = queries.select("query_id", "vector", first("vector").alias("cell"), F.lit(0).alias("part"), no_floor.alias("floor")).checkpoint()
    near = _search(opened, parts, k, width, query_rows).checkpoint()
    floors = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("known"))
    others = (opened.withColumnRenamed("cell", "first").drop("part", "floor").join(floors, "query_id", "left")
              .withColumn("floor", F.coalesce("known", no_floor))
              .withColumn("cell", F.explode(reaching("vector", "floor"))).join(sizes, "cell")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .where("cell <> first or part <> 0").select("query_id", "vector", "cell", "part", "floor"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(_search(others, parts, k, width, query_rows)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
