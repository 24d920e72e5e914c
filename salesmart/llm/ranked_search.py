"""Ranked lexical search: the documents that score highest for each query item, by dense matrix products.

A document's impact for a term depends on the term's count and the document's length, an item weighs its terms by how
few documents hold them, and a score is the sum of products over the item's terms. Blocks of items keep a compact
vocabulary of their own terms; tiles of it are laid out as matrices of weights, multiplied with matrices of impacts of
blocks of documents. All factors are whole numbers and a tile has so few terms that sums stay below 2**53, so float64
holds them exactly; sums of several tiles are added as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import Words, find_words, row_slices, text_buffers
from salesmart.session import ensure_checkpoint_dir

PAIRS_TOGETHER = 1 << 20  # Pairs of item and term that one pass over the documents serves.
ITEMS_IN_TILE = 256
TERMS_IN_TILE = 4096
DOCUMENTS_IN_TILE = 1024
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = np.full(256, 32, np.uint8)
_TERM_BYTES[128:] = np.arange(128, 256)
_TERM_BYTES[48:58] = np.arange(48, 58)
_TERM_BYTES[65:91] = _TERM_BYTES[97:123] = np.arange(97, 123)


def term_batches(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, terms) for consecutive runs of rows of a string column."""
    data, bounds = text_buffers(column)
    for first, last in row_slices(bounds):
        part = _TERM_BYTES[data[bounds[first] : bounds[last]]]
        yield first, last, find_words(part, bounds[first : last + 1] - bounds[first])


def _rows_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))


def _item_terms(items: DataFrame) -> DataFrame:
    """Distinct pairs of `item_id` and hashed `term`."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in term_batches(batch.column("text")):
                ids = batch.column("item_id")[first:last].take(pa.array(_rows_of(words)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.hashes().view(np.int64))], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(hashed, f"item_id {kind}, term long").distinct()


def _term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """`doc_id`, `n_terms`, and the `terms` of the sorted vocabulary in each document, by number, with their `counts`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in term_batches(batch.column("text")):
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                keys, counts = np.unique(_rows_of(words)[hit] * len(vocabulary) + at[hit], return_counts=True)
                ends = np.searchsorted(keys, np.arange(last - first + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                         for values in (keys % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], pa.array(np.diff(words.rows)), *lists],
                                                 names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class ItemTiles:
    """Items in blocks, each with its compact vocabulary in tiles; `weights` holds a whole number for each term."""

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = np.lexsort((terms, items))
        self.weights, self.blocks = weights, []
        items, terms = items[order], terms[order]
        for low in range(0, int(items[-1]) + 1 if len(items) else 0, ITEMS_IN_TILE):
            rows = slice(*np.searchsorted(items, [low, low + ITEMS_IN_TILE]))
            self.blocks.append((low, items[rows] - low, terms[rows]))

    def scores(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_rows: int) -> Iterator[tuple[int, np.ndarray]]:
        """(first item, scores by document row and item) of each block, for the impacts of (row, term) pairs."""
        present = np.unique(terms)
        for low, items, wanted in self.blocks:
            used = np.intersect1d(wanted, present)
            total = np.zeros((n_rows, ITEMS_IN_TILE), np.int64)
            for first in range(0, len(used), TERMS_IN_TILE):
                tile = used[first : first + TERMS_IN_TILE]
                left, right = np.zeros((n_rows, len(tile))), np.zeros((len(tile), ITEMS_IN_TILE))
                for matrix, keys, others, values in ((left.T, terms, rows, impacts), (right, wanted, items, self.weights[wanted])):
                    at = np.minimum(np.searchsorted(tile, keys), len(tile) - 1)
                    hit = tile[at] == keys
                    matrix[at[hit], others[hit]] = values[hit]
                total += (left @ right).astype(np.int64)
            yield low, total


class BestRows:
    """The `k` highest scores of each item so far; of equal scores those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.least = k, np.ones(0, np.int64)
        self.items = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, low: int, scores: np.ndarray, ids: np.ndarray) -> None:
        high = low + scores.shape[1]
        if high > len(self.least):
            self.least = np.r_[self.least, np.ones(high - len(self.least), np.int64)]
        rows, columns = np.nonzero(scores >= self.least[low:high])
        if not len(rows):
            return
        items, found = np.r_[self.items, columns + low], np.r_[self.scores, scores[rows, columns]]
        all_ids = np.r_[self.ids, ids[rows]]
        order = np.lexsort((all_ids, -found, items))
        items = items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        keep = place < self.k
        last = place == self.k - 1
        self.least[items[last]] = found[order][last]
        self.items, self.scores, self.ids = items[keep], found[order[keep]], all_ids[order[keep]]


def _best_of_partitions(counted: DataFrame, tiles: ItemTiles, item_ids: pa.Array, n_documents: int, n_terms: int, k: int, kind: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(k)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_IN_TILE):
                part = batch.slice(first, DOCUMENTS_IN_TILE)
                ids, lengths = (part.column(c).to_numpy() for c in ("doc_id", "n_terms"))
                terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                rows = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                damping = 10 + 90 * lengths * n_documents // n_terms
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * damping[rows])
                for low, scores in tiles.scores(rows, terms, impacts, len(ids)):
                    best.add(low, scores, ids)
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(best.items)), pa.array(best.ids), pa.array(best.scores)],
                                         names=["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def rank_documents(items: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """`item_id`, `rank` (from 1), `doc_id` and `score` of the `k` documents with the highest scores above 0 of each item.

    `items` have an `item_id` and a `text`, `documents` an integer `doc_id` and a `text`; other columns are ignored. A
    term held by df of the N documents that have terms weighs floor(1000 * ln((2N + 2) / (2df + 1))); its impact rises
    with its count and falls with the document's length. Equal scores rank by `doc_id`. Null and empty texts have no
    terms; rows that repeat an item_id (or lack one) are one item with the terms of all of them; documents without an
    id are left out, and rows that repeat a doc_id rank as documents of their own. Items are
    taken to the tasks in bounded portions, with one pass over the documents each.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    pairs, kind = _item_terms(items).checkpoint(), items.schema["item_id"].dataType.simpleString()
    portions, found = -(-pairs.count() // PAIRS_TOGETHER), []
    for portion in range(portions):
        chosen = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        coded = chosen.column("item_id").combine_chunks().dictionary_encode("encode")
        vocabulary, terms = np.unique(chosen.column("term").to_numpy().view(np.uint64), return_inverse=True)
        counted = _term_counts(documents, vocabulary).checkpoint()
        n_documents, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
        rarity = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("df") + 1))).cast("long")
        weighed = holders.select("term", rarity.alias("weight")).toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        weights[weighed.column("term").to_numpy()] = weighed.column("weight").to_numpy()
        tiles = ItemTiles(coded.indices.to_numpy().astype(np.int64), terms, weights)
        found.append(_best_of_partitions(counted, tiles, coded.dictionary, n_documents, n_terms, k, kind))
    if not found:
        found = [spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
