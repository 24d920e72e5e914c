"""Near duplicates among whole texts by b-bit MinHash, confirmed on full shingle sets.

Texts with the same set of word shingles form one class and are compared once. Each class has 1024 minima; runs of
the first 256 are the bands that bring candidates together, and two mixed bits of each are kept, packed, to estimate
similarities by counting equal bits, corrected for bits that agree by chance. In every bucket of a band only one
leader is compared with the rest: the class that shares most buckets, which in a group of edited copies is the
text they stem from. Only where a bucket still holds several components are their members compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import mix, row_slices, text_buffers, word_batches
from salesmart.operators.graph import connected_components
from salesmart.session import ensure_checkpoint_dir

MINIMA = 1024
BANDED = 256  # Minima that form bands; all of them serve the estimate.
LOW_BITS = 0x5555555555555555
MISSED = 1e-4  # Largest chance that a pair just at the threshold shares no band.
_SPREAD = np.random.default_rng(11)
_FACTORS = _SPREAD.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _SPREAD.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_PLACES = _SPREAD.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(similarity: float) -> int:
    """Most minima per band with which a pair at this similarity is still found almost surely."""
    return max(r for r in range(1, 33) if r == 1 or (1 - similarity**r) ** (BANDED // r) <= MISSED)


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the `width`-word shingles of each row; a shorter text is one shingle."""
    if len(hashes) >= width:
        rolled = np.zeros(len(hashes) - width + 1, np.uint64)
        for place in range(width):
            rolled += hashes[place : len(hashes) - width + 1 + place] * _PLACES[place]
        rolled = mix(rolled)
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if last - first >= width:
            found = np.sort(rolled[first : last - width + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif last > first:
            yield mix((hashes[first:last] * _PLACES[: last - first]).sum(keepdims=True) + np.uint64(last - first))
        else:
            yield hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The 1024 smallest values of a shingle set, each under a permutation of its own."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(low), 64):
        block = low[first : first + 64, None] * _FACTORS
        block += _SHIFTS
        np.minimum(best, block.min(axis=0), out=best)
    return best


def signatures(documents: DataFrame, width: int, rows_per_band: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_key`, `bits` (two mixed bits of each minimum, packed) and `bands` (one hash each) of every document."""
    bands = BANDED // rows_per_band

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_batches(batch.column("text"), lower=True):
                sizes, keys, best = np.empty(last - first, np.int64), np.empty(last - first, np.uint64), []
                for n, shingles in enumerate(shingle_sets(words.hashes(), words.rows, width)):
                    sizes[n], keys[n] = len(shingles), mix(shingles ^ _PLACES[0]).sum()
                    best.append(minima(shingles))
                values = np.array(best)
                # Low bits of unmixed minima agree under every permutation at once if those of the shingles do.
                low = (mix(values.astype(np.uint64)) & np.uint64(3)).astype(np.uint8).reshape(len(best), MINIMA // 4, 4)
                packed = (low << np.array([0, 2, 4, 6], np.uint8)).sum(axis=2, dtype=np.uint8).view(np.int64)
                banded = values[:, : bands * rows_per_band].reshape(len(best), bands, rows_per_band).astype(np.uint64)
                hashed = mix((banded * _PLACES[:rows_per_band]).sum(axis=2) + np.arange(bands, dtype=np.uint64) * _PLACES[63])
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(v).view(np.int64).ravel()), v.shape[1])
                         .cast(pa.list_(pa.int64())) for v in (packed, hashed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(sizes), pa.array(keys.view(np.int64)), *lists],
                    names=["doc_id", "n_shingles", "set_key", "bits", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key long, bits array<long>, bands array<long>")


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity from packed two-bit minima; a quarter of unequal ones agree by chance."""
    differing = F.aggregate(F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b)), F.lit(0), lambda n, x: n + F.bit_count(
        x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(LOW_BITS))))
    return (0.75 - differing / MINIMA) / 0.75


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs (`src`, `dst`) whose full shingle sets share at least `percent` percent of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = sum(np.diff(text_buffers(whole.column(name))[1]) for name in ("src_text", "dst_text"))
            # Only a few pairs' shingles are held at once.
            for first, last in row_slices(np.r_[0, np.cumsum(sizes)]):
                batch = whole.slice(first, last - first)
                sides = [[s for _, _, words in word_batches(batch.column(name), lower=True)
                          for s in shingle_sets(words.hashes(), words.rows, width)] for name in ("src_text", "dst_text")]
                keep = np.zeros(batch.num_rows, bool)
                for n, (a, b) in enumerate(zip(*sides, strict=True)):
                    merged = np.sort(np.concatenate([a, b]), kind="stable")
                    both = int((merged[1:] == merged[:-1]).sum())
                    keep[n] = 100 * both >= percent * (len(a) + len(b) - both)
                yield batch.select(["src", "dst"]).filter(pa.array(keep))

    kind = pairs.schema["src"].dataType.simpleString()
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"{name}_text"))
    return pairs.join(side("dst"), "dst").join(side("src"), "src").select("src", "dst", "src_text", "dst_text").mapInArrow(
        compare, f"src {kind}, dst {kind}")


def _largest_of_mixed(parts: DataFrame) -> DataFrame:
    """The `largest` component of each bucket with several, by `n`; of equally large ones that with the greatest id.

    Both sides of a join compute this, so it must not depend on the order of rows.
    """
    return (parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("top"))
            .where("parts > 1").select("bucket", F.col("top.component").alias("largest")))


def near_duplicate_groups(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of every document with a `doc_id` and a `text`.

    Two documents are linked when their sets of `width`-word shingles, A-Z lower-cased, share at least `percent` percent
    of their union. `component_id` is the smallest id that links lead to, and `kept` says that it is the document's own.
    A text shorter than a shingle is one; a null text or one without words is linked with nothing. Rows that repeat
    a doc_id are one document. Pairs just at the threshold are missed with a chance of 1 in 10,000 at most.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    signed = signatures(documents, width, band_rows(percent / 100)).checkpoint()
    classes = (signed.where("n_shingles > 0").groupBy("set_key", "n_shingles")
               .agg(F.min("doc_id").alias("node"), F.first("bits").alias("bits"), F.first("bands").alias("bands")))
    placed = classes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    member = placed.join(shared, "bucket").checkpoint()
    facts = classes.select("node", "n_shingles", "bits", "bands").join(member.select("node").distinct(), "node").checkpoint()
    weight = member.groupBy("node").agg(F.sum("members").alias("weight"))
    leader = (member.join(weight, "node").groupBy("bucket")
              .agg(F.min(F.struct((-F.col("weight")).alias("below"), "node")).alias("top")).select("bucket", F.col("top.node").alias("leader")))
    pairs = (member.join(leader, "bucket").where("node != leader")
             .select(F.least("node", "leader").alias("src"), F.greatest("node", "leader").alias("dst")).distinct())

    chance = 0.25 + 0.75 * percent / 100
    least = percent / 100 - 5 * (chance * (1 - chance) / MINIMA) ** 0.5 / 0.75

    def likely(a: str, b: str) -> Column:
        sizes = [F.col(f"{side}.n_shingles") for side in (a, b)]
        return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                & (estimated_similarity(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= least))

    candidates = (pairs.join(facts.alias("a"), F.col("src") == F.col("a.node")).join(facts.alias("b"), F.col("dst") == F.col("b.node"))
                  .where(likely("a", "b")).select("src", "dst").checkpoint())
    involved = facts.select("node")
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(involved, "node").checkpoint()
    links = _confirmed(candidates, texts, percent, width).checkpoint()
    groups = connected_components(involved, links)

    # Buckets that still hold several components: all but the largest are compared with everything in the bucket.
    grouped = member.select("bucket", "node").join(groups, "node")
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    open_rows = grouped.join(_largest_of_mixed(parts), "bucket").join(facts, "node")
    a, b = open_rows.where("component != largest").alias("a"), open_rows.alias("b")
    # A pair is compared in the first bucket that it shares, and once where neither is of the largest component.
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    first_shared = F.element_at(F.array_intersect("a.bands", "b.bands"), 1) == F.col("a.bucket")
    across = (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
                     & once & likely("a", "b") & first_shared)
              .select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()
              .join(candidates, ["src", "dst"], "left_anti").checkpoint())
    if not across.isEmpty():
        groups = connected_components(involved, links.unionByName(_confirmed(across, texts, percent, width)))

    named = (classes.select("set_key", "n_shingles", "node").join(groups, "node", "left")
             .select("set_key", "n_shingles", F.coalesce("component", "node").alias("component")))
    return (signed.select("doc_id", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
