"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter, and their usual form.

Two such words agree before and after the place where they differ, so they agree in their first or in their second half.
Words are dealt by halves; a half that very many words share is cut further, until at most two letters may differ. Each
group is a sorted list, and a word's edit matrix is computed along the list: neighbours with a common prefix share the
matrix rows of that prefix, and a range of the list is passed over as soon as its prefix is more than one edit away.
Only three cells of a row can hold a value of 0 or 1, so a row is a band of three cells. All words of a group walk
down the list at the same time, one letter deeper each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side
from salesmart.session import ensure_checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUP_WORDS = 20_000  # Larger groups are cut at the middle of the part that may differ.
ROWS_TOGETHER, CELLS_TOGETHER = 1 << 16, 1 << 22
KEY = ["size", "before", "after"]


def document_words(documents: DataFrame) -> DataFrame:
    """`doc_id` and `word` for each run of Latin letters in a `text`, with A-Z lower-cased; a null text has none."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({LETTERS})"))).alias("word"))


class SortedLists:
    """Groups of words laid end to end, each sorted, with the ranges of words that share a prefix at each depth.

    `groups` numbers each row's group from 0, and `letters` has a row of code points for each word, filled with zeros.
    """

    def __init__(self, groups: np.ndarray, letters: np.ndarray, lengths: np.ndarray):
        self.groups, self.letters, self.lengths = groups, letters, lengths
        differs = np.r_[True, groups[1:] != groups[:-1]]
        owner, parents = groups, int(groups[-1]) + 1
        # Per depth: first word and last letter of each range, and where the ranges within each shorter prefix begin.
        self.firsts, self.last_letters, self.within = [], [], []
        for depth in range(letters.shape[1]):
            differs[1:] |= letters[1:, depth] != letters[:-1, depth]
            starts = np.flatnonzero(differs & (lengths > depth))
            self.firsts.append(starts)
            self.last_letters.append(letters[starts, depth])
            self.within.append(np.searchsorted(owner[starts], np.arange(parents + 1)))
            # Words that have ended keep the number before them, so that numbers stay sorted.
            owner, parents = np.searchsorted(starts, np.arange(len(groups)), "right") - 1, len(starts)

    def one_edit_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, other row) of one group at an edit distance of exactly one, both ways round."""
        width = self.letters.shape[1]
        padded = np.pad(self.letters, ((0, 0), (1, 3)))
        query, node = np.arange(len(self.groups)), self.groups
        # Edits from the prefix reached in the list to the word's prefixes one letter shorter, equally long and one longer.
        shorter, even, longer = (np.full(len(query), v, np.int8) for v in (2, 0, 1))
        left, right = [], []
        for depth in range(width):
            low = self.within[depth][node]
            fan = self.within[depth][node + 1] - low
            at = np.repeat(np.arange(len(node)), fan)
            node = np.arange(len(at)) - np.repeat(np.cumsum(fan) - fan, fan) + low[at]
            query, letter = query[at], self.last_letters[depth][node]
            cost = [(padded[query, depth + n] != letter).astype(np.int8) for n in range(3)]
            new_shorter = np.minimum(shorter[at] + cost[0], even[at] + 1)
            new_even = np.minimum(np.minimum(even[at] + cost[1], longer[at] + 1), new_shorter + 1)
            new_longer = np.minimum(longer[at] + cost[2], new_even + 1)
            near = np.minimum(np.minimum(new_shorter, new_even), new_longer) <= 1
            query, node = query[near], node[near]
            shorter, even, longer = (np.minimum(v[near], 2) for v in (new_shorter, new_even, new_longer))
            # The first word of a range is the only one that can end with its prefix.
            word = self.firsts[depth][node]
            gap = self.lengths[query] - depth - 1
            edits = np.select([gap == -1, gap == 0, gap == 1], [shorter, even, longer], 2)
            hit = (self.lengths[word] == depth + 1) & (edits == 1)
            left.append(query[hit])
            right.append(word[hit])
        return np.concatenate(left), np.concatenate(right)


def _group_starts(rows: pa.Table) -> np.ndarray:
    """First row of each group of sorted rows."""
    changed = np.zeros(rows.num_rows, bool)
    changed[:1] = True
    for name in KEY:
        column = rows.column(name)
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return np.flatnonzero(changed)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete groups of a sorted partition that fit into a matrix, with each row's group numbered from 0."""
    def cut(rows: pa.Table, starts: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
        bounds, sizes = np.r_[starts, rows.num_rows], rows.column("size").to_numpy()
        first = 0
        while first < len(starts):
            last = first + 1
            # Rows are sorted by size, so the last group of a run is the widest.
            while last < len(starts) and (bounds[last + 1] - bounds[first]) * int(sizes[bounds[last]]) <= CELLS_TOGETHER:
                last += 1
            part = bounds[first : last + 1]
            yield rows.slice(part[0], part[-1] - part[0]), np.repeat(np.arange(last - first), np.diff(part))
            first = last

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_TOGETHER:
            rows = pa.Table.from_batches(held).combine_chunks()
            starts = _group_starts(rows)
            yield from cut(rows.slice(0, starts[-1]), starts[:-1])
            held = rows.slice(starts[-1]).to_batches()
    if any(b.num_rows for b in held):
        rows = pa.Table.from_batches(held).combine_chunks()
        yield from cut(rows, _group_starts(rows))


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a group: how many others are one edit away, and the most frequent of them."""
    for rows, groups in _whole_groups(batches):
        middles = np.array(rows.column("middle").to_pylist())
        letters = middles.view(np.uint32).reshape(len(middles), -1)
        lengths = pc.utf8_length(rows.column("middle")).to_numpy().astype(np.int64)
        open_letters = rows.column("size").to_numpy() - sum(pc.utf8_length(rows.column(c)).to_numpy() for c in ("before", "after"))
        word, near = SortedLists(groups, letters, lengths).one_edit_pairs()
        # Two words that are both longer meet in the group for their own size, and two that differ where the next
        # part begins meet there.
        agree = (letters[word] != letters[near]).argmax(axis=1)
        last_part = pc.equal(rows.column("after"), "").to_numpy()
        own = (np.minimum(lengths[word], lengths[near]) == open_letters[word]) & ((agree < open_letters[word]) | last_part[word])
        word, near = word[own], near[own]
        n = rows.column("n").to_numpy()
        whole = pc.binary_join_element_wise(*(rows.column(c).combine_chunks() for c in ("before", "middle", "after")), "")
        # Rows are sorted by their middle; with what follows it, a longer one may come first.
        place = np.empty(len(whole), np.int64)
        place[pc.sort_indices(whole).to_numpy()] = np.arange(len(whole))
        order = np.lexsort((place[near], -n[near], word))
        word, near = word[order], near[order]
        found, first, counts = np.unique(word, return_index=True, return_counts=True)
        best = near[first]
        yield pa.RecordBatch.from_arrays(
            [whole.take(pa.array(found)), pa.array(counts), pa.array(n[best]), whole.take(pa.array(best))],
            names=["word", "n_near", "form_n", "form"])


def _cut(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the second half of the letters that may differ left open."""
    width = F.col("size") - F.length("before") - F.length("after")
    half = F.floor(width / 2).cast("int")
    rest = F.length("middle") - (width - half)
    first = F.struct("before", F.substring("middle", F.lit(1), rest).alias("middle"),
                     F.concat(F.substring("middle", rest + 1, width), "after").alias("after"))
    second = F.struct(F.concat("before", F.substring("middle", F.lit(1), half)).alias("before"),
                      F.substring("middle", half + 1, width + 1).alias("middle"), F.col("after"))
    return rows.select("size", "n", F.inline(F.array(first, second)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """`word`, `n_near`, `form` and `form_n` of every `word` with a near one, from distinct words and their counts `n`.

    Near words differ by one inserted, deleted or replaced code point; `form` is the one with the largest `n`, of equal
    ones the first in code-point order, and `form_n` its count.
    """
    ensure_checkpoint_dir(vocabulary.sparkSession)
    # Pairs are sought by the length of their shorter word, which is a word's own length or one less.
    length = F.length("word")
    whole = vocabulary.select(F.explode(F.array(length, length - 1)).alias("size"), "n", F.lit("").alias("before"),
                              F.col("word").alias("middle"), F.lit("").alias("after")).where("size > 0")
    done, rows = [], _cut(whole).checkpoint()
    while True:
        width = F.col("size") - F.length("before") - F.length("after")
        crowded = rows.groupBy(KEY).agg(F.count("*").alias("members")).where((F.col("members") > GROUP_WORDS) & (width > 1)).select(KEY).checkpoint()
        if crowded.isEmpty():
            break
        crowded = small_side(crowded)
        done.append(rows.join(crowded, KEY, "left_anti"))
        rows = _cut(rows.join(crowded, KEY, "left_semi")).checkpoint()
    grouped = reduce(DataFrame.unionByName, done, rows)
    parts = (grouped.repartition(*KEY).sortWithinPartitions(*KEY, "middle")
             .mapInArrow(_near_in_groups, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct(-F.col("form_n"), F.col("form")))
    return (parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and the `root` that following `form` from word to word ends at; each round doubles the steps taken."""
    steps, moved = forms.select("word", F.col("form").alias("root")).checkpoint(), True
    while moved:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = not steps.where("moved").isEmpty()
        steps = steps.drop("moved")
    return steps


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word` of a table with a row per occurrence.

    Words of at least `min_letters` code points that occur `min_count` times or more are compared. A word's form is the
    most frequent word one edit away, if that occurs at least `dominance` times as often; else it is null. `root` is the
    word at which forms end. Null words are left out; without words the result is empty; other columns are ignored.
    """
    if dominance < 2:
        raise ValueError("forms must be at least twice as frequent as their variants, or they could lead in a circle")
    ensure_checkpoint_dir(words.sparkSession)
    counted = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_count).checkpoint())
    usual = F.col("form_n") >= dominance * F.col("n")
    judged = (counted.join(near_words(counted), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"),
                      F.when(usual, F.col("form_n")).alias("form_n")).checkpoint())
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
