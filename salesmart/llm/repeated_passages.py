"""Removing passages that occurred earlier in the corpus, found with suffix automata of reference shards.

A passage counts from `window` words on. Every window of that many words is named after the smallest hash among
its 6-word runs, so equal windows have equal names wherever they stand, and neighbouring windows mostly share one.
Names that occur once are dropped. For the rest, runs of windows with one name are sent, as word hashes, to the
shard of that name. There a suffix automaton of the runs seen so far is the reference, and each further run streams
through it in document order: where its matching statistics reach the threshold, the passage is a repeat.

Copies of a whole text are set aside first. A task sends equal runs once and settles their repeats itself, and runs under a name found very often are sent window by
window, each under its own hash, so a passage that most documents share burdens no single shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import WORD, bind, word_count
from salesmart.llm.words import HashIndex, mix, word_batches
from salesmart.session import ensure_checkpoint_dir

RUN_WORDS = 6
OFTEN = 2000
_PLACES = np.random.default_rng(5).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All substrings of the word sequences read so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def _new(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """State for the strings of `state` no longer than one step from `before`."""
        if self.lengths[before] + 1 == self.lengths[state]:
            return state
        clone = self._new(dict(self.steps[state]), self.links[state], self.lengths[before] + 1)
        self.links[state] = clone
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = clone
            before = self.links[before]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        state = self._new({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._split(last, word, self.steps[last][word])
        return state

    def read(self, words: list[int]) -> list[int]:
        """Add a sequence; return, for each word, the length of the longest match with earlier words that ends there."""
        matched, state, length, last = [], 0, 0, 0
        for word in words:
            while state > 0 and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            matched.append(length)
            last = self._extend(last, word)
            while state > 0 and length <= self.lengths[self.links[state]]:
                state = self.links[state]
        return matched


def _window_names(hashes: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first window, windows, name) of each run of windows named after the same place, their leftmost minimum.

    Windows are numbered by their first word. Equal windows never share a run, since each has its own minimum.
    """
    none = np.zeros(0, np.int64)
    sizes = np.diff(rows)
    if not (sizes >= window).any():
        return none, none, none, none.view(np.uint64)
    names = np.zeros(len(hashes) - RUN_WORDS + 1, np.uint64)
    for place in range(RUN_WORDS):
        names += hashes[place : len(names) + place] * _PLACES[place]
    names, reach, wanted = mix(names), 1, window - RUN_WORDS + 1
    places = np.arange(len(names))
    while reach < wanted:
        step = min(reach, wanted - reach)
        right = names[step:] < names[:-step]
        names, places = np.where(right, names[step:], names[:-step]), np.where(right, places[step:], places[:-step])
        reach += step
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - window + 1, 0))
    counts = np.bincount(owner, minlength=len(sizes))
    starts = np.arange(len(owner)) + (rows[:-1] - np.cumsum(counts) + counts)[owner]
    names, places = names[starts], places[starts]
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return owner[first], starts[first], np.diff(np.r_[first, len(owner)]), names[first]


def _names_by_document(documents: DataFrame, window: int) -> DataFrame:
    """`doc_id` and `names` of its runs; a name that a document has more often is given twice."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_batches(batch.column("text")):
                row, _, _, names = _window_names(words.hashes(), words.rows, window)
                order = np.lexsort((names, row))
                row, names = row[order], names[order]
                keep = np.ones(len(row), bool)
                keep[2:] = (names[2:] != names[:-2]) | (row[2:] != row[:-2])
                row, names = row[keep], names[keep]
                bounds = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(names.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], lists], names=["doc_id", "names"])

    return documents.select("doc_id", "text").mapInArrow(
        name, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, names array<long>")


def _range_hashes(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each range of words."""
    at = _ragged(starts, lengths)
    place = at - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=1)), _STEP))
    return mix(np.add.reduceat(hashes[at] * powers[place], np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _runs(wanted: DataFrame, window: int) -> DataFrame:
    """Runs to match: `shard`, `doc_id`, `start`, `windows` and `words`, which are null for settled repeats."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last_id = HashIndex(), None
        for batch in batches:
            ids = batch.column("doc_id")
            if not len(ids):
                continue
            # Rows with one id follow each other here; the first stands for all.
            new = np.r_[ids[0].as_py() != last_id, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)].astype(bool)
            last_id, batch = ids[-1].as_py(), batch.filter(pa.array(new))
            asked, often = (np.unique(batch.column(c).flatten().to_numpy(zero_copy_only=False)).view(np.uint64) for c in ("names", "often"))
            for first, _, words in word_batches(batch.column("text")):
                hashes = words.hashes()
                row, start, windows, names = _window_names(hashes, words.rows, window)
                keep = np.isin(names, asked)
                row, start, windows, names = row[keep], start[keep], windows[keep], names[keep]
                if not len(row):
                    continue
                single = np.isin(names, often)
                times = np.where(single, windows, 1)
                start, row, names = _ragged(start, times), np.repeat(row, times), np.repeat(names, times)
                windows, single = np.repeat(np.where(single, 1, windows), times), np.repeat(single, times)
                content = _range_hashes(hashes, start, windows + window - 1)
                names = np.where(single, content, names)
                run = mix(names ^ (content * _STEP))
                _, earliest = np.unique(run, return_index=True)
                fresh = np.zeros(len(run), bool)
                fresh[earliest] = seen.find(run[earliest]) < 0
                seen.add(run[fresh])
                # Settled repeats that follow each other in a document are one.
                follows = np.r_[False, ~fresh[1:] & ~fresh[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + windows[:-1])]
                head = np.flatnonzero(~follows)
                windows = np.add.reduceat(windows, head)
                row, start, names, fresh = row[head], start[head], names[head], fresh[head]
                sent = np.where(fresh, windows + window - 1, 0)
                bounds = np.r_[0, np.cumsum(4 * sent)].astype(np.int32)
                data = (hashes[_ragged(start, sent)] >> np.uint64(32)).astype("<u4")
                valid = pa.py_buffer(np.packbits(fresh, bitorder="little").tobytes())
                binary = pa.Array.from_buffers(pa.binary(), len(row), [valid, pa.py_buffer(bounds), pa.py_buffer(data)])
                # They need no shard and are spread by their text's last word and length.
                ends = words.rows[row + 1]
                shard = np.where(fresh, names, mix(hashes[ends - 1] + (ends - words.rows[row]).astype(np.uint64) * _STEP + start.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.view(np.int64)), batch.column("doc_id").take(pa.array(row + first)), pa.array(start - words.rows[row]),
                     pa.array(windows), binary],
                    names=["shard", "doc_id", "start", "windows", "words"])

    kind = wanted.schema["doc_id"].dataType.simpleString()
    # In document order, so that the first of equal runs in a task is the earliest.
    return wanted.sortWithinPartitions("doc_id").mapInArrow(
        cut, f"shard long, doc_id {kind}, start long, windows long, words binary")


def _repeats(runs: DataFrame, window: int) -> DataFrame:
    """`doc_id`, `first` and `last` of windows that occurred earlier; both ends belong to them."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = reference = previous = None
        waiting, seen = b"", set()
        for batch in batches:
            found: list[tuple[int, int, int]] = []

            def stream(row: int, start: int, words: bytes) -> None:
                ends = [n for n, length in enumerate(reference.read(np.frombuffer(words, "<u4").tolist())) if length >= window]
                for n, end in enumerate(ends):
                    if n == 0 or ends[n - 1] != end - 1:
                        found.append((row, start + end - window + 1, start + end - window + 1))
                    else:
                        found[-1] = (row, found[-1][1], start + end - window + 1)

            columns = [batch.column(c).to_pylist() for c in ("shard", "doc_id", "start", "windows", "words")]
            for row, (name, doc, start, windows, words) in enumerate(zip(*columns, strict=True)):
                if words is None:
                    found.append((row, start, start + windows - 1))
                elif name != shard:
                    shard, previous, waiting, seen, reference = name, (doc, start), words, {words}, None
                elif (doc, start) == previous:
                    continue
                elif words in seen:
                    found.append((row, start, start + windows - 1))
                else:
                    if reference is None:
                        reference = SuffixAutomaton()
                        reference.read(np.frombuffer(waiting, "<u4").tolist())
                    stream(row, start, words)
                    seen.add(words)
                    previous = (doc, start)
            if found:
                rows, first, last = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(first, pa.int64()),
                                                  pa.array(last, pa.int64())], names=["doc_id", "first", "last"])

    kind = runs.schema["doc_id"].dataType.simpleString()
    return (runs.repartition("shard").sortWithinPartitions("shard", "doc_id", "start")
            .mapInArrow(match, f"doc_id {kind}, first long, last long"))


def _without(text: Column, repeats: Column, n_words: Column, window: int) -> Column:
    """The text without the words that the repeated windows cover; white space behind kept words stays."""
    # Windows are in order and belong to one entry each, so what is kept lies between neighbours.
    ends = F.concat(F.transform(repeats, lambda r: r["first"]), F.array(n_words))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(repeats, lambda r: r["last"] + window))
    kept = F.filter(F.arrays_zip(starts.alias("from"), ends.alias("to")), lambda r: r["from"] < r["to"])
    pieces = F.regexp_extract_all(text, F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"))
    return bind(pieces, lambda p: F.array_join(F.flatten(F.transform(
        kept, lambda r: F.slice(p, (r["from"] + 1).cast("int"), (r["to"] - r["from"]).cast("int")))), ""))


def _copies(texts: DataFrame) -> DataFrame:
    """`doc_id` of documents whose whole text an earlier document has."""
    keyed = texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"))
    first = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    return keyed.join(first, "text_key").where("doc_id != first").select("doc_id").distinct()


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text` to documents with a unique `doc_id` and a `text`.

    Removed is every word covered by a window of `window` consecutive words whose words, unchanged, also start
    earlier: in a document with a smaller id, or further ahead in the same one. Windows are judged on the texts as
    given. A null text has no words and stays null. Rows that repeat a doc_id with the same text are judged as one
    document; a row without doc_id is kept whole and is nobody's reference. All other columns stay.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    names = _names_by_document(texts, window).select("doc_id", F.explode("names").alias("name"))
    repeated = names.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    asked = (names.join(repeated, "name").groupBy("doc_id")
             .agg(F.collect_set("name").alias("names"), F.collect_set(F.when(F.col("n") > OFTEN, F.col("name"))).alias("often")))
    copies = _copies(texts.where("text is not null")).checkpoint()
    found = _repeats(_runs(texts.join(asked.join(copies, "doc_id", "left_anti"), "doc_id"), window), window)
    repeats = found.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_repeats"))
    repeats = repeats.unionByName(copies.select(F.col("doc_id").alias("_doc_id"), F.lit(None).cast(repeats.schema["_repeats"].dataType).alias("_repeats")))
    joined = (documents.join(repeats, F.col("doc_id") == F.col("_doc_id"), "left")
              .withColumn("n_words", word_count(F.col("text"))))
    copied = F.col("_doc_id").isNotNull() & F.col("_repeats").isNull() & (F.col("n_words") >= window)
    text = F.when(copied, "").when(F.col("_repeats").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_repeats"), F.col("n_words"), window))
    return (joined.withColumn("kept_text", text).withColumn("n_removed", F.col("n_words") - word_count(F.col("kept_text")))
            .drop("_doc_id", "_repeats"))
