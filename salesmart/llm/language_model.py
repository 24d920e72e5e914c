"""Scores texts by a hashed maximum-entropy language model, beside a smoothed count of words.

The model gives each token a probability from the three words before it: alone, as a pair, and with words skipped. These
features are hashed into rows of weights. Words are factored into classes, so a token's probability is that of its class
times that of the word within it: the most frequent words have classes and weights of their own, other common words are
classed by their endings and weighed by count, and all rare and unseen words share the last class, where unseen words
take the share that discounting rare ones leaves. Probabilities of all known words and one unknown add up to one.

Words are counted over all training texts. Weights are trained by gradient steps on all of them in a few rounds: tasks start from the same
weights, learn from their own texts, and the mean of their changes is the start of the next round. Only a bounded
number of common words is sent to tasks; rare words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import HashIndex, Words, mix, word_batches
from salesmart.session import ensure_checkpoint_dir

COMMON_WORDS = 1 << 19  # At most so many words are sent to every task.
WORD_CLASSES, CLASS_WORDS, CLASSES = 32, 32, 64  # Classes of frequent words, words in each, and all classes.
RARE = CLASSES - 1
BUCKETS = 1 << 13
ROUNDS = 3
TOKENS_TOGETHER = 8192
STEP = 0.3
BLOCK_ROWS = 64
DISTINCT_HELD = 1 << 20
SMOOTHING = 0.1
_END, _START = np.uint64(1), np.uint64(2)
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _endings(words: Words) -> np.ndarray:
    """The last three bytes of each word, or fewer, as a number."""
    code = np.zeros(len(words.ends), np.int32)
    for back in range(1, 4):
        at = words.ends - back
        code = code * 256 + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0).astype(np.int32)
    return code


def count_words(documents: DataFrame) -> DataFrame:
    """`word` (hashed), `ending` and count `n` of each distinct word."""
    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, endings, counts = (np.concatenate(p) for p in zip(*parts, strict=True))
        found, first, place = np.unique(words, return_index=True, return_inverse=True)
        return found, endings[first], np.bincount(place, counts).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        send = lambda part: pa.RecordBatch.from_arrays(
            [pa.array(part[0].view(np.int64)), pa.array(part[1]), pa.array(part[2])], names=["word", "ending", "n"])
        for batch in batches:
            for _, _, words in word_batches(batch.column("text"), lower=True):
                if len(words.starts):
                    found, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
                    held.append((found, _endings(words)[first], counts))
                if sum(len(part[0]) for part in held) > 2 * DISTINCT_HELD:
                    held = [merged(held)]
                    if len(held[0][0]) > DISTINCT_HELD:
                        yield send(held.pop())
        if held:
            yield send(merged(held))

    return (documents.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Common words, most frequent first; number 0 is the end of a text, and numbers below 0 are rare words."""

    hashes: np.ndarray
    counts: np.ndarray
    base: np.ndarray  # Smoothed log10 share of each word.
    classes: np.ndarray
    within: np.ndarray  # Log share within its class, of words that are weighed by count.
    class_shares: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, endings: np.ndarray, counts: np.ndarray, texts: int, tokens: int, distinct: int) -> Vocabulary:
        order = np.lexsort((hashes, -counts))
        hashes, endings = np.r_[_END, hashes[order]], np.r_[0, endings[order]]
        counts = np.r_[texts, counts[order]]
        own = WORD_CLASSES * CLASS_WORDS
        classes = np.arange(len(counts)) // CLASS_WORDS
        kinds, place = np.unique(endings[own:], return_inverse=True)
        by_weight = np.argsort(-np.bincount(place, counts[own:], len(kinds)), kind="stable")
        rank = np.empty(len(kinds), np.int64)
        rank[by_weight] = np.arange(len(kinds))
        classes[own:] = WORD_CLASSES + np.minimum(rank, RARE - WORD_CLASSES - 1)[place]
        totals = np.bincount(classes, counts, CLASSES)
        totals[RARE] = tokens - totals.sum()
        within = np.log(np.maximum(counts, 1)) - np.log(np.maximum(totals[classes], 1))
        base = np.log10((counts + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
        used = np.bincount(classes, minlength=CLASSES) > 0
        used[RARE] = True
        # Half a token more for each class in use, so that unseen words are possible.
        shares = np.log(np.where(used, totals + 0.5, 1) / (totals + 0.5)[used].sum())
        return cls(hashes, counts, base, classes.astype(np.int16), within, np.where(used, shares, -np.inf))

    def index(self) -> HashIndex:
        found = HashIndex()
        found.add(self.hashes)
        return found


@dataclass
class Weights:
    """Weights of hashed features for classes, and for words within the classes of frequent words."""

    of_class: np.ndarray
    of_word: np.ndarray

    @classmethod
    def zeros(cls) -> Weights:
        return cls(np.zeros((BUCKETS, CLASSES), np.float32), np.zeros((BUCKETS, CLASS_WORDS), np.float32))


def token_contexts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of each token, ends of texts included, and four hashed features of the words before it."""
    n_rows, rows = len(words.rows) - 1, np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    tokens = np.full(len(rows) + n_rows, _END)
    tokens[np.arange(len(rows)) + rows] = words.hashes()
    owner = np.repeat(np.arange(n_rows), np.diff(words.rows) + 1)
    place = np.arange(len(tokens)) - (words.rows[:-1] + np.arange(n_rows))[owner]
    before = [np.where(place >= back, np.roll(tokens, back), _START) for back in (1, 2, 3)]
    features = np.stack([before[0] * _FACTORS[0], before[0] * _FACTORS[1] + before[1], before[1] * _FACTORS[2],
                         before[2] * _FACTORS[3]])
    return tokens, owner, mix(features)


class Model:
    """A vocabulary with its weights; `learn` changes the weights, `log_shares` only reads them."""

    def __init__(self, vocabulary: Vocabulary, weights: Weights):
        self.words, self.weights = vocabulary, weights
        own = vocabulary.counts[: WORD_CLASSES * CLASS_WORDS]
        filled = np.full(WORD_CLASSES * CLASS_WORDS, -np.inf, np.float32)
        filled[: len(own)] = np.log(np.maximum(own, 1))
        self.word_bias = filled.reshape(WORD_CLASSES, CLASS_WORDS)
        self.class_bias = vocabulary.class_shares.astype(np.float32)

    def _softmax(self, table: np.ndarray, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        scores = np.take(table, rows[0], axis=0)
        for more in rows[1:]:
            scores += np.take(table, more, axis=0)
        scores += bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _parts(self, numbers: np.ndarray, features: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For the classes, then for words within them: (tokens, table, its rows, wanted column, probabilities)."""
        classes = np.where(numbers >= 0, self.words.classes[numbers], RARE).astype(np.int64)
        rows = (features & np.uint64(BUCKETS - 1)).astype(np.int64)
        everything = np.arange(len(numbers))
        yield everything, self.weights.of_class, rows, classes, self._softmax(self.weights.of_class, rows, self.class_bias)
        own = np.flatnonzero(classes < WORD_CLASSES)
        if len(own):
            inside = classes[own]
            hashed = (features[:, own] >> np.uint64(20)) + inside.astype(np.uint64) * _FACTORS[4]
            rows = (hashed >> np.uint64(16) & np.uint64(BUCKETS - 1)).astype(np.int64)
            yield (own, self.weights.of_word, rows, numbers[own] % CLASS_WORDS,
                   self._softmax(self.weights.of_word, rows, self.word_bias[inside]))

    def log_shares(self, numbers: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Natural log of each token's probability; for rare words only that of their class."""
        total = np.where(numbers >= 0, self.words.within[numbers], 0.0)
        total[(numbers >= 0) & (numbers < WORD_CLASSES * CLASS_WORDS)] = 0
        for tokens, _, _, wanted, shares in self._parts(numbers, features):
            total[tokens] += np.log(np.maximum(shares[np.arange(len(tokens)), wanted], 1e-30))
        return total

    def gradients(self, numbers: np.ndarray, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(table, its rows per feature, gradient of the log probability by scores) for classes and for words."""
        for tokens, table, rows, wanted, shares in self._parts(numbers, features):
            np.negative(shares, out=shares)
            shares[np.arange(len(tokens)), wanted] += 1
            yield table, rows, shares

    def learn(self, numbers: np.ndarray, features: np.ndarray, squares: dict[int, np.ndarray], turn: int) -> None:
        """One step up the gradient for every second feature in `turn`; rows that changed much before change less."""
        for table, rows, gradient in self.gradients(numbers, features):
            seen = squares.setdefault(id(table), np.full(len(table), 1e-6, np.float32))
            for feature in rows[turn % 2 :: 2].astype(np.uint16):
                order = np.argsort(feature, kind="stable")
                ordered = feature[order]
                starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                change, changed = np.add.reduceat(np.take(gradient, order, axis=0), starts, axis=0), ordered[starts]
                seen[changed] += np.einsum("ij,ij->i", change, change)
                table[changed] += STEP * change / np.sqrt(seen[changed])[:, None]


def _train(documents: DataFrame, vocabulary: Vocabulary, rounds: int) -> Weights:
    """Weights after `rounds` rounds, in which each document takes part once."""
    weights = Weights.zeros()
    for turn in range(rounds):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = Model(vocabulary, Weights(start.of_class.copy(), start.of_word.copy()))
            index, squares, learned = vocabulary.index(), {}, False
            for batch in batches:
                for _, _, words in word_batches(batch.column("text"), lower=True):
                    tokens, _, features = token_contexts(words)
                    numbers, learned = index.find(tokens), True
                    for step, first in enumerate(range(0, len(tokens), TOKENS_TOGETHER)):
                        part = slice(first, first + TOKENS_TOGETHER)
                        model.learn(numbers[part], features[:, part], squares, step)
            if learned:
                change = np.hstack([model.weights.of_class - start.of_class, model.weights.of_word - start.of_word]).astype(np.float16)
                blocks = range(0, BUCKETS, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b // BLOCK_ROWS for b in blocks]), pa.array([change[b : b + BLOCK_ROWS].tobytes() for b in blocks])],
                    names=["block", "change"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for block, change in zip(batch.column("block").to_pylist(), batch.column("change"), strict=True):
                    entry = sums.setdefault(block, [0, 0.0])
                    entry[0] += 1
                    entry[1] = entry[1] + np.frombuffer(change.as_buffer(), np.float16).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int64()), pa.array([(total / n).tobytes() for n, total in sums.values()], pa.binary())],
                names=["block", "change"])

        share = documents.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        changes = (share.mapInArrow(learn, "block long, change binary").repartition("block")
                   .mapInArrow(average, "block long, change binary").toArrow())
        both = np.hstack([start.of_class, start.of_word])
        for block, change in zip(changes.column("block").to_pylist(), changes.column("change").to_pylist(), strict=True):
            both[block * BLOCK_ROWS : (block + 1) * BLOCK_ROWS] += np.frombuffer(change, np.float32).reshape(BLOCK_ROWS, -1)
        weights = Weights(np.ascontiguousarray(both[:, :CLASSES]), np.ascontiguousarray(both[:, CLASSES:]))
    return weights


def _score_common(documents: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Each document with its figures as far as common words go, and its `rare` words with their number of `times`."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, index = Model(vocabulary, weights), vocabulary.index()
        for batch in batches:
            for first, last, words in word_batches(batch.column("text"), lower=True):
                tokens, owner, features = token_contexts(words)
                numbers = index.find(tokens)
                shares = np.concatenate([model.log_shares(numbers[at : at + TOKENS_TOGETHER], features[:, at : at + TOKENS_TOGETHER])
                                         for at in range(0, len(tokens), TOKENS_TOGETHER)])
                common, size = numbers >= 0, last - first
                known = common & (vocabulary.counts[numbers] > 0)
                # Rare words by row: sorted by hash, then stably by row.
                rare = np.flatnonzero(~common)
                rare = rare[np.lexsort((tokens[rare], owner[rare]))]
                new = np.flatnonzero(np.r_[True, (tokens[rare[1:]] != tokens[rare[:-1]]) | (owner[rare[1:]] != owner[rare[:-1]])][: len(rare)])
                ends = np.searchsorted(owner[rare[new]], np.arange(size + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(np.bincount(owner, minlength=size)),
                     pa.array(np.bincount(owner, known, size).astype(np.int64)),
                     pa.array(np.bincount(owner, np.where(common, vocabulary.base[numbers], 0), size)),
                     pa.array(np.bincount(owner, shares, size) / np.log(10)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare[new]].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.diff(np.r_[new, len(rare)]).astype(np.int32)))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "times"])

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, "
               "score double, rare array<long>, times array<int>")


def score_texts(documents: DataFrame, training: DataFrame, rounds: int = ROUNDS, common_words: int = COMMON_WORDS) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every document with a `doc_id` and `text`.

    Tokens are words, A-Z lower-cased, and one end for each text. `n_known` of them occur in the training texts, which
    hold `train_tokens`. `base_score` is the log10 probability of the tokens by their smoothed counts, `score` that by the
    model. A null text counts as an empty one, with an end only. Rows that repeat a `doc_id` are scored each. Without
    training texts all words are one unknown word. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counted = count_words(training).checkpoint()
    texts = training.count()
    # Counts by size, in steps of an eighth of a doubling; words from the step on that still fits are common.
    steps = (counted.groupBy(F.floor(8 * F.log2("n")).alias("step"))
             .agg(F.min("n").alias("least"), F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("step")).collect())
    distinct, tokens = sum(s["words"] for s in steps) + (texts > 0), sum(s["tokens"] for s in steps) + texts
    least, held = None, 0
    for step in steps:
        held += step["words"]
        if held > common_words or step["least"] < 2:
            break
        least = step["least"]
    is_common = F.col("n") >= least if least else F.lit(False)
    common = counted.where(is_common).toArrow()
    vocabulary = Vocabulary.build(*(common.column(c).to_numpy() if c != "word" else common.column(c).to_numpy().view(np.uint64)
                                    for c in ("word", "ending", "n")), texts, tokens, distinct)
    weights = _train(training, vocabulary, rounds)
    scored = _score_common(documents, vocabulary, weights).checkpoint()
    scored = scored.withColumn("_place", F.monotonically_increasing_id())

    once, twice = (next((s["words"] for s in steps if s["least"] == n), 0) for n in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    rare_words, rare_tokens = distinct - len(vocabulary.counts) + (texts == 0), tokens - int(vocabulary.counts.sum())
    n = F.coalesce("n", F.lit(0))
    share: Column = F.lit(1.0)
    if rare_words > 0:
        share = F.when(n > 0, (n - discount) / rare_tokens).otherwise(discount * rare_words / rare_tokens)
    listed = scored.select("_place", F.explode(F.arrays_zip("rare", "times")).alias("found")).select(
        "_place", F.col("found.rare").alias("word"), F.col("found.times").alias("times"))
    rest = (listed.join(counted.where(~is_common).select("word", "n"), "word", "left").groupBy("_place").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10((n + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))).alias("_base"),
        F.sum(F.col("times") * F.log10(share)).alias("_score")))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.drop("rare", "times").join(rest, "_place", "left").select(
        "doc_id", "n_tokens", added("n_known", "_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        added("base_score", "_base"), added("score", "_score"))
