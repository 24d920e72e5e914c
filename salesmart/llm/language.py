"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads words as byte sequences from both ends, labels every byte position with a language and is trained
in numpy by backpropagation through time. A document's probabilities pool the log probabilities of all positions of
all its words. Equal words give equal labels, so each different word is read once per task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import HashIndex, Words, find_words, text_buffers, word_batches

UNDETERMINED = "und"
CHUNK = 24  # Longer words are read in chunks of this many bytes.
REMEMBERED_WORDS = 2_000_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of both directions: input table, recurrent weights, and the layer that labels each position."""

    labels: tuple[str, ...]
    table: np.ndarray  # (2, 257, 3 * units), the last row for padding
    gates: np.ndarray  # (2, units, 2 * units)
    candidate: np.ndarray  # (2, units, units)
    out: np.ndarray  # (2 * units, labels)
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.table, self.gates, self.candidate, self.out, self.bias]

    @staticmethod
    def fresh(labels: tuple[str, ...], units: int, seed: int = 3) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) * (0.5 / np.sqrt(units))).astype(np.float32)
        return ByteNetwork(labels, normal(2, 257, 3 * units), normal(2, units, 2 * units), normal(2, units, units),
                           normal(2 * units, len(labels)), np.zeros(len(labels), np.float32))

    def _read(self, side: int, symbols: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step; a masked step keeps the state."""
        units = self.candidate.shape[1]
        state = np.zeros((symbols.shape[1], units), np.float32)
        states = np.empty((*symbols.shape, units), np.float32)
        for step in range(len(symbols)):
            given = self.table[side][symbols[step]]
            gate = _sigmoid(given[:, : 2 * units] + state @ self.gates[side])
            update, reset = gate[:, :units], gate[:, units:]
            proposed = np.tanh(given[:, 2 * units:] + (reset * state) @ self.candidate[side])
            update = update * mask[step][:, None]
            if trace is not None:
                trace.append((state, gate, proposed, update))
            state = state + update * (proposed - state)
            states[step] = state
        return states

    def label_positions(self, symbols: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(log probabilities, states) of every position of padded sequences, time first."""
        mask = (symbols < 256).astype(np.float32)
        ahead = self._read(0, symbols, mask, traces and traces[0])
        back = self._read(1, symbols[::-1], mask[::-1], traces and traces[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.out + self.bias
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states

    def gradients(self, symbols: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over all positions, by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        logs, states = self.label_positions(symbols, traces)
        mask = symbols < 256
        error = np.exp(logs)
        error[:, np.arange(len(truth)), truth] -= 1
        error *= (mask / max(1, mask.sum()))[:, :, None].astype(np.float32)
        flat = lambda x: x.reshape(-1, x.shape[-1])
        grads = [np.zeros_like(p) for p in self.parts()]
        grads[3], grads[4] = flat(states).T @ flat(error), flat(error).sum(axis=0)
        pushed, units = error @ self.out.T, self.candidate.shape[1]
        for side in (0, 1):
            order = symbols if side == 0 else symbols[::-1]
            inward = pushed[:, :, :units] if side == 0 else pushed[::-1, :, units:]
            carried, to_table = np.zeros_like(inward[0]), np.empty((*order.shape, 3 * units), np.float32)
            for step in range(len(order) - 1, -1, -1):
                state, gate, proposed, update = traces[side][step]
                reset, carried = gate[:, units:], carried + inward[step]
                on_proposed = carried * update * (1 - proposed**2)
                on_update = carried * (proposed - state) * update * (1 - gate[:, :units])
                through = on_proposed @ self.candidate[side].T
                on_gates = np.concatenate([on_update, through * state * reset * (1 - reset)], axis=1)
                grads[1][side] += state.T @ on_gates
                grads[2][side] += (reset * state).T @ on_proposed
                to_table[step] = np.concatenate([on_gates, on_proposed], axis=1)
                carried = carried * (1 - update) + through * reset + on_gates @ self.gates[side].T
            sorting = np.argsort(order, axis=None, kind="stable")
            ordered = order.ravel()[sorting]
            first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            grads[0][side][ordered[first]] = np.add.reduceat(flat(to_table)[sorting], first)
        return grads


def word_sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(padded byte sequences, word of each): every word in one or more chunks."""
    sizes = words.ends - words.starts
    chunks = -(-sizes // CHUNK)
    owner = np.repeat(np.arange(len(sizes)), chunks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    starts = words.starts[owner] + number * CHUNK
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < words.ends[owner][:, None]
    return np.where(inside, words.data[np.minimum(at, len(words.data) - 1)], 256).astype(np.int64), owner


def train(texts: list[str], languages: list[str], units: int = 12, rounds: int = 150, batch: int = 256, seed: int = 5) -> ByteNetwork:
    """Fit a network to the words of labelled texts with Adam; languages count alike, however many texts each has."""
    labels = tuple(sorted(set(languages)))
    data, bounds = text_buffers(pa.array(texts, pa.string()))
    words = find_words(data, bounds, lower=True)
    sequences, owner = word_sequences(words)
    row = np.searchsorted(words.rows, owner, side="right") - 1
    truth = np.array([labels.index(language) for language in languages])[row]
    net, draw = ByteNetwork.fresh(labels, units), np.random.default_rng(seed)
    members = [np.flatnonzero(truth == n) for n in range(len(labels))]
    members = [m for m in members if len(m)]
    mean, square = ([np.zeros_like(p) for p in net.parts()] for _ in range(2))
    for step in range(1, rounds + 1 if members else 1):
        chosen = np.concatenate([draw.choice(m, batch // len(members) + 1) for m in members])
        symbols = sequences[chosen].T
        symbols = symbols[: int((symbols < 256).any(axis=1).sum())]
        rate = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for part, grad, m, s in zip(net.parts(), net.gradients(symbols, truth[chosen]), mean, square, strict=True):
            m += 0.1 * (grad - m)
            s += 0.01 * (grad**2 - s)
            part -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


class WordLabels:
    """Summed log probabilities of the positions of each word, remembered."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.index, self.logs = HashIndex(), np.zeros((0, len(self.net.labels)), np.float32)

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        order = at[np.argsort(words.ends[at] - words.starts[at], kind="stable")]
        logs = np.zeros((len(order), len(self.net.labels)), np.float32)
        for first in range(0, len(order), 4096):
            part = order[first : first + 4096]
            sequences, owner = word_sequences(Words(words.data, words.starts[part], words.ends[part], words.rows))
            symbols = sequences.T[: int((sequences < 256).any(axis=0).sum())]
            found, _ = self.net.label_positions(symbols)
            np.add.at(logs, first + owner, (found * (symbols < 256)[:, :, None]).sum(axis=0))
        self.index.add(hashes[order])
        self.logs = np.concatenate([self.logs, logs])

    def pooled(self, words: Words) -> np.ndarray:
        """Summed log probabilities of each row's positions."""
        hashes = words.hashes()
        at = self.index.find(hashes)
        if (at < 0).any():
            missing = np.flatnonzero(at < 0)
            if self.index.size + len(missing) > REMEMBERED_WORDS:
                self.forget()
                missing = np.arange(len(hashes))
            self._learn(words, hashes, missing[np.unique(hashes[missing], return_index=True)[1]])
            at = self.index.find(hashes)
        sums = np.concatenate([np.zeros((1, self.logs.shape[1])), np.cumsum(self.logs[at], axis=0, dtype=np.float64)])
        return sums[words.rows[1:]] - sums[words.rows[:-1]]


@lru_cache(maxsize=1)
def _word_labels(net: bytes) -> WordLabels:
    return WordLabels(pickle.loads(net))


def identify_languages(documents: DataFrame, labelled: DataFrame, texts_per_language: int = 300) -> DataFrame:
    """Add `lang_pred` and `score`, the probability of that language, to documents with a `text`.

    The network learns from `labelled` (`text`, `lang`), of which about `texts_per_language` different texts per language
    are taken, drawn by hash; rows with a null in either are left out. Texts that are null or hold no letter, and all texts
    if there is nothing to learn from, are `und` with score 0. Equal texts are judged alike; all other columns stay.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = labelled.select("lang", "text").where(has_letter & F.col("lang").isNotNull())
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, texts_per_language / size)).otherwise(share)
    unit = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    drawn = known.where(unit <= share).distinct().orderBy("lang", "text").collect()
    net = pickle.dumps(train([row["text"] for row in drawn], [row["lang"] for row in drawn]))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        reader = _word_labels(net)
        best, score = [], []
        for _, _, words in word_batches(texts, lower=True):
            logs = reader.pooled(words)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best.append(logs.argmax(axis=1))
            score.append(odds.max(axis=1) / odds.sum(axis=1))
        labels = pa.array(reader.net.labels, pa.string())
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.StructArray.from_arrays([labels.take(pa.array(join(best, np.int64))), pa.array(join(score, np.float64))],
                                          names=["lang_pred", "score"])

    judged = documents.withColumn("_judged", predict(F.coalesce("text", F.lit(""))))
    return (judged.withColumns({"lang_pred": F.when(has_letter, F.col("_judged.lang_pred")).otherwise(UNDETERMINED),
                                "score": F.when(has_letter, F.col("_judged.score")).otherwise(0.0)}).drop("_judged"))
