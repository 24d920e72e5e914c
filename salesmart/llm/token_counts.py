"""Token counts of texts by rank-synchronous merging of ragged symbol arrays.

A byte-pair tokenizer joins, again and again, the neighbouring symbols whose union ranks best. Blanks
start pieces and never stand inside one, and a line end is a piece of its own, so a text falls apart at
both into pre-tokens that merge independently. New pre-tokens of a batch are laid end to end in one array; each round joins the
lowest-ranked pair of every pre-token at once, and the symbols that survive are counted. Counts of
pre-tokens seen before come from a bounded memory in the task.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
NO_PAIR = np.iinfo(np.int64).max
REMEMBERED_TOKENS = 500_000
BATCH_CHARACTERS = 8 << 20
MERGED_TOGETHER = 8192
_PRE_TOKENS = re.compile(" *[^ \n]+| +|\n")


class MergeTable:
    """Ranks and results of all pairs that a sentencepiece byte-pair model can join."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize(" a  Bﬁ ") != f"{BLANK}{BLANK}a{BLANK}{BLANK}Bﬁ{BLANK}":
            raise ValueError("only models that keep texts as they are, behind one leading blank, can be counted")
        ids = [i for i in range(library.get_piece_size())
               if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        pieces = [library.id_to_piece(i) for i in ids]
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in pieces):
            raise ValueError("the model has pieces that reach over a blank or a line end")
        known = set(pieces)
        letters = sorted({letter for piece in pieces for letter in piece})
        # Symbols 0 to 3 are letters outside the vocabulary, which count as their 1 to 4 bytes.
        symbols = {text: 4 + n for n, text in enumerate([*letters, *(p for p in pieces if len(p) > 1)])}
        self.code_points = np.array([ord(letter) for letter in letters], np.int64)
        self.weights = np.array([1, 2, 3, 4, *(1 if s in known else len(s.encode()) for s in symbols)], np.int64)
        _, ranks = np.unique([-library.get_score(i) for i in ids], return_inverse=True)
        self.size = len(self.weights)
        pairs = {}
        for piece, rank in zip(pieces, ranks.tolist(), strict=True):
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = (rank, symbols[piece])
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T
        # Only if the union of a pair is part of one that ranks no worse can joins of the pair disturb each other.
        best_next = np.full(self.size, NO_PAIR)
        for part in (self.keys // self.size, self.keys % self.size):
            np.minimum.at(best_next, part, self.ranks)
        self.stepwise = best_next[self.joined] <= self.ranks

    def symbols_of(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.code_points, points), len(self.code_points) - 1)
        width = (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        return np.where(self.code_points[at] == points, at + 4, width)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, or -1."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def in_turn(self, symbols: np.ndarray, owner: np.ndarray, pair: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Those of the hits, all of a pre-token's best rank, that are joined before a pair that ranks no worse appears.

        Pairs of one rank are joined from the left. Each join makes two new pairs, one with the symbol before it, which may
        just have been joined itself, and one with the symbol behind it, which is still as it was.
        """
        joined, rank = self.joined[pair[hits]], self.ranks[pair[hits]]
        before, behind = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        touching = np.r_[False, hits[1:] == hits[:-1] + 2]
        new = (self.find(np.where(touching, np.roll(joined, 1), symbols[before]), joined), self.find(joined, symbols[behind]))
        inside = ((hits > 0) & (owner[before] == owner[hits]), (hits + 2 < len(symbols)) & (owner[behind] == owner[hits]))
        early = np.zeros(len(hits), bool)
        for found, valid in zip(new, inside, strict=True):
            early |= valid & (found >= 0) & (self.ranks[found] <= rank)
        earlier = np.cumsum(early) - early
        first = np.flatnonzero(np.r_[True, owner[hits[1:]] != owner[hits[:-1]]])
        return hits[earlier == np.repeat(earlier[first], np.diff(np.r_[first, len(hits)]))]

    def count(self, tokens: list[str]) -> np.ndarray:
        """Number of pieces of each pre-token, in which blanks are written as the model does."""
        counts = np.zeros(len(tokens), np.int64)
        symbols = self.symbols_of("".join(tokens))
        owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        pair = np.full(len(symbols), -1)
        pair[:-1] = np.where(owner[1:] == owner[:-1], self.find(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            rank = np.where(pair >= 0, self.ranks[pair], NO_PAIR)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            best = np.minimum.reduceat(rank, starts)
            finished = best == NO_PAIR
            if finished.any():
                counts[owner[starts[finished]]] = np.add.reduceat(self.weights[symbols], starts)[finished]
                keep = ~np.repeat(finished, lengths)
                symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
                continue
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            # Of neighbouring hits, which share a symbol, every second one is joined.
            run = np.flatnonzero(np.r_[True, hits[1:] != hits[:-1] + 1])
            offset = np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))
            hits = hits[offset % 2 == 0]
            if self.stepwise[pair[hits]].any():
                hits = self.in_turn(symbols, owner, pair, hits)
            symbols[hits] = self.joined[pair[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
            stale = place[hits]
            stale = np.r_[stale, stale[stale > 0] - 1]
            right = np.minimum(stale + 1, len(symbols) - 1)
            inside = (right > stale) & (owner[right] == owner[stale])
            pair[stale] = np.where(inside, self.find(symbols[stale], symbols[right]), -1)
        return counts


class TokenCounter:
    """Counts the tokens of whole texts; remembers the counts of pre-tokens up to a fixed number."""

    def __init__(self, model: bytes):
        self.table = MergeTable(model)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; new pre-tokens of all texts are merged together."""
        found = [_PRE_TOKENS.findall(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
        distinct = set().union(*found)
        new = list(distinct.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_TOKENS:
            self.known, new = {}, list(distinct)
        if new:
            for first in range(0, len(new), MERGED_TOGETHER):
                part = new[first : first + MERGED_TOGETHER]
                counts = self.table.count([token.replace(" ", BLANK) for token in part])
                self.known.update(zip(part, counts.tolist(), strict=True))
        return [sum(map(self.known.__getitem__, tokens)) for tokens in found]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(documents: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to documents with a `text`.

    Counts equal those of the sentencepiece library for the same model without begin or end tokens. The
    model is read where this function is called and sent along with the tasks. A null text counts as an
    empty one, with no tokens; repeated rows are counted alike, and all other columns stay.
    """
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter, sizes = _counter(model), texts.str.len().cumsum()
        runs = texts.groupby((sizes // BATCH_CHARACTERS).to_numpy(), sort=False)
        return pd.Series([n for _, run in runs for n in counter.count(run.tolist())], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return (documents.withColumn("n_bytes", F.octet_length(text).cast("long"))
            .withColumn("n_tokens", tokens(text))
            .withColumn("over_limit", F.col("n_tokens") > limit))
