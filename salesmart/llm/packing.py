"""Packing documents into training sequences of a fixed number of tokens by the sum-of-squares rule.

Documents are tokenized where they lie; only those longer than a sequence are cut. The pieces are then
dealt into groups of bounded size, and each group is packed on its own: a piece goes where the sum over
all gap sizes of the squared number of open sequences with that gap becomes smallest, which keeps gaps of
every size at hand for the pieces to come.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.words import HashIndex, Words, word_batches
from salesmart.session import ensure_checkpoint_dir

REMEMBERED_WORDS = 1 << 19
PIECES_PER_GROUP = 8192
WORDS_PER_LINE = 512
LINES_TOGETHER = 8


def split_closing_marks(words: Words) -> Words:
    """Make a comma or full stop that closes a word behind an ASCII letter a word of its own."""
    last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, 0)] | 32
    closed = ((last == 44) | (last == 46)) & (before >= 97) & (before <= 122) & (words.ends - words.starts > 1)
    marks = words.ends[closed] - 1
    ends = words.ends - closed
    order = np.cumsum(closed) - closed + np.arange(len(closed))
    starts_out, ends_out = np.empty(len(order) + len(marks), np.int64), np.empty(len(order) + len(marks), np.int64)
    starts_out[order], ends_out[order] = words.starts, ends
    starts_out[order[closed] + 1], ends_out[order[closed] + 1] = marks, marks + 1
    return Words(words.data, starts_out, ends_out, words.rows + np.r_[0, np.cumsum(closed)][words.rows])


class WordEncoder:
    """Token ids of texts; the ids of each word are remembered.

    For tokenizers that ignore case and join neither across white space nor a letter with a mark behind it.
    """

    def __init__(self, tokenizer: str):
        # Tasks already run side by side; threads of the library's own would only hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.index = HashIndex()
        self.ids, self.firsts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has.

        The library is quicker with many words in one text; a zero between them, a token of its own, tells them apart.
        """
        zero = self.library.encode("0", add_special_tokens=False).ids
        lines = [b" 0 ".join([*(b"" if b"0" in text else text for text in texts[n : n + WORDS_PER_LINE]), b""]).decode()
                 for n in range(0, len(texts), WORDS_PER_LINE)]
        # The library's results take far more memory than the ids, so only a few lines' are held at once.
        ids = np.concatenate([np.array(e.ids, np.uint32) for n in range(0, len(lines), LINES_TOGETHER)
                              for e in self.library.encode_batch_fast(lines[n : n + LINES_TOGETHER], add_special_tokens=False)])
        cuts = np.flatnonzero(ids == zero[0])
        lengths = np.diff(np.r_[-1, cuts]) - 1
        ids = np.delete(ids, cuts)
        with_zero = [n for n, text in enumerate(texts) if b"0" in text]
        if with_zero:
            alone = [self.library.encode(texts[n].decode(), add_special_tokens=False).ids for n in with_zero]
            at = np.cumsum(lengths)[with_zero]
            lengths[with_zero] = [len(ids) for ids in alone]
            ids = np.insert(ids, np.repeat(at, lengths[with_zero]), np.fromiter(chain.from_iterable(alone), np.uint32))
        return ids, lengths

    def learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        """Encode the words numbered `at`, each a new one."""
        texts = [words.data[a:b].tobytes() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        encoded, lengths = self.encode_words(texts)
        self.index.add(hashes[at])
        self.firsts = np.r_[self.firsts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.ids = np.r_[self.ids, encoded]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row begins in it (one more at the end)."""
        words = split_closing_marks(words)
        hashes = words.hashes()
        at = self.index.find(hashes)
        if (at < 0).any():
            _, new = np.unique(hashes[at < 0], return_index=True)
            if self.index.size + len(new) > REMEMBERED_WORDS:
                self.forget()
                _, new = np.unique(hashes, return_index=True)
            else:
                new = np.flatnonzero(at < 0)[new]
            self.learn(words, hashes, new)
            at = self.index.find(hashes)
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.firsts[at] - ends + lengths, lengths) + np.arange(lengths.sum())]
        return ids, np.r_[0, ends][words.rows]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_documents(documents: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None,
                  end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Token pieces of documents with `doc_id` and `text`: at most `capacity` ids each, in order.

    Every document ends with `end_id`; a null text is an empty one and has only that. Only a document with
    more than `capacity` ids is cut, after every `capacity`-th id. Returns `doc_id`, `piece`, `start` (ids
    before it), `length`, `ids_crc32` (of the ids as little-endian 32-bit numbers) and, if asked for,
    `input_ids`. A repeated row yields its pieces again; further columns are ignored.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["input_ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            ids = batch.column("doc_id")
            # Special tokens are told apart by case.
            plain = not pc.any(pc.match_substring(batch.column("text"), "<|")).as_py()
            for first, last, words in word_batches(batch.column("text"), lower=plain):
                tokens_of_all, bounds = encoder.encode(words)
                rows = []
                for row in range(first, last):
                    tokens = tokens_of_all[bounds[row - first] : bounds[row - first + 1]]
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        part = tokens[start : start + capacity]
                        rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes()), part)[: 5 + with_ids])
                columns = list(zip(*rows, strict=True))
                kinds = [None, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(columns[0])), *(pa.array(c, k) for c, k in zip(columns[1:], kinds[1:]))], names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", input_ids array<long>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def place_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order."""
    open_with_gap = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for n, length in enumerate(lengths.tolist()):
        # Change of the sum of squares if the piece goes into a gap of size length, length + 1, ..., capacity - 1.
        after = open_with_gap[: capacity - length]
        change = np.where(open_with_gap[length:capacity] > 0, 2 * (after - open_with_gap[length:capacity]) + 2, np.iinfo(np.int64).max)
        if length < capacity and change[0] < np.iinfo(np.int64).max:
            change[0] = 1 - 2 * open_with_gap[length]
        fresh = 2 * open_with_gap[capacity - length] + 1 if length < capacity else 0
        best = int(change.argmin()) if length < capacity else 0
        if length < capacity and change[best] <= fresh:
            gap = best + length
            sequence = waiting[gap].pop()
            open_with_gap[gap] -= 1
        else:
            gap, sequence, opened = capacity, opened, opened + 1
        sequences[n], offsets[n] = sequence, capacity - gap
        if gap > length:
            open_with_gap[gap - length] += 1
            waiting[gap - length].append(sequence)
    return sequences, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` between 1 and `capacity`.

    Pieces are dealt evenly into groups of about `pieces_per_group`, whatever their ids, and each group is
    packed by itself, the longest pieces first. Pieces of a sequence follow each other without gaps. The pieces
    are stored first, so that a task that runs again places them alike.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    stored = pieces.checkpoint()
    groups = max(1, round(stored.count() / pieces_per_group))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable")
        sequences, offsets = place_by_sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["group"] * (1 << 32) + sequences, offset=offsets).drop(columns="group")

    dealt = stored.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None,
                   end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents; see `cut_documents` and `pack_pieces`. An empty table packs to none."""
    return pack_pieces(cut_documents(documents, capacity, tokenizer_file, end_id, with_ids), capacity)
