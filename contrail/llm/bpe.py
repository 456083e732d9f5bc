"""Byte-level BPE: texts to token ids and back.

A text is split into words by the tokenizer's pattern. Each word starts as one
token a byte; the pair of neighbours with the lowest rank, the leftmost of
equals, becomes one token, until no pair has a rank. Words new to a task are
merged together: those of similar length are the rows of a padded matrix, and
each round merges one pair in every row and closes the gap.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the tokenizers with rank files split texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers (about 90 MB).
REMEMBERED = 400_000
#: Bytes of texts that are split at a time.
TOGETHER = 2_000_000
#: Bytes of the longest word merged in a matrix, whose time grows with the square of the length.
WIDEST = 256
#: Cells of a matrix, for bounded memory.
CELLS = 200_000
NO_RANK = np.iinfo(np.int64).max


class PairTable:
    """Ranks of pairs of tokens in a hash table of numpy arrays with open addressing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        both = np.array(list(pairs), np.int64).reshape(-1, 2)
        keys, ranks = (both[:, 0] << 32) + both[:, 1], np.fromiter(pairs.values(), np.int64, len(pairs))
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NO_RANK)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            taken, first = np.unique(slots[free], return_index=True)
            self.keys[taken], self.ranks[taken] = keys[free][first], ranks[free][first]
            left = self.keys[slots] != keys
            keys, ranks, slots = keys[left], ranks[left], self._next(slots[left])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_RANK`` for pairs that make no token."""
        keys = (left.astype(np.int64) << 32) + right
        slots = self._slots(keys)
        found, open_ = np.full(keys.shape, NO_RANK), np.arange(keys.size)
        keys, slots, out = keys.ravel(), slots.ravel(), found.ravel()
        while len(open_):
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
            slots[open_] = self._next(slots[open_])
        return out.reshape(found.shape)


class BytePairs:
    """A vocabulary of byte strings, whose ids are also the ranks by which they are merged."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t))
                      if t[:i] in ranks and t[i:] in ranks}
        self.table = PairTable(self.pairs)

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of similar length, as 32-bit integers."""
        width, n = max(map(len, words)), len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        padded = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        ids, rows, done = self.of_byte[padded], np.arange(n), [None] * n
        ranks = np.full((n, width), NO_RANK)
        ranks[:, :-1] = self.table.find(ids[:, :-1], ids[:, 1:])
        ranks[np.arange(width) >= lengths[:, None] - 1] = NO_RANK
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            lowest = ranks[every, at]
            ended = lowest == NO_RANK
            if ended.any():
                whole, row = ids[ended].astype("<i4").tobytes(), 4 * ids.shape[1]
                for i, (word, n) in enumerate(zip(rows[ended].tolist(), lengths[ended].tolist())):
                    done[word] = whole[i * row:i * row + 4 * n]
                go = ~ended
                ids, ranks, rows, lengths, at, lowest = ids[go], ranks[go], rows[go], lengths[go], at[go], lowest[go]
                every = np.arange(len(rows))
            if not len(rows):
                break
            # The merged token takes the place of its left half, and what follows the right half moves up.
            ids[every, at] = lowest
            stay = np.ones(ids.shape, bool)
            stay[every, at + 1] = False
            ids, ranks = ids[stay].reshape(len(rows), -1), ranks[stay].reshape(len(rows), -1)
            lengths = lengths - 1
            for left, has in ((at, at + 1 < lengths), (at - 1, at > 0)):
                ranks[every[has], left[has]] = self.table.find(ids[every[has], left[has]], ids[every[has], left[has] + 1])
                if left is at:
                    ranks[every[~has], at[~has]] = NO_RANK
        return done

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of one long word, by a heap of its pairs, as 32-bit integers."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        n, after, before = len(ids), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := self.pairs.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else n
            if j == n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := self.pairs.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of different words, each as little-endian 32-bit integers."""
        out, buckets = {}, defaultdict(list)
        for word in words:
            raw = word.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                out[word] = rank.to_bytes(4, "little")
            elif len(raw) > WIDEST:
                out[word] = self._merge_long(raw)
            else:
                buckets[(len(raw) - 1).bit_length()].append((word, raw))
        for bits, bucket in buckets.items():
            rows = max(1, CELLS >> bits)
            for some in (bucket[k:k + rows] for k in range(0, len(bucket), rows)):
                out.update(zip((word for word, _ in some), self._merge_rows([raw for _, raw in some])))
        return out


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Byte strings and ranks from what a ``.tiktoken`` file holds: a base64 string and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class _Encoder:
    """Remembers the ids of words between texts."""

    def __init__(self, vocabulary: BytePairs):
        import regex

        self.vocabulary, self.words = vocabulary, regex.compile(vocabulary.pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers. Words that are new to all these texts are merged together."""
        split = [self.words(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update(self.vocabulary.encode_words(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> _Encoder:
    return _Encoder(BytePairs(read_ranks(ranks), pattern))


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks).items()}


def encode_documents(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
                     pattern: str = PATTERN) -> DataFrame:
    """The id of each document, ``ids``, its token ids, and ``decoded``, the bytes that they stand for.

    ``ranks`` is what a ``.tiktoken`` file holds. Null and empty texts have no
    tokens, repeated rows are encoded each for itself, and special tokens in a
    text are ordinary text. A text is encoded whole, however long.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        tokens = encoder.vocabulary.tokens
        for batch in batches:
            # Some texts at a time, as ids take more memory than texts.
            part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for some in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:])):
                coded = encoder.encode(some["text"].to_pylist())
                ids, ends = np.frombuffer(b"".join(coded), "<i4"), np.cumsum([0, *map(len, coded)]) // 4
                decoded = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([some["id"], pa.ListArray.from_arrays(ends.astype("int32"), ids),
                                                  pa.array(decoded, pa.binary())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_column)


def bpe_decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for; none for null."""
    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        tokens = _tokens(ranks)
        return pd.Series([b"" if r is None else b"".join(map(tokens.__getitem__, r.tolist())) for r in rows], dtype=object)

    return decode(ids)
