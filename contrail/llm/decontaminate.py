"""Benchmark passages in training text, searched with FM-indexes.

Each batch of documents becomes one shard with an index of its own: a
suffix array over word numbers, its Burrows-Wheeler transform in a wavelet
matrix, and sampled suffix positions. All phrases of the benchmark are
searched backwards at once, occurrences are located through the samples, and
the words they cover are merged into spans to remove.

Words that the benchmark doesn't have can't be in an occurrence, so a shard
only indexes stretches of benchmark words that are as long as the shortest
phrase. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import merged_spans, replace_spans, text_apart, with_text

#: Phrases are held by every task, so a benchmark is searched in blocks of
#: about this many bytes of text.
BLOCK_BYTES = 16_000_000
SAMPLE_EVERY = 8

#: Every byte as it counts for words: A-Z in lower case, other ASCII
#: characters except digits and letters as spaces.
_AS_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

RESULT = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:int,end:int>>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_AS_WORDS).split()


class Phrases:
    """All windows of ``window`` words of the benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            for i in range(max(min(1, len(ids)), len(ids) - window + 1)):
                found[tuple(ids[i:i + window])].update([] if item is None else [item])
        by_length = defaultdict(list)
        for phrase in found:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: np.array(p, np.int64) for n, p in by_length.items()}
        self.items = {n: [sorted(found[x]) for x in p] for n, p in by_length.items()}
        self.shortest = min(by_length, default=1)


class FMIndex:
    """Index over stretches of symbols from 1 to ``top``, each followed by a 0."""

    def __init__(self, symbols: np.ndarray, top: int):
        n, gap = len(symbols), symbols == 0
        # Each gap sorts as a symbol of its own, so no two suffixes are equal.
        rank = np.where(gap, np.cumsum(gap) - 1, symbols + int(gap.sum())).astype(np.int64)
        step, order = 0, np.argsort(rank, kind="stable")
        while True:
            ahead = np.zeros(n, np.int64)
            if step:
                ahead[:n - step] = rank[step:] + 1
                order = np.lexsort((ahead, rank))
            new = np.concatenate(([0], np.cumsum((np.diff(rank[order]) != 0) | (np.diff(ahead[order]) != 0))))
            rank[order] = new
            if new[-1] == n - 1:
                break
            step = 2 * step or 1
        self.last = symbols[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top + 1))))
        # Starts of stretches are always sampled, so no walk crosses a gap.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(sampled, order, -1)
        self.ones, self.zeros, row = [], [], self.last
        for level in reversed(range(top.bit_length())):
            bit = (row >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(n - int(self.ones[-1][-1]))
            row = np.concatenate((row[bit == 0], row[bit == 1]))

    def before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The rows whose suffixes begin one symbol earlier than those at ``row``."""
        start, at, levels = np.zeros_like(row), row, len(self.ones)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbol >> (levels - 1 - k)) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.first[symbol] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of phrases of one length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low, high = self.before(symbol[which], low), self.before(symbol[which], high)
            which, low, high = (x[low < high] for x in (which, low, high))
        size = high - low
        rows = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.repeat(which, size), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        steps, open_, rows = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows.copy()
        while len(open_ := open_[self.position[rows[open_]] < 0]):
            rows[open_] = self.before(self.last[rows[open_]], rows[open_])
            steps[open_] += 1
        return self.position[rows] + steps


def search_shard(texts: list[str | None], phrases: Phrases) -> list[tuple[int, int, list[str], list[tuple[int, int]]]]:
    """(words, words hit, items, spans in code points) of each text of a shard."""
    counts, symbols, docs, at = [], [], [], []
    get = phrases.number.get
    for k, text in enumerate(texts):
        found = words(text)
        counts.append(len(found))
        ids = np.fromiter((get(w, 0) for w in found), np.int32, len(found))
        edge = np.flatnonzero(np.diff(np.concatenate(([False], ids > 0, [False])).astype(np.int8)))
        for a, b in edge.reshape(-1, 2)[np.diff(edge)[::2] >= phrases.shortest] if len(edge) else ():
            symbols += [ids[a:b], [0]]
            docs.append((k, b - a + 1))
            at.append(np.arange(a, b + 1))
    out = [(n, 0, [], []) for n in counts]
    if not symbols or not phrases.number:
        return out
    sequence = np.concatenate(symbols).astype(np.int64)
    doc = np.repeat(*np.array(docs).T)
    at = np.concatenate(at)
    index, hit, items = FMIndex(sequence, len(phrases.number)), np.zeros(len(sequence) + 1, np.int64), defaultdict(set)
    for length, block in phrases.by_length.items():
        which, position = index.search(block)
        np.add.at(hit, position, 1)
        np.add.at(hit, position + length, -1)
        for d, w in np.unique(np.stack((doc[position], which)), axis=1).T:
            items[int(d)].update(phrases.items[length][w])
    covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
    for part in np.split(covered, np.flatnonzero(np.diff(doc[covered])) + 1):
        if len(part):
            k, runs = int(doc[part[0]]), np.split(at[part], np.flatnonzero(np.diff(at[part]) != 1) + 1)
            place = [m.span() for m in _WORD.finditer(texts[k])]
            out[k] = (counts[k], len(part), sorted(items[k]), [(place[r[0]][0], place[r[-1]][1]) for r in runs])
    return out


def _search(docs: DataFrame, phrases: Phrases):
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = search_shard(list(texts), shared.value)
        return pd.DataFrame({"n_words": [r[0] for r in rows], "n_hit": [r[1] for r in rows],
                             "items": [r[2] for r in rows],
                             "spans": [[{"start": a, "end": b} for a, b in r[3]] for r in rows]})

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``passages``.

    It holds ``n_words``, ``n_hit`` (words inside an occurrence of any
    ``window`` consecutive words of a benchmark item), ``items`` (their ids as
    strings, ascending) and ``spans`` (code points to remove). An item with
    fewer words counts as one phrase; one without words never occurs. A null
    text has no words. A null item id is left out of ``items``; its text still
    counts. Repeated items and rows are fine, and so are empty tables. An
    existing column ``passages`` is replaced.

    A benchmark above ``block_bytes`` is searched in several blocks, each a
    further pass over the rows in place.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    out = docs
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else benchmark
        phrases = Phrases([(r[0], r[1]) for r in block.select(F.col("item_id").cast("string"), "text").collect()
                           if r[1]], window)
        one = _search(docs, phrases)(F.col(text_column))
        if blocks == 1:
            return out.withColumn("passages", one)
        out = out.withColumn(f"__passages_{k}", one)
    found = [F.col(f"__passages_{k}") for k in range(blocks)]
    out = out.withColumn("__spans", merged_spans(F.concat(*[f["spans"] for f in found])))
    inside = F.transform("__spans", lambda s: F.substring(F.col(text_column), s["start"] + 1, s["end"] - s["start"]))
    return out.withColumn("passages", F.struct(
        found[0]["n_words"].alias("n_words"),
        F.aggregate(inside, F.lit(0).cast("long"), lambda n, x: n + F.regexp_count(x, F.lit(_WORD.pattern))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[f["items"] for f in found]))).alias("items"),
        F.col("__spans").alias("spans"))).drop("__spans", *[f"__passages_{k}" for k in range(blocks)])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                              window: int = 10) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of the text."""
    found = find_benchmark_passages(text_apart(docs, text_column), benchmark, window=window)
    text = replace_spans(F.col("text"), F.col("passages.spans"), "")
    return with_text(found, text, docs.columns, text_column)
