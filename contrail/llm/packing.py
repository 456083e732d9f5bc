"""Documents packed into training sequences of a fixed number of tokens.

Only the number of pieces of each length reaches the driver, at most one
count per token of a sequence, whatever the size of the corpus. From that the
packing is planned for whole runs of equal pieces:

1. Long lengths are sorted into groups with equally many pieces and rounded
   up to the longest of their group, which leaves few sizes.
2. Configurations of these sizes are chosen one by one, each filling what the
   longest piece left over leaves free as far as it can be filled.
3. Actual pieces take the places of the rounded ones.
4. Short pieces go where they fit best in what is still free.

Each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import cut, split_words, text_parts

#: Words whose ids a task remembers (about 100 MB).
REMEMBERED = 500_000
_LOWER = bytes(range(256)).lower()
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, part int, nth long"


class WordTokens:
    """Token ids of texts, looked up word by word.

    For tokenizers that ignore case and never join characters across white
    space. Ids are kept as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Find the ids of new words; letters and the marks after them are separate tokens."""
        known, new, marked, whole = self.known, [], [], []
        for w in words:
            if w.isalpha():
                new.append(w)
                continue
            core = w.rstrip(_MARKS)
            # The tokenizer's lower case can end in an accent, which it joins to the marks.
            if not core or core.isalpha() or core.decode().lower().isalpha():
                marked.append((w, core, w[len(core):]))
            else:
                whole.append(w)
        parts = {core for _, core, _ in marked} | {marks for _, _, marks in marked}
        # A word is often new both with and without marks.
        new = list({*new, *(p for p in parts if p and p not in known)})
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            joined = self._ids(b" ".join(some).decode())
            ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(joined, "<u4")]) + 4).tolist()
            if len(ends) == len(some):
                known.update(zip(some, [joined[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                known.update((part, self._ids(part.decode())) for part in some)
        known[b""] = b""
        known.update((w, known[core] + known[marks]) for w, core, marks in marked)
        known.update((w, self._ids(w.decode())) for w in whole)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        column = pa.array(texts, pa.string())
        for part in text_parts(column):
            row, number, words = split_words(column[part], _LOWER)
            words = words.cast(pa.binary()).to_pylist()
            if len(self.known) > REMEMBERED:
                # Most words are found once; those that are found again are worth keeping.
                self.known = {w: self.known[w] for w in words if w in self.known}
            self._learn({w for w in words if w not in self.known})
            found = [self.known[w] for w in words]
            ids, size = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
            # Each word's ids are copied from where they lie among those of all different words.
            n, first = size[number], (np.cumsum(size) - size)[number]
            ends = np.cumsum(n)
            joined = ids[np.repeat(first - ends + n, n) + np.arange(n.sum())].tobytes()
            until = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(part.stop - part.start), "right")]
            # Few batches hold special tokens; only in those is each text searched for them.
            together = "\n".join(filter(None, texts[part])).encode().lower()
            special = [t for t in self.special if t in together]
            at = 0
            for text, end in zip(texts[part], (4 * until).tolist()):
                # Special tokens in a text are told apart by case.
                whole = special and text and any(t in text.encode().lower() for t in special)
                yield self._ids(text) if whole else joined[at:end]
                at = end


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def _pieces(tokenizer, end_id: int, capacity: int):
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(tokenizer.value)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], tokens.encode(list(batch["text"]))):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc, k, at // 4, n, zlib.crc32(piece), part, seen[n]))
                    seen[n] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]).astype(
                {"doc_id": batch["doc_id"].dtype})
    return of


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 200) -> tuple[pd.DataFrame, int]:
    """Where runs of equal pieces go, and the number of sequences used.

    Rows hold ``length``, ``rank`` (of the first piece of the run), ``per``
    (pieces beside each other in one sequence), ``sequence`` and ``offset``.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = dict.fromkeys(counts, 0)
    open_: list[tuple[int, int, int, int]] = []  # (free, sequence, sequences, pieces' end)
    sequences = 0

    # Long lengths, longest first, in groups with about equally many pieces.
    long = sorted((n for n in counts if n > capacity // 8), reverse=True)
    target, members, sizes = sum(counts[n] for n in long) / groups, [], []
    for n in long:
        if not members or sum(counts[x] for x in members[-1]) >= target:
            members.append([])
            sizes.append(n)
        members[-1].append(n)
    left = [sum(counts[x] for x in m) for m in members]

    first = 0
    while first < len(sizes):
        if not left[first]:
            first += 1
            continue
        free, sums, trail = capacity - sizes[first], 1, []
        for g in range(first, len(sizes)):
            for _ in range(min(left[g] - (g == first), free // sizes[g])):
                trail.append((g, sums))
                sums |= (sums << sizes[g]) & ((1 << (free + 1)) - 1)
        total, chosen = sums.bit_length() - 1, {first: 1}
        for g, before in reversed(trail):
            if not before >> total & 1:
                chosen[g] = chosen.get(g, 0) + 1
                total -= sizes[g]
        times = min(left[g] // k for g, k in chosen.items())
        strips = [(sequences, times, 0)]
        sequences += times
        for g in (g for g, k in chosen.items() for _ in range(k)):
            left[g] -= times
            after = []
            for at, n, end in strips:
                while n:
                    length = next(x for x in members[g] if used[x] < counts[x])
                    some = min(n, counts[length] - used[length])
                    placed.append((length, used[length], 1, at, end))
                    after.append((at, some, end + length))
                    used[length] += some
                    at, n = at + some, n - some
            strips = after
        open_ += [(capacity - end, at, n, end) for at, n, end in strips]

    open_ = sorted(x for x in open_ if x[0])
    for length in sorted((n for n in counts if n <= capacity // 8), reverse=True):
        while n := counts[length] - used[length]:
            k = bisect_left(open_, (length,))
            if k == len(open_):
                some = -(-n // (capacity // length))
                open_.append((capacity, sequences, some, 0))
                sequences += some
            free, at, strip, end = open_.pop(k)
            per = min(free // length, n)
            some = min(strip, n // per)
            placed.append((length, used[length], per, at, end))
            used[length] += some * per
            if some < strip:
                insort(open_, (free, at + some, strip - some, end))
            if free > per * length:
                insort(open_, (free - per * length, at, some, end + per * length))
    return pd.DataFrame(placed, columns=["length", "rank", "per", "sequence", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True), sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a packed sequence.

    A document is its token ids followed by ``end_id``; only those longer than
    ``capacity`` are cut. Returns the id as ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Null and empty
    texts are the end id alone, repeated rows are packed each for itself, and
    an empty table gives an empty result. The tokenizer must treat words
    between white space independently of each other.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = cut(rows.mapInPandas(_pieces(tokenizer, end_id, capacity), PIECES.format(id=kind)))

    tally = cut(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = tally.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r[0]: r[1] for r in tally.groupBy("length").agg(F.sum("n")).collect()}
    plan, _ = plan_packing(counts, capacity)
    runs = spark.sparkContext.broadcast(plan.to_numpy(np.int64).reshape(-1, 5))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts = runs.value
        key = (starts[:, 0] << 48) + starts[:, 1]
        run = starts[np.searchsorted(key, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2],
                             "offset": run[:, 4] + nth % run[:, 2] * length.to_numpy()})

    return (pieces.join(offsets, ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
