"""Byte strings that occur more than once in a corpus, cut out of every text.

The suffixes of all texts are sorted by their first ``length`` bytes only,
digit by digit from the front; groups that are still equal then are exactly
the repeated strings.

The first digit is the smallest hashed run of ``RUN`` bytes that a string
holds, together with where it lies in the string. Neighbouring strings mostly
share it, so a row stands for a whole stretch of suffixes, and equal strings
always meet. Only digits that occur again elsewhere go on:

* where all stretches of a digit are equal, every string in them is repeated;
* where they differ, one of each kind goes on, as all strings of the other
  copies are repeated. Their bytes are sorted in further passes of ``DIGIT``
  bytes, each of which drops the suffixes left without a partner;
* digits with very many different stretches, such as the edge of a passage
  found everywhere, are counted string by string instead, which Spark
  pre-aggregates, so that no task has to hold the group. Blocks of
  neighbouring strings then look up which of theirs were counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import cut
from contrail.session import scratch_path

RUN = 32
DIGIT = 40
#: Different stretches of one first digit that a task may sort.
SORT_LIMIT = 2000
#: Suffixes of a text that are looked at together, to bound memory.
SLICE = 1 << 17
#: Repeated strings of a group that are looked up together; of larger groups, each string is sent to one part.
LOOKUP = 10_000

_BASE = 0x9E3779B97F4A7C15


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes, by doubling."""
    power, out, done, part, step = _BASE, None, 0, data.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), 1
    part ^= part >> np.uint64(29)
    left = size
    while left:
        if left & 1:
            if out is None:
                out = part
            else:
                n = len(data) - done - step + 1
                out = out[:n] * np.uint64(power) + part[done:done + n]
            done += step
        left >>= 1
        if left:
            part = part[:-step] * np.uint64(power) + part[step:]
            power, step = power * power % (1 << 64), 2 * step
    return out[:len(data) - size + 1]


def slices(blobs: Iterable[bytes], texts: Iterable[str], length: int) -> Iterator[list[tuple[bytes, int, bytes]]]:
    """Lists of (blob, first byte, bytes), each list of at most two ``SLICE``; every string is in one slice."""
    some, size = [], 0
    for blob, text in zip(blobs, texts):
        text = text.encode()
        for at in range(0, len(text) - length + 1, SLICE):
            part = text[at:at + SLICE + length - 1]
            if some and size + len(part) > 2 * SLICE:
                yield some
                some, size = [], 0
            some.append((blob, at, part))
            size += len(part)
    if some:
        yield some


def first_digits(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(digit, its place, first suffix, suffixes) of all stretches of joined slices that end at ``ends``."""
    low = run_hashes(np.frombuffer(text, np.uint8), RUN)
    low = (low ^ (low >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # The low bits hold the place, so that one minimum finds both; of equal runs the first wins.
    places = np.uint64((1 << (len(low)).bit_length()) - 1)
    least, size, width = low & ~places | np.arange(len(low), dtype=np.uint64), 1, length - RUN + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[step:], least[:-step])
        size += step
    whole = np.ones(len(text), bool)
    whole[np.subtract.outer(ends, np.arange(1, length))] = False
    begin = np.flatnonzero(whole)
    place = (least[begin] & places).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return low[place[new]].view(np.int64), place[new], begin[new], np.diff(new, append=len(begin))


def _stretches(length: int):
    """Texts to stretches; copies that a task has already met add nothing."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met = set()
        for batch in batches:
            batch = batch[~batch["blob"].isin(met)].drop_duplicates("blob")
            met.update(batch["blob"])
            for some in slices(batch["blob"], batch["text"], length):
                blobs, at, parts = zip(*some)
                text, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
                digit, place, first, n = first_digits(text, ends, length)
                same = (xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (first + n + length - 1).tolist()))
                part = np.searchsorted(ends, first, "right")
                shift = np.array(at) - np.concatenate(([0], ends[:-1]))
                yield pd.DataFrame({"digit": digit, "bytes": np.fromiter(same, np.uint64, len(first)).view(np.int64),
                                    "blob": np.array(blobs, object)[part], "first": first + shift[part], "n": n,
                                    "before": place - first})
    return of


def _open_bytes(length: int):
    """The bytes of stretches that need sorting."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for blob, text, parts in zip(*(batch[c][at:at + 200] for c in ("blob", "text", "parts"))):
                    text = text.encode()
                    rows += [(p["digit"], blob, p["first"], p["n"], text[p["first"]:p["first"] + p["n"] + length - 1])
                             for p in parts]
                yield pd.DataFrame(rows, columns=["digit", "blob", "first", "n", "bytes"])
    return of


def repeated_starts(group: np.ndarray, pieces: list[bytes], counts: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes of the pieces share ``length`` bytes with another of their group.

    ``counts`` has how many suffixes start in each piece. Sorts by one digit
    after another and drops what is alone after each.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = counts + length - 1
    offset = np.repeat(np.cumsum(sizes) - sizes, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    left, label = np.arange(len(offset)), np.repeat(group, counts)
    for depth in range(0, length, DIGIT):
        if not len(left):
            break
        digit = run_hashes(text, min(DIGIT, length - depth))[offset[left] + depth]
        order = np.lexsort((digit, label))
        new = np.concatenate(([True], (np.diff(label[order]) != 0) | (np.diff(digit[order]) != 0)))
        number = np.cumsum(new) - 1
        keep = np.bincount(number)[number] > 1
        left, label = left[order][keep], number[keep]
    out = np.zeros(len(offset), bool)
    out[left] = True
    return out


def _runs(rows: pd.DataFrame, row: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Runs of repeated suffixes, from the row of each and its place there."""
    start = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(place) != 1)))) if len(row) else np.array([], int)
    return pd.DataFrame({"blob": rows["blob"].to_numpy()[row[start]],
                         "first": (rows["first"].to_numpy()[row[start]] + place[start]).astype(np.int32),
                         "n": np.diff(np.concatenate((start, [len(row)]))).astype(np.int32)})


def _sort_digits(length: int):
    """Sorted stretches to runs of repeated suffixes; whole digits at a time."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = pd.concat([rest, batch[at:at + 2000]]) if rest is not None else batch[at:at + 2000]
                last = rows["digit"].to_numpy() == rows["digit"].iloc[-1]
                rest, rows = rows[last], rows[~last]
                if len(rows):
                    yield solve(rows)
        if rest is not None:
            yield solve(rest)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows["n"].to_numpy(np.int64)
        repeated = repeated_starts(rows["digit"].to_numpy(), list(rows["bytes"]), counts, length)
        row = np.repeat(np.arange(len(rows)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        return _runs(rows, row[repeated], place[repeated])

    return of


def _blocks(length: int):
    """Stretches to blocks of neighbouring strings, each with the hashes of its strings and of what they share.

    Blocks are laid out from the first digit, so equal strings lie in blocks that share the same bytes.
    """
    size = max(1, length // 3)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for blob, text, parts in zip(*(batch[c][at:at + 200] for c in ("blob", "text", "parts"))):
                    data = np.frombuffer(text.encode(), np.uint8)
                    for p in parts:
                        first, n, before = p["first"], p["n"], p["before"]
                        part = data[first:first + n + length - 1]
                        strings, shared = (run_hashes(part, x).view(np.int64) for x in (length, length - size + 1))
                        for block in range((before - n + 1) // size, before // size + 1):
                            end = before - block * size
                            a, b = max(0, end - size + 1), min(n, end + 1)
                            rows.append((p["digit"], shared[end], blob, first + a, strings[a:b]))
                yield pd.DataFrame(rows, columns=["digit", "shared", "blob", "first", "strings"])
    return of


def with_repeated(blocks: DataFrame, lookup: int = LOOKUP) -> DataFrame:
    """Strings of blocks and their ``places`` there, beside the repeated strings ``again`` that may equal them.

    The repeated strings of a group are dealt into parts of about ``lookup``.
    A string meets only the part that would hold it, so there are never more
    rows than strings, however large a group is.
    """
    key = ["digit", "shared"]
    again = blocks.select(*key, F.explode("strings").alias("string")).groupBy(*key, "string").agg(
        F.count(F.lit(1)).alias("rows")).where("rows > 1")
    sizes = again.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / lookup).alias("parts"))
    again = again.join(sizes, key).groupBy(*key, F.pmod("string", "parts").alias("part")).agg(F.collect_list("string").alias("again"))
    dealt = blocks.join(sizes, key).withColumn("of", F.transform("strings", lambda s: F.pmod(s, F.col("parts"))))
    dealt = dealt.withColumn("part", F.explode(F.array_distinct("of")))
    mine = lambda _, i: F.get("of", i) == F.col("part")
    places = F.filter(F.transform("strings", lambda _, i: i), mine)
    return dealt.select(*key, "part", "blob", "first", places.alias("places"), F.filter("strings", mine).alias("strings")).join(
        again, [*key, "part"]).select("blob", "first", "places", "strings", "again")


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings with the repeated strings that may equal them to runs of repeated suffixes."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = batch[at:at + 200]
            found = np.concatenate([np.isin(a, b) for a, b in zip(rows["strings"], rows["again"])])
            row = np.repeat(np.arange(len(rows)), rows["strings"].map(len))
            yield _runs(rows, row[found], np.concatenate(list(rows["places"]))[found])


def _cut_out(length: int):
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for blob, text, copies, runs in zip(batch["blob"], batch["text"], batch["copies"], batch["runs"]):
                text = text.encode()
                if copies > 1 and len(text) >= length:
                    runs = [{"first": 0, "n": len(text) - length + 1}]
                spans = []
                for a, n in sorted((r["first"], r["n"]) for r in (runs if runs is not None else ())):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], a + n + length - 1)
                    else:
                        spans.append([a, a + n + length - 1])
                kept = hashlib.sha256()
                for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)]):
                    kept.update(text[a:b])
                rows.append((blob, len(text), [{"start": a, "end": b} for a, b in spans], kept.hexdigest()))
            yield pd.DataFrame(rows, columns=["blob", "n_bytes", "spans", "kept_sha256"])
    return of


def different_stretches(met: DataFrame, sort_limit: int) -> DataFrame:
    """One stretch of each kind, how many ``rows`` equal it, and whether its digit has more than ``sort_limit`` kinds."""
    kinds = met.groupBy("digit", "bytes").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("blob", "first", "n", "before")).alias("one"))
    sizes = kinds.groupBy("digit").agg((F.count(F.lit(1)) > sort_limit).alias("many"))
    return kinds.join(sizes, "digit").select("digit", "bytes", "rows", "one.*", "many")


def find_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text",
                 sort_limit: int = SORT_LIMIT) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``spans`` and ``kept_sha256``.

    ``spans`` are the maximal runs of UTF-8 bytes covered by a string of
    ``length`` bytes that also starts anywhere else, in the same document or
    another; overlapping occurrences count. ``kept_sha256`` is the digest of
    the bytes outside them. Strings never cross documents. Null texts count as
    empty; texts shorter than ``length`` keep everything; of repeated rows, all
    lose what they share. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.substring(F.sha2(text, 256), 1, 24)).alias("blob"), text.alias("text"))
    path = scratch_path(docs.sparkSession, "stretches")
    # Copies left from several tasks do no harm: they are cut out whole anyway.
    rows.select("blob", "text").mapInPandas(_stretches(length), "digit long, bytes long, blob binary, first int, n int, before int").write.parquet(path)
    stretches = docs.sparkSession.read.parquet(path)
    shared = stretches.groupBy("digit").agg(F.count(F.lit(1)).alias("rows"), F.min("bytes").alias("a"), F.max("bytes").alias("b")).where("rows > 1")
    met = cut(stretches.join(shared.select("digit", (F.col("a") == F.col("b")).alias("equal")), "digit"))
    kinds = cut(different_stretches(met.where("not equal"), sort_limit))
    copies = met.where("not equal").join(kinds.where("rows > 1").select("digit", "bytes"), ["digit", "bytes"])

    # Each text once; all steps from here on read this one shuffle.
    texts = rows.groupBy("blob").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))

    def opened(which: str) -> DataFrame:
        parts = kinds.where(which).groupBy("blob").agg(F.collect_set(F.struct("digit", "first", "n", "before")).alias("parts"))
        return texts.join(parts, "blob")

    run = "blob binary, first int, n int"
    ordered = opened("not many").mapInPandas(_open_bytes(length), "digit long, blob binary, first int, n int, bytes binary").repartition(
        "digit").sortWithinPartitions("digit")
    found = met.where("equal").select("blob", "first", "n").union(copies.select("blob", "first", "n")).union(
        ordered.mapInPandas(_sort_digits(length), run))
    if kinds.where("many").limit(1).count():
        blocks = opened("many").mapInPandas(
            _blocks(length), "digit long, shared long, blob binary, first int, strings array<long>")
        found = found.union(with_repeated(blocks).mapInPandas(_look_up, run))

    runs = found.groupBy("blob").agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    result = texts.join(runs, "blob", "left").mapInPandas(
        _cut_out(length), "blob binary, n_bytes long, spans array<struct<start:long,end:long>>, kept_sha256 string")
    return rows.select("id", "blob").join(result, "blob").select(F.col("id").alias(id_column), "n_bytes", "spans", "kept_sha256")
