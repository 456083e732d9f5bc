"""Near-duplicate texts by SimHash fingerprints, found with a pigeonring filter.

A fingerprint of 64 bits is cut into a ring of segments. When two
fingerprints differ in at most ``max_bits`` bits, some chain of consecutive
segments stays within its share of the differences at every length: none in
its first segment, at most one in the first two, at most two in the first
three. Fingerprints that can't have such a chain are never compared.

Nothing here grows with the square of a group. Texts collapse to distinct
fingerprints first; blocks of fingerprints yield a spanning set of links
instead of all pairs; and a block too large for one task is linked through
shared midpoints, whose number per fingerprint is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import cut

HASH_SEED = 42
#: Blocks up to this many fingerprints are compared inside one task (32 kB).
BLOCK_LIMIT = 4096

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words.

    Words are split at ASCII white space and A-Z is lower-cased. A bit is
    set when more than half of the shingle hashes have it, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED)
                          for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])), np.uint64, n)
    by_byte = hashes.view(np.uint8).reshape(n, 8)
    counts = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints as signed 64-bit integers."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def chain_masks(max_bits: int) -> list[int]:
    """Bit masks on which two fingerprints of a fitting chain can agree.

    One segment of the chain agrees in full. Of the two that follow, each
    cut in half, either both halves of the first agree, or one half of each.
    """
    m = max(3, max_bits + 1)
    edges = [64 * i // (2 * m) for i in range(2 * m + 1)]
    half = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = []
    for i in range(m):
        first = half[2 * i] | half[2 * i + 1]
        a, b, c, d = (half[(2 * i + k) % (2 * m)] for k in range(2, 6))
        masks += [first | a | b, first | a | c, first | a | d, first | b | c, first | b | d]
    return [x - (1 << 64) if x >> 63 else x for x in masks]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over values at most ``max_bits`` bits apart."""
    left, links = values, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                links += [(int(x), int(y)) for y in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _midpoints(max_bits: int):
    """Batches of (value, varying bits) to every point halfway to a near value."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for varying, rows in batch.groupby("varying"):
                bits = [np.int64(b - (1 << 64) if b >> 63 else b) for b in (1 << k for k in range(64))
                        if (int(varying) & ((1 << 64) - 1)) & b]
                flips = [np.bitwise_xor.reduce(c, initial=0, dtype=np.int64)
                         for r in range(max_bits // 2 + 1) for c in combinations(bits, r)]
                values = rows["value"].to_numpy(np.int64)
                # An odd limit leaves one bit between the two halves: it is masked out.
                for free in [np.int64(0), *bits] if max_bits % 2 else [np.int64(0)]:
                    for part in np.array_split(np.array(flips), max(1, len(flips) * len(values) // 500_000)):
                        points = (values[:, None] ^ part) & ~free
                        yield pd.DataFrame({"free": free, "point": points.ravel(),
                                            "value": np.repeat(values, len(part))})
    return of


def near_links(values: DataFrame, max_bits: int, block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """Links (a, b) that connect all values at most ``max_bits`` bits apart.

    ``values`` has distinct signed 64-bit integers in column ``value``. Every
    link is a true one, and near values are joined by a path of links; not
    every near pair has a link of its own.
    """
    masks = F.array(*[F.lit(m) for m in chain_masks(max_bits)])
    keyed = values.select("value", F.posexplode(masks).alias("slot", "mask")).select(
        "value", "slot", F.col("value").bitwiseAND(F.col("mask")).alias("part"))
    blocks = keyed.groupBy("slot", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("a"), F.max("value").alias("b"),
        F.expr("bit_or(value) ^ bit_and(value)").alias("varying")).where("n > 1")
    blocks = cut(blocks.where((F.col("n") > 2) | (F.bit_count("varying") <= max_bits)))
    pairs = blocks.where("n = 2").select("a", "b")

    larger = keyed.join(blocks.where("n > 2").select("slot", "part", "n", "varying"), ["slot", "part"])

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.sort(x), max_bits)] for x in lists])

    within = (larger.where(F.col("n") <= block_limit).groupBy("slot", "part")
              .agg(F.collect_list("value").alias("members"))
              .select(F.explode(linked("members")).alias("link")).select("link.a", "link.b"))
    links = pairs.union(within)
    if blocks.where(F.col("n") > block_limit).limit(1).count():
        points = (larger.where(F.col("n") > block_limit).select("value", "varying").distinct()
                  .mapInPandas(_midpoints(max_bits), "free long, point long, value long"))
        hubs = points.groupBy("free", "point").agg(F.min("value").alias("a"), F.max("value").alias("top")).where("a < top")
        links = links.union(points.join(hubs, ["free", "point"]).select("a", F.col("value").alias("b")))
    return links.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Every linked value with the smallest value it is connected to.

    Alternates two steps until nothing changes: all larger neighbours of a
    value, then all smaller ones, are linked to its smallest neighbour. The
    driver sees one checksum per round.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())

    def checksum(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()

    seen = checksum(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        down = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = down.groupBy("u").agg(F.min("v").alias("m"))
        across = down.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(across.union(low.select("u", F.col("m").alias("v"))).distinct())
        now = checksum(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("value"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("value"), F.col("v").alias("root")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, max_bits: int = 4, block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that can be reached
    over links. Texts without words (null, empty) have fingerprint 0 and are
    linked like any other. Repeated rows stay repeated. A null id is never the
    smallest unless its group has no other. An empty table gives an empty one.
    """
    prints = cut(docs.select(F.col(id_column).alias("doc"), fingerprint(F.col(text_column), shingle_words).alias("value")))
    ids = prints.groupBy("value").agg(F.min("doc").alias("least"))
    roots = components(near_links(ids.select("value"), max_bits, block_limit))
    rooted = cut(ids.join(roots, "value", "left").select("value", "least", F.coalesce("root", "value").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (prints.join(named.select("value", "component_id"), "value")
            .select(F.col("doc").alias(id_column), F.col("value").alias("fingerprint"), "component_id"))
