"""Sharding, fingerprints and licences against plain Python versions."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from contrail.llm import queries
from contrail.llm.common import documents
from contrail.llm.fingerprints import add_fingerprint
from contrail.llm.licenses import find_licenses, known_licenses, license_texts
from contrail.llm.sharding import shard_documents

DOCS = "doc_id long, text string"
MIT = next(text for name, text in license_texts() if name == "MIT")


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in documents(spark, folder).select("doc_id", "text").collect()}


def check_shards(rows, most_apart):
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    for s in slots.values():
        assert sorted(s) == list(range(len(s)))
    assert max(size.values()) - min(size.values()) <= most_apart


def test_shards_have_near_equal_bytes(spark, odd_dir):
    texts = texts_of(spark, odd_dir)
    rows = queries.document_shards(spark, odd_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        d: (len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in texts.items()}
    assert {r.shard for r in rows} == set(range(8))
    check_shards(rows, 2 * max(r.size for r in rows))


def test_a_key_with_most_rows_is_split(spark):
    hot = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.lit(7)).when(F.col("id") % 100 == 0, None).otherwise(
        F.col("id")).alias("doc_id"), F.lit("same").alias("text"), F.lit(1).alias("size"))
    rows = shard_documents(hot, 4).collect()
    assert len(rows) == 20_000
    check_shards(rows, 5 * 20_000 / 50)
    assert shard_documents(hot.limit(0)).count() == 0
    assert shard_documents(hot.limit(1)).count() == 1


def plain_fingerprint(text: str) -> list[int | None]:
    words = [w.encode() for w in text.translate({10: " ", 13: " ", 9: " "}).split(" ")]
    kmers = []
    for i, w in enumerate(words):
        h = xxhash.xxh64_intdigest(w, 42)
        if i + 1 < len(words):
            h = xxhash.xxh64_intdigest(words[i + 1], h)
        kmers.append(((h - (1 << 64) if h >> 63 else h) >> 24, i))
    seen, bins = defaultdict(int), defaultdict(list)
    for kmer, place in kmers:
        h = xxhash.xxh64_intdigest(struct.pack("<q", kmer), 42)
        h = xxhash.xxh64_intdigest(struct.pack("<i", seen[kmer]), h) & (1 << 63) - 1
        seen[kmer] += 1
        bins[h >> 58].append((h >> 24, place))
    out = []
    for b in range(32):
        h = 42
        for _, x in sorted((place, x) for x, place in sorted(bins[b])[:2]):
            h = xxhash.xxh64_intdigest(struct.pack("<q", x), h)
        out.append(h & (1 << 32) - 1 if bins[b] else None)
    return out


def as_text(fingerprint) -> str:
    return "".join("--------" if x is None else f"{x:08x}" for x in fingerprint)


def test_fingerprints_equal_plain_selection(spark, odd_dir):
    texts = texts_of(spark, odd_dir)
    ids = sorted(texts)
    got = {r.doc_id: r for r in queries.edit_fingerprints(spark, odd_dir).collect()}
    assert sorted(got) == ids
    plain = {d: plain_fingerprint(texts[d]) for d in ids}
    near = []
    for d, after in zip(ids, ids[1:] + ids[:1]):
        text, n, r = texts[d], len(texts[d]) // 4, got[d]
        edited = text[:len(text) - n] + texts[after][:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        changed = plain_fingerprint(edited)
        assert (r.fingerprint, r.edited_fingerprint) == (as_text(plain[d]), as_text(changed))
        for value, other in ((r.near_edited, changed), (r.near_next, plain[after])):
            pairs = [(x, y) for x, y in zip(plain[d], other) if (x, y) != (None, None)]
            assert abs(value - sum(x == y for x, y in pairs) / len(pairs)) < 1e-9
        near.append((r.near_edited, r.near_next))
    assert sum(e > x for e, x in near) > 0.9 * len(near)


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b a b a b"), (4, "b a b a b a"), (5, "word " * 20000)]
    df = add_fingerprint(spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", words int"), F.col("text"), "f")
    got = {r.doc_id: r.f for r in df.collect()}
    assert got[1] == got[2] and got[3] != got[4]
    assert got == {d: plain_fingerprint(t or "") for d, t in rows}


def test_licenses_in_canonical_form(spark):
    rows = [(1, "Copyright (c) 2001 A. Person\n\n" + MIT.upper().replace("\n", "  \n* ")), (2, None), (3, ""),
            (4, "Text.\nLICENCED under the Apache Licence, v2.0!\nReleased under the MIT License\n"), (5, "MIT License is a text"),
            (None, "released under the mit license"), (3, "...")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", license string")
    got = {(r.doc_id, tuple(r.licenses), r.whole) for r in find_licenses(docs, known_licenses(spark)).collect()}
    assert got == {(1, ("MIT",), "MIT"), (2, (), None), (3, (), None), (4, ("Apache-2.0", "MIT"), None), (5, (), None), (None, ("MIT",), "MIT")}
    assert find_licenses(docs.limit(0), known_licenses(spark)).count() == 0


def test_whole_licenses_and_wrapped_notices(spark):
    whole = {}
    for name, text in license_texts():
        whole[name] = max(text, whole.get(name, ""), key=len)
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    assert all(len(whole[name]) > 1000 for name in names)
    notice = """# A module.
#
# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation,
# either version 3 of the License, or (at your option) any later version.

x = 1"""
    docs = spark.createDataFrame([*[(i, whole[name]) for i, name in enumerate(names)], (99, notice)], DOCS)
    got = {r.doc_id: r for r in find_licenses(docs, known_licenses(spark)).collect()}
    assert [got[i].whole for i in range(len(names))] == names
    assert (got[99].licenses, got[99].whole) == (["GPL-3.0-or-later"], None)


def test_notices_after_a_copyright_statement(spark):
    rows = ["Copyright 2020 A. Writer. Licensed under the MIT License.", "copyright (c) 2020 some firm inc. all rights reserved. released under the mit license",
            "(c) 2020 A. Writer", "Copyright 2020 A. Writer. " + " ".join(MIT.split()), "Copyright The Writers\n" + MIT.replace(" ", "\n")]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS)
    got = {r.doc_id: (r.licenses, r.whole) for r in find_licenses(docs, known_licenses(spark)).collect()}
    assert got == {i: ([], None) if i == 2 else (["MIT"], "MIT") for i in range(5)}


def test_license_lines_of_documents(spark, sf_small):
    lines = documents(spark, sf_small).where("text rlike '(?m)^(Released|This work is l|L)icensed under|^Released under'").count()
    assert queries.document_licenses(spark, sf_small).where("size(licenses) > 0").count() == lines > 0
