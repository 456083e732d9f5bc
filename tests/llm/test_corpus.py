"""Corpus operators against plain Python versions of what they find."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import packing, queries
from contrail.llm.common import documents, merged_spans
from contrail.llm.decontaminate import find_benchmark_passages, remove_benchmark_passages
from contrail.llm.language import fit_languages, language_of
from contrail.llm.packing import WordTokens, pack_documents, plan_packing
from contrail.llm.secrets import RULES, Rule, find_secrets, find_secrets_once, mask_secrets, scan_blobs
from contrail.llm.simhash import chain_masks, near_duplicate_groups

DOCS = "doc_id long, text string"


def texts_of(spark, folder) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in documents(spark, folder).select("doc_id", "text").collect()}


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


# SimHash near-duplicates


def plain_simhash(text: str | None, k: int = 4) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints: dict[int, int], bits: int = 4) -> dict[int, int]:
    values = np.array(sorted(set(prints.values())), np.uint64)
    group = {int(v): None for v in values}
    for v in values:
        if group[int(v)] is None:
            todo = [v]
            group[int(v)] = int(v)
            while todo:
                x = todo.pop()
                for y in values[np.bitwise_count(values ^ x) <= bits]:
                    if group[int(y)] is None:
                        group[int(y)] = int(v)
                        todo.append(y)
    least = {}
    for doc, p in sorted(prints.items()):
        least.setdefault(group[p], doc)
    return {doc: least[group[p]] for doc, p in prints.items()}


def test_simhash_groups_equal_a_comparison_of_all(spark, odd_dir):
    prints = {d: plain_simhash(t) for d, t in texts_of(spark, odd_dir).items()}
    got = by_id(queries.simhash_groups(spark, odd_dir))
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r.component_id for d, r in got.items()} == plain_groups(prints)


def test_every_near_pair_shares_a_chain():
    rng = np.random.default_rng(1)
    for bits in (2, 3, 4, 6):
        masks = chain_masks(bits)
        for _ in range(2000):
            difference = sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
            assert any(difference & m % (1 << 64) == 0 for m in masks)


@pytest.mark.parametrize("bits", [3, 4])
def test_crowded_blocks_are_linked_through_midpoints(spark, bits):
    from contrail.llm.simhash import components, near_links
    rng = np.random.default_rng(2)
    centre = int(rng.integers(1 << 62))
    values = {centre ^ sum(1 << int(b) for b in rng.choice(24, rng.integers(0, 9), replace=False)) for _ in range(150)}
    df = spark.createDataFrame([(v,) for v in values], "value long")
    for limit in (4096, 3):
        roots = {r.value: r.root for r in components(near_links(df, bits, limit)).collect()}
        want = plain_groups({v: v for v in values}, bits)
        assert {v: roots.get(v, v) for v in values} == want


def test_simhash_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "one"), (4, "ONE\n"), (None, "one"), (5, "x " * 30000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], DOCS + ", component_id string")
    got = sorted(((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs).collect()))
    assert got == [(-1, 3), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 5)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


# Benchmark passages


def plain_hits(texts: dict, items: list, window: int = 10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(min(1, len(w)), len(w) - window + 1)):
            phrases[tuple(w[i:i + window])].add(str(item))
    lengths = {len(p) for p in phrases}
    out = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (p := tuple(w[i:i + n])) in phrases:
                    hit |= set(range(i, i + n))
                    found |= phrases[p]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_benchmark_hits_equal_a_plain_search(spark, odd_dir):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    want = plain_hits(texts_of(spark, odd_dir), items)
    got = by_id(queries.benchmark_hits(spark, odd_dir))
    assert any(w[1] for w in want.values())
    for doc, (n, hit, found) in want.items():
        r = got[doc]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_benchmark_in_blocks_finds_the_same(spark, odd_dir):
    docs, bench = documents(spark, odd_dir), spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    def rows(**k):
        p = find_benchmark_passages(docs, bench, **k)
        return sorted((r.doc_id, r.n, r.hit, r.items) for r in p.select(
            "doc_id", "passages.n_words", "passages.n_hit", "passages.items").toDF("doc_id", "n", "hit", "items").collect())
    assert rows(block_bytes=4000) == rows()


def test_passages_are_cut_out_of_odd_rows(spark):
    bench = spark.createDataFrame([(1, "Red fox, ran!"), (1, "red fox ran"), (None, "blue"), (3, None), (4, "??")],
                                  "item_id long, text string")
    rows = [(1, "Ä red FOX-ran. red fox"), (2, None), (3, ""), (4, "blue blue sky"), (4, "blue blue sky")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id, r.text or "") for r in remove_benchmark_passages(docs, bench).collect())
    assert got == [(1, "Ä . red fox"), (2, ""), (3, ""), (4, " sky"), (4, " sky")]
    assert remove_benchmark_passages(docs.limit(0), bench).count() == 0
    assert remove_benchmark_passages(docs, bench.limit(0)).where("text <> ''").count() == 3


# Secrets


def plain_secrets(text: str | None):
    text, found = text or "", []
    pattern = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[2]) >= 8]
    for place, (kind, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)], 1):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [x[2] for x in sorted(found)]


# Made-up secrets, for these tests only.
ODD_SECRETS = [(1, "😀 Password = 'abcd.efgh' token:short api_key==x1234567"), (2, "token=secret:abcdefgh123"), (3, None), (4, ""),
               (5, "AKIA" + "Z9" * 6 + " " + "0f" * 16), (5, "AKIA" + "Z9" * 6 + " " + "0f" * 16), (6, "AKIAAKIA12 secret=" + "ab" * 20)]


def test_secrets_equal_plain_matching(spark, odd_dir):
    texts = texts_of(spark, odd_dir)
    got = by_id(queries.secret_findings(spark, odd_dir))
    for doc, text in texts.items():
        want = ",".join(plain_secrets(text))
        assert got[doc].spans == want and got[doc].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert sum(r.n_assign for r in got.values()) and sum(r.n_hex for r in got.values())


def test_secrets_of_odd_rows_and_masking(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ODD_SECRETS], DOCS + ", blob string")
    rows = find_secrets(docs).collect()
    got = sorted((r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets]) for r in rows)
    assert got == sorted((d, plain_secrets(t)) for d, t in ODD_SECRETS)
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[1] == "😀 [secret]' token:short [secret]" and masked[3] is None
    assert masked[5] == "[secret] [secret]" and masked[6] == "AKIAAKIA12 [secret]"
    assert find_secrets(docs.limit(0)).count() == 0


def test_ledger_reads_only_unseen_pairs(spark):
    docs = spark.createDataFrame(ODD_SECRETS, DOCS)
    old = docs.where("doc_id < 5")
    ledger = scan_blobs(old)
    fresh = scan_blobs(docs, ledger)
    assert fresh.count() == 2
    assert scan_blobs(docs, ledger.union(fresh)).count() == 0
    rules = (Rule("access", "AKIA[A-Z0-9]{4,}", version=2),)
    again = scan_blobs(docs, ledger.union(fresh), rules)
    assert {tuple(r.scanned) for r in again.collect()} == {("access@2",)}
    whole = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert {r.doc_id: r.secrets for r in find_secrets(docs, ledger).collect()} == whole


# Language


def test_languages_of_held_out_documents(spark, sf_small):
    docs = documents(spark, sf_small)
    got = queries.predicted_languages(spark, sf_small).join(docs, "doc_id").where("held_out")
    right, kept, n = got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")),
                             F.avg((~F.col("rejected")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98 and kept > 0.98


def test_language_of_odd_rows(spark, sf_small):
    docs = documents(spark, sf_small)
    model = fit_languages(docs, per_language=100)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 +-"), (4, "the thing of the nation and the ring " * 9000)], DOCS)
    got = {r.doc_id: r.l for r in rows.select("doc_id", language_of(model, F.col("text")).alias("l")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert not got[1].accepted and got[4].accepted
    empty = fit_languages(docs.limit(0))
    assert rows.select(language_of(empty, F.col("text")).alias("l")).where("l.lang = 'und'").count() == 4


# Packing


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(rows, texts, capacity):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want = [(k, a, len(ids[a:a + capacity]), zlib.crc32(ids[a:a + capacity].tobytes()))
                for k, a in enumerate(range(0, len(ids), capacity))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for _, r in sorted(pieces[doc].items())] == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r.length for r in rows)


def test_packing_keeps_every_token_and_wastes_few(spark, odd_dir):
    rows = queries.packed_sequences(spark, odd_dir).collect()
    used, tokens = check_packing(rows, texts_of(spark, odd_dir), 2048)
    assert used <= 1.01 * tokens / 2048 + 1


def test_words_have_the_ids_of_the_tokenizer():
    r, source = random.Random(2), open(tokenizer_file(), encoding="utf-8").read()
    words, plain = WordTokens(source), Tokenizer.from_str(source)
    # Made-up texts of letters that change with case, accents and marks.
    texts = ["".join(r.choices("abİİ.,'é́̇ß 1２ſKΣς<", k=r.randrange(1, 9))) for _ in range(5000)]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_of_many_texts_are_looked_up_together():
    words, learned = WordTokens(open(tokenizer_file(), encoding="utf-8").read()), []
    learn = words._learn
    words._learn = lambda new: (learned.append(new), learn(new))
    texts = [f" some Words, {'' if i % 2 else 'more '}" for i in range(1000)] + [None, "", " "]
    found = list(words.encode(texts))
    assert [new - {b""} for new in learned] == [{b"some", b"words,", b"more"}]
    assert len(found) == len(texts) and found[-3:] == [b""] * 3 and len(set(found)) == 3


def test_words_found_again_are_kept_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 2)
    words, learned = WordTokens(open(tokenizer_file(), encoding="utf-8").read()), []
    learn = words._learn
    words._learn = lambda new: (learned.append(new), learn(new))
    first, _, again = [list(words.encode([text]))[0] for text in ("often once here", "often now", "often once here")]
    assert [new - {b""} for new in learned] == [{b"often", b"once", b"here"}, {b"now"}, {b"once", b"here"}]
    assert first == again and b"once" in words.known


def test_packing_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: "don't <|endoftext|> re,&&& ÉTÉ İ é Σας x \x1c1 word<|endoftext|>", 4: "hello, World. " * 2000, 5: "a" * 3000}
    docs = spark.createDataFrame([(*r, 1) for r in texts.items()], DOCS + ", length int")
    check_packing(pack_documents(docs, tokenizer_file(), capacity=64).collect(), texts, 64)
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0
    assert pack_documents(docs.union(docs), tokenizer_file()).where("doc_id = 2").count() == 2


def test_plans_place_every_piece_once():
    rng = np.random.default_rng(3)
    for capacity, top in ((10, 11), (100, 101), (2048, 2049), (2048, 300)):
        counts = {int(n): int(rng.integers(1, 2000)) for n in rng.integers(1, top, 300)}
        plan, used = plan_packing(counts, capacity)
        seen = {n: 0 for n in counts}
        spans = defaultdict(list)
        for p in plan.itertuples():
            assert p.rank == seen[p.length]
            following = plan[(plan.length == p.length) & (plan["rank"] > p.rank)]["rank"]
            n = (following.min() if len(following) else counts[p.length]) - p.rank
            seen[p.length] += n
            for i in range(n):
                spans[p.sequence + i // p.per].append((p.offset + i % p.per * p.length, p.length))
        assert seen == counts and len(spans) == used
        for s in spans.values():
            s.sort()
            assert s[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(s, s[1:])) and sum(s[-1]) <= capacity


def test_a_text_may_hold_very_many_secrets(spark):
    # Made-up digests between words that take more than one byte a character.
    digests = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(100_000)]
    text = "é" * 5000 + "".join(f"{d} né\n" for d in digests)
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None)], "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert [(s.start, s.end) for s in found[1]] == [(5000 + 44 * i, 5040 + 44 * i) for i in range(100_000)]
    assert found[2] == found[3] == []
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked == {1: "é" * 5000 + "[secret] né\n" * 100_000, 2: "", 3: None}
    assert time.monotonic() - started < 60


def test_a_stored_ledger_is_read_instead_of_the_texts(spark, tmp_path):
    # Made-up secrets.
    docs = spark.createDataFrame([(1, "token = abcdefgh1"), (2, "nothing"), (3, "token = abcdefgh1")], "doc_id long, text string")
    path = str(tmp_path / "ledger")
    found = lambda rows, rules=RULES: {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets_once(rows, path, rules).collect()}
    assert found(docs) == {1: [("assign", 0, 17)], 2: [], 3: [("assign", 0, 17)]}
    ledger = spark.read.parquet(path)
    assert ledger.count() == 2
    assert found(docs)[3] == [("assign", 0, 17)]
    assert spark.read.parquet(path).count() == 2
    more = docs.union(spark.createDataFrame([(4, "new")], docs.schema))
    assert found(more, (*RULES, Rule("word", "n[a-z]+"))) == {1: [("assign", 0, 17)], 2: [("word", 0, 7)], 3: [("assign", 0, 17)], 4: [("word", 0, 3)]}
    # Findings that two runs have added at the same time count once.
    spark.read.parquet(path).coalesce(1).checkpoint().write.mode("append").parquet(path)
    assert found(docs)[1] == [("assign", 0, 17)]


def test_overlapping_and_touching_spans_are_merged(spark):
    spans = [(5, 9), (1, 3), (3, 4), (6, 7), (20, 30), (8, 12)]
    rows = spark.createDataFrame([(spans,), ([],), (None,)], "spans array<struct<start:int,end:int>>")
    got = [r[0] if r[0] is None else [tuple(s) for s in r[0]] for r in rows.select(merged_spans(F.col("spans"))).collect()]
    assert got == [[(1, 4), (5, 12), (20, 30)], [], None]
