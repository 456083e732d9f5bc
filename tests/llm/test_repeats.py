"""Repeated passages and language-model scores against plain Python versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import lm_score, queries
from contrail.llm.common import documents
from contrail.llm.lm_score import FOLDS, loss_differences, score_documents, words
from contrail.llm.repeats import _look_up, different_stretches, find_repeats, run_hashes, with_repeated

DOCS = "doc_id long, text string"


def plain_repeats(texts: list[tuple[int, str | None]], length: int) -> list:
    count = Counter(t[i:i + length] for _, x in texts for t in [(x or "").encode()] for i in range(len(t) - length + 1))
    out = []
    for doc, text in texts:
        text = (text or "").encode()
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = True
        kept = bytes(c for c, g in zip(text, gone[1:]) if not g)
        out.append((doc, len(text), int(gone.sum()), int(np.sum(gone[1:] & ~gone[:-1])), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found_repeats(df) -> list:
    return sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256)
                   for r in df.collect()), key=str)


def test_repeats_equal_a_count_of_all_strings(spark, odd_dir):
    texts = [(r.doc_id, r.text) for r in documents(spark, odd_dir).select("doc_id", "text").collect()]
    got = [tuple(r) for r in queries.repeated_passages(spark, odd_dir).collect()]
    want = plain_repeats(texts, 200)
    assert sorted(got, key=str) == want and 0 < sum(w[2] > 0 for w in want) < len(want)


@pytest.mark.parametrize("limit", [2000, 2])
def test_repeats_of_odd_rows(spark, limit):
    rng = np.random.default_rng(4)
    part = "".join(rng.choice(list("abcdeé"), 150))
    rows = [(1, None), (2, ""), (3, "ab" * 100), (4, part), (4, part), (None, "x" + part[:70]), (5, part[20:95] + "q" + part[:60]), (6, "z" * 49)]
    rows += [(10 + i, "".join(rng.choice(list("abc"), 30)) + part[40:120] + "".join(rng.choice(list("abc"), 30))) for i in range(8)]
    df = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", n int")
    assert found_repeats(find_repeats(df, 50, sort_limit=limit)) == plain_repeats(rows, 50)
    assert find_repeats(df.limit(0), 50).count() == 0


def test_copies_of_a_stretch_are_looked_up_once(spark):
    rows = [(1, 7, bytearray([i]), 0, 5, 2) for i in range(9)] + [(1, 8, bytearray([9]), 3, 4, 1)]
    met = spark.createDataFrame(rows, "digit long, bytes long, blob binary, first int, n int, before int")
    got = sorted(tuple(r) for r in different_stretches(met, 2).collect())
    assert got == [(1, 7, 9, bytearray([0]), 0, 5, 2, False), (1, 8, 1, bytearray([9]), 3, 4, 1, False)]


def test_each_string_of_a_large_group_is_looked_up_once(spark):
    # Neighbours share all strings but their first, which is found in one block only.
    rows = [(1, 1, bytearray([i]), 10 * i, [-1 - i, *range(i // 2 * 5, i // 2 * 5 + 5)]) for i in range(40)]
    blocks = spark.createDataFrame(rows, "digit long, shared long, blob binary, first int, strings array<long>")
    for lookup in (1, 7, 1000):
        pairs = with_repeated(blocks, lookup)
        assert pairs.count() <= sum(len(r[4]) for r in rows)
        found = pairs.mapInPandas(_look_up, "blob binary, first int, n int").collect()
        assert sorted((r.blob[0], r.first + k) for r in found for k in range(r.n)) == [(i, 10 * i + k) for i in range(40) for k in range(1, 6)]


def test_run_hashes_depend_on_their_bytes_alone():
    data = np.frombuffer(b"abcdefgh" * 20, np.uint8)
    for size in (1, 5, 32, 40, 41):
        got = run_hashes(data, size)
        assert len(got) == len(data) - size + 1 and len(set(got.tolist())) == 8
        assert (got[:8] == got[8:16]).all()


@pytest.mark.parametrize("frequent", [0, 3, 100])
def test_scores_equal_plain_smoothing(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "FREQUENT", frequent)
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(["a", "A", "b", "é", "ô", "1", "2!", "?", "日本"], 30)), i % 3 == 0) for i in range(20)]
    rows += [(20, rows[0][1], False), (21, rows[0][1], True)]
    docs = spark.createDataFrame([*rows, (22, None, True), (23, " ", None)], DOCS + ", good boolean")
    part = dict(docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(FOLDS))).collect())
    differences = loss_differences(docs, F.col("good"))
    assert differences.where("not pair").count() == len({w for _, text, _ in rows for w in words(text)})
    pairs = lambda text: list(zip(words(text), words(text)[1:]))
    where = {(pair, part[doc]) for doc, text, _ in rows for pair in pairs(text)}
    assert differences.where("pair").count() == sum(n > 1 for n in Counter(pair for pair, _ in where).values())
    got = {r.doc_id: r.lm for r in score_documents(docs, differences).collect()}
    for doc, text, _ in rows:
        seen = {good: Counter(w for d, t, g in rows if g is good and part[d] != part[doc] for w in words(t)) for good in (True, False)}
        every = seen[True].total() + seen[False].total()
        rate = lambda good, w: seen[good][w] / seen[good].total() + 5 / every
        each = [np.log(rate(False, w) / rate(True, w)) for w in words(text)]
        after = {good: Counter(p for d, t, g in rows if g is good and part[d] != part[doc] for p in pairs(t)) for good in (True, False)}
        for i, (a, b) in enumerate(pairs(text), 1):
            alone = {good: seen[good].total() * rate(good, a) * rate(good, b) for good in (True, False)}
            found = {good: after[good][a, b] + 5 * alone[good] / sum(alone.values()) for good in (True, False)}
            each[i] += np.log(found[False] / alone[False]) - np.log(found[True] / alone[True])
        assert got[doc].n_tokens == len(each) and abs(got[doc].score - np.mean(each)) < 1e-6


def test_documents_score_alike_with_and_without_a_label(spark):
    rng = np.random.default_rng(7)
    # Made-up texts: good ones use the first half of the words more often. Only half of the good ones are labelled.
    vocabulary = np.array([f"w{i}" for i in range(400)])
    chance = np.where(np.arange(400) < 200, 3, 2) / 1000
    rows = [(i, " ".join(rng.choice(vocabulary, 80, p=chance if i % 2 else chance[::-1])), i % 4 == 1) for i in range(800)]
    docs = spark.createDataFrame(rows, DOCS + ", good boolean")
    score = np.array([r.lm.score for r in score_documents(docs, loss_differences(docs, F.col("good"))).orderBy("doc_id").collect()])
    labelled, hidden, bad = score[1::4], score[3::4], score[::2]
    above = lambda low, high: (low[:, None] < high).mean()
    assert 0.4 < above(labelled, hidden) < 0.6
    assert above(labelled, bad) > 0.8 and above(hidden, bad) > 0.8


def test_scores_depend_on_the_word_before(spark):
    rng = np.random.default_rng(8)
    # Made-up texts: all have the same words equally often, and only their order tells the good ones apart.
    rows = [(i, ("a b c " if i % 2 else "c b a ") * 20 + str(rng.integers(1 << 40)), i % 2 == 1) for i in range(80)]
    docs = spark.createDataFrame(rows, DOCS + ", good boolean")
    score = [r.lm.score for r in score_documents(docs, loss_differences(docs, F.col("good"))).orderBy("doc_id").collect()]
    assert max(score[1::2]) < min(score[::2])


def test_words_keep_what_tells_them_apart():
    assert words("Été, été! 12 13\n日本") == ["Été", ",", "été", "!", "12", "13", "日", "本"]


def test_scores_tell_target_texts_apart(spark):
    rows = [(i, "the good thing of the ring " * (i + 1), True) for i in range(12)] + [(i, "zxq wvk jjq " * (i + 1), None) for i in range(12)]
    docs = spark.createDataFrame([*rows, (20, None, None), (21, "", True)], DOCS + ", lm boolean")
    scored = score_documents(docs.drop("lm"), loss_differences(docs, F.col("lm"))).select("text", "lm.*").collect()
    assert len(scored) == 26 and all((r.score < 0) == r.text.startswith("the") for r in scored if r.text)
    assert all(r.score is None and r.n_tokens == 0 for r in scored if not r.text)
    assert score_documents(docs.limit(0), loss_differences(docs.limit(0), F.col("lm"))).count() == 0


def test_quality_scores_cover_every_document(spark, odd_dir):
    scored = queries.quality_scores(spark, odd_dir).collect()
    assert len(scored) == documents(spark, odd_dir).count()
    assert all((r.score is None) == (r.n_tokens == 0) for r in scored)
