"""Divergence of sources against a direct computation on small documents."""

import random
import re
from collections import Counter, defaultdict

from contrail.llm.divergence import source_divergence, term_counts

DOCS = "text string, lang string, source string, value int, n int"


def plainly(rows, min_docs, top):
    """The same rows, computed term by term."""
    rows = [[v or "" for v in r[:3]] for r in rows]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {s for x, s in counts if x == lang}
        whole = sum((counts[lang, s] for s in sources), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        q, p = share(whole), {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)}
    return out


def test_equals_a_direct_computation(spark):
    r = random.Random(3)
    words = ["the", "The", "of", "été", "ÉTÉ", "漢字", "a1b", "x-y", "zz", "zé", "\U0001f600", "K"]
    # Made-up texts: few words, so that counts tie, with nulls, repeated rows and a source without words.
    rows = [(" ".join(r.choices(words, k=r.randrange(9))), r.choice(["en", "fr", None]), r.choice(["a", "b", "c", None]), 1, 1)
            for _ in range(300)]
    rows += [rows[0]] * 5 + [(None, "en", "a", 1, 1), ("12 ..", "en", "empty", 1, 1), ("rare", "de", "a", 1, 1), ("rare", "de", "b", 1, 1)]
    found = source_divergence(spark.createDataFrame(rows, DOCS).repartition(5), min_docs=12, top_terms=4)
    assert set(map(tuple, found.collect())) == plainly(rows, 12, 4)
    assert found.count() == len(plainly(rows, 12, 4))


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_sources_of_a_term_meet_in_one_shuffle(spark):
    docs = spark.createDataFrame([("a b", "en", "x", 1, 1)], DOCS)
    plan = term_counts(docs).groupBy("lang", "term").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
