"""Documents scored by how much more a target model expects them than a background model.

Both expect a word by the word before it, over one vocabulary, the words of
all documents, with matched smoothing. The target model is counted on chosen
documents, the background model on all others. A document's score is the mean,
over its words, of the target's loss minus the background's: the lower, the
more it is like the target.

A word's loss is that of the word by itself, corrected by what the word before
it tells. Pairs that no other part of the documents has correct nothing, so
only the others are kept.

Documents fall into parts by their text, and the models that score one part
have not seen it. So a document is not like the target merely because it, or
a copy of it, was chosen.

The vocabulary grows with the corpus, so its table stays distributed and is
joined to the words of each document. Only words that make up a fixed share of
all are sent to every task, and so only that many. Most occurrences are scored
there at once, and no task has to take all documents of a frequent word. The
same holds for pairs. Words are told apart by digests of 64 bits, and a pair
has the upper halves of its two.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import scratch_path

#: Scripts written without spaces between words; each of their characters is a word.
_UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|\S")
#: Parts of the documents; each is scored by models of the others.
FOLDS = 4
#: A word or pair that makes up one in so many of all words is sent to every task; there can't be more of each (about 5 MB).
FREQUENT = 200_000
_UPPER = np.uint64(0xFFFFFFFF00000000)
#: Texts are taken together up to about this many words, to bound memory.
_AT_ONCE = 1 << 19


def words(text: str | None) -> list[str]:
    """Runs of letters and digits, as they are written, and every other mark by itself."""
    return _WORD.findall(text or "")


def _digests(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the place of each word's text, its digest, and the pair's that it ends.

    The first word of a text ends no pair; its second digest is 0.
    """
    found, sizes, done = [], [], 0
    for i, text in enumerate(texts, 1):
        own = words(text)
        found += own
        sizes.append(len(own))
        if found and (len(found) >= _AT_ONCE or i == len(texts)):
            codes, distinct = pd.factorize(np.array(found, object))
            word = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[codes]
            place = np.repeat(np.arange(done, i), sizes)
            pair = np.zeros(len(word), np.uint64)
            pair[1:] = np.where(place[1:] == place[:-1], word[:-1] & _UPPER | word[1:] >> np.uint64(32), np.uint64(0))
            yield place, word.view(np.int64), pair.view(np.int64)
            found, sizes, done = [], [], i


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and pair, its occurrences in background and target documents of each part."""
    for batch in batches:
        column = (batch["part"] * 2 + batch["target"]).to_numpy(np.int64)
        for place, word, pair in _digests(batch["text"]):
            for paired, key in enumerate((word, pair)):
                known = key != 0
                distinct, codes = np.unique(key[known], return_inverse=True)
                counts = np.bincount(codes * 2 * FOLDS + column[place[known]], minlength=len(distinct) * 2 * FOLDS)
                counts = counts.reshape(len(distinct), -1)
                yield pd.DataFrame({"word": distinct, "pair": bool(paired)} | {name: counts[:, i] for i, name in enumerate(_COUNTS)})


def _score_each(frequent: np.ndarray, differences: np.ndarray):
    """Per text, the summed ``loss`` of its frequent words and pairs; per text and other word or pair, its occurrences.

    The first kind of row has the text's digest for its word, which spreads
    these rows like the others. Only words add to ``n``; ``times`` has the
    occurrences of pairs too.
    """
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digest = batch["digest"].to_numpy()
            for place, word, pair in _digests(batch["text"]):
                for paired, key in enumerate((word, pair)):
                    at = np.searchsorted(frequent, key).clip(max=max(len(frequent) - 1, 0))
                    hit = frequent[at] == key if len(frequent) else np.zeros(len(key), bool)
                    texts, which, n = np.unique(place[hit], return_inverse=True, return_counts=True)
                    loss = np.bincount(which, weights=differences[at[hit], digest[place[hit]] % FOLDS], minlength=len(texts))
                    yield pd.DataFrame({"digest": digest[texts], "word": digest[texts], "n": 0 if paired else n, "times": 0, "loss": loss})
                    rest = ~hit & (key != 0)
                    distinct, codes = np.unique(key[rest], return_inverse=True)
                    both, n = np.unique(place[rest] * len(distinct) + codes, return_counts=True)
                    if len(both):
                        yield pd.DataFrame({"digest": digest[both // len(distinct)], "word": distinct[both % len(distinct)],
                                            "n": 0 if paired else n, "times": n, "loss": None})
    return of


_COUNTS = [f"{model}{part}" for part in range(FOLDS) for model in ("background", "target")]


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once; its columns are mostly zeros, which take no room in Parquet."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _part(digest: Column) -> Column:
    return F.pmod(digest, F.lit(FOLDS)).cast("int")


def loss_differences(docs: DataFrame, target: Column, text_column: str = "text", prior: float = 5.0) -> DataFrame:
    """Target loss minus background loss of each word, for each part of the documents, and what pairs of words correct.

    ``target`` marks the documents of the target model; null is false. Columns
    are the digest ``word`` of a word or pair, whether it is a ``pair``, its occurrences ``n`` and
    ``differences``, one for each part, from the documents of all other parts. ``prior`` occurrences are added
    to each word, shared between the models by their size, and to each pair, shared as its single words
    make them likely, so that what is rare says little.
    """
    text = F.col(text_column)
    rows = docs.select(text.alias("text"), _part(F.xxhash64(text)).alias("part"), F.coalesce(target, F.lit(False)).alias("target"))
    counted = rows.mapInPandas(_count, "word long, pair boolean, " + ", ".join(f"{c} long" for c in _COUNTS))
    # A pair of one part only is never looked up by another.
    parts = sum(((F.col(f"target{p}") + F.col(f"background{p}") > 0).cast("int") for p in range(FOLDS)), F.lit(0))
    known = _kept(counted.groupBy("word", "pair").agg(*[F.sum(c).alias(c) for c in _COUNTS]).where(~F.col("pair") | (parts > 1)), "word-counts")
    per_word = known.where("not pair")
    # One row, which holds the size of each model.
    sizes = F.broadcast(per_word.agg(*[F.sum(c).alias(f"all_{c}") for c in _COUNTS]))

    def others(model: str, part: int, prefix: str = "") -> Column:
        return sum((F.col(f"{prefix}{model}{p}") for p in range(FOLDS) if p != part), F.lit(0))

    def rate(model: str, part: int) -> Column:
        size, both = others(model, part, "all_"), others("target", part, "all_") + others("background", part, "all_")
        # A model without documents expects what the other one does.
        return F.when(size > 0, others(model, part) / size + prior / both)

    def expected(model: str, part: int) -> Column:
        """Occurrences of a pair if the word before told nothing."""
        return others(model, part, "all_") * F.get(f"first.{model}", F.lit(part)) * F.get(f"second.{model}", F.lit(part))

    def correction(part: int) -> Column:
        target, background = expected("target", part), expected("background", part)
        seen = lambda model, own: (others(model, part) + prior * own / (target + background)) / own
        return F.log(seen("background", background) / seen("target", target))

    def table(rows: DataFrame, difference: Callable[[int], Column]) -> DataFrame:
        each = [F.coalesce(difference(p), F.lit(0.0)).cast("float") for p in range(FOLDS)]
        return rows.select("word", "pair", sum((F.col(c) for c in _COUNTS), F.lit(0)).alias("n"), F.array(*each).alias("differences"))

    # The few words that share the upper half of their digests count as one in pairs.
    halves = per_word.groupBy(F.shiftrightunsigned("word", 32).alias("half")).agg(*[F.sum(c).alias(c) for c in _COUNTS])
    halves = halves.crossJoin(sizes).select("half", F.struct(*[
        F.array(*[rate(model, p) for p in range(FOLDS)]).alias(model) for model in ("target", "background")]).alias("rates"))
    pairs = known.where("pair").withColumns({"a": F.shiftrightunsigned("word", 32), "b": F.col("word").bitwiseAND(F.lit(0xFFFFFFFF))})
    for half, name in (("a", "first"), ("b", "second")):
        pairs = pairs.join(halves.select(F.col("half").alias(half), F.col("rates").alias(name)).hint("merge"), half)
    return table(per_word.crossJoin(sizes), lambda p: F.log(rate("background", p) / rate("target", p))).union(
        table(pairs.crossJoin(sizes), correction))


def score_documents(docs: DataFrame, differences: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lm``: a struct of ``n_tokens`` and ``score``.

    The score of a text without words is null. An existing column ``lm`` is
    replaced. ``differences`` must cover the words of all ``docs``.
    """
    digest = F.xxhash64(text_column)
    differences = _kept(differences, "word-losses")
    every = differences.where("not pair").agg(F.sum("n")).first()[0] or 1
    top = sorted(differences.where(F.col("n") * FREQUENT >= every).select("word", "differences").collect())
    frequent, known = np.array([r[0] for r in top], np.int64), np.array([r[1] for r in top], np.float64).reshape(-1, FOLDS)
    each = docs.select(digest.alias("digest"), F.col(text_column).alias("text")).mapInPandas(
        _score_each(frequent, known), "digest long, word long, n long, times long, loss double")
    # Equal texts share a digest; they are scored together, and copies only say how many.
    own = F.get("differences", _part(F.col("digest")))
    found = each.join(differences.select("word", "differences").hint("merge"), "word", "left").groupBy("digest").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce("loss", F.col("times") * own, F.lit(0.0))).alias("loss"))
    copies = docs.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    scores = found.join(copies, "digest").select(F.col("digest").alias("__digest"), F.expr("n div copies").alias("__n"),
                                                 (F.col("loss") / F.col("n")).alias("__score"))
    lm = F.struct(F.coalesce("__n", F.lit(0).cast("long")).alias("n_tokens"), F.col("__score").alias("score")).alias("lm")
    rows = docs.select(*[docs[c] for c in docs.columns if c != "lm"], digest.alias("__text"))
    return rows.join(scores.hint("merge"), F.col("__text") == F.col("__digest"), "left").select(
        *[F.col(c) for c in docs.columns if c != "lm"], lm)
