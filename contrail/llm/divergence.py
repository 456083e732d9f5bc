"""How the sources of a language differ in their words.

Every source of a language, and the language itself, gives each of the
language's terms a smoothed frequency in whole billionths. Two sources differ
by the sum of the differences of these over the whole vocabulary. For that the
vocabulary is put in an order in which equal counts lie together; then a
source is a column of few runs, and two columns are compared run by run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import cut, split_words, text_parts

#: Frequencies are whole multiples of one part in this many; each count is raised by ``SMOOTHING``.
UNITS, SMOOTHING = 1_000_000_000, 5
# Terms are runs of ASCII letters and of all characters outside ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (lang, source, term, n, docs); one with an empty term for each source that is met."""
    for batch in batches:
        for part in text_parts(batch["text"]):
            rows = batch[part]
            doc, number, terms = split_words(rows["text"], _TERM_BYTES)
            lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
            pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, first, group = np.unique(pair, return_index=True, return_inverse=True)
            # Sorted by group, term and document, all that is counted together lies together.
            key = (group[doc] * len(terms) + number) * rows.num_rows + doc
            key.sort()
            counted = key // rows.num_rows
            start = np.flatnonzero(np.diff(counted, prepend=-1))
            in_docs = np.cumsum(np.diff(key, prepend=-1) != 0)
            where, none = first[counted[start] // len(terms)] if len(terms) else start, np.zeros(len(first), np.int64)
            where = np.concatenate([first, where])
            found = pa.record_batch({
                "lang": rows["lang"].take(pa.array(where)), "source": rows["source"].take(pa.array(where)),
                "term": pa.concat_arrays([pa.array([""] * len(first), pa.string()),
                                          terms.take(pa.array(counted[start] % max(len(terms), 1)))]),
                "n": np.concatenate([none, np.diff(start, append=len(key))]),
                "docs": np.concatenate([none, np.diff(in_docs[start], append=in_docs[-1] + 1 if len(key) else 0)])})
            for at in range(0, found.num_rows, 100_000):
                yield found[at:at + 100_000]


def term_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term per lang and source.

    Null values count as empty text. Every lang and source that occurs has a
    row with an empty term and zeros.
    """
    text = lambda column, name: F.coalesce(F.col(column), F.lit("")).alias(name)
    rows = docs.select(text(text_column, "text"), text(lang_column, "lang"), text(source_column, "source"))
    counted = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # Tasks have counted already; dealt by term, the sources of a term can be put together without another shuffle.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed frequency of a term; exact, as decimals do not overflow here."""
    whole = F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(UNITS).cast("decimal(10,0)"),
                            (total + SMOOTHING * terms).cast("decimal(20,0)"))
    return whole + 1


def _runs(rows: np.ndarray, counts: np.ndarray, height: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of a column start, and the frequency in each."""
    column = np.zeros(height, np.int64)
    column[rows] = counts
    starts = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
    # Python's integers, as counts in billionths can pass 64 bits.
    return starts, np.array([1 + UNITS * (n + SMOOTHING) // total for n in column[starts].tolist()], np.int64)


def _column_differences(sizes: dict[str, dict[str, int]]):
    """Sums of differences over the terms of a task; ``sizes`` has the divisor of every source of every lang."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, terms in batch.groupby("lang", sort=False):
                sources, height = sizes[lang], len(terms)
                entries = defaultdict(lambda: ([], []))
                for row, found in enumerate(terms["counts"]):
                    for entry in found:
                        rows, counts = entries[entry["source"]]
                        rows.append(row)
                        counts.append(entry["n"])
                columns = [_runs(np.array(entries[s][0], np.int64), np.array(entries[s][1], np.int64), height, total)
                           if s in entries else (np.zeros(1, np.int64), np.array([1 + UNITS * SMOOTHING // total]))
                           for s, total in sources.items()]
                total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                for i, (starts, shares) in enumerate(columns):
                    for j, (others, other_shares) in enumerate(columns[:i]):
                        cuts = np.union1d(starts, others)
                        apart = np.abs(shares[np.searchsorted(starts, cuts, "right") - 1]
                                       - other_shares[np.searchsorted(others, cuts, "right") - 1])
                        total[i, j] += apart @ np.diff(cuts, append=height)
        for lang, total in sums.items():
            names = list(sizes[lang])
            for i in range(1, len(names)):
                yield pd.DataFrame({"lang": lang, "source": names[i], "item": names[:i], "value": total[i, :i]})
    return of


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, **columns: str) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has every other source of the language and how much the two
    differ, part ``term`` the ``top_terms`` terms that the source uses more
    than the language as a whole. Only terms in ``min_docs`` documents of the
    language count. Ranks run from 1, largest values first, ties by item.

    Null text, lang and source count as empty, repeated rows count each time,
    and a source without terms differs from others by what smoothing gives it;
    without any terms in the language all pairs have the value 0. The result
    has a row for every two sources of a language, so the sources themselves
    are few enough to be sent to every task. ``columns`` are the names that
    :func:`term_counts` takes.
    """
    per_term = term_counts(docs, **columns).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
    counts = cut(per_term.where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs"))
    kept = counts.where("term != ''")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    by_source = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", F.inline("counts")).drop("n").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = cut(sources.na.fill(0))

    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source, total, terms in sources.select("lang", "source", "total", "terms").orderBy("lang", "source").collect():
        sizes[lang][source] = total + SMOOTHING * terms
    # Sorting by the counts of all sources puts terms with equal ones together.
    apart = kept.select("lang", "counts").sortWithinPartitions("lang", "counts").mapInPandas(
        _column_differences(dict(sizes)), "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = apart.union(apart.select("lang", "item", "source", "value"))
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(both, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    share = _share(F.col("n"), F.col("total"), F.col("terms"))
    more = share - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = by_source.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), more.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(terms.where("value > 0"), "term").where(F.col("rank") <= top_terms))
