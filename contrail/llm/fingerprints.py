"""Order MinHash: fingerprints of texts that are sensitive to edit distance.

A text's k-mers are runs of ``K`` words, numbered by occurrence, so that a
repeated run counts as often as it occurs. Their hashes fall into a fixed
number of bins. In each bin the two smallest are selected, put back in text
order and hashed together: a bin of two texts agrees only when both have the
same runs in the same order there.

All work is done by Spark's own array functions, inside the row of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.splitters import key_boundaries, range_of

K = 2
BIN_BITS = 5
#: Low bits of a packed number that hold a position in the text.
PLACE_BITS = 24
#: Bytes of text that are put in order together.
RANGE_BYTES = 8_000_000

_PLACE = (1 << PLACE_BITS) - 1


def _below(numbers: str, least: str) -> str:
    """SQL for how many of the sorted ``numbers`` are smaller than ``least``."""
    steps = ", ".join(str(1 << b) for b in reversed(range(PLACE_BITS)))
    return (f"aggregate(array({steps}), 0, (at, step) -> "
            f"if(at + step <= size({numbers}) and get({numbers}, at + step - 1) < {least}, at + step, at))")


def add_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the fingerprint of ``text`` in ``name``: an array of one number per bin.

    Bins without k-mers hold null. Words are split at white space. Equal texts
    have equal fingerprints; a null text counts as empty, and an empty text has
    one empty word.
    """
    words, kmers, ranks, firsts, out = (f"__{name}_{x}" for x in ("words", "kmers", "ranks", "firsts", "pairs"))
    following = ", ".join(f"get({words}, i + {k})" for k in range(1, K))
    same = f"shiftright(x, {PLACE_BITS})"
    first = _below(kmers, f"shiftleft({same}, {PLACE_BITS})")
    number = f"if(i > 0 and shiftright(get({kmers}, i - 1), {PLACE_BITS}) = {same}, i - {first}, 0)"
    top = 63 - BIN_BITS
    df = df.withColumn(words, F.split(F.translate(F.coalesce(text, F.lit("")), "\n\r\t", "   "), " "))
    df = df.withColumn(kmers, F.expr(
        f"sort_array(transform({words}, (w, i) -> (xxhash64(w, {following}) & ~{_PLACE}L) | i))")).drop(words)
    df = df.withColumn(ranks, F.expr(
        f"sort_array(transform({kmers}, (x, i) -> (xxhash64({same}, {number}) & {(1 << 63) - 1 - _PLACE}L) | (x & {_PLACE}L)))")).drop(kmers)
    df = df.withColumn(firsts, F.expr(
        f"transform(sequence(0L, {(1 << BIN_BITS) - 1}L), b -> {_below(ranks, f'shiftleft(b, {top})')})"))
    df = df.withColumn(out, F.expr(
        f"transform({firsts}, (f, b) -> transform(filter(array(get({ranks}, f), get({ranks}, f + 1)), "
        f"r -> shiftright(r, {top}) = b), r -> struct(r & {_PLACE}L as place, shiftright(r, {PLACE_BITS}) as kmer)))")).drop(ranks, firsts)
    return df.withColumn(name, F.expr(
        f"transform({out}, p -> if(size(p) = 0, null, xxhash64(transform(array_sort(p), x -> x.kmer)) & {(1 << 32) - 1}L))")).drop(out)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins on which two fingerprints agree, of those that either fills."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda v: v))
    filled = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda v: v.isNotNull()))
    return F.when(filled > 0, same / filled).otherwise(1.0)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits per bin; dashes where it is empty."""
    return F.array_join(F.transform(fingerprint, lambda x: F.coalesce(
        F.lower(F.lpad(F.hex(x), 8, "0")), F.lit("--------"))), "")


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, Window]:
    """Rows grouped in ranges of ascending ids, each range followed by a guest.

    The guest is a copy of the first row after the range; the last range is
    followed by the first row of all. ``lead`` over the returned window
    then gives every row its successor, and no range grows with the table.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    sizes = rows.select("id", F.octet_length("text").cast("long").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    boundaries = key_boundaries(sizes, "id", "size", 1 + total // RANGE_BYTES)
    ranged = rows.withColumn("range", range_of(F.col("id"), boundaries))
    firsts = ranged.groupBy("range").agg(F.min("id").alias("id")).where("id is not null").orderBy("range").collect()
    guests = [(r.id, before.range) for before, r in zip(firsts[-1:] + firsts[:-1], firsts)]
    kind = rows.schema["id"].dataType.simpleString()
    target = F.broadcast(docs.sparkSession.createDataFrame(guests, f"id {kind}, range int"))
    both = ranged.withColumn("guest", F.lit(False)).unionByName(rows.join(target, "id").withColumn("guest", F.lit(True)))
    return both, Window.partitionBy("range").orderBy("guest", "id")
