"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

#: Characters of a text that are cut out of it together.
BLOCK = 4096
#: Bytes of texts whose words are split together, to bound memory.
TOGETHER = 1 << 24


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_parts(texts: pa.Array) -> Iterator[slice]:
    """Slices of a column of texts with about ``TOGETHER`` bytes each, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        end = max(at + 1, int(np.searchsorted(ends, TOGETHER + (ends[at - 1] if at else 0), "right")))
        yield slice(at, end)
        at = end


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row of each word, its number, and the different words by number.

    ``table`` says what each byte of the UTF-8 texts becomes before they are
    split at ASCII white space. Null texts have no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    start = texts.offset
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, plain], offset=start))
    rows, coded = pc.list_parent_indices(words).to_numpy(), words.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty word there.
    real = numbers != coded.dictionary.index("").as_py()
    return rows[real], numbers[real], coded.dictionary


def text_apart(docs: DataFrame, text_column: str) -> DataFrame:
    """The text in ``text`` and all other columns in ``__row``, where no name can clash."""
    return docs.select(F.col(text_column).alias("text"), F.struct(*[docs[c] for c in docs.columns if c != text_column]).alias("__row"))


def with_text(apart: DataFrame, text: Column, columns: list[str], text_column: str) -> DataFrame:
    """The opposite of :func:`text_apart`, with ``text`` as the new text."""
    return apart.select(*[text.alias(c) if c == text_column else F.col("__row")[c].alias(c) for c in columns])


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used inside of lambda functions."""
    return F.get(F.transform(F.array(value), body), 0)


def running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """An array with all numbers up to each place merged, such as running sums or maxima.

    Each pass merges in a neighbour twice as far away, so that the time is
    nearly linear; adding to a growing array would copy it for every number.
    """
    steps = F.lit([1 << b for b in range(31)])
    return bound(numbers, lambda all_: F.aggregate(
        F.filter(steps, lambda step: step < F.size(all_)), all_,
        lambda done, step: F.transform(done, lambda x, i: F.when(i >= step, merge(F.get(done, i - step), x)).otherwise(x))))


def merged_spans(spans: Column) -> Column:
    """Spans (structs of ``start`` and ``end``) in order, overlapping and touching ones made one."""
    def merge(plain: Column, reach: Column) -> Column:
        firsts = F.filter(F.transform(plain, lambda s, i: i), lambda i: (i == 0) | (F.get(reach, i - 1) < F.get(plain, i)["start"]))
        return bound(firsts, lambda f: F.transform(f, lambda i, n: F.struct(
            F.get(plain, i)["start"].alias("start"),
            F.get(reach, F.coalesce(F.get(f, n + 1), F.size(plain)) - 1).alias("end"))))

    plain = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return bound(plain, lambda p: bound(running(F.transform(p, lambda s: s["end"]), F.greatest), lambda reach: merge(p, reach)))


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each of its ``spans`` replaced by ``mark``.

    Spans are an array of structs whose ``start`` (from 0) and ``end``
    (exclusive) count code points, in ascending order and without overlap.
    What is kept is cut from blocks of the text, as finding a place takes
    time that grows with its distance from the start.
    """
    def between(blocks: Column, start: Column, end: Column) -> Column:
        def part(block: Column) -> Column:
            lo = F.greatest(start - block * BLOCK, F.lit(0))
            return F.substring(F.get(blocks, block), lo + 1, F.least(end - block * BLOCK, F.lit(BLOCK)) - lo)
        touched = F.sequence(F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int"))
        return F.when(end > start, F.array_join(F.transform(touched, part), "")).otherwise("")

    def replaced(all_: Column, blocks: Column) -> Column:
        kept = F.transform(all_, lambda s, i: between(blocks, F.when(i == 0, 0).otherwise(F.get(all_, i - 1)["end"]), s["start"]))
        tail = between(blocks, F.element_at(all_, -1)["end"], F.length(text))
        return F.array_join(F.concat(kept, F.array(tail)), mark)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return bound(spans, lambda s: F.when(F.size(s) > 0, bound(blocks, lambda b: replaced(s, b))).otherwise(text))
