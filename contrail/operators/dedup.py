"""Duplicate removal, by whole row or by key.

Keyed duplicate removal picks the first row of each key under a total
ordering. It is written as a ``min`` over a struct, not as a ranking window:
a ``min`` aggregates partially before the shuffle, so a key that holds a
large share of the rows is reduced on the map side instead of landing whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each identical row (null equals null, NaN equals NaN)."""
    return df.distinct()


def _ordering_struct(order_by: Sequence[str], nulls_last: bool = True,
                     descending: bool = False) -> list[Column]:
    # min() sees nulls last when the flag is true for nulls; max() when it is false.
    parts: list[Column] = []
    for c in order_by:
        flag = F.col(c).isNull() if nulls_last != descending else F.col(c).isNotNull()
        parts.extend([flag.alias(f"{c}__null"), F.col(c).alias(f"{c}__v")])
    return parts


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  nulls_last: bool = True, descending: bool = False) -> DataFrame:
    """Keep per key the row that sorts first by ``order_by``.

    Each ordering column sorts ascending (or all descending), with nulls last
    by default; text compares by code point and NaN sorts above every number.
    The remaining columns follow as tie-breakers, so the pick is repeatable;
    rows still tied on every column are identical. Each column enters the
    compared struct once, and the kept row is read back from it.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    rest = [c for c in payload if c not in order_by]
    ordered = list(order_by) + rest
    packed = F.struct(*_ordering_struct(ordered, nulls_last, descending))
    best = F.max(packed) if descending else F.min(packed)
    picked = df.groupBy(*keys).agg(best.alias("__best"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}__v").alias(c) for c in payload]) \
        .select(*df.columns)


def distinct_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                    nulls_last: bool = True) -> DataFrame:
    """One whole row per key; by default the first by all other columns in table order."""
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, order_by, nulls_last=nulls_last)
