"""Range boundaries from a size-weighted sample of keys, by DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS_PER_RANGE = 20


def key_boundaries(rows: DataFrame, key: str, size: str, ranges: int) -> list[float]:
    """Up to ``ranges - 1`` ascending keys that cut the rows into ranges of about equal size.

    Each row is drawn as often as its share of the total size says, about
    ``DRAWS_PER_RANGE * ranges`` draws in all; boundaries are their quantiles.
    """
    total = rows.agg(F.sum(size)).first()[0] or 1
    draws = F.floor(F.col(size) * F.lit(DRAWS_PER_RANGE * ranges / total) + F.rand(5)).cast("long")
    drawn = rows.select(F.col(key).cast("double").alias("key"), draws.alias("draws")).where("draws > 0 and key is not null")
    found = drawn.agg(F.percentile("key", F.lit([i / ranges for i in range(1, ranges)]), F.col("draws"))).first()[0] if ranges > 1 else []
    return sorted(set(found or []))


def range_of(key: Column, boundaries: list[float]) -> Column:
    """Number of boundaries at or below the key, by binary search; 0 for null."""
    if not boundaries:
        return F.lit(0)
    edges = F.lit(boundaries)
    steps = F.lit([1 << b for b in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(boundaries)) & (F.get(edges, at + step - 1) <= key), at + step).otherwise(at))
