"""Repeatable stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT_BITS = 53


def uniform_hash(cols: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) drawn from a seeded 64-bit hash of the row.

    The same row and seed always give the same number, whatever the
    partitioning, so a sample can be rebuilt exactly; different seeds give
    independent draws.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftright(h, 64 - _UNIT_BITS).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)) / F.lit(float(1 << _UNIT_BITS))


def stratified_sample(df: DataFrame, strata: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, and at least one row per stratum.

    Each row's draw comes from :func:`uniform_hash`; a row is kept when its
    draw is below ``fraction`` or when it has the smallest draw of its
    stratum. Adaptive execution picks the join from the measured size of the
    minimums, one row per stratum.
    """
    strata = list(strata)
    drawn = df.withColumn("__u", uniform_hash(df.columns, seed))
    least = drawn.groupBy(*strata).agg(F.min("__u").alias("__min_u"))
    least = least.select(*[F.col(s).alias(f"__s_{s}") for s in strata], "__min_u")
    cond = None
    for s in strata:
        c = drawn[s].eqNullSafe(least[f"__s_{s}"])
        cond = c if cond is None else cond & c
    joined = drawn.join(least, cond, "inner")
    kept = joined.where((F.col("__u") < F.lit(fraction)) | (F.col("__u") == F.col("__min_u")))
    return kept.select(*df.columns)
