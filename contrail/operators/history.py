"""Versions of keyed rows: what each key's row was, and from when to when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _changes(rows: DataFrame, groups: Sequence[str], values: Sequence[str], time: str) -> DataFrame:
    """Rows whose values differ from those of the row before them in their group."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*groups).orderBy(time))
    return rows.withColumn("__before", before).where(~F.col("__before").eqNullSafe(F.struct(*values))).drop("__before")


def versions(rows: DataFrame, keys: Sequence[str], values: Sequence[str], time: str = "valid_from") -> DataFrame:
    """One row per version of each key, with ``valid_to``: when the next version began, or null.

    ``rows`` holds at most one row per key and ``time``. A row that repeats the
    values before it starts no version. Repeats are dropped within each day
    first, so that a key which is sent over and over again shrinks in many
    tasks before its days meet in one.
    """
    day = rows.withColumn("__day", F.to_date(time))
    changes = _changes(day, [*keys, "__day"], values, time).drop("__day")
    changes = _changes(changes, keys, values, time)
    return changes.withColumn("valid_to", F.lead(time).over(Window.partitionBy(*keys).orderBy(time)))
