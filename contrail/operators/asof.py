"""As-of join: the latest reading at or before a moment, within a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import dedup


def latest_within_a_day(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str,
                        right_time: str, values: Sequence[str]) -> DataFrame:
    """Every row of ``left`` with the last row of ``right`` of its key, taken up to 24 hours before.

    ``right_time`` and ``values`` are added, all null where nothing qualifies.
    Of rows of ``right`` with equal key and time the first by ``values``
    counts, each ascending with nulls last.

    A match lies on the calendar day of ``left_time`` or the day before. So
    each day of a key holds one sorted list: its own readings and the last
    one of the day before. The join is on key and day, which spreads a busy
    key over its days, and meets one row per key and day, so that skewed
    partitions of ``left`` can be split. A list has at most one entry per
    distinct time of a day.
    """
    readings = right.select(F.col(right_key).alias("__key"), F.col(right_time).alias(right_time), *values)
    readings = dedup.first_per_key(readings.where(F.col("__key").isNotNull() & F.col(right_time).isNotNull()),
                                   ["__key", right_time], list(values))
    reading = F.struct(F.col(right_time), *[F.col(v) for v in values]).alias("__reading")
    dated = readings.select("__key", F.to_date(right_time).alias("__day"), reading)
    carried = dated.groupBy("__key", "__day").agg(F.max("__reading").alias("__reading"))
    carried = carried.select("__key", F.date_add("__day", 1).alias("__day"), "__reading")
    days = dated.union(carried).groupBy("__key", "__day").agg(F.array_sort(F.collect_list("__reading")).alias("__readings"))

    keyed = left.withColumn("__due_day", F.to_date(left_time))
    joined = keyed.join(days, (keyed[left_key] == days["__key"]) & (keyed["__due_day"] == days["__day"]), "left")
    taken = F.filter("__readings", lambda r: r[right_time] <= F.col(left_time))
    found = joined.withColumn("__last", F.try_element_at(taken, F.lit(-1)))
    recent = F.col(f"__last.{right_time}") >= F.col(left_time) - F.expr("INTERVAL 24 HOURS")
    return found.select(*[left[c] for c in left.columns],
                        *[F.when(recent, F.col(f"__last.{c}")).alias(c) for c in (right_time, *values)])
