"""Keyed aggregates: counts, sorted collections, exact and approximate medians.

Exact medians never gather a group's values in one place. Rows are first
counted per (key, value), which Spark does partially on the map side; a
running count over the distinct values of each key then locates the middle
values. The window holds one row per distinct value, so its size is bounded
by the number of distinct dates, not by the number of flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_per_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key (null is a key value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_per_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """64-bit total of ``value`` per key, counting null as 0."""
    return df.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))).alias(name))


def collect_sorted_per_key(df: DataFrame, keys: Sequence[str], value: str,
                           name: str = "values", count_name: str = "n") -> DataFrame:
    """All non-null values of each key, sorted ascending with repeats kept.

    Values are first counted per (key, value), so the per-key collection holds
    one entry per distinct value; the repeats are restored at the end. A group
    whose values are all null gives an empty list and a count of 0.
    """
    counted = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    entry = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("__c").alias("c")))
    grouped = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(entry)).alias("__vc"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("__c")).otherwise(F.lit(0))).alias(count_name))
    expanded = F.flatten(F.transform("__vc", lambda e: F.array_repeat(e["v"], e["c"].cast("int"))))
    return grouped.select(*keys, F.col(count_name), expanded.alias(name))


def median_per_key(df: DataFrame, keys: Sequence[str], value: str,
                   lo: str = "median_lo", hi: str = "median_hi", count_name: str = "n") -> DataFrame:
    """Exact lower and upper middle values of each key's non-null values.

    With the n values sorted, ``lo`` is the ((n+1) div 2)-th and ``hi`` the
    (n div 2 + 1)-th, so they are equal for odd n. Keys with no value are
    omitted. Works for any orderable type, dates included.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(*keys, value,
                            F.sum("__c").over(running).alias("__cum"),
                            F.sum("__c").over(by_key).alias("__n"))
    lo_pos = F.expr("(__n + 1) div 2")
    hi_pos = F.expr("__n div 2 + 1")
    return ranked.groupBy(*keys).agg(
        F.first("__n").alias(count_name),
        F.min(F.when(F.col("__cum") >= lo_pos, F.col(value))).alias(lo),
        F.min(F.when(F.col("__cum") >= hi_pos, F.col(value))).alias(hi))


def approx_quantiles_per_key(df: DataFrame, keys: Sequence[str], value: str,
                             probabilities: Sequence[float], names: Sequence[str],
                             relative_error: float = 0.001, count_name: str = "n") -> DataFrame:
    """Approximate quantiles of ``value`` per key in one pass.

    Uses Spark's mergeable quantile sketch; each result is one of the
    group's values with a rank error of at most ``relative_error`` * n.
    Keys with no non-null value are omitted.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.col(value)).alias(count_name),
        F.percentile_approx(value, list(probabilities), accuracy).alias("__q"))
    return agg.select(*keys, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_per_key(df: DataFrame, keys: Sequence[str], value: Column,
                            relative_sd: float = 0.01, count_name: str = "n_rows",
                            name: str = "est_distinct") -> DataFrame:
    """Row count and a HyperLogLog++ distinct estimate of ``value`` per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.approx_count_distinct(value, relative_sd).alias(name))


def top_counts(df: DataFrame, key: str, k: int, name: str = "n", tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with their estimated counts.

    One pass with a frequent-items sketch of at most ``tracked`` values, so
    memory is bounded however many values there are. Counts are exact while
    there are fewer distinct values than the sketch holds.
    """
    top = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias(name))


def trailing_days_mean(df: DataFrame, keys: Sequence[str], day: str, value: str, days: int, count_name: str,
                       mean_name: str) -> DataFrame:
    """Per key and ``day``: number and mean of the values of the ``days`` calendar days that end on it.

    Every value weighs the same; without any the mean is null. Days without
    rows give no row but keep their place in the window. Values are summed per
    key and day first, so the window holds one row for each of them. Rows
    without a day are left out.
    """
    daily = df.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(
        F.count(value).alias("__n"), F.sum(F.col(value).cast("long")).alias("__sum"))
    window = Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(1 - days, Window.currentRow)
    summed = daily.select(*keys, day, F.sum("__n").over(window).alias(count_name), F.sum("__sum").over(window).alias("__sum"))
    return summed.select(*keys, day, count_name, F.try_divide("__sum", count_name).alias(mean_name))


def outliers(df: DataFrame, keys: Sequence[str], value: str, times: float, least_rows: int, least_spread: float,
             middle_name: str, spread_name: str) -> DataFrame:
    """Rows whose ``value`` lies more than ``times`` the spread of their group away from its median.

    The spread is the median distance from the median, but at least
    ``least_spread``. Both are added to each row. Groups of fewer than
    ``least_rows`` rows have no outliers. Medians are exact and gather no group
    (see :func:`median_per_key`). Keys and values must not be null.
    """
    def median(rows: DataFrame, of: str, name: str) -> DataFrame:
        found = median_per_key(rows, keys, of, count_name="__rows").where(F.col("__rows") >= least_rows)
        return found.select(*keys, ((F.col("median_lo") + F.col("median_hi")) / 2).alias(name))

    away = df.join(median(df, value, middle_name), list(keys)).withColumn("__away", F.abs(F.col(value) - F.col(middle_name)))
    spread = median(away, "__away", "__spread").select(*keys, F.greatest("__spread", F.lit(least_spread)).alias(spread_name))
    # Distances are sums of rounded numbers, so the border has a little width.
    return away.join(spread, list(keys)).where(F.col("__away") > times * F.col(spread_name) + 1e-6).drop("__away")
