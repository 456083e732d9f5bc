"""Ordering by a caller's key list, and prefix sums over keyed sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small


def key_list_ranks(keys_list: DataFrame, keys_col: str = "keys", key_name: str = "key",
                   rank_name: str = "key_rank") -> DataFrame:
    """One row per listed key: the 1-based position of its first occurrence.

    ``keys_list`` holds the list as an array column (one or more rows).
    """
    exploded = keys_list.select(F.posexplode(keys_col).alias("__pos", key_name))
    return (exploded.where(F.col(key_name).isNotNull())
            .groupBy(key_name).agg((F.min("__pos") + 1).cast("long").alias(rank_name)))


def rank_by_key_list(df: DataFrame, key: str, ranks: DataFrame, key_name: str = "key",
                     rank_name: str = "key_rank") -> DataFrame:
    """Add ``rank_name``: the key's position in the list, null when unlisted.

    The rank table is as long as the caller's list; it is broadcast when that
    is checked to be small and joined by shuffle otherwise.
    """
    r = broadcast_if_small(ranks).alias("__r")
    return df.join(r, df[key] == r[key_name], "left").drop(r[key_name])


def order_by_key_list(df: DataFrame, key: str, ranks: DataFrame, rank_name: str = "key_rank",
                      key_name: str = "key") -> DataFrame:
    """All rows ordered by their key's list position, unlisted keys last.

    Rows of one rank are ordered by a number that each row gets before the
    sort, so a rank that holds a large share of the rows, equal ones included,
    still splits across range partitions.
    """
    ranked = rank_by_key_list(df, key, ranks, key_name, rank_name).withColumn("__row", F.monotonically_increasing_id())
    return ranked.orderBy(F.col(rank_name).asc_nulls_last(), "__row").drop("__row")


def balanced_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                   block_size: int = 1 << 16, block_col: str | None = None) -> DataFrame:
    """Whether each key's ordered sequence splits into two runs of equal sum.

    For a sequence of n elements (nulls count as 0) a cut after k, 1 <= k < n,
    is balanced when the first k elements sum to the last n - k. Returns per
    key: ``n``, ``can_split`` and ``split_after`` (the smallest balanced k).

    Prefix sums are computed in two levels so that no sequence, however
    long, is sorted in a single task: elements are grouped into blocks of
    ``block_col`` (default: the first ordering column divided by
    ``block_size``); block totals and counts give each block's offset, and
    only one block at a time is sorted by a window.
    """
    keys = list(keys)
    v = F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))
    block = F.col(block_col) if block_col else F.floor(F.col(order_by[0]) / F.lit(block_size))
    elems = df.select(*keys, *order_by, v.alias("__v"), block.alias("__b"))

    blocks = elems.groupBy(*keys, "__b").agg(F.sum("__v").alias("__bs"), F.count(F.lit(1)).alias("__bn"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = blocks.select(*keys, "__b",
                            F.coalesce(F.sum("__bs").over(before), F.lit(0).cast("long")).alias("__so"),
                            F.coalesce(F.sum("__bn").over(before), F.lit(0).cast("long")).alias("__no"),
                            F.sum("__bs").over(whole).alias("__total"),
                            F.sum("__bn").over(whole).alias("__n"))

    inside = Window.partitionBy(*keys, "__b").orderBy(*order_by, "__v")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = elems.select(*keys, "__b", F.sum("__v").over(running).alias("__ps"),
                         F.row_number().over(inside).alias("__rn"))
    pos = local.join(offsets, keys + ["__b"], "inner")
    k = F.col("__no") + F.col("__rn")
    prefix = F.col("__so") + F.col("__ps")
    balanced = (k < F.col("__n")) & (prefix == F.col("__total") - prefix)
    out = pos.groupBy(*keys).agg(F.first("__n").alias("n"),
                                 F.min(F.when(balanced, k)).alias("__k"))
    return out.select(*keys, F.col("n").cast("long").alias("n"),
                      F.col("__k").isNotNull().alias("can_split"),
                      F.col("__k").cast("int").alias("split_after"))
