"""Equi-joins between flights and weather, and the summaries around them.

Null key parts never match (SQL semantics). Summaries that only need the
size of a join aggregate each side to one row per key before joining, so
the many-to-many product is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes of text, that may be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Measuring runs one job. Beyond either limit the frame is returned as is
    and the planner picks a shuffled join.
    """
    text = F.concat_ws("", *[F.col(c).cast("string") for c in df.columns])
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def _on(left_keys: Sequence[str], right_keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys, strict=True):
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def inner_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
               right_keys: Sequence[str]) -> DataFrame:
    """Every matching pair; copies on either side multiply."""
    l, r = left.alias("l"), right.alias("r")
    cond = _on(left_keys, right_keys, l, r)
    return l.join(r, cond, "inner").select(*[l[c] for c in left.columns], *[r[c] for c in right.columns])


def anti_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
              right_keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no equal key in ``right`` (null keys always kept).

    Only the distinct keys of ``right`` take part.
    """
    rk = right.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(right_keys)]).distinct()
    cond = None
    for i, k in enumerate(left_keys):
        c = left[k] == rk[f"__k{i}"]
        cond = c if cond is None else cond & c
    return left.join(rk, cond, "left_anti")


def keyed_sizes(df: DataFrame, keys: Sequence[str], names: Sequence[str], count_name: str) -> DataFrame:
    """Rows per key, with the key columns renamed to ``names``."""
    return (df.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)])
            .agg(F.count(F.lit(1)).alias(count_name)))


def cogroup_summary(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                    right_keys: Sequence[str], key_names: Sequence[str],
                    left_value: str, right_value: str,
                    left_names: tuple[str, str], right_names: tuple[str, str]) -> DataFrame:
    """One row per key found on either side, with both sides' sizes and sorted values.

    ``left_names`` and ``right_names`` name the (count, values) columns. Each
    side is reduced to one row per key first; a key with a null part cannot
    match and so keeps a row of its own with the other side empty. Values
    are counted per (key, value) before they are gathered, so a key's list
    is built from its distinct values, however many rows the key holds.
    """
    def side(df: DataFrame, keys: Sequence[str], value: str, names: tuple[str, str]) -> DataFrame:
        renamed = df.select(*[F.col(k).alias(n) for k, n in zip(keys, key_names, strict=True)],
                            F.col(value).alias("__v"))
        counted = renamed.groupBy(*key_names, "__v").agg(F.count(F.lit(1)).alias("__c"))
        entry = F.when(F.col("__v").isNotNull(), F.struct(F.col("__v").alias("v"), F.col("__c").alias("c")))
        grouped = counted.groupBy(*key_names).agg(F.sum("__c").alias(names[0]),
                                                  F.array_sort(F.collect_list(entry)).alias("__vc"))
        values = F.flatten(F.transform("__vc", lambda e: F.array_repeat(e["v"], e["c"].cast("int"))))
        return grouped.select(*key_names, names[0], values.alias(names[1]))

    l = side(left, left_keys, left_value, left_names).alias("l")
    r = side(right, right_keys, right_value, right_names).alias("r")
    cond = None
    for k in key_names:
        c = l[k] == r[k]
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "full_outer")
    empty_l = F.array().cast(l.schema[left_names[1]].dataType)
    empty_r = F.array().cast(r.schema[right_names[1]].dataType)
    return joined.select(
        *[F.coalesce(l[k], r[k]).alias(k) for k in key_names],
        F.coalesce(l[left_names[0]], F.lit(0).cast("long")).alias(left_names[0]),
        F.coalesce(r[right_names[0]], F.lit(0).cast("long")).alias(right_names[0]),
        F.coalesce(l[left_names[1]], empty_l).alias(left_names[1]),
        F.coalesce(r[right_names[1]], empty_r).alias(right_names[1]))


def join_pair_counts(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                     right_keys: Sequence[str], group: str) -> DataFrame:
    """Per value of ``group`` (a left key): matched left rows and join size.

    Both sides are first counted per key; the join then meets one row per
    key and side, so a hot key costs one row, not its product.
    """
    names = [f"__k{i}" for i in range(len(left_keys))]
    lc = keyed_sizes(left, left_keys, names, "__nl")
    rc = keyed_sizes(right, right_keys, names, "__nr")
    gname = names[list(left_keys).index(group)]
    matched = lc.join(rc, names, "inner")
    return matched.groupBy(F.col(gname).alias(group)).agg(
        F.sum("__nl").alias("n_left_matched"),
        F.sum(F.col("__nl") * F.col("__nr")).alias("n_pairs"))
