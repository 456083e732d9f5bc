"""Documents dealt into shards of nearly equal size, in ranges of their keys.

Boundaries come from a size-weighted sample of keys. Every range is then
measured; one that holds far more than its share, such as a single key with
many rows, is subdivided. Ranges in key order fill one shard after another.

All work is done by Spark's own functions; texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import cut
from contrail.llm.splitters import key_boundaries, range_of


def shard_documents(docs: DataFrame, shards: int = 8, key_column: str = "doc_id", text_column: str = "text",
                    ranges_per_shard: int = 128) -> DataFrame:
    """One row per document: key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Size is the text's UTF-8 bytes plus one. Shards have equal sizes up to
    about half a range at either end, or half the largest document. Slots count
    from 0 without gaps, in key order. Keys are numbers; rows with a null or a
    repeated key are dealt like any other, and null texts have no bytes. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = cut(docs.select(F.col(key_column).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("row")))
    ranges = shards * ranges_per_shard
    placed = rows.withColumn("range", range_of(F.col("key"), key_boundaries(rows, "key", "size", ranges)))

    # At most one row per range, so these tables are always small.
    tally = placed.groupBy("range").agg(F.sum("size").alias("bytes"))
    share = F.sum("bytes").over(Window.partitionBy()) / ranges
    parts = tally.select("range", F.greatest(F.floor(F.col("bytes") / share / 2), F.lit(1)).alias("parts"))
    placed = placed.join(F.broadcast(parts), "range").withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("row"), F.col("parts"))).otherwise(0))

    bins = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    ordered = Window.orderBy("range", "part")
    middle = F.sum("bytes").over(ordered) - F.col("bytes") / 2
    bins = bins.withColumn("shard", F.floor(middle * shards / F.sum("bytes").over(Window.partitionBy())).cast("int"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("n")
    bins = cut(bins.select("range", "part", "shard", before.alias("before")))

    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "row")) - 1
    return placed.withColumn("place", place).join(F.broadcast(bins), ["range", "part"]).select(
        F.col("key").alias(key_column), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
