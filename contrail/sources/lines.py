"""Landed text lines: reading, normalising and writing.

A landed line carries ``file_name``, ``line_no``, ``received_at`` and the raw
``line``. Lines can come from a Parquet table of landed lines or from a
folder of text files. Normalising drops one trailing carriage return, splits
the text on every comma and classifies the line, in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import ends_with_cr, field, split_fields, strip_cr


def text_as_landed(texts: DataFrame, line_no: Column | None = None) -> DataFrame:
    """Rows of Spark's text source as landed lines; ``line_no`` is null if not given."""
    return texts.select(F.col("_metadata.file_path").alias("file_name"),
                        (F.lit(None) if line_no is None else line_no).cast("int").alias("line_no"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                        F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of text files as landed lines.

    ``file_name`` is the file's path, ``received_at`` its modification time
    and ``line_no`` the line's place in the file, from 1. Carriage returns are
    kept. Large files are read in blocks; a first pass counts the lines of
    each, so that no file has to be read by one task.
    """
    block = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block")]
    # Rows of a block follow each other in one task, so their ids do too.
    texts = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata", *block, F.monotonically_increasing_id().alias("__id"))
    counts = texts.groupBy("__file", "__block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.withColumn("__before", F.coalesce(before, F.lit(0))).drop("__n")
    return text_as_landed(texts.join(starts, ["__file", "__block"]), F.expr("__id - __first + __before + 1"))


def numbered_lines(files: DataFrame) -> DataFrame:
    """Landed lines of text files that were read whole (Spark's ``wholetext`` option).

    Needs no other row of the file than its own, so it works on streams too.
    Only a line feed ends a line. One task reads a file, which must be smaller
    than 2 GB; :func:`read_text_lines` has no such limit.
    """
    parts = F.split("value", "\n", -1)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select("_metadata", F.posexplode(lines).alias("__pos", "value"))
    return text_as_landed(exploded, F.col("__pos") + 1)


def name_below(file_name: str | Column, folder: str) -> Column:
    """The part of a file's path below ``folder``, whose path carries no scheme or host."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    decoded = F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.locate(f"{folder.rstrip('/')}/", decoded) + len(folder.rstrip("/")) + 1)


def read_landed_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed lines stored as a Parquet table or as plain text files."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("file_name", "line_no", "received_at", "line")
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown landed-lines format {fmt!r}")


def normalize_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``text`` (carriage return dropped), ``crlf``, ``fields`` and ``n_fields``."""
    text = strip_cr(line_col)
    out = lines.withColumns({"text": text, "crlf": ends_with_cr(line_col)})
    return out.withColumns({"fields": split_fields("text")}).withColumn("n_fields", F.size("fields"))


def is_empty(text: str | Column = "text") -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.length(c) == 0


def is_header(header_field: int, label: str, fields: str = "fields") -> Column:
    """True when field ``header_field`` is exactly ``label``; false otherwise."""
    return F.coalesce(field(fields, header_field) == F.lit(label), F.lit(False))


def data_lines(lines: DataFrame, header_field: int, label: str) -> DataFrame:
    """Normalised lines that are neither empty nor headers."""
    norm = normalize_lines(lines)
    return norm.where(~is_empty("text") & ~is_header(header_field, label))


def write_lines(df: DataFrame, path: str, column: str = "value", compression: str = "none") -> None:
    """Write one text line per row into a new folder of part files.

    Fails if ``path`` exists, so a finished result is never overwritten.
    ``compression`` is a codec of Spark's text files, such as ``gzip``.
    """
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path, compression=compression)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_lines`."""
    return spark.read.text(path)
