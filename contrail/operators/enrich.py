"""Row enrichment: airport pairs, padded identifiers and geohashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import MAX_PRECISION, axis_cell, bits_to_text, interleave, valid_point
from contrail.functions.text import pad_right, pair


def merge_columns(df: DataFrame, first: str, second: str, name: str, sep: str = "-") -> DataFrame:
    """Replace ``first`` by '{first}{sep}{second}' named ``name``; drop ``second``.

    The merged column takes ``first``'s position; all other columns keep
    their order. Null when either part is null.
    """
    cols = []
    for c in df.columns:
        if c == first:
            cols.append(pair(first, second, sep).alias(name))
        elif c != second:
            cols.append(F.col(c))
    return df.select(*cols)


def pad_column(df: DataFrame, column: str, width: int = 10, name: str | None = None,
               measure: str | None = None) -> DataFrame:
    """Pad ``column`` on the right with zeros (see :func:`pad_right`)."""
    return df.withColumn(name or column, pad_right(column, width, "0", measure))


def add_geohash(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                precision: int = MAX_PRECISION, name: str = "geohash") -> DataFrame:
    """Append the base-32 geohash of (lat, lon); null for invalid points.

    Computed in three projections (cells, bits, text), each reading the
    previous one's columns, so every stage's work is done once per row.
    """
    cols = df.columns
    cells = df.withColumns({
        "__gh_x": F.when(valid_point(lat, lon), axis_cell(lon, 180.0)),
        "__gh_y": F.when(valid_point(lat, lon), axis_cell(lat, 90.0)),
    })
    bits = cells.withColumn("__gh_bits", interleave("__gh_x", "__gh_y"))
    return bits.select(*[F.col(c) for c in cols], bits_to_text("__gh_bits", precision).alias(name))
