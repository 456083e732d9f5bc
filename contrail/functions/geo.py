"""Geohash as closed-form column arithmetic.

Each axis is cut into 2^30 equal cells; the cell index of a value is the
number of bisection steps that went right. The two 30-bit indexes are
interleaved (longitude bit first) and read five bits at a time through the
base-32 alphabet. Everything stays in JVM code; no Python runs per row.

The expressions are meant to be applied in stages, each stage reading the
previous stage's columns (see :func:`contrail.operators.enrich.add_geohash`);
nesting them in one expression would repeat the inner work many times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

BITS_PER_AXIS = 30
MAX_PRECISION = 12
_CELLS = 1 << BITS_PER_AXIS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat: str | Column, lon: str | Column) -> Column:
    """True for a point within +-90 / +-180; false for null, NaN or out of range."""
    return F.coalesce(_col(lat).between(-90.0, 90.0) & _col(lon).between(-180.0, 180.0), F.lit(False))


def axis_cell(v: str | Column, half_range: float) -> Column:
    """Index of the bisection cell holding ``v`` on an axis of [-h, h].

    ``floor((v + h) / w)`` can round up across a cell edge, so a value found
    below its cell's lower edge moves down one cell; the edge itself is an
    exact double because w = 2h / 2^30 is a short binary fraction.
    """
    v = _col(v)
    width = 2.0 * half_range / _CELLS
    q = F.least(F.floor((v + F.lit(half_range)) / F.lit(width)), F.lit(_CELLS - 1))
    return F.when(v < q * F.lit(width) - F.lit(half_range), q - 1).otherwise(q).cast("long")


def _spread(cell: Column) -> Column:
    """The 30 bits of ``cell`` with a zero before each: ever smaller halves move apart."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
    return cell


def interleave(lon_cell: str | Column, lat_cell: str | Column) -> Column:
    """The 60 geohash bits: longitude and latitude bits alternating, longitude first."""
    return F.shiftleft(_spread(_col(lon_cell)), 1).bitwiseOR(_spread(_col(lat_cell)))


def bits_to_text(bits: str | Column, precision: int = MAX_PRECISION) -> Column:
    """The first ``precision`` base-32 characters of 60 interleaved bits."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"precision must be between 1 and {MAX_PRECISION}")
    bits = _col(bits)
    top = 5 * MAX_PRECISION - 5
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET),
                    (F.shiftright(bits, top - 5 * j).bitwiseAND(F.lit(31)) + 1).cast("int"), 1)
        for j in range(precision)
    ]
    return F.when(bits.isNotNull(), F.concat(*chars))
