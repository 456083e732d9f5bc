"""Column expressions that turn comma-separated text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Malformed values become null instead of raising, which keeps
ANSI mode on for the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy/M/d with one or two digits for month and day.
DATE_TEXT = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
# An optional minus sign and digits.
INT_TEXT = r"^-?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def ends_with_cr(line: str | Column) -> Column:
    return _col(line).endswith("\r")


def split_fields(text: str | Column) -> Column:
    """Split on every comma, no quoting, keeping empty trailing fields."""
    return F.split(_col(text), ",", -1)


def field(fields: str | Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(_col(fields), F.lit(i))


def parse_date(text: str | Column) -> Column:
    """A yyyy/M/d date; anything else, or an impossible day, gives null."""
    c = _col(text)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy/M/d"))


def parse_int(text: str | Column, trim: bool = True) -> Column:
    """A 32-bit integer written as digits with an optional minus; else null."""
    c = F.trim(_col(text)) if trim else _col(text)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_double(text: str | Column, trim: bool = True) -> Column:
    """A decimal number; anything else (including NaN or exponents) is null."""
    c = F.trim(_col(text)) if trim else _col(text)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def format_date(d: str | Column) -> Column:
    """Render a date as yyyy/M/d without zero padding."""
    return F.date_format(_col(d), "yyyy/M/d")
