"""Text expressions shared by the jobs: padding, airport pairs and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.parsing import format_date


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_right(value: str | Column, width: int = 10, fill: str = "0",
              measure: str | Column | None = None) -> Column:
    """Append ``fill`` characters to ``value``.

    Without ``measure`` the value is padded up to ``width`` characters and a
    longer value is kept whole (plain ``rpad`` would cut it). With
    ``measure`` the number of characters added is ``width`` minus the length
    of ``measure`` (never negative), and the result is null when either is
    null.
    """
    v = _col(value)
    if measure is None:
        n = F.greatest(F.lit(width) - F.length(v), F.lit(0))
        return F.when(v.isNotNull(), F.concat(v, F.repeat(F.lit(fill), n)))
    m = _col(measure)
    n = F.greatest(F.lit(width) - F.length(m), F.lit(0))
    return F.when(v.isNotNull() & m.isNotNull(), F.concat(v, F.repeat(F.lit(fill), n)))


def pair(left: str | Column, right: str | Column, sep: str = "-") -> Column:
    """``left`` + sep + ``right``; null when either side is null."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def day_label(airline: str | Column, d: str | Column) -> Column:
    """'{airline} {date}' with the date as yyyy/M/d."""
    return F.concat(_col(airline), F.lit(" "), format_date(d))


def airport_day_key(airport: str | Column, d: str | Column) -> Column:
    """'{airport}-{date}' with the date as yyyy/M/d."""
    return F.concat(_col(airport), F.lit("-"), format_date(d))


def flight_key_text(d: str | Column, code: str | Column, route: str | Column, sep: str = ",") -> Column:
    """'{date}{sep}{airline_code}{sep}{route}'; null when any part is null."""
    return F.concat(format_date(d), F.lit(sep), _col(code), F.lit(sep), _col(route))
