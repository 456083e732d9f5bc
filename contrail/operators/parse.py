"""Parsing and validation of landed flight and weather lines.

Fields are taken by position from the comma-split line; a missing field is
null. Numbers and dates that do not parse become null; validation turns
those nulls into a reason so that invalid lines can be set aside instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.parsing import field, parse_date, parse_double, parse_int
from contrail.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_DOUBLE_FIELDS,
    FLIGHT_FIELDS,
    FLIGHT_HEADER_FIELD,
    FLIGHT_HEADER_LABEL,
    FLIGHT_INT_FIELDS,
    FLIGHT_LATITUDE_FIELDS,
    WEATHER_FIELDS,
    WEATHER_HEADER_FIELD,
    WEATHER_HEADER_LABEL,
)
from contrail.sources.lines import is_empty, is_header, normalize_lines

# Reasons given to invalid lines, checked in this order.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_DATE = "bad_date"
REASON_BAD_INTEGER = "bad_integer"
REASON_BAD_NUMBER = "bad_number"
REASON_OUT_OF_RANGE = "coordinate_out_of_range"


def _typed(fields: str, i: int, dtype: T.DataType) -> Column:
    raw = field(fields, i)
    if isinstance(dtype, T.DateType):
        return parse_date(raw)
    if isinstance(dtype, T.IntegerType):
        return parse_int(raw)
    if isinstance(dtype, T.DoubleType):
        return parse_double(raw)
    return raw


def flight_columns(fields: str = "fields") -> list[Column]:
    """The 19 typed flight columns taken by position from ``fields``."""
    return [_typed(fields, i, t).alias(n) for i, (n, t) in enumerate(FLIGHT_FIELDS)]


def weather_columns(fields: str = "fields") -> list[Column]:
    """The 6 typed weather columns taken by position; absent wind is null."""
    return [_typed(fields, i, t).alias(n) for i, (n, t) in enumerate(WEATHER_FIELDS)]


def flight_data_lines(lines: DataFrame) -> DataFrame:
    """Normalised flight lines without empty lines and headers."""
    norm = normalize_lines(lines)
    return norm.where(~is_empty("text") & ~is_header(FLIGHT_HEADER_FIELD, FLIGHT_HEADER_LABEL))


def weather_data_lines(lines: DataFrame) -> DataFrame:
    """Normalised weather lines without empty lines and headers."""
    norm = normalize_lines(lines)
    return norm.where(~is_empty("text") & ~is_header(WEATHER_HEADER_FIELD, WEATHER_HEADER_LABEL))


def _strict(data: DataFrame, reason: Column) -> DataFrame:
    """Fail the job on the first invalid line.

    The check is a filter, not a projected column, so it runs even when no
    later step reads the parsed values.
    """
    failure = F.raise_error(F.concat(F.lit("invalid line ("), reason, F.lit("): "), F.col("text")))
    return data.where(F.when(reason.isNull(), F.lit(True)).otherwise(failure.cast("boolean")))


def parse_flight_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed flight columns for every data line, plus the line as ``raw``.

    Bad values become null; with ``strict`` an invalid line fails the job.
    """
    data = flight_data_lines(lines)
    if strict:
        data = _strict(data, flight_invalid_reason())
    return data.select("file_name", "line_no", *flight_columns(), F.col("text").alias("raw"))


def parse_weather_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed weather columns for every data line, plus the line as ``raw``.

    Five-field lines are accepted with wind null; with ``strict`` an invalid
    line fails the job.
    """
    data = weather_data_lines(lines)
    if strict:
        data = _strict(data, weather_invalid_reason())
    return data.select("file_name", "line_no", *weather_columns(), F.col("text").alias("raw"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line (carriage return dropped) as ``value`` with ``is_data``: it holds an ASCII digit."""
    norm = normalize_lines(lines)
    return norm.select(F.col("text").alias("value"), F.col("text").rlike("[0-9]").alias("is_data"))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _whole_numbers(fields: str) -> Column:
    """The integer fields of a flight line, parsed in one array; written out they would be too much code to compile."""
    return F.transform(F.slice(fields, FLIGHT_INT_FIELDS[0] + 1, len(FLIGHT_INT_FIELDS)), lambda x: parse_int(x))


def _coordinates(fields: str) -> Column:
    """The coordinates of a flight line, parsed in one array."""
    return F.transform(F.slice(fields, FLIGHT_DOUBLE_FIELDS[0] + 1, len(FLIGHT_DOUBLE_FIELDS)), lambda x: parse_double(x))


def _flight_reason(fields: str, day: Column, whole_numbers: Column, coordinates: Column) -> Column:
    limits = F.array(*[F.lit(90.0 if i in FLIGHT_LATITUDE_FIELDS else 180.0) for i in FLIGHT_DOUBLE_FIELDS])
    return _first_reason([
        (F.size(fields) < len(FLIGHT_FIELDS), REASON_TOO_FEW_FIELDS),
        (day.isNull(), REASON_BAD_DATE),
        (F.exists(whole_numbers, lambda x: x.isNull()), REASON_BAD_INTEGER),
        (F.exists(coordinates, lambda x: x.isNull()), REASON_BAD_NUMBER),
        (F.exists(F.zip_with(coordinates, limits, lambda x, limit: F.abs(x) > limit), lambda x: x), REASON_OUT_OF_RANGE),
    ])


def flight_invalid_reason(fields: str = "fields") -> Column:
    """Why a flight data line is invalid, or null when it is valid."""
    return _flight_reason(fields, parse_date(field(fields, 0)), _whole_numbers(fields), _coordinates(fields))


def weather_invalid_reason(fields: str = "fields") -> Column:
    """Why a weather data line is invalid, or null when it is valid.

    Five fields are enough; wind (field 5) is checked only when present
    and non-empty.
    """
    n = F.size(F.col(fields))
    wind = field(fields, 5)
    wind_bad = wind.isNotNull() & (F.length(wind) > 0) & parse_double(wind).isNull()
    nums_bad = parse_double(field(fields, 3)).isNull() | parse_double(field(fields, 4)).isNull() | wind_bad
    return _first_reason([
        (n < 5, REASON_TOO_FEW_FIELDS),
        (parse_date(field(fields, 0)).isNull(), REASON_BAD_DATE),
        (parse_int(field(fields, 2)).isNull(), REASON_BAD_INTEGER),
        (nums_bad, REASON_BAD_NUMBER),
    ])


def validate_flight_lines(lines: DataFrame) -> DataFrame:
    """Flight data lines with ``reason`` (null when valid) and typed columns."""
    data = flight_data_lines(lines).withColumns({
        "__day": parse_date(field("fields", 0)), "__whole": _whole_numbers("fields"), "__coordinates": _coordinates("fields")})

    def typed(i: int) -> Column:
        if i in FLIGHT_INT_FIELDS:
            return F.get("__whole", i - FLIGHT_INT_FIELDS[0])
        if i in FLIGHT_DOUBLE_FIELDS:
            return F.get("__coordinates", i - FLIGHT_DOUBLE_FIELDS[0])
        return field("fields", i) if i else F.col("__day")

    reason = _flight_reason("fields", F.col("__day"), F.col("__whole"), F.col("__coordinates"))
    return data.select("file_name", "line_no", "received_at", F.col("text").alias("line"), reason.alias("reason"),
                       *[typed(i).alias(name) for i, name in enumerate(FLIGHT_COLUMNS)])


def validate_weather_lines(lines: DataFrame) -> DataFrame:
    """Weather data lines with ``reason`` (null when valid) and typed columns."""
    data = weather_data_lines(lines)
    return data.select("file_name", "line_no", "received_at", F.col("text").alias("line"),
                       weather_invalid_reason().alias("reason"), *weather_columns())
