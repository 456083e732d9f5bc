"""Column layouts of flight and weather records.

The flight text layout has 19 comma-separated fields; the typed table keeps
the same order. Weather lines have five or six fields (wind is optional).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 flight fields in file order: (column name, Spark type).
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("flight_date", T.DateType()),
    ("airline", T.StringType()),
    ("airline_code", T.StringType()),
    ("arrival_airport", T.StringType()),
    ("arrival_state", T.StringType()),
    ("departure_airport", T.StringType()),
    ("departure_state", T.StringType()),
    ("departure_actual", T.IntegerType()),
    ("departure_delay", T.IntegerType()),
    ("arrival_actual", T.IntegerType()),
    ("arrival_delay", T.IntegerType()),
    ("arrival_schedule", T.IntegerType()),
    ("departure_schedule", T.IntegerType()),
    ("dc_longitude", T.DoubleType()),
    ("dc_latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("route", T.StringType()),
    ("path_order", T.StringType()),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
FLIGHTS = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# The weather fields in file order; the sixth (wind) may be absent.
WEATHER_FIELDS: list[tuple[str, T.DataType]] = [
    ("weather_date", T.DateType()),
    ("airport", T.StringType()),
    ("obs_time", T.IntegerType()),
    ("temperature", T.DoubleType()),
    ("snow", T.DoubleType()),
    ("wind", T.DoubleType()),
]
WEATHER_COLUMNS = [name for name, _ in WEATHER_FIELDS]
WEATHER = T.StructType([T.StructField(n, t, True) for n, t in WEATHER_FIELDS])

# Landed lines: one row per text line of a landed file.
LANDED_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("line", T.StringType(), True),
])

# Where a stored row came from, and the tables that ingest writes.
LINE_ORIGIN = LANDED_LINES.fields[:3]
INGESTED_FLIGHTS = T.StructType([*LINE_ORIGIN, *FLIGHTS.fields])
INGESTED_WEATHER = T.StructType([*LINE_ORIGIN, *WEATHER.fields])
QUARANTINE = T.StructType([*LANDED_LINES.fields, T.StructField("reason", T.StringType(), True)])

# Keys used throughout: a flight is identified by date, airline code and route;
# flights meet weather on arrival airport and date.
FLIGHT_KEY = ["flight_date", "airline_code", "route"]
FLIGHT_JOIN_KEY = ["arrival_airport", "flight_date"]
WEATHER_JOIN_KEY = ["airport", "weather_date"]
WEATHER_KEY = ["airport", "weather_date", "obs_time"]

# Header label positions: a flight header has 'Airline' in field 1, a weather
# header has 'Date' in field 0.
FLIGHT_HEADER_FIELD, FLIGHT_HEADER_LABEL = 1, "Airline"
WEATHER_HEADER_FIELD, WEATHER_HEADER_LABEL = 0, "Date"
# The median job recognises a flight header by its first field instead.
FLIGHT_DATE_HEADER_FIELD, FLIGHT_DATE_HEADER_LABEL = 0, "Date"

# Field positions of the flight coordinates and the columns that are validated.
FLIGHT_INT_FIELDS = range(7, 13)
FLIGHT_DOUBLE_FIELDS = range(13, 17)
FLIGHT_LATITUDE_FIELDS = (14, 16)

# Text appended to an enriched header line, spelled as the jobs have always
# written it.
GEOHASH_HEADER = "GEOHASH_LATITUDE_LONGTITUDE"
