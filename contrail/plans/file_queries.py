"""Queries over landed flight and weather lines: parsing, ingest and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.clock import at_clock_time
from contrail.functions.parsing import field, parse_date
from contrail.operators import dedup, parse
from contrail.plans import jobs
from contrail.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_HEADER_FIELD,
    FLIGHT_HEADER_LABEL,
    INGESTED_FLIGHTS,
    INGESTED_WEATHER,
)
from contrail.session import scratch_path
from contrail.sources import tables
from contrail.sources.lines import is_empty, is_header, normalize_lines
from contrail.streaming import jobs as streams


def _flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_files(spark, data_dir)


def _weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.weather_files(spark, data_dir)


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 typed flight columns of every flight data line, with the line as ``raw``."""
    return parse.parse_flight_lines(_flight_lines(spark, data_dir))


def parse_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation columns of every weather data line, with the line as ``raw``."""
    return parse.parse_weather_lines(_weather_lines(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight lines without empty lines and headers (field 1 is 'Airline')."""
    return parse.flight_data_lines(_flight_lines(spark, data_dir)).select(F.col("text").alias("value"))


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight line marked as data (holds a digit) or header."""
    return parse.classify_lines(_flight_lines(spark, data_dir))


def rewrite_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight header, rewritten with the merged airport pair and the geohash column."""
    return jobs.rewrite_headers(_flight_lines(spark, data_dir))


# --- ingest -------------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, table: str, start, schema: StructType) -> DataFrame:
    """Run an ingest stream over the files that are there and read the typed table it has written."""
    out = scratch_path(spark, f"ingest_{table}")
    lines = streams.landed_line_stream(spark, tables.stream_path(data_dir, table))
    streams.finish(start(lines, f"{out}/valid", f"{out}/quarantine", f"{out}/checkpoints"))
    return spark.read.schema(schema).parquet(f"{out}/valid")


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed flight lines and return the typed flights table."""
    return _ingest(spark, data_dir, "flight_files", streams.start_flight_ingest, INGESTED_FLIGHTS)


def ingest_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed weather lines and return the typed observation table."""
    return _ingest(spark, data_dir, "weather_files", streams.start_weather_ingest, INGESTED_WEATHER)


# --- audits and reports ------------------------------------------------------

def audit_files(lines: DataFrame) -> DataFrame:
    """Per landed file: time span, line kinds and whether lines end in CR."""
    norm = normalize_lines(lines)
    empty = is_empty("text")
    header = ~empty & is_header(FLIGHT_HEADER_FIELD, FLIGHT_HEADER_LABEL)
    data = ~empty & ~header
    valid = data & parse.flight_invalid_reason().isNull()
    as_long = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("long")
    return norm.groupBy("file_name").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        as_long(header).alias("n_header"),
        as_long(empty).alias("n_empty"),
        as_long(valid).alias("n_valid"),
        as_long(data & ~valid).alias("n_invalid"),
        F.bool_or("crlf").alias("crlf"))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed flight file: header, empty, valid and invalid line counts."""
    return audit_files(_flight_lines(spark, data_dir))


def late_lines(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Data lines received ``min_days`` or more whole days after their flight date."""
    data = parse.flight_data_lines(lines)
    dated = data.select("file_name", "line_no", parse_date(field("fields", 0)).alias("flight_date"),
                        "received_at")
    # Whole days from the flight date's midnight: the calendar-day difference.
    late = F.datediff(F.to_date("received_at"), F.col("flight_date"))
    return (dated.where(F.col("flight_date").isNotNull())
            .withColumn("lateness_days", late.cast("int"))
            .where(F.col("lateness_days") >= min_days))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight data lines that landed three or more days after their flight date."""
    return late_lines(_flight_lines(spark, data_dir), 3)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data line texts found more than once: copies, files holding them, first arrival."""
    data = parse.flight_data_lines(lines)
    grouped = data.groupBy(F.col("text").alias("line")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("received_at").alias("first_received_at"))
    return grouped.where(F.col("copies") >= 2).select("line", "copies", "n_files", "first_received_at")


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight data lines occurring more than once across landed files."""
    return duplicate_lines(_flight_lines(spark, data_dir))


def approx_distinct_lines_per_airline(spark: SparkSession, data_dir: str,
                                      relative_sd: float = 0.01) -> DataFrame:
    """Exact data-line count and a HyperLogLog++ estimate of distinct lines per airline."""
    data = parse.flight_data_lines(_flight_lines(spark, data_dir))
    return data.groupBy(field("fields", 1).alias("airline")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("text", relative_sd).alias("est_distinct"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid flight data lines per reason and landing month, with the files holding them."""
    validated = parse.validate_flight_lines(_flight_lines(spark, data_dir)).where(F.col("reason").isNotNull())
    month = F.date_trunc("month", "received_at").cast("date").alias("received_month")
    return validated.groupBy("reason", month).agg(F.count(F.lit(1)).alias("n_lines"),
                                               F.count_distinct("file_name").alias("n_files"))


def landing_gaps(lines: DataFrame, flights: DataFrame) -> DataFrame:
    """Hours with scheduled departures in which no line of any kind was received."""
    def hour(c: str) -> Column:
        return F.date_trunc("hour", c).cast("timestamp_ntz").alias("hour_start")

    scheduled = dedup.distinct_rows(flights).withColumn("__at", at_clock_time("flight_date", "departure_schedule"))
    expected = scheduled.where(F.col("__at").isNotNull()).groupBy(hour("__at")).agg(F.count(F.lit(1)).alias("n_scheduled"))
    landed = lines.where(F.col("received_at").isNotNull()).select(hour("received_at")).distinct()
    return expected.join(landed, "hour_start", "left_anti")


def file_landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which no flight file landed although flights were scheduled."""
    return landing_gaps(_flight_lines(spark, data_dir), tables.flight_records(spark, data_dir).select(*FLIGHT_COLUMNS))
