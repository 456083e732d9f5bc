"""The text jobs: landed lines in, sharded text lines out.

Each job takes the path of its landed lines and a new output folder, and
fails if that folder exists. The ``job_*`` functions run a job on the
tables of a data folder into a fresh folder below the checkpoint root and
read the written lines back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import field, format_date, parse_date, parse_double
from contrail.functions.text import pad_right
from contrail.operators import aggregate, enrich, parse
from contrail.schemas import (
    FLIGHT_DATE_HEADER_FIELD,
    FLIGHT_DATE_HEADER_LABEL,
    FLIGHT_HEADER_FIELD,
    FLIGHT_HEADER_LABEL,
    GEOHASH_HEADER,
)
from contrail.session import scratch_path
from contrail.sources import tables
from contrail.sources.lines import (
    is_empty,
    is_header,
    normalize_lines,
    read_landed_lines,
    write_lines,
)


def _text(c: Column) -> Column:
    """Text for output: a null prints as the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


# --- line transformations (DataFrame of landed lines -> DataFrame of 'value') ----

def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line text (carriage return dropped), headers and empty lines included."""
    return normalize_lines(lines).select(F.col("text").alias("value")).distinct()


def _distinct_data_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-empty line texts without flight headers, split into fields."""
    norm = normalize_lines(lines).where(~is_empty("text"))
    distinct = norm.select("text").distinct().withColumn("fields", F.split("text", ",", -1))
    return distinct.where(~is_header(FLIGHT_HEADER_FIELD, FLIGHT_HEADER_LABEL))


def daily_count_lines(lines: DataFrame) -> DataFrame:
    """'{airline} {date}: {count}' over distinct data lines; a bad date prints empty."""
    data = _distinct_data_lines(lines)
    keyed = data.select(field("fields", 1).alias("airline"), parse_date(field("fields", 0)).alias("d"))
    counts = keyed.groupBy("airline", "d").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.concat(_text(F.col("airline")), F.lit(" "), _text(format_date("d")),
                                  F.lit(": "), F.col("n").cast("string")).alias("value"))


def airline_count_lines(lines: DataFrame) -> DataFrame:
    """'{airline}: {count}' over distinct data lines."""
    data = _distinct_data_lines(lines)
    counts = data.groupBy(field("fields", 1).alias("airline")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.concat(_text(F.col("airline")), F.lit(": "), F.col("n").cast("string")).alias("value"))


def dedup_flight_lines(lines: DataFrame) -> DataFrame:
    """Per (field 0, field 2, field 17) text key, the smallest line; the header comes out once."""
    norm = normalize_lines(lines).where(~is_empty("text"))
    keyed = norm.select(field("fields", 0).alias("k0"), field("fields", 2).alias("k2"),
                        field("fields", 17).alias("k17"), "text")
    return keyed.groupBy("k0", "k2", "k17").agg(F.min("text").alias("value")).select("value")


def median_date_lines(lines: DataFrame) -> DataFrame:
    """'{airline} : {mid}' for an odd count, '{airline} : {lo} {hi}' for an even one."""
    norm = normalize_lines(lines)
    data = norm.where(~is_empty("text") & ~is_header(FLIGHT_DATE_HEADER_FIELD, FLIGHT_DATE_HEADER_LABEL))
    dated = data.select(field("fields", 1).alias("airline"), parse_date(field("fields", 0)).alias("d"))
    med = aggregate.median_per_key(dated, ["airline"], "d")
    mid = F.when(F.col("n") % 2 == 1, format_date("median_lo")).otherwise(
        F.concat(format_date("median_lo"), F.lit(" "), format_date("median_hi")))
    return med.select(F.concat(_text(F.col("airline")), F.lit(" : "), mid).alias("value"))


def enrich_text(distinct: DataFrame) -> DataFrame:
    """Enrich a frame of line texts (column ``text``) into output lines (column ``value``).

    A line without an ASCII digit is a header: its airport fields merge and
    the geohash column name is appended. Data lines keep fields 0-18 (surplus
    dropped), merge the airports, pad the path order and append the geohash;
    missing fields print as empty text.
    """
    distinct = distinct.select("text").withColumn("__f", F.split("text", ",", -1))
    f = F.col("__f")
    get = lambda i: field(f, i)
    with_point = distinct.withColumns({"__lat": parse_double(get(16)), "__lon": parse_double(get(15))})
    hashed = enrich.add_geohash(with_point, "__lat", "__lon", 12, "__gh")
    pair_ = F.concat(_text(get(3)), F.lit("-"), _text(get(5)))
    is_data = F.col("text").rlike("[0-9]")
    tail = F.slice(f, 7, F.greatest(F.size(f) - 6, F.lit(0)))
    header = F.array_join(F.concat(F.array(*[_text(get(i)) for i in range(3)], pair_, _text(get(4))),
                                   tail, F.array(F.lit(GEOHASH_HEADER))), ",")
    data = F.concat_ws(",", *[_text(get(i)) for i in range(3)], pair_, _text(get(4)),
                       *[_text(get(i)) for i in range(6, 18)],
                       _text(pad_right(get(18), 10)), _text(F.col("__gh")))
    return hashed.select(F.when(is_data, data).otherwise(header).alias("value"))


def rewrite_headers(lines: DataFrame) -> DataFrame:
    """The distinct header lines (no ASCII digit), rewritten as the enrichment job writes them."""
    norm = normalize_lines(lines).where(~is_empty("text") & ~F.col("text").rlike("[0-9]"))
    return enrich_text(norm.select("text").distinct())


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-empty lines, enriched (see :func:`enrich_text`)."""
    norm = normalize_lines(lines).where(~is_empty("text"))
    return enrich_text(norm.select("text").distinct())


def join_weather_lines(flight_lines: DataFrame, weather_lines: DataFrame) -> DataFrame:
    """'{airport}-{date}\\t{flight line}\\t{weather line}' for every matching pair."""
    fl = parse.flight_data_lines(flight_lines).select(
        field("fields", 3).alias("airport"), parse_date(field("fields", 0)).alias("d"),
        F.col("text").alias("flight_line"))
    wl = parse.weather_data_lines(weather_lines).select(
        field("fields", 1).alias("w_airport"), parse_date(field("fields", 0)).alias("w_d"),
        F.col("text").alias("weather_line"))
    joined = fl.join(wl, (fl["airport"] == wl["w_airport"]) & (fl["d"] == wl["w_d"]), "inner")
    return joined.select(F.concat(F.col("airport"), F.lit("-"), format_date("d"), F.lit("\t"),
                                  F.col("flight_line"), F.lit("\t"), F.col("weather_line")).alias("value"))


# --- jobs: paths in, text folder out -------------------------------------------

def _run(transform, spark: SparkSession, input_path: str, output_path: str, fmt: str) -> None:
    write_lines(transform(read_landed_lines(spark, input_path, fmt)), output_path)


def run_distinct_lines(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    _run(distinct_lines, spark, input_path, output_path, fmt)


def run_daily_counts(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    _run(daily_count_lines, spark, input_path, output_path, fmt)


def run_airline_counts(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    _run(airline_count_lines, spark, input_path, output_path, fmt)


def run_dedup_flights(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    _run(dedup_flight_lines, spark, input_path, output_path, fmt)


def run_median_dates(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    _run(median_date_lines, spark, input_path, output_path, fmt)


def run_enrich_flights(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    _run(enrich_lines, spark, input_path, output_path, fmt)


def run_join_weather(spark: SparkSession, flight_path: str, weather_path: str, output_path: str,
                     fmt: str = "parquet") -> None:
    """Write every pair as a line of compressed text; a line recurs in all of its pairs, which would take most of the room."""
    flights = read_landed_lines(spark, flight_path, fmt)
    weather = read_landed_lines(spark, weather_path, fmt)
    write_lines(join_weather_lines(flights, weather), output_path, compression="gzip")


# --- the jobs run on a data folder, results read back --------------------------

def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def _flight_job(spark: SparkSession, data_dir: str, name: str, runner) -> DataFrame:
    out = scratch_path(spark, name)
    runner(spark, tables.table_path(data_dir, "flight_files"), out)
    return _read_back(spark, out)


def job_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight lines, headers and empty lines included, written as text."""
    return _flight_job(spark, data_dir, "job_distinct_lines", run_distinct_lines)


def job_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight lines counted per airline and date, written as text."""
    return _flight_job(spark, data_dir, "job_daily_counts", run_daily_counts)


def job_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight lines counted per airline, written as text."""
    return _flight_job(spark, data_dir, "job_airline_counts", run_airline_counts)


def job_dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flight line per (date text, airline code, route), written as text."""
    return _flight_job(spark, data_dir, "job_dedup_flights", run_dedup_flights)


def job_median_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Middle flight date(s) of each airline, written as text."""
    return _flight_job(spark, data_dir, "job_median_dates", run_median_dates)


def job_enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched distinct flight lines, written as text."""
    return _flight_job(spark, data_dir, "job_enrich_flights", run_enrich_flights)


def job_join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight lines paired with weather lines of their arrival airport and date, as text."""
    out = scratch_path(spark, "job_join_weather")
    run_join_weather(spark, tables.table_path(data_dir, "flight_files"),
                     tables.table_path(data_dir, "weather_files"), out)
    return _read_back(spark, out)
