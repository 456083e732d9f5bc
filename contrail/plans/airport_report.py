"""The daily airport report: one row per airport and day, from both landed feeds.

Each run computes whole days and appends them under its own ``run``; readers
take the latest run of each day. So a rerun replaces just the days it
computes, a run cut short is replaced by the next one, and nothing written
before is touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.operators import dedup, parse
from contrail.schemas import FLIGHT_COLUMNS, QUARANTINE
from contrail.session import scratch_path
from contrail.sources import tables

REPORT = ("airport string, report_date date, n_arrivals long, n_departures long, mean_arrival_delay double, "
          "min_temperature double, max_temperature double, max_snow double")


def airport_days(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Arrivals, departures, mean arrival delay and weather per (airport, report_date).

    Takes typed flights and observations. Equal flights count once; each
    counts on its flight date at both of its airports.
    """
    once = dedup.distinct_rows(flights.select(*FLIGHT_COLUMNS))
    end = lambda airport, arrives, delay: F.struct(F.col(airport).alias("airport"), F.lit(arrives).alias("arrives"),
                                                   delay.cast("int").alias("delay"))
    ends = once.select("flight_date", F.inline(F.array(end("arrival_airport", 1, F.col("arrival_delay")),
                                                       end("departure_airport", 0, F.lit(None)))))
    events = ends.withColumnRenamed("flight_date", "report_date").unionByName(
        weather.select("airport", F.col("weather_date").alias("report_date"), "temperature", "snow"), allowMissingColumns=True)
    return events.groupBy("airport", "report_date").agg(
        F.count_if(F.col("arrives") == 1).alias("n_arrivals"), F.count_if(F.col("arrives") == 0).alias("n_departures"),
        F.avg("delay").alias("mean_arrival_delay"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.max("snow").alias("max_snow"))


def run_airport_report(flight_lines: DataFrame, weather_lines: DataFrame, output_path: str,
                       received_since: dt.datetime | None = None) -> None:
    """Add the report's days to ``{output_path}/report`` and invalid lines to ``{output_path}/quarantine``.

    With ``received_since`` only the days that lines received since then
    speak of are computed, from all of their lines.
    """
    flights, weather = parse.validate_flight_lines(flight_lines), parse.validate_weather_lines(weather_lines)
    new = F.lit(True) if received_since is None else (
        F.col("received_at") >= F.lit(received_since.isoformat(sep=" ")).cast("timestamp_ntz"))
    invalid = [checked.where(new & F.col("reason").isNotNull()).select(F.lit(feed).alias("feed"), *QUARANTINE.fieldNames())
               for feed, checked in (("flights", flights), ("weather", weather))]
    flights, weather = (checked.where(F.col("reason").isNull()) for checked in (flights, weather))
    if received_since is not None:
        days = flights.where(new).select(F.col("flight_date").alias("day")).union(
            weather.where(new).select("weather_date")).distinct()
        flights = flights.join(days, F.col("flight_date") == F.col("day"), "left_semi")
        weather = weather.join(days, F.col("weather_date") == F.col("day"), "left_semi")

    run = F.date_format(F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz"), "'r'yyyyMMddHHmmssSSSSSS")
    for name, rows in (("quarantine", invalid[0].union(invalid[1])), ("report", airport_days(flights, weather))):
        rows.withColumn("run", run).write.mode("append").partitionBy("run").parquet(f"{output_path}/{name}")


def read_airport_report(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per airport and day: each day as its latest run has it."""
    report = spark.read.schema(f"{REPORT}, run string").parquet(f"{output_path}/report")
    latest = report.groupBy("report_date").agg(F.max("run").alias("run"))
    return report.join(latest, ["report_date", "run"]).select([c for c in report.columns if c != "run"])


def read_report_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Invalid lines of both feeds with their reason, each once however many runs have met it."""
    schema = StructType([StructField("feed", StringType()), *QUARANTINE.fields, StructField("run", StringType())])
    return spark.read.schema(schema).parquet(f"{output_path}/quarantine").drop("run").distinct()


def job_airport_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of all landed lines and read it back."""
    out = scratch_path(spark, "airport_day_report")
    run_airport_report(tables.flight_files(spark, data_dir), tables.weather_files(spark, data_dir), out)
    return read_airport_report(spark, out)
