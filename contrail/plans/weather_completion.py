"""Weather for every airport and day with arrivals, borrowed from the nearest airport where there is none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import dedup, parse
from contrail.operators.nearest import nearest
from contrail.schemas import FLIGHT_COLUMNS
from contrail.session import checkpoint_root, scratch_path
from contrail.sources import tables


def airport_positions(flights: DataFrame) -> DataFrame:
    """One ``latitude`` and ``longitude`` per airport: the pair that most distinct flights leaving it carry.

    Ties go to the smaller latitude, then longitude.
    """
    counted = dedup.distinct_rows(flights.select(*FLIGHT_COLUMNS)).groupBy(
        F.col("departure_airport").alias("airport"), F.col("dc_latitude").alias("latitude"),
        F.col("dc_longitude").alias("longitude")).agg((-F.count(F.lit(1))).alias("rarity"))
    return dedup.first_per_key(counted, ["airport"], ["rarity", "latitude", "longitude"]).drop("rarity")


def complete_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather per (airport, weather_date) with arriving flights, its ``source_airport`` and the distance to it.

    Takes typed flights and observations. An airport with readings of the day
    keeps its own. Others take those of the nearest airport that has some;
    airports that no flight leaves have no position, so they neither take nor
    give any.
    """
    checkpoint_root(flights.sparkSession)
    readings = weather.groupBy("airport", "weather_date").agg(
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.max("snow").alias("max_snow")).checkpoint()
    days = flights.select(F.col("arrival_airport").alias("airport"), F.col("flight_date").alias("weather_date")).distinct()
    marked = days.join(readings.select("airport", "weather_date", F.lit(True).alias("own")), ["airport", "weather_date"], "left")
    marked = marked.checkpoint()
    positions = airport_positions(flights).checkpoint()

    own = marked.where("own").select("airport", "weather_date", F.col("airport").alias("source_airport"),
                                     F.lit(0.0).alias("distance_km"))
    wanted = marked.where("own is null").drop("own").join(positions, "airport", "left")
    # Only days on which some airport lacks readings are searched.
    offered = readings.join(wanted.select("weather_date").distinct(), "weather_date", "left_semi").join(positions, "airport")
    borrowed = nearest(wanted, offered.withColumnRenamed("airport", "source_airport"), "weather_date", "source_airport")
    sources = own.union(borrowed.select(own.columns))
    return sources.join(readings.withColumnRenamed("airport", "source_airport"), ["source_airport", "weather_date"], "left").select(
        *own.columns, "min_temperature", "max_temperature", "max_snow")


def run_weather_completion(flight_lines: DataFrame, weather_lines: DataFrame, output_path: str) -> None:
    """Write the completed weather of all valid landed lines to a new folder."""
    flights, weather = (checked.where(F.col("reason").isNull()) for checked in (
        parse.validate_flight_lines(flight_lines), parse.validate_weather_lines(weather_lines)))
    complete_weather(flights, weather).write.parquet(output_path)


def job_fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed weather of all landed lines and read it back."""
    out = scratch_path(spark, "fill_weather")
    run_weather_completion(tables.flight_files(spark, data_dir), tables.weather_files(spark, data_dir), out)
    return spark.read.parquet(out)
