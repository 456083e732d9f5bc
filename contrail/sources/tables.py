"""Typed tables stored as Parquet, one folder (or file) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A glob that matches only table ``name``, for streams, which take a single file in no other way."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_records")


def weather_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_obs")


def flight_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_files")


def weather_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_files")


def int_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "int_sequences")


def key_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "key_orders")
