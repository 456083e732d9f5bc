"""The connection report: what each airport offered each day, and how much of it delays broke."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.connections import count_connections
from contrail.plans.batches import merge_flight_upserts
from contrail.session import scratch_path
from contrail.sources import tables


def run_connection_report(flight_lines: DataFrame, state_dir: str, output_path: str, period: str = "month") -> None:
    """Merge landed lines into the current flights of ``state_dir`` and write their connections to a new folder.

    A later run with the same ``state_dir`` merges only lines received since.
    """
    flights = merge_flight_upserts(flight_lines.sparkSession, flight_lines, state_dir, period)
    count_connections(flights).write.parquet(output_path)


def job_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the connection report of all landed flight lines and read it back."""
    out = scratch_path(spark, "missed_connections")
    run_connection_report(tables.flight_files(spark, data_dir), f"{out}/state", f"{out}/report", "year")
    return spark.read.parquet(f"{out}/report")
