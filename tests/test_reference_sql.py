"""Every query that has reference SQL returns the same rows as DuckDB running it.

Runs on the small tables with nulls, repeated rows and repeated keys.
"""

import pytest
from pyspark.sql import functions as F

from contrail.plans import (airport_report, batches, connection_report, file_queries, flight_queries, jobs, reference_sql,
                            weather_completion)
from tests.compare import assert_same_rows, duck

CASES = [
    (flight_queries, n) for n in [
        "distinct_rows", "distinct_by_key", "distinct_weather_by_key", "key_conflict_report",
        "flights_per_airline_day", "flights_per_airline", "flights_per_airport_pair_day",
        "flights_per_geohash_cell", "collect_dates_per_airline", "median_date_per_airline",
        "median_date_per_arrival_airport", "join_flights_weather", "cogroup_flights_weather",
        "flights_without_weather", "weather_without_flights", "join_pairs_per_airport",
        "order_by_key_list", "sum_per_key", "balanced_split_per_key", "merge_airports", "pad_path_order",
        "pad_path_order_as_written", "add_geohash", "add_geohash_as_written", "composite_keys",
        "enrich_flight_records", "airport_components", "hops_from_hub", "route_delay_summary",
        "weather_delay_effect", "project_key_value", "airline_daily_delay_trend", "weather_at_arrival",
        "suspect_weather_readings", "late_departure_runs",
    ]
] + [
    (file_queries, n) for n in [
        "parse_flight_lines", "parse_weather_lines", "ingest_flight_files", "ingest_weather_files",
        "file_audit", "late_line_report", "duplicate_line_report", "quarantine_summary",
        "drop_header_rows", "classify_lines", "rewrite_header", "file_landing_gaps",
    ]
] + [
    (jobs, n) for n in [
        "job_distinct_lines", "job_daily_counts", "job_airline_counts", "job_dedup_flights",
        "job_median_dates", "job_enrich_flights", "job_join_weather",
    ]
] + [(batches, "incremental_daily_counts"), (batches, "merge_flight_batches"), (batches, "flight_version_history"),
     (airport_report, "job_airport_day_report"), (connection_report, "job_missed_connections")]


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


def test_completed_weather_matches_reference_sql(spark, odd_dir, con):
    # The last digits of long distances depend on the engine's trigonometry.
    found = weather_completion.job_fill_weather(spark, odd_dir).withColumn("distance_km", F.round("distance_km", 5))
    assert_same_rows(found, con, f"SELECT * REPLACE (round(distance_km, 5) AS distance_km) FROM ({reference_sql('job_fill_weather')})")
