"""Command line for the text jobs.

    python -m contrail daily-counts --input LINES --output NEW_FOLDER [--format parquet|text]
    python -m contrail join-weather --input FLIGHT_LINES --weather WEATHER_LINES --output NEW_FOLDER

``--input`` names landed lines: a Parquet table of (file_name, line_no,
received_at, line) or, with ``--format text``, text files. The output folder
must not exist. Under spark-submit the cluster's session is used.
"""

from __future__ import annotations

import argparse

from contrail.plans import jobs
from contrail.session import build_session

JOBS = {
    "distinct-lines": jobs.run_distinct_lines,
    "daily-counts": jobs.run_daily_counts,
    "airline-counts": jobs.run_airline_counts,
    "dedup-flights": jobs.run_dedup_flights,
    "median-dates": jobs.run_median_dates,
    "enrich-flights": jobs.run_enrich_flights,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail", description="Run a contrail text job.")
    parser.add_argument("job", choices=[*JOBS, "join-weather"])
    parser.add_argument("--input", required=True, help="landed flight lines")
    parser.add_argument("--weather", help="landed weather lines (join-weather only)")
    parser.add_argument("--output", required=True, help="new output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "join-weather":
        if not args.weather:
            parser.error("join-weather needs --weather")
        jobs.run_join_weather(spark, args.input, args.weather, args.output, args.format)
    else:
        JOBS[args.job](spark, args.input, args.output, args.format)


if __name__ == "__main__":
    main()
