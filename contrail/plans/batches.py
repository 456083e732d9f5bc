"""Batch merges of landed flight lines into stored tables.

Landed lines are cut into batches by the period of their ``received_at``
and merged oldest first. Each merge reads the state left by the previous
batch and writes a new version, committed through the commit log in
:mod:`contrail.sources.storage` under the time up to which lines were merged.
The next call starts there and merges the lines of that very time again, so
files that land later in a period are merged too, even with the same time. A
batch interrupted half-way is redone into a fresh folder, and merging a line
again leaves the result unchanged. Nothing is overwritten or deleted.

Stored flights and lines lie in one folder per flight month. A line carries
its flight date, so a batch reads and writes only the months it has lines of.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.parsing import field, parse_date
from contrail.operators import dedup, history, parse
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHTS
from contrail.session import scratch_path
from contrail.sources import storage, tables

PERIODS = ("day", "month", "year")
VERSIONS = T.StructType([*FLIGHTS.fields, T.StructField("valid_from", T.TimestampNTZType()),
                         T.StructField("valid_to", T.TimestampNTZType())])
#: Batches are named for a time and the number of batches before them, so that names sort in merge order.
_TIME = "b%Y%m%dT%H%M%S.%f"


def _name(last: dt.datetime, earlier: int) -> str:
    return f"{last.strftime(_TIME)}-{earlier:06d}"


def _merged_until(done: dict[str, str]) -> dt.datetime | None:
    return dt.datetime.strptime(max(done).partition("-")[0], _TIME) if done else None


def _next_start(start: dt.datetime, period: str) -> dt.datetime:
    if period == "day":
        return start + dt.timedelta(days=1)
    if period == "month":
        return start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    return start.replace(year=start.year + 1)


def batches_of(lines: DataFrame, period: str, since: dt.datetime | None = None) -> list[tuple[dt.datetime, dt.datetime, DataFrame]]:
    """Cut landed lines into (start, latest ``received_at``, lines) by received period, oldest first.

    Lines received before ``since`` are left out. Each batch is selected by a
    ``received_at`` range, which reaches the Parquet scan as a pushed filter,
    so row groups of other periods are skipped. Only one value per period is
    read back to the driver.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    at = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    if since:
        lines = lines.where(F.col("received_at") >= at(since))
    starts = (lines.where(F.col("received_at").isNotNull())
              .groupBy(F.date_trunc(period, "received_at").cast("timestamp_ntz").alias("b"))
              .agg(F.max("received_at").cast("timestamp_ntz").alias("last")).orderBy("b").collect())
    out = []
    for start, last in starts:
        lo = max(start, since or start)
        out.append((lo, last, lines.where((F.col("received_at") >= at(lo)) & (F.col("received_at") < at(_next_start(start, period))))))
    return out


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("flight_month", F.coalesce(F.date_format("flight_date", "yyyy-MM"), F.lit("none")))


def _months(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select("flight_month").distinct().collect()]


def _month_folders(spark: SparkSession, attempt: str) -> dict[str, str]:
    """The folder of each flight month below a committed output."""
    return {d.partition("=")[2]: f"{attempt}/{d}" for d in storage.list_dirs(spark, attempt) if d.startswith("flight_month=")}


# --- distinct-line counts per airline and day -----------------------------------

def _keyed_distinct_lines(data: DataFrame) -> DataFrame:
    return _with_month(data.select("text", field("fields", 1).alias("airline"),
                                   parse_date(field("fields", 0)).alias("flight_date")).distinct())


def merge_daily_counts(spark: SparkSession, lines: DataFrame, state_dir: str, period: str = "month") -> DataFrame:
    """Keep ``{state_dir}`` current with distinct-line counts per (airline, date).

    Per batch two outputs are committed: ``seen/<batch>``, the line texts
    first counted in the batch, and ``counts/<batch>``, the whole count table
    after it. A line already seen in an earlier batch adds nothing. Returns
    the latest count table.
    """
    seen_root, counts_root = f"{state_dir}/seen", f"{state_dir}/counts"
    done, seen = storage.committed_attempts(spark, counts_root), storage.committed_attempts(spark, seen_root)
    stored = defaultdict(list)
    for b in done:
        for month, folder in _month_folders(spark, seen[b]).items():
            stored[month].append(folder)
    latest = done[max(done)] if done else None
    for n, (_, last, batch_lines) in enumerate(batches_of(lines, period, _merged_until(done)), len(done)):
        b = _name(last, n)
        batch = _keyed_distinct_lines(parse.flight_data_lines(batch_lines)).persist()

        def new_lines(batch=batch) -> DataFrame:
            earlier = [folder for month in _months(batch) for folder in stored[month]]
            new = batch.join(spark.read.parquet(*earlier).select("text"), "text", "left_anti") if earlier else batch
            return new.hint("rebalance", "flight_month")

        try:
            seen_path = storage.run_once(spark, seen_root, b, new_lines, ["flight_month"])
        finally:
            batch.unpersist()
        new_folders = _month_folders(spark, seen_path)
        for month, folder in new_folders.items():
            stored[month].append(folder)

        def counts(folders=list(new_folders.values()), batch=batch, previous=latest) -> DataFrame:
            new = spark.read.parquet(*folders) if folders else batch.where("false")
            delta = new.groupBy("airline", "flight_date").agg(F.count(F.lit(1)).alias("n_flights"))
            if previous is not None:
                delta = delta.union(spark.read.parquet(previous).select("airline", "flight_date", "n_flights"))
            return delta.groupBy("airline", "flight_date").agg(F.sum("n_flights").alias("n_flights"))

        latest = storage.run_once(spark, counts_root, b, counts)
    if latest is None:
        return spark.createDataFrame([], "airline string, flight_date date, n_flights bigint")
    return spark.read.parquet(latest).select("airline", "flight_date", F.col("n_flights").cast("long"))


def incremental_daily_counts(spark: SparkSession, data_dir: str, period: str = "year") -> DataFrame:
    """Distinct-flight counts per airline and date, merged batch by batch."""
    state = scratch_path(spark, "incremental_daily_counts")
    return merge_daily_counts(spark, tables.flight_files(spark, data_dir), state, period)


# --- tables of flights kept by month ----------------------------------------------

MERGED_COLUMNS = [*FLIGHT_COLUMNS, "received_at"]
_ARRIVAL_ORDER = ["received_at", "file_name", "line_no"]


def _merge_months(lines: DataFrame, root: str, period: str,
                  merge: Callable[[DataFrame | None, DataFrame, dt.datetime], DataFrame]) -> DataFrame | None:
    """Merge valid flight lines into the table below ``root``, oldest batch first.

    ``merge`` takes the stored rows of the months that a batch touches (None
    if there are none), the batch's rows and the time at which the batch
    starts. Every batch writes new versions of these months. Returns the
    latest version of every month, or None for an empty table.
    """
    spark = lines.sparkSession
    done = storage.committed_attempts(spark, root)
    table: dict[str, str] = {}
    for b in sorted(done):
        table |= _month_folders(spark, done[b])
    for n, (start, last, batch_lines) in enumerate(batches_of(lines, period, _merged_until(done)), len(done)):
        # Kept with the invalid lines, as Spark would parse each line a second time to leave them out before.
        checked = _with_month(parse.validate_flight_lines(batch_lines).select(*FLIGHT_COLUMNS, *_ARRIVAL_ORDER, "reason")).persist()
        rows = checked.where(F.col("reason").isNull()).drop("reason")

        def merged(rows=rows, start=start) -> DataFrame:
            folders = [table[month] for month in _months(rows) if month in table]
            stored = _with_month(spark.read.parquet(*folders)) if folders else None
            return _with_month(merge(stored, rows, start)).hint("rebalance", "flight_month")

        try:
            table |= _month_folders(spark, storage.run_once(spark, root, _name(last, n), merged, ["flight_month"]))
        finally:
            checked.unpersist()
    return spark.read.parquet(*table.values()) if table else None


def merge_flight_upserts(spark: SparkSession, lines: DataFrame, state_dir: str, period: str = "month") -> DataFrame:
    """Upsert valid flight lines into ``{state_dir}/flights``.

    The table holds one row per (flight_date, airline_code, route): the row of
    the latest line seen so far (ties: greatest file, then line).
    """
    def upsert(stored: DataFrame | None, rows: DataFrame, start: dt.datetime) -> DataFrame:
        every = rows if stored is None else stored.select(rows.columns).union(rows)
        return dedup.first_per_key(every, FLIGHT_KEY, _ARRIVAL_ORDER, descending=True)

    table = _merge_months(lines, f"{state_dir}/flights", period, upsert)
    if table is None:
        return spark.createDataFrame([], parse.validate_flight_lines(lines).select(*MERGED_COLUMNS).schema)
    return table.select(*MERGED_COLUMNS)


def merge_flight_batches(spark: SparkSession, data_dir: str, period: str = "year") -> DataFrame:
    """One current flight per key after upserting every landed batch in arrival order."""
    state = scratch_path(spark, "merge_flight_batches")
    return merge_flight_upserts(spark, tables.flight_files(spark, data_dir), state, period)


def merge_flight_versions(spark: SparkSession, lines: DataFrame, state_dir: str, period: str = "month") -> DataFrame:
    """Keep every version of each flight in ``{state_dir}/versions``, with when it was current.

    A version starts with a line (``valid_from``, when it was received) that
    changes the flight, and ends where the next one starts (``valid_to``, null
    for the current version). Of lines of one flight received at the same time,
    the one of the greatest file, then line, counts. A batch first takes back
    what was stored from its start on; so merging lines again changes nothing,
    and a line that lands late with a time already merged finds its place.
    """
    def add(stored: DataFrame | None, rows: DataFrame, start: dt.datetime) -> DataFrame:
        new = dedup.first_per_key(rows, [*FLIGHT_KEY, "received_at"], ["file_name", "line_no"], descending=True)
        new = new.select(*FLIGHT_COLUMNS, F.col("received_at").alias("valid_from"))
        if stored is not None:
            earlier = F.col("valid_from") < F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
            new = stored.where(earlier).select(new.columns).union(new)
        return history.versions(new, FLIGHT_KEY, FLIGHT_COLUMNS)

    table = _merge_months(lines, f"{state_dir}/versions", period, add)
    if table is None:
        return spark.createDataFrame([], VERSIONS)
    return table.select(*VERSIONS.fieldNames())


def flight_version_history(spark: SparkSession, data_dir: str, period: str = "year") -> DataFrame:
    """Every version of each flight after merging every landed batch in arrival order."""
    state = scratch_path(spark, "flight_version_history")
    return merge_flight_versions(spark, tables.flight_files(spark, data_dir), state, period)
