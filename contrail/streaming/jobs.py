"""Streaming jobs: landing, ingest, line dedup, late-aware daily counts, join, enrichment, monitor.

Unless told otherwise, a query takes all files that are there and stops;
started again, it goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.parsing import field, parse_date
from contrail.operators import parse
from contrail.plans.jobs import enrich_text
from contrail.schemas import (
    FLIGHT_HEADER_FIELD,
    FLIGHT_HEADER_LABEL,
    INGESTED_FLIGHTS,
    INGESTED_WEATHER,
    LANDED_LINES,
    QUARANTINE,
)
from contrail.sources import storage
from contrail.sources.lines import is_empty, is_header, name_below, normalize_lines, numbered_lines

#: How long after a later line a line may still come in, where time closes windows or days.
DISORDER = "1 day"


def landed_line_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """A stream of landed lines from files appearing below ``landing_path``, a folder or glob.

    ``fmt`` is ``parquet`` for tables of landed lines or ``text`` for plain
    text files of less than 2 GB each.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return numbered_lines(reader.text(landing_path, wholetext=True))
    return reader.schema(LANDED_LINES).parquet(landing_path)


def _event_time(c: str) -> Column:
    """Watermarks need a zone-aware timestamp; the wall-clock value is kept."""
    return F.col(c).cast("timestamp")


# Stateful streams fix their number of state partitions and their state
# store when they first start. The jobs below can be given both; they are
# applied only while a query is being started (a running query keeps its own
# copy of the session settings), so the session itself is left as it was.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_stream_conf: dict[str, str] = {}


def set_state_partitions(n: int | None) -> None:
    """Number of state partitions for streams started from now on (None: the session's setting)."""
    _set("spark.sql.shuffle.partitions", n)


def set_state_store(provider_class: str | None) -> None:
    """State store for streams started from now on, e.g. :data:`ROCKSDB_STATE_STORE` (None: the session's)."""
    _set("spark.sql.streaming.stateStore.providerClass", provider_class)


def _set(key: str, value) -> None:
    if value is None:
        _stream_conf.pop(key, None)
    else:
        _stream_conf[key] = str(value)


def _start(df: DataFrame, writer, trigger: dict | None) -> StreamingQuery:
    """Start ``writer`` (built on ``df``) with the stream settings applied to ``df``'s session."""
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if not _stream_conf:
        return writer.start()
    spark = df.sparkSession
    before = {k: spark.conf.get(k, None) for k in _stream_conf}
    for k, v in _stream_conf.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, fmt: str = "parquet") -> StreamingQuery:
    """Append ``df`` to the files below ``path``; Spark's log there names what readers may see."""
    return _start(df, df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
                  .outputMode("append"), trigger)


def finish(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait until queries that stop by themselves have stopped; raise what made one fail."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Commit one micro-batch's rows below ``root`` once.

    A batch replayed after a failure is skipped when its output was already
    committed, and otherwise written to a fresh folder; see
    :mod:`contrail.sources.storage`.
    """
    storage.run_once(df.sparkSession, root, f"batch_{batch_id:012d}",
                     lambda: df.withColumn("batch_id", F.lit(batch_id).cast("long")))


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key, for tables written by update-mode jobs."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct("batch_id", *cols)).alias("__last")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__last.{c}").alias(c) for c in cols])


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every committed micro-batch written by :func:`write_batch`, with its ``batch_id``."""
    return storage.read_committed(spark, root)


# --- landing and ingest ------------------------------------------------------------------

def start_text_landing(spark: SparkSession, landing_path: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append text files as they arrive below a folder to a table of landed lines.

    ``file_name`` is the file's path below that folder, ``line_no`` counts
    from 1 and ``received_at`` is when the file was last modified.
    """
    lines = landed_line_stream(spark, landing_path, max_files_per_trigger, "text")
    folder = storage.plain_path(spark, landing_path)
    return _append(lines.withColumn("file_name", name_below("file_name", folder)), table_path, checkpoint, trigger)


def _ingest(checked: DataFrame, columns: list[str], table_path: str, quarantine_path: str, checkpoints: str,
            trigger: dict | None) -> list[StreamingQuery]:
    valid = checked.where(F.col("reason").isNull()).select(*columns)
    invalid = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())
    return [_append(valid, table_path, f"{checkpoints}/valid", trigger),
            _append(invalid, quarantine_path, f"{checkpoints}/quarantine", trigger)]


def start_flight_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoints: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Append valid flight lines, typed, to one table and invalid ones, with a reason, to another."""
    return _ingest(parse.validate_flight_lines(lines), INGESTED_FLIGHTS.fieldNames(), table_path, quarantine_path,
                   checkpoints, trigger)


def start_weather_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoints: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Append valid weather lines, typed, to one table and invalid ones, with a reason, to another."""
    return _ingest(parse.validate_weather_lines(lines), INGESTED_WEATHER.fieldNames(), table_path, quarantine_path,
                   checkpoints, trigger)


# --- distinct lines ----------------------------------------------------------------------

def start_line_dedup(lines: DataFrame, distinct_path: str, stats_root: str, checkpoints: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Two queries over flight data lines.

    One writes each distinct line text once, when first seen, to a Parquet
    file sink; the other keeps per line its first arrival and number of
    copies, writing the rows each batch changes (update mode).
    """
    data = parse.flight_data_lines(lines).select(F.col("text").alias("line"), "received_at")
    first = data.dropDuplicates(["line"])
    q1 = _append(first, distinct_path, f"{checkpoints}/distinct", trigger)
    stats = data.groupBy("line").agg(F.min("received_at").alias("first_received_at"),
                                      F.count(F.lit(1)).alias("copies"))
    q2 = _start(stats, stats.writeStream.outputMode("update")
                .foreachBatch(lambda df, bid: write_batch(df, stats_root, bid))
                .option("checkpointLocation", f"{checkpoints}/stats"), trigger)
    return [q1, q2]


def line_copies(spark: SparkSession, stats_root: str) -> DataFrame:
    """Final (line, first_received_at, copies) from the stats batches."""
    return latest_per_key(read_batches(spark, stats_root), ["line"]).select("line", "first_received_at", "copies")


# --- daily counts with a lateness bound ---------------------------------------------

def _dated(lines: DataFrame) -> DataFrame:
    data = parse.flight_data_lines(lines)
    return data.select("file_name", "line_no", "received_at", F.col("text").alias("line"),
                       field("fields", 1).alias("airline"), parse_date(field("fields", 0)).alias("flight_date"))


def _clock(c: str) -> Column:
    """Wall-clock time ``c`` read as UTC, which has no shifts; watermarks need a zone-aware time."""
    return F.expr(f"TIMESTAMP '1970-01-01 00:00:00Z' + ({c} - TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def start_daily_counts_late(lines: DataFrame, counts_path: str, late_path: str, checkpoints: str,
                            allowed_days: int = 3, disorder: str = DISORDER,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Count distinct on-time lines per (airline, flight date); set late lines aside.

    A line is on time when it arrives before its flight day plus
    ``allowed_days`` + 1 days (so within three days after the flight day by
    default). Late lines go to a table of their own.

    Each day is written once: when lines received ``disorder`` after its
    deadline show that no on-time line can still come. Its state is dropped
    then. Time is told by when lines were received, so a mistyped flight date
    closes no other day. Each distinct line is one row of state until its
    day's deadline, found by its key alone, so a batch takes time for its own
    lines and not for those that are waiting.
    """
    days = allowed_days + 1
    late = _dated(lines).where(F.col("received_at") >= F.date_add("flight_date", days).cast("timestamp_ntz"))

    norm = normalize_lines(lines)
    is_data = ~is_empty("text") & ~is_header(FLIGHT_HEADER_FIELD, FLIGHT_HEADER_LABEL)
    dated = norm.select(F.col("text").alias("line"), field("fields", 1).alias("airline"), _clock("received_at").alias("__clock"),
                        F.when(is_data, parse_date(field("fields", 0))).alias("flight_date"))
    dated = dated.withColumn("__end", F.date_add("flight_date", days).cast("timestamp_ntz")).withColumn("__end", _clock("__end"))
    # Of two watermarks the lesser counts. That of the lines' own times is it, as no line's deadline is before its time,
    # and lines that aren't counted stand with their time. Spark moves filters below a watermark unless they read its column.
    timed = dated.withColumn("__deadline", F.greatest("__end", "__clock")).withWatermark("__deadline", "0 seconds")
    timed = timed.where(F.col("__clock") < F.col("__deadline"))
    clock = dated.withColumn("__deadline", F.col("__clock")).withWatermark("__deadline", disorder)
    clock = clock.where(F.col("__deadline") < F.lit("0001-01-01 00:00:00Z").cast("timestamp"))
    once = timed.union(clock).groupBy("line", "airline", "flight_date", "__deadline").agg(F.count(F.lit(1)))
    counts = (once.groupBy("airline", "flight_date", "__deadline").agg(F.count(F.lit(1)).alias("n_flights"))
              .select("airline", "flight_date", "n_flights"))
    return [_append(late, late_path, f"{checkpoints}/late", trigger),
            _append(counts, counts_path, f"{checkpoints}/counts", trigger)]


def daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts of every day that is closed."""
    return spark.read.schema("airline string, flight_date date, n_flights long").parquet(counts_path)


# --- join of two streams ---------------------------------------------------------------

def start_weather_join(flight_lines: DataFrame, weather_lines: DataFrame, output_path: str, checkpoint: str,
                       within_hours: int = 48, trigger: dict | None = None) -> StreamingQuery:
    """Pair flight and weather lines of one arrival airport and date that land within ``within_hours``.

    The bound is tested on the wall-clock ``received_at`` values. Watermarks
    need zone-aware timestamps, so each side also carries one; its bound is
    one hour wider (a daylight-saving shift can move it by that much) and
    serves only to drop join state once no partner can still arrive. Pairs
    go to a Parquet file sink.
    """
    slack = within_hours + 1
    delay = f"{slack} hours"
    fl = (parse.flight_data_lines(flight_lines)
          .select(field("fields", 3).alias("airport"), parse_date(field("fields", 0)).alias("flight_date"),
                  F.col("text").alias("flight_line"), F.col("received_at").alias("f_at"),
                  _event_time("received_at").alias("f_event"))
          .withWatermark("f_event", delay))
    wl = (parse.weather_data_lines(weather_lines)
          .select(field("fields", 1).alias("w_airport"), parse_date(field("fields", 0)).alias("w_date"),
                  F.col("text").alias("weather_line"), F.col("received_at").alias("w_at"),
                  _event_time("received_at").alias("w_event"))
          .withWatermark("w_event", delay))
    exact = F.expr(f"INTERVAL {within_hours} HOURS")
    loose = F.expr(f"INTERVAL {slack} HOURS")
    cond = ((fl["airport"] == wl["w_airport"]) & (fl["flight_date"] == wl["w_date"])
            & (wl["w_event"] >= fl["f_event"] - loose) & (wl["w_event"] <= fl["f_event"] + loose)
            & (wl["w_at"] >= fl["f_at"] - exact) & (wl["w_at"] <= fl["f_at"] + exact))
    pairs = fl.join(wl, cond, "inner").select("airport", "flight_date", "flight_line", "weather_line")
    return _append(pairs, output_path, checkpoint, trigger)


# --- enrichment -----------------------------------------------------------------------

def start_enrichment(lines: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct non-empty line, enriched, to a text folder when first seen."""
    norm = normalize_lines(lines).where(~is_empty("text")).select("text")
    enriched = enrich_text(norm.dropDuplicates(["text"]))
    return _append(enriched, output_path, checkpoint, trigger, "text")


# --- arrival monitor --------------------------------------------------------------------

def start_hourly_arrivals(lines: DataFrame, output_path: str, checkpoint: str, disorder: str = DISORDER,
                          trigger: dict | None = None) -> StreamingQuery:
    """Lines and distinct files landing per clock hour of ``received_at``.

    Each hour is written once, to a Parquet file sink, when a line received
    ``disorder`` after its end has shown that it has passed; its state is dropped
    then. Hours are the wall-clock hours of ``received_at``, whatever the
    session time zone. State is one row per open hour with the set of file
    names that landed in it (a handful), so files are counted exactly.
    """
    hour = F.expr("received_at - make_dt_interval(0, 0, minute(received_at), extract(SECOND FROM received_at))")
    hours = (lines.select("file_name", hour.alias("window_start"), _clock("received_at").alias("clock")).withWatermark("clock", disorder)
             .groupBy(F.window("clock", "1 hour"), "window_start")
             .agg(F.size(F.collect_set("file_name")).cast("long").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
             .select("window_start", "n_files", "n_lines"))
    return _append(hours, output_path, checkpoint, trigger)


def hourly_arrivals(spark: SparkSession, output_path: str) -> DataFrame:
    """Every hour that has passed, with its files and lines."""
    return spark.read.schema("window_start timestamp_ntz, n_files long, n_lines long").parquet(output_path)
