"""File-system checks and a small commit log for restartable writes.

Writes never replace or delete earlier output. Each attempt at a unit of
work (a batch, an ingest run) writes into a folder of its own; once that
write has finished, a marker naming the attempt is written below
``_commits``. Readers follow the markers, so an attempt cut short by a lost
executor or a stop is simply never read, and redoing the unit writes a
fresh attempt beside it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` made absolute, without scheme and host."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_attempt(df: DataFrame, root: str, unit: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a new attempt folder for ``unit``; return its path."""
    path = f"{root}/{unit}/attempt-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, unit: str, attempt: str) -> None:
    """Record ``attempt`` as the finished output of ``unit``."""
    marker = spark.createDataFrame([(unit, attempt, dt.datetime.now())],
                                   "unit string, attempt string, committed_at timestamp")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_commits/{unit}/{uuid.uuid4().hex}")


def committed_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """Every committed unit below ``root`` with its attempt folder, read in one pass.

    Only finished marker writes have visible part files, so a marker cut
    short is never read.
    """
    if not exists(spark, f"{root}/_commits"):
        return {}
    markers = spark.read.parquet(f"{root}/_commits/*/*").groupBy("unit").agg(F.min("attempt").alias("attempt"))
    return {r["unit"]: r["attempt"] for r in markers.collect()}


def committed_attempt(spark: SparkSession, root: str, unit: str) -> str | None:
    """The committed attempt folder of ``unit``, or None when it never finished."""
    base = f"{root}/_commits/{unit}"
    done = [m for m in list_dirs(spark, base) if committed(spark, f"{base}/{m}")]
    if not done:
        return None
    return spark.read.parquet(f"{base}/{done[0]}").first()["attempt"]


def run_once(spark: SparkSession, root: str, unit: str, make: callable,
             partition_by: list[str] | None = None) -> str:
    """Write ``make()`` for ``unit`` unless it is already committed; return the committed folder."""
    done = committed_attempt(spark, root, unit)
    if done is not None:
        return done
    attempt = write_attempt(make(), root, unit, partition_by)
    commit(spark, root, unit, attempt)
    return attempt


def read_committed(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed units below ``root`` read as one table (None when there are none)."""
    attempts = sorted(committed_attempts(spark, root).values())
    return spark.read.parquet(*attempts) if attempts else None
