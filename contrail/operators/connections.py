"""Connections between flights at an airport, counted without listing any."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_time

#: Flights that are counted together, to bound memory; more only where a single block has more.
AT_ONCE = 200_000


def _minute(day: str, hhmm: str) -> Column:
    """Minutes since 1970 of a date and an HHmm time."""
    t = clock_time(hhmm)
    return F.unix_date(day).cast("long") * 1440 + F.floor(t / 100) * 60 + t % 100


def _count_between(bits: int, leaving: tuple[np.ndarray, ...], arriving: tuple[np.ndarray, ...]) -> np.ndarray:
    """For each arrival, the departures of its group in its minutes, and how many of them left before its time.

    Departures are (group, minute, time), arrivals (group, first minute, minute after the last, time), with
    minutes from 0 to ``2 ** bits``. The minutes of an arrival are made of a few whole spans of 1, 2, 4 ... minutes,
    in each of which the departures are sorted by time.
    """
    group, minute, at = leaving
    wanted, first, end, until = arriving
    times = np.unique(at)
    rank, before, n = np.searchsorted(times, at), np.searchsorted(times, until), len(times) + 1
    out = np.zeros((2, len(wanted)), np.int64)
    for size in range(bits + 1):
        spans = (1 << (bits - size)) + 1
        keys = np.sort((group * spans + (minute >> size)) * n + rank)
        for odd, span in ((first & 1, first), (end & 1, end - 1)):
            some = np.flatnonzero((odd == 1) & (first < end))
            start = (wanted[some] * spans + span[some]) * n
            none = np.searchsorted(keys, start)
            out[0, some] += np.searchsorted(keys, start + n) - none
            out[1, some] += np.searchsorted(keys, start + before[some]) - none
            if span is first:
                first = first + odd
        first, end = first >> 1, end >> 1
    return out


def _count_blocks(bits: int):
    """Sorted departures and arrivals to connections per airport and day; whole blocks at a time."""
    def count(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        group = np.cumsum(new)
        back = pd.factorize(group * (rows["other"].nunique() + 1) + pd.factorize(rows["other"])[0])[0]
        start = rows["block"].to_numpy() << bits
        first = np.maximum(rows["first"].to_numpy() - start, 0)
        end = np.minimum(rows["last"].to_numpy() - start + 1, 1 << bits)
        at, arrives = rows["at"].to_numpy(), rows["day"].notna().to_numpy()
        every, returning = (_count_between(bits, (key[~arrives], first[~arrives], at[~arrives]),
                                           (key[arrives], first[arrives], end[arrives], at[arrives])) for key in (group, back))
        found = rows.loc[arrives, ["airport", "day"]].assign(n_connections=every[0] - returning[0], n_missed=every[1] - returning[1])
        return found.groupby(["airport", "day"], as_index=False).sum().astype({"day": "int32"})

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, some, size = None, [], 0
        for batch in batches:
            some.append(batch)
            size += len(batch)
            if size >= max(AT_ONCE, 0 if rest is None else len(rest)):
                rows, new = joined([rest, *some])
                last = np.flatnonzero(new)[-1]
                if last:
                    yield count(rows[:last], new[:last])
                rest, some, size = rows[last:], [], 0
        if rest is not None or size:
            yield count(*joined([rest, *some]))

    def joined(parts: list[pd.DataFrame | None]) -> tuple[pd.DataFrame, np.ndarray]:
        rows = pd.concat([p for p in parts if p is not None], ignore_index=True)
        airport, block = pd.factorize(rows["airport"])[0], rows["block"].to_numpy()
        return rows, (np.diff(airport, prepend=-1) != 0) | (np.diff(block, prepend=block[:1] - 1) != 0)

    return of


def count_connections(flights: DataFrame, least: int = 30, most: int = 240) -> DataFrame:
    """Per airport and ``connection_date``: ``n_connections`` and how many of them were missed (``n_missed``).

    A connection leaves ``least`` to ``most`` minutes after the scheduled
    arrival, and not for where the first flight came from. It is missed if
    less than ``least`` minutes were left between the actual times. Its date is
    that of the scheduled arrival. Flights with a null or an impossible time
    are left out, and so are null airports.

    Time is cut into blocks a little longer than the time in which a connection
    leaves. A departure lies in one block and the departures for an arrival in
    two at most, so a flight is sent three times at most. Pairs would grow with the square of
    a block's flights; they are counted from sorted times instead.
    """
    bits = (most - least).bit_length()
    departs, arrives = _minute("flight_date", "departure_schedule"), _minute("flight_date", "arrival_schedule")
    timed = flights.select("departure_airport", "arrival_airport", "departure_delay", "arrival_delay", departs.alias("departs"),
                           (arrives + F.when(departs > arrives, 1440).otherwise(0)).alias("arrives")).dropna()
    leaving = timed.select(
        F.col("departure_airport").alias("airport"), F.shiftright("departs", bits).alias("block"), F.col("arrival_airport").alias("other"),
        F.lit(None).cast("int").alias("day"), (F.col("departs") + F.col("departure_delay")).alias("at"),
        F.col("departs").alias("first"), F.col("departs").alias("last"))
    first, last = F.col("arrives") + least, F.col("arrives") + most
    arriving = timed.select(
        F.col("arrival_airport").alias("airport"), F.explode(F.sequence(F.shiftright(first, bits), F.shiftright(last, bits))).alias("block"),
        F.col("departure_airport").alias("other"), F.floor(F.col("arrives") / 1440).cast("int").alias("day"),
        (F.col("arrives") + F.col("arrival_delay") + least).alias("at"), first.alias("first"), last.alias("last"))
    blocks = leaving.union(arriving).repartition("airport", "block").sortWithinPartitions("airport", "block")
    counted = blocks.mapInPandas(_count_blocks(bits), "airport string, day int, n_connections long, n_missed long")
    return counted.groupBy("airport", F.date_from_unix_date("day").alias("connection_date")).agg(
        F.sum("n_connections").alias("n_connections"), F.sum("n_missed").alias("n_missed")).where("n_connections > 0")
