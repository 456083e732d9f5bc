"""Operator behaviour on small hand-built inputs, including awkward rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from contrail.functions.geo import GEOHASH_ALPHABET
from contrail.functions.text import pad_right
from contrail.operators import aggregate, dedup, enrich, graph, joins, sample, sequence
from contrail.plans.flight_queries import add_weather_at_arrival


def bisection_geohash(lat, lon, precision=12):
    """Textbook geohash by halving intervals, longitude first."""
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    bits = []
    for i in range(precision * 5):
        if i % 2 == 0:
            mid = (lo_x + hi_x) / 2
            bits.append(1 if lon >= mid else 0)
            lo_x, hi_x = (mid, hi_x) if lon >= mid else (lo_x, mid)
        else:
            mid = (lo_y + hi_y) / 2
            bits.append(1 if lat >= mid else 0)
            lo_y, hi_y = (mid, hi_y) if lat >= mid else (lo_y, mid)
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[j:j + 5])), 2)] for j in range(0, len(bits), 5))


def geohashes(spark, points, precision=12):
    df = spark.createDataFrame(points, "latitude double, longitude double")
    return [r.geohash for r in enrich.add_geohash(df, precision=precision).collect()]


def test_geohash_known_points(spark):
    points = [(57.64911, 10.40744), (42.6, -5.6), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (-1e-20, -1e-20)]
    assert geohashes(spark, points) == ["u4pruydqqvj8", "ezs42e44yx96", "s00000000000", "zzzzzzzzzzzz",
                                        "000000000000", "7zzzzzzzzzzz"]


def test_geohash_invalid_points_are_null(spark):
    points = [(91.0, 0.0), (0.0, 180.5), (float("nan"), 0.0), (None, 1.0), (1.0, None)]
    assert geohashes(spark, points) == [None] * 5


def test_geohash_matches_bisection_on_edges_and_random_points(spark):
    rng = random.Random(3)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(2000)]
    # Points on and just below cell edges, where rounding could move a cell.
    for _ in range(1000):
        k = rng.randrange(1 << 30)
        lon = -180.0 + k * (360.0 / (1 << 30))
        lat = -90.0 + rng.randrange(1 << 30) * (180.0 / (1 << 30))
        points.append((lat, lon))
        points.append((math.nextafter(lat, -math.inf) if lat > -90 else lat,
                       math.nextafter(lon, -math.inf) if lon > -180 else lon))
    got = geohashes(spark, points)
    want = [bisection_geohash(la, lo) for la, lo in points]
    assert got == want


def test_shorter_geohash_is_prefix(spark):
    points = [(12.5, -33.25), (-45.1, 170.9)]
    full, short = geohashes(spark, points, 12), geohashes(spark, points, 5)
    assert all(f.startswith(s) for f, s in zip(full, short, strict=True))


def test_pad_right(spark):
    df = spark.createDataFrame([("1",), ("10",), ("12345678901",), (None,), ("",)], "v string")
    got = [r.p for r in df.select(pad_right("v", 10).alias("p")).collect()]
    assert got == ["1000000000", "1000000000", "12345678901", None, "0000000000"]


def test_pad_right_measured(spark):
    df = spark.createDataFrame([("1", "ORD-MOB"), ("1", None), (None, "AB")], "v string, m string")
    got = [r.p for r in df.select(pad_right("v", 10, measure="m").alias("p")).collect()]
    assert got == ["1000", None, None]


def test_median_orders_dates_not_text(spark):
    rows = [("YV", dt.date(2015, 12, 8)), ("YV", dt.date(2015, 8, 8)), ("YV", dt.date(2015, 9, 8)),
            ("EV", dt.date(2006, 3, 14)), ("EV", dt.date(2006, 5, 14)), ("EV", dt.date(2006, 7, 14)),
            ("EV", dt.date(2006, 9, 14)), ("ZZ", None), (None, dt.date(2001, 1, 1))]
    df = spark.createDataFrame(rows, "airline string, d date")
    got = {r.airline: (r.n, r.median_lo, r.median_hi) for r in aggregate.median_per_key(df, ["airline"], "d").collect()}
    assert got == {"YV": (3, dt.date(2015, 9, 8), dt.date(2015, 9, 8)),
                   "EV": (4, dt.date(2006, 5, 14), dt.date(2006, 7, 14)),
                   None: (1, dt.date(2001, 1, 1), dt.date(2001, 1, 1))}


def test_collect_sorted_keeps_repeats_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", None)], "k string, v int")
    got = {r.k: (r.n, r.values) for r in aggregate.collect_sorted_per_key(df, ["k"], "v").collect()}
    assert got == {"a": (3, [1, 3, 3]), "b": (0, [])}


@pytest.mark.parametrize("block_size", [1 << 16, 2])
def test_balanced_split(spark, block_size):
    seqs = {1: [1, 1, 1, 2, 1], 2: [2, 1, 1, 2, 1], 3: [0, 0], 4: [1, -1], 5: [0], 6: [None, None]}
    rows = [(k, i + 1, v) for k, vs in seqs.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "seq_id long, pos int, value long")
    got = {r.seq_id: (r.n, r.can_split, r.split_after)
           for r in sequence.balanced_split(df, ["seq_id"], ["pos"], "value", block_size=block_size).collect()}
    assert got == {1: (5, True, 3), 2: (5, False, None), 3: (2, True, 1), 4: (2, False, None),
                   5: (1, False, None), 6: (2, True, 1)}


def test_sum_per_key_counts_null_as_zero(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5), (2, None)], "k long, v long")
    got = {r.k: r.total for r in aggregate.sum_per_key(df, ["k"], "v").collect()}
    assert got == {1: 0, 2: 5}


def test_order_by_key_list(spark):
    df = spark.createDataFrame([("b",), ("z",), ("a",), ("b",), (None,)], "key_col string")
    lists = spark.createDataFrame([(["a", "b", "a"],)], "keys array<string>")
    ranks = sequence.key_list_ranks(lists)
    got = [(r.key_col, r.key_rank) for r in sequence.order_by_key_list(df, "key_col", ranks).collect()]
    assert got[:3] == [("a", 1), ("b", 2), ("b", 2)]
    assert sorted(got[3:], key=str) == sorted([("z", None), (None, None)], key=str)


def test_first_per_key_orders_nulls_last_and_nan_high(spark):
    rows = [("k", 30, 1.0), ("k", 5, 2.0), ("k", None, 0.0), ("m", 1, float("nan")), ("m", 1, 3.0)]
    df = spark.createDataFrame(rows, "key string, delay int, x double")
    got = {r.key: (r.delay, r.x) for r in dedup.first_per_key(df, ["key"], ["delay", "x"]).collect()}
    assert got == {"k": (5, 2.0), "m": (1, 3.0)}


def test_distinct_by_key_treats_null_as_a_key(spark):
    rows = [(None, "a", 2), (None, "a", 1), ("x", "a", 3)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, v int")
    got = sorted((r.k1 or "", r.v) for r in dedup.distinct_by_key(df, ["k1", "k2"]).collect())
    assert got == [("", 1), ("x", 3)]


def test_inner_join_multiplies_and_ignores_null_keys(spark):
    f = spark.createDataFrame([("ORD", 1), ("ORD", 2), (None, 3)], "a string, f int")
    w = spark.createDataFrame([("ORD", 10), ("ORD", 11), ("ORD", 12), (None, 13)], "b string, w int")
    assert joins.inner_join(f, w, ["a"], ["b"]).count() == 6
    sizes = joins.join_pair_counts(f, w, ["a"], ["b"], "a").collect()
    assert [(r.a, r.n_left_matched, r.n_pairs) for r in sizes] == [("ORD", 2, 6)]


def test_cogroup_keeps_null_keys_per_side(spark):
    f = spark.createDataFrame([("ORD", "EV"), (None, "YV")], "a string, airline string")
    w = spark.createDataFrame([("ORD", 1), (None, 2), ("SEC", 3)], "b string, t int")
    out = joins.cogroup_summary(f, w, ["a"], ["b"], ["airport"], "airline", "t",
                                ("n_flights", "airlines"), ("n_weather", "obs_times")).collect()
    got = sorted((r.airport or "", r.n_flights, r.n_weather, tuple(r.airlines), tuple(r.obs_times)) for r in out)
    assert got == [("", 0, 1, (), (2,)), ("", 1, 0, ("YV",), ()), ("ORD", 1, 1, ("EV",), (1,)),
                   ("SEC", 0, 1, (), (3,))]


def test_anti_join_keeps_null_keys(spark):
    f = spark.createDataFrame([("ORD",), (None,), ("SLC",)], "a string")
    w = spark.createDataFrame([("ORD",)], "b string")
    got = sorted(str(r.a) for r in joins.anti_join(f, w, ["a"], ["b"]).collect())
    assert got == ["None", "SLC"]


def test_stratified_sample_is_repeatable_and_covers_strata(spark):
    rows = [("big", i) for i in range(5000)] + [("small", 1), (None, 2)]
    df = spark.createDataFrame(rows, "s string, v int")
    a = sample.stratified_sample(df, ["s"], 0.01, 42)
    b = sample.stratified_sample(df.repartition(7), ["s"], 0.01, 42)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    assert counts["small"] == 1 and counts[None] == 1
    assert abs(counts["big"] - 50) <= 3 * math.sqrt(50) + 1


def test_graph_algorithms_on_a_small_network(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("D", "E"), ("C", "D")], "src string, dst string")
    verts = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",), ("F",)], "id string")
    comps = {r.id: r.label for r in graph.connected_components(verts, edges).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "A", "F": "F"}
    src = spark.createDataFrame([("B",)], "id string")
    hops = {r.id: r.hops for r in graph.bfs_hops(edges, src).collect()}
    assert hops == {"B": 0, "C": 1, "A": 2, "D": 2, "E": 3}
    weighted = edges.withColumn("w", F.lit(1).cast("long"))
    ranks = {r.id: r.rank for r in graph.pagerank(verts, weighted, "w").collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-6
    assert ranks["E"] > ranks["F"]


def test_weather_at_arrival_looks_back_24_hours(spark):
    day = dt.date(2018, 3, 8)
    # Made-up flights: due 09:25; due 00:10 the day after; at an impossible time; at an airport without readings.
    flights = spark.createDataFrame([(day, "BOI", 711, 925), (day, "BOI", 2330, 10), (day, "BOI", 711, 1270), (day, None, 711, 925)],
                                    "flight_date date, arrival_airport string, departure_schedule int, arrival_schedule int")
    earlier = day - dt.timedelta(days=1)
    readings = [(earlier, "BOI", 925, 5.0), (earlier, "BOI", 924, 4.0), (day, "BOI", 926, 7.0), (day, "BOI", 926, 6.0), (day, "GEG", 900, 1.0)]
    weather = spark.createDataFrame([(*r, None, None) for r in readings],
                                    "weather_date date, airport string, obs_time int, temperature double, snow double, wind double")
    got = add_weather_at_arrival(flights, weather).orderBy("arrival_schedule", F.desc("arrival_airport")).collect()
    assert [(r.reading_at, r.temperature) for r in got] == [
        (dt.datetime(2018, 3, 8, 9, 26), 6.0), (dt.datetime(2018, 3, 7, 9, 25), 5.0), (None, None), (None, None)]
