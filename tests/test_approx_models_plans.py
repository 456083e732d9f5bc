"""Approximate queries against exact bounds, held-out model quality, and plan shape."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from contrail.plans import flight_queries, jobs, reference_sql
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def _values(con, sql, key):
    return sorted(v[0] for v in con.execute(sql, [key]).fetchall())


def test_quantiles_within_rank_error(spark, sf_small, con):
    for r in flight_queries.approx_arrival_delay_quantiles(spark, sf_small).collect():
        vals = _values(con, "SELECT arrival_delay FROM flight_records WHERE airline IS NOT DISTINCT FROM ? "
                            "AND arrival_delay IS NOT NULL", r.airline)
        n = len(vals)
        assert n == r.n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_median_date_within_rank_error(spark, sf_small, con):
    for r in flight_queries.approx_median_date_per_airline(spark, sf_small).collect():
        vals = _values(con, "SELECT flight_date FROM flight_records WHERE airline IS NOT DISTINCT FROM ? "
                            "AND flight_date IS NOT NULL", r.airline)
        n = len(vals)
        assert n == r.n
        assert sum(x < r.median_approx for x in vals) <= n / 2 + 0.01 * n
        assert sum(x <= r.median_approx for x in vals) >= n / 2 - 0.01 * n


def test_top_airports(spark, sf_small, con):
    counts = dict(con.execute("SELECT arrival_airport, count(*) FROM flight_records "
                              "WHERE arrival_airport IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = flight_queries.approx_top_arrival_airports(spark, sf_small).collect()
    assert len(got) == 10
    for r in got:
        assert counts[r.arrival_airport] >= c10 - 0.002 * total
        assert abs(r.est_count - counts[r.arrival_airport]) <= 0.001 * total
    names = {r.arrival_airport for r in got}
    assert all(a in names for a, c in counts.items() if c > c10 + 0.002 * total)


def test_sample_per_airline(spark, sf_small, con):
    pop = dict(con.execute(f"SELECT airline, count(*) FROM ({reference_sql('distinct_rows')}) GROUP BY 1").fetchall())
    s = flight_queries.sample_flights_per_airline(spark, sf_small)
    got = {r.airline: r["count"] for r in s.groupBy("airline").count().collect()}
    for airline, m in pop.items():
        k = got.get(airline, 0)
        assert k >= 1 and abs(k - 0.01 * m) <= 3 * math.sqrt(0.01 * m) + 1
    assert s.count() == s.distinct().count()
    again = flight_queries.sample_flights_per_airline(spark, sf_small)
    assert sorted(map(str, s.collect())) == sorted(map(str, again.collect()))


def test_pagerank_solves_the_equation(spark, sf_small, con):
    import numpy as np
    edges = con.execute("SELECT departure_airport, arrival_airport, count(*) FROM flight_records "
                        "WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL "
                        "AND departure_airport <> arrival_airport GROUP BY 1, 2").fetchall()
    verts = sorted(r[0] for r in con.execute(
        "SELECT departure_airport FROM flight_records WHERE departure_airport IS NOT NULL UNION "
        "SELECT arrival_airport FROM flight_records WHERE arrival_airport IS NOT NULL").fetchall())
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    m = np.array([w[i] / out[i] if out[i] > 0 else np.full(n, 1.0 / n) for i in range(n)])
    want = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    got = {r.airport: r.rank for r in flight_queries.airport_rank(spark, sf_small).collect()}
    assert set(got) == set(verts)
    assert max(abs(got[v] - want[idx[v]]) / want[idx[v]] for v in verts) < 1e-4


def test_delay_models_beat_baselines_on_held_out_rows(spark, sf_small):
    reg = flight_queries.arrival_delay_model(spark, sf_small).where("split = 'test' AND arrival_delay IS NOT NULL")
    m = reg.agg(F.sqrt(F.avg((F.col("arrival_delay") - F.col("predicted_delay")) ** 2)).alias("rmse"),
                F.stddev_pop("arrival_delay").alias("sd")).first()
    assert m.rmse < 0.5 * m.sd
    clf = (flight_queries.delayed_flight_classifier(spark, sf_small)
           .where("split = 'test' AND arrival_delay IS NOT NULL").withColumn("label", F.col("delayed").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_delayed", labelCol="label").evaluate(clf)
    assert auc > 0.8


def test_location_clusters_cover_every_departure_airport(spark, sf_small, con):
    got = flight_queries.airport_location_clusters(spark, sf_small).collect()
    airports = {r[0] for r in con.execute("SELECT DISTINCT departure_airport FROM flight_records "
                                          "WHERE departure_airport IS NOT NULL AND dc_latitude BETWEEN -90 AND 90 "
                                          "AND dc_longitude BETWEEN -180 AND 180").fetchall()}
    assert {r.airport for r in got} == airports
    assert len({r.cluster for r in got}) > 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["flights_per_airline_day", "median_date_per_airline", "join_flights_weather",
                                  "cogroup_flights_weather", "balanced_split_per_key", "add_geohash",
                                  "distinct_by_key", "join_pairs_per_airport", "composite_keys"])
def test_plans_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(flight_queries, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    df = flight_queries.composite_keys(spark, sf_small)
    schema = [line for line in _plan(df).splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(schema)
    assert "departure_delay" not in text and "latitude" not in text


def test_enrichment_plan_is_one_shuffle(spark, sf_small):
    from contrail.sources import tables
    plan = _plan(jobs.enrich_lines(tables.flight_files(spark, sf_small)))
    assert plan.count("Exchange hashpartitioning") == 1
