"""Streaming jobs on small hand-built landings, with restarts between landings."""

import datetime as dt

import pytest

from contrail.schemas import LANDED_LINES
from contrail.streaming import jobs as sj

T0 = dt.datetime(2016, 3, 1, 8)


def flight(date, airport="BOI", airline="QX", delay="12"):
    # Made-up flight lines in the landed layout.
    return (f"{date},{airline},71904,{airport},NV,ICT,KS,0715,4,0932,{delay},0925,0711,"
            f"-97.43,37.65,-97.43,37.65,KS to NV,1")


def drop(spark, folder, name, rows):
    spark.createDataFrame(rows, LANDED_LINES).write.parquet(f"{folder}/{name}")


@pytest.fixture(autouse=True)
def few_state_partitions():
    sj.set_state_partitions(4)
    yield
    sj.set_state_partitions(None)


def test_ingest_restarts_keep_each_line_once(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    drop(spark, land, "p1", [("a", 1, T0, flight("2016/3/1")), ("a", 2, T0, "2016/3/1,QX")])
    sj.finish(sj.start_flight_ingest(sj.landed_line_stream(spark, land), f"{out}/t", f"{out}/q", f"{out}/c"))
    drop(spark, land, "p2", [("b", 1, T0 + dt.timedelta(hours=1), flight("2016/3/1", delay="5"))])
    for _ in range(2):
        sj.finish(sj.start_flight_ingest(sj.landed_line_stream(spark, land), f"{out}/t", f"{out}/q", f"{out}/c"))
    rows = sorted((r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/t").collect())
    assert rows == [("a", 1), ("b", 1)]
    assert [r.reason for r in spark.read.parquet(f"{out}/q").collect()] == ["too_few_fields"]


def test_line_dedup_counts_copies_across_restarts(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    drop(spark, land, "p1", [("a", 1, T0, flight("2016/3/1")), ("a", 2, T0, flight("2016/3/2"))])
    sj.finish(sj.start_line_dedup(sj.landed_line_stream(spark, land), f"{out}/d", f"{out}/s", f"{out}/c"))
    later = T0 + dt.timedelta(days=1)
    drop(spark, land, "p2", [("b", 1, later, flight("2016/3/1")), ("b", 2, later, flight("2016/3/1") + "\r")])
    sj.finish(sj.start_line_dedup(sj.landed_line_stream(spark, land), f"{out}/d", f"{out}/s", f"{out}/c"))
    got = {r.line: (r.first_received_at, r.copies) for r in sj.line_copies(spark, f"{out}/s").collect()}
    assert got == {flight("2016/3/1"): (T0, 3), flight("2016/3/2"): (T0, 1)}
    assert spark.read.parquet(f"{out}/d").count() == 2


def test_days_are_counted_once_after_their_deadline(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    day = dt.date(2016, 3, 1)

    def counts_after(name, rows):
        drop(spark, land, name, rows)
        late, counts = sj.start_daily_counts_late(sj.landed_line_stream(spark, land), f"{out}/n", f"{out}/late", f"{out}/c")
        sj.finish([late, counts])
        kept = [sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in counts.recentProgress if p["stateOperators"]]
        return sorted((r.flight_date, r.n_flights) for r in sj.daily_counts(spark, f"{out}/n").collect()), kept[-1]

    # Made-up lines; one has a mistyped year, another an impossible date.
    rows = [("a", 1, dt.datetime(2016, 3, 2), flight("2016/3/1")), ("a", 2, dt.datetime(2016, 3, 2), flight("2061/3/1")),
            ("a", 3, dt.datetime(2016, 3, 3), flight("2016/3/1")), ("a", 4, dt.datetime(2016, 3, 2), flight("2016/2/30"))]
    assert counts_after("p1", rows) == ([], 2)
    assert counts_after("p2", [("b", 1, dt.datetime(2016, 3, 5, 0, 0), flight("2016/3/1", delay="7"))]) == ([], 2)
    # Several batches later, but on time and within a day of the latest line.
    assert counts_after("p3", [("c", 1, dt.datetime(2016, 3, 4, 23, 59), flight("2016/3/1", delay="8"))]) == ([], 3)
    assert counts_after("p4", [("d", 1, dt.datetime(2016, 3, 6, 1), "")]) == ([(day, 2)], 1)
    assert [r.file_name for r in spark.read.parquet(f"{out}/late").collect()] == ["b"]


def test_waiting_lines_are_found_by_their_key(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    drop(spark, land, "p1", [("a", 1, dt.datetime(2016, 3, 2), flight("2016/3/1"))])
    queries = sj.start_daily_counts_late(sj.landed_line_stream(spark, land), f"{out}/n", f"{out}/late", f"{out}/c")
    sj.finish(queries)
    # Windows that merge would scan the state for each line.
    assert {o["operatorName"] for p in queries[1].recentProgress for o in p["stateOperators"]} == {"stateStoreSave"}


def test_stream_join_pairs_lines_within_bound(spark, tmp_path):
    fl, wl, out = str(tmp_path / "f"), str(tmp_path / "w"), str(tmp_path / "out")
    drop(spark, fl, "p1", [("f", 1, T0, flight("2016/3/1")), ("f", 2, T0, flight("2016/3/1", airport="GEG"))])
    # Made-up weather lines: one within 48 hours, one three days later.
    drop(spark, wl, "p1", [("w", 1, T0 + dt.timedelta(hours=47), "2016/3/1,BOI,0520,-2,0"),
                           ("w", 2, T0 + dt.timedelta(days=3), "2016/3/1,BOI,1740,6,0")])
    sj.finish(sj.start_weather_join(sj.landed_line_stream(spark, fl), sj.landed_line_stream(spark, wl),
                              f"{out}/pairs", f"{out}/c"))
    pairs = spark.read.parquet(f"{out}/pairs").collect()
    assert [(r.airport, r.weather_line) for r in pairs] == [("BOI", "2016/3/1,BOI,0520,-2,0")]


def test_each_hour_is_written_once_after_its_end(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    hour = dt.timedelta(hours=1)

    def hours_after(name, rows):
        drop(spark, land, name, rows)
        query = sj.start_hourly_arrivals(sj.landed_line_stream(spark, land), f"{out}/h", f"{out}/c", disorder="0 seconds")
        sj.finish(query)
        kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        return sorted(tuple(r) for r in sj.hourly_arrivals(spark, f"{out}/h").collect()), kept[-1]

    assert hours_after("p1", [("a", 1, T0, flight("2016/3/1")), ("a", 2, T0 + hour / 2, "")]) == ([], 1)
    first = (T0, 2, 3)
    assert hours_after("p2", [("b", 1, T0 + hour * 0.99, flight("2016/3/1")), ("b", 2, T0 + hour, "")]) == ([first], 1)
    assert hours_after("p3", [("c", 1, T0 + 5 * hour, "")]) == ([first, (T0 + hour, 1, 1)], 1)


def test_lines_that_land_batches_later_count_for_their_hour(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    times = [T0, T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=9), T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(days=3)]
    for i, at in enumerate(times):
        drop(spark, land, f"p{i}", [(f"f{i}", 1, at, "")])
        sj.finish(sj.start_hourly_arrivals(sj.landed_line_stream(spark, land), f"{out}/h", f"{out}/c"))
    assert sorted(tuple(r) for r in sj.hourly_arrivals(spark, f"{out}/h").collect())[0] == (T0, 2, 2)


def test_enrichment_writes_distinct_lines(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    drop(spark, land, "p1", [("a", 1, T0, flight("2016/3/1")), ("a", 2, T0, ""), ("b", 1, T0, flight("2016/3/1")),
                             ("b", 2, T0, flight("2016/3/2"))])
    sj.finish(sj.start_enrichment(sj.landed_line_stream(spark, land), f"{out}/e", f"{out}/c2"))
    lines = sorted(r.value for r in spark.read.text(f"{out}/e").collect())
    assert len(lines) == 2 and all(v.endswith(",1000000000,9ydwnvvxhkwq") for v in lines)


def test_streams_read_text_files(spark, tmp_path):
    land, out = tmp_path / "land", str(tmp_path / "out")
    land.mkdir()
    (land / "a.csv").write_bytes(f"{flight('2016/3/1')}\r\n\n{flight('2016/3/1')}\n".encode())
    sj.finish(sj.start_line_dedup(sj.landed_line_stream(spark, str(land), fmt="text"), f"{out}/d", f"{out}/s", f"{out}/c"))
    assert [(r.line, r.copies) for r in sj.line_copies(spark, f"{out}/s").collect()] == [(flight("2016/3/1"), 2)]


def test_text_files_land_as_numbered_lines(spark, tmp_path):
    land, out = tmp_path / "to land", str(tmp_path / "out")
    # Made-up files: line ends of both kinds, an empty line, Unicode line separators, and none or only a last line feed.
    files = {"2016/a+b %41.csv": "x\r\n\n ü\u2028y \n", "2016/b.csv": "x", "c.csv": "", "d.csv": "\n"}
    for name, text in files.items():
        (land / name).parent.mkdir(parents=True, exist_ok=True)
        (land / name).write_bytes(text.encode())
        for _ in range(2):
            sj.finish(sj.start_text_landing(spark, str(land), f"{out}/t", f"{out}/c"))
    assert sorted((r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{out}/t").collect()) == [
        ("2016/a+b %41.csv", 1, "x\r"), ("2016/a+b %41.csv", 2, ""), ("2016/a+b %41.csv", 3, " ü\u2028y "),
        ("2016/b.csv", 1, "x"), ("d.csv", 1, "")]
