"""Landed-line parsing, validation and the text jobs on hand-built lines."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.operators import parse
from contrail.plans import airport_report, batches, jobs
from contrail.plans.file_queries import audit_files, duplicate_lines, landing_gaps, late_lines
from contrail.schemas import FLIGHT_COLUMNS, LANDED_LINES
from contrail.sources import storage
from contrail.sources.lines import read_text_lines

HEADER = ("Date,Airline,Airline_code,Arrival_airport,Arrival_state,Departure_Airport,Departure_State,"
          "Departure_actual,Departure_delay,Arrival_actual,Arrival_delay,Arrival_schedule,Departure_schedule,"
          "DC_Longitude,DC_Latitude,Longitude,Latitude,Route,Path_order")


def flight(date, airline="QX", code="71904", arr="BOI", dep="ICT", lat="37.65", delay="12", path="1"):
    # Made-up flight lines in the landed layout.
    return (f"{date},{airline},{code},{arr},NV,{dep},KS,0715,4,0932,{delay},0925,0711,"
            f"-97.43,37.65,-97.43,{lat},KS to NV,{path}")


def landed(spark, lines, start=dt.datetime(2016, 1, 2)):
    rows = [("f1.csv", i + 1, start + dt.timedelta(hours=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_LINES)


@pytest.fixture()
def sample_lines():
    qx = [flight("2018/1/9")] * 2 + [flight("2018/2/20"), flight("2018/4/2")] + [flight("2018/11/30")] * 2
    wj = [flight(d, "WJ", "30127", "GEG", "FAT", "36.8") for d in ["2019/2/7", "2018/6/3", "2019/2/7"]]
    return [HEADER] + qx + wj


def values(df):
    return sorted(r.value for r in df.collect())


def test_median_job_lines(spark, sample_lines):
    out = values(jobs.median_date_lines(landed(spark, sample_lines)))
    assert out == ["QX : 2018/2/20 2018/4/2", "WJ : 2019/2/7"]


def test_daily_counts_and_airline_counts(spark, sample_lines):
    lines = landed(spark, sample_lines + ["", HEADER, flight("2018/1/9") + "\r"])
    assert values(jobs.airline_count_lines(lines)) == ["QX: 4", "WJ: 2"]
    assert "QX 2018/1/9: 1" in values(jobs.daily_count_lines(lines))
    bad = landed(spark, [flight("2018/2/30", "ZZ")])
    assert values(jobs.daily_count_lines(bad)) == ["ZZ : 1"]
    assert values(jobs.median_date_lines(bad)) == []


def test_distinct_and_dedup_jobs_keep_one_header(spark, sample_lines):
    lines = landed(spark, sample_lines + [HEADER, ""])
    distinct = values(jobs.distinct_lines(lines))
    assert len(distinct) == 8 and "" in distinct
    dedup = values(jobs.dedup_flight_lines(lines))
    assert len(dedup) == 7 and HEADER in dedup


def test_dedup_job_keeps_smallest_line(spark):
    lines = landed(spark, [flight("2018/1/9", delay="5"), flight("2018/1/9", delay="12")])
    assert values(jobs.dedup_flight_lines(lines)) == [flight("2018/1/9", delay="12")]


def test_enrich_job(spark, sample_lines):
    out = values(jobs.enrich_lines(landed(spark, sample_lines)))
    assert len(out) == 7
    header = [v for v in out if v.startswith("Date")][0]
    assert header.endswith(",Path_order,GEOHASH_LATITUDE_LONGTITUDE")
    assert ",Arrival_airport-Departure_Airport,Arrival_state,Departure_State," in header
    qx = [v for v in out if v.startswith("2018/1/9,QX")][0]
    assert ",BOI-ICT,NV,KS," in qx and qx.endswith(",1000000000,9ydwnvvxhkwq")
    short = values(jobs.enrich_lines(landed(spark, ["2018/1/9,QX,1,BOI,NV,ICT"])))
    assert short == ["2018/1/9,QX,1,BOI-ICT,NV" + "," * 13 + ","]


def test_join_job(spark, sample_lines):
    # Made-up weather lines: five fields (no wind) under a six-field header.
    weather = ["Date,airport,time,temperature,snow,wind", "2018/1/9,BOI,1630,-4,2.5",
               "2019/2/7,GEG,0410,8,0", "2018/12/1,TUS,1115,61,0"]
    out = values(jobs.join_weather_lines(landed(spark, sample_lines), landed(spark, weather)))
    assert len(out) == 4
    assert out[0].startswith("BOI-2018/1/9\t2018/1/9,QX") and out[0].endswith("\t2018/1/9,BOI,1630,-4,2.5")


def test_joined_lines_take_little_room(spark, tmp_path):
    flights = [flight("2018/1/9", path=str(i)) for i in range(100)]
    weather = [f"2018/1/9,BOI,{i:04},-4,2.5" for i in range(50)]
    for name, lines in (("flights", flights), ("weather", weather)):
        landed(spark, lines).write.parquet(f"{tmp_path}/{name}")
    jobs.run_join_weather(spark, f"{tmp_path}/flights", f"{tmp_path}/weather", f"{tmp_path}/out")
    out = values(spark.read.text(f"{tmp_path}/out"))
    assert out == sorted(f"BOI-2018/1/9\t{f}\t{w}" for f in flights for w in weather)
    assert sum(p.stat().st_size for p in (tmp_path / "out").glob("part-*")) < sum(map(len, out)) / 5


def test_job_fails_if_output_exists(spark, sample_lines):
    src = tempfile.mkdtemp(prefix="contrail-test-in-")
    landed(spark, sample_lines).write.parquet(f"{src}/lines")
    out = tempfile.mkdtemp(prefix="contrail-test-out-")
    jobs.run_daily_counts(spark, f"{src}/lines", f"{out}/counts")
    assert os.path.exists(f"{out}/counts/_SUCCESS")
    with pytest.raises(Exception):
        jobs.run_daily_counts(spark, f"{src}/lines", f"{out}/counts")


def test_parse_flight_fields(spark):
    lines = landed(spark, [flight("2018/01/09", lat="x"), flight("2018/2/30", lat="37.10"),
                           "2018/1/9,QX,1,BOI,NV,ICT,KS,0715,4,0932,12,0925", flight("2018/1/9", path=""),
                           flight("2018/1/9") + "\r", "", HEADER])
    rows = parse.parse_flight_lines(lines).orderBy("line_no").collect()
    assert len(rows) == 5
    assert rows[4].raw == flight("2018/1/9") and rows[4].path_order == "1"
    assert rows[0].flight_date == dt.date(2018, 1, 9) and rows[0].latitude is None
    assert rows[1].flight_date is None and rows[1].latitude == 37.1
    assert rows[2].arrival_delay == 12 and rows[2].route is None and rows[2].latitude is None
    assert rows[3].path_order == "" and rows[3].route == "KS to NV"


def test_flight_validation_reasons(spark):
    lines = landed(spark, [flight("2018/1/9"), flight("2018/1/9", lat="x"), flight("2018/2/30"),
                           flight("2018/1/9", lat="91"), flight("2018/1/9", delay="99999999999"),
                           "2018/1/9,QX,1", flight("2018/1/9") + ",free text"])
    got = [r.reason for r in parse.validate_flight_lines(lines).orderBy("line_no").collect()]
    assert got == [None, "bad_number", "bad_date", "coordinate_out_of_range", "bad_integer", "too_few_fields", None]


def test_weather_lines(spark):
    # Made-up weather lines: five fields, an empty wind, three fields and a header.
    lines = landed(spark, ["2016/1/1,LVV,1015,21,0", "2016/1/1,LVV,1015,21,0,", "2016/1/1,LVV,1015",
                           "Date,airport,time,temperature,snow,wind", "2016/1/1,BEG,1200,-3.9,0,12.5"])
    rows = parse.validate_weather_lines(lines).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, "too_few_fields", None]
    assert rows[0].wind is None and rows[1].wind is None and rows[3].wind == 12.5


def test_audit_late_and_duplicates(spark, sample_lines):
    lines = landed(spark, sample_lines + ["", flight("2018/1/9") + "\r"], start=dt.datetime(2018, 12, 5, 12))
    audit = audit_files(lines).collect()[0]
    assert (audit.n_lines, audit.n_header, audit.n_empty, audit.crlf) == (12, 1, 1, True)
    assert audit.n_valid + audit.n_invalid == 10
    late = late_lines(lines).collect()
    # Every 2018 line (6 QX, 1 WJ, the CR copy) is 5 or more days late; 2019 lines are not.
    assert all(r.lateness_days >= 3 for r in late) and len(late) == 8
    assert min(r.lateness_days for r in late) == 5
    dups = {r.line: r.copies for r in duplicate_lines(lines).collect()}
    assert dups[flight("2018/1/9")] == 3


def test_batch_merges_are_idempotent(spark, sample_lines):
    lines = landed(spark, sample_lines + [flight("2018/1/9", delay="31")], start=dt.datetime(2016, 1, 30))
    state = tempfile.mkdtemp(prefix="contrail-test-state-")
    first = sorted(map(tuple, batches.merge_daily_counts(spark, lines, state, "day").collect()))
    again = sorted(map(tuple, batches.merge_daily_counts(spark, lines, state, "day").collect()))
    assert first == again
    assert dict(((a, d), n) for a, d, n in first)[("QX", dt.date(2018, 1, 9))] == 2
    state2 = tempfile.mkdtemp(prefix="contrail-test-state-")
    merged = batches.merge_flight_upserts(spark, lines, state2, "day")
    row = merged.where("flight_date = DATE'2018-01-09' AND airline_code = '71904'").collect()
    assert len(row) == 1 and row[0].arrival_delay == 31
    again = batches.merge_flight_upserts(spark, lines, state2, "day")
    assert sorted(map(str, merged.collect())) == sorted(map(str, again.collect()))


def test_lines_that_land_later_in_a_period_are_merged(spark, sample_lines):
    start = dt.datetime(2018, 3, 10)
    early = landed(spark, sample_lines[:6], start)
    # The same file with lines that landed ten days later in the same month.
    later = [("f2.csv", i + 1, start + dt.timedelta(days=10), x) for i, x in enumerate([flight("2018/1/9", delay="40"), *sample_lines[6:]])]
    whole = early.union(spark.createDataFrame(later, LANDED_LINES))
    for merge in (batches.merge_daily_counts, batches.merge_flight_upserts):
        state, fresh = (tempfile.mkdtemp(prefix="contrail-test-state-") for _ in range(2))
        merge(spark, early, state, "month")
        got = sorted(map(str, merge(spark, whole, state, "month").collect()))
        assert got == sorted(map(str, merge(spark, whole, fresh, "month").collect()))
        assert got == sorted(map(str, merge(spark, whole, state, "month").collect()))


def test_lines_that_land_with_a_merged_time_are_merged(spark):
    at = dt.datetime(2018, 3, 10)
    # Made-up lines: the second landing has a line received at the first one's last time, the third a new month.
    landings = [[("a.csv", 1, at - dt.timedelta(days=1), flight("2018/3/8")), ("a.csv", 2, at, flight("2018/3/9", delay="20"))],
                [("b.csv", 1, at, flight("2018/3/9", delay="21")), ("b.csv", 2, at, flight("2018/3/8"))],
                [("c.csv", 1, at + dt.timedelta(days=40), flight("2018/3/8", delay="50"))]]
    landed_so_far = [spark.createDataFrame(sum(landings[:n], []), LANDED_LINES) for n in (1, 2, 3)]
    for merge in (batches.merge_daily_counts, batches.merge_flight_upserts, batches.merge_flight_versions):
        state, fresh = (tempfile.mkdtemp(prefix="contrail-test-state-") for _ in range(2))
        for lines in landed_so_far:
            got = sorted(map(str, merge(spark, lines, state, "month").collect()))
        assert got == sorted(map(str, merge(spark, landed_so_far[-1], fresh, "month").collect()))


def test_versions_of_a_flight_follow_each_other_without_gaps(spark):
    day = lambda n: dt.datetime(2018, 3, n)
    sent = [(9, "20"), (10, "20"), (11, "30"), (13, "20"), (14, "20")]
    # Made-up lines of one flight; on the 13th another file says 40, but its name comes first.
    rows = [("f.csv", i + 1, day(n), flight("2018/3/8", delay=d)) for i, (n, d) in enumerate(sent)]
    rows.append(("e.csv", 1, day(13), flight("2018/3/8", delay="40")))
    state = tempfile.mkdtemp(prefix="contrail-test-state-")
    for lines in (rows[:2], rows[:3], rows, rows):
        table = batches.merge_flight_versions(spark, spark.createDataFrame(lines, LANDED_LINES), state, "day")
    got = sorted((r.valid_from, r.valid_to, r.arrival_delay) for r in table.collect())
    assert got == [(day(9), day(11), 20), (day(11), day(13), 30), (day(13), None, 20)]


def test_a_late_line_can_take_back_a_version(spark):
    at = dt.datetime(2018, 3, 10)
    first = [("a.csv", 1, at - dt.timedelta(hours=1), flight("2018/3/8")), ("a.csv", 2, at, flight("2018/3/8", delay="60"))]
    state = tempfile.mkdtemp(prefix="contrail-test-state-")
    assert batches.merge_flight_versions(spark, spark.createDataFrame(first, LANDED_LINES), state).count() == 2
    # A later file of the same time says what was known before, so nothing has changed at all.
    lines = spark.createDataFrame([*first, ("b.csv", 1, at, flight("2018/3/8"))], LANDED_LINES)
    assert [(r.valid_from, r.valid_to) for r in batches.merge_flight_versions(spark, lines, state).collect()] == [(first[0][2], None)]


def test_rerun_of_the_airport_report_replaces_only_its_days(spark, tmp_path):
    at = dt.datetime(2018, 3, 10)
    # Made-up lines of both feeds, each with an invalid one.
    flights = [("f", 1, at, flight("2018/3/8", delay="10")), ("f", 2, at, flight("2018/3/8", delay="10")),
               ("f", 3, at, flight("2018/3/9", delay="-4")), ("f", 4, at, "2018/3/9,QX")]
    weather = [("w", 1, at, "2018/3/8,BOI,0520,-2,1.5"), ("w", 2, at, "2018/3/8,BOI,0920,3,0"), ("w", 3, at, "2018/3/8,BOI")]
    table = lambda rows: spark.createDataFrame(rows, LANDED_LINES)
    out = str(tmp_path)
    airport_report.run_airport_report(table(flights), table(weather), out)
    later = at + dt.timedelta(days=1)
    flights.append(("g", 1, later, flight("2018/3/8", delay="20")))
    airport_report.run_airport_report(table(flights), table(weather), out, received_since=later)
    report = {(r.airport, r.report_date.day): tuple(r)[2:] for r in airport_report.read_airport_report(spark, out).collect()}
    arrival, departure = flight("2018/3/8").split(",")[3], flight("2018/3/8").split(",")[5]
    assert report[arrival, 8][:3] == (2, 0, 15.0) and report[arrival, 9][:3] == (1, 0, -4.0)
    assert report[departure, 8][:3] == (0, 2, None) and report["BOI", 8][3:] == (-2.0, 3.0, 1.5)
    assert len(report) == airport_report.read_airport_report(spark, out).count()
    runs = spark.read.parquet(f"{out}/report").groupBy("run").agg(F.collect_set("report_date").alias("days")).orderBy("run").collect()
    assert [len(r.days) for r in runs] == [2, 1]
    assert sorted((r.feed, r.line_no) for r in airport_report.read_report_quarantine(spark, out).collect()) == [("flights", 4), ("weather", 3)]


def test_landing_gaps_count_hours_outside_all_landings(spark):
    typed = parse.validate_flight_lines(landed(spark, [flight("2018/1/9"), flight("2018/1/9"), flight("2018/1/10")]))
    leaves = typed.first().departure_schedule // 100
    lines = landed(spark, ["", ""], dt.datetime(2018, 1, 10, leaves, 59, 30))
    gaps = landing_gaps(lines, typed.select(*FLIGHT_COLUMNS)).collect()
    assert [tuple(r) for r in gaps] == [(dt.datetime(2018, 1, 9, leaves), 1)]


def test_a_batch_writes_only_its_flight_months(spark):
    start = dt.datetime(2018, 2, 20)
    days = [flight("2018/1/9"), flight("2018/2/9"), flight("2018/2/10")]
    state = tempfile.mkdtemp(prefix="contrail-test-state-")
    later = landed(spark, [flight("2018/2/9", delay="44")], start + dt.timedelta(days=3))
    for merge, table, rows in ((batches.merge_flight_upserts, "flights", 3), (batches.merge_daily_counts, "seen", 3)):
        merge(spark, landed(spark, days, start), state, "day")
        before = set(storage.committed_attempts(spark, f"{state}/{table}").values())
        result = merge(spark, landed(spark, days, start).union(later), state, "day")
        new = set(storage.committed_attempts(spark, f"{state}/{table}").values()) - before
        assert {d for attempt in new for d in storage.list_dirs(spark, attempt)} == {"flight_month=2018-02"}
        assert result.count() == rows


def test_text_files_have_line_numbers_and_carriage_returns(spark, tmp_path):
    # Made-up lines; the small blocks make Spark read each file in several parts.
    files = {n: [HEADER + "\r"] + [flight("2018/1/9", path=str(i)) for i in range(n)] for n in (3, 50)}
    for n, rows in files.items():
        (tmp_path / f"{n}.csv").write_bytes("\n".join(rows).encode() + b"\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for n, rows in files.items():
        assert sorted((r.line_no, r.line) for r in got if r.file_name.endswith(f"/{n}.csv")) == list(enumerate(rows, 1))


def test_strict_parsing_fails_on_invalid_lines(spark):
    good = landed(spark, [HEADER, flight("2018/1/9")])
    assert parse.parse_flight_lines(good, strict=True).count() == 1
    bad = landed(spark, [flight("2018/1/9"), flight("2018/1/9", lat="x")])
    assert parse.parse_flight_lines(bad).count() == 2
    with pytest.raises(Exception, match="invalid line"):
        # Counting reads no parsed column; the check still runs because it is a filter.
        parse.parse_flight_lines(bad, strict=True).count()
    weather = landed(spark, ["2016/1/1,LVV,1015,21,0", "2016/1/1,LVV"])
    with pytest.raises(Exception, match="invalid line"):
        parse.parse_weather_lines(weather, strict=True).count()


def test_classify_and_rewrite_header(spark, sample_lines):
    lines = landed(spark, sample_lines + [HEADER])
    kinds = {r.value: r.is_data for r in parse.classify_lines(lines).collect()}
    assert kinds[HEADER] is False and kinds[flight("2018/1/9")] is True
    assert [r.value for r in jobs.rewrite_headers(lines).collect()] == [
        "Date,Airline,Airline_code,Arrival_airport-Departure_Airport,Arrival_state,Departure_State,"
        "Departure_actual,Departure_delay,Arrival_actual,Arrival_delay,Arrival_schedule,Departure_schedule,"
        "DC_Longitude,DC_Latitude,Longitude,Latitude,Route,Path_order,GEOHASH_LATITUDE_LONGTITUDE"]
