"""Queries over the typed flight, weather, sequence and key-list tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from contrail.functions.clock import at_clock_time, clock_time
from contrail.functions.text import airport_day_key, day_label, flight_key_text, pad_right, pair
from contrail.operators import aggregate, asof, dedup, enrich, graph, joins, models, sample, sequence
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_JOIN_KEY, FLIGHT_KEY, WEATHER_COLUMNS, WEATHER_JOIN_KEY, WEATHER_KEY
from contrail.session import scratch_path
from contrail.sources import tables


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir).select(*FLIGHT_COLUMNS)


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.weather_obs(spark, data_dir).select(*WEATHER_COLUMNS)


# --- duplicate removal -------------------------------------------------------

def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each identical flight row."""
    return dedup.distinct_rows(_flights(spark, data_dir))


def distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flight per (flight_date, airline_code, route): the first by the other columns."""
    return dedup.distinct_by_key(_flights(spark, data_dir), FLIGHT_KEY)


def distinct_weather_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather reading per (airport, date, time): the lowest temperature, snow, wind."""
    w = _weather(spark, data_dir)
    return dedup.first_per_key(w, WEATHER_KEY, ["temperature", "snow", "wind"]).select(*WEATHER_COLUMNS)


def key_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight keys carrying two or more different rows, with row and variant counts."""
    variants = _flights(spark, data_dir).groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    per_key = variants.groupBy(*FLIGHT_KEY).agg(F.sum("__c").alias("n_rows"),
                                                F.count(F.lit(1)).alias("n_variants"))
    return per_key.where(F.col("n_variants") >= 2)


# --- counts -----------------------------------------------------------------

def flights_per_airline_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights per airline and flight date."""
    distinct = dedup.distinct_rows(_flights(spark, data_dir))
    return aggregate.count_per_key(distinct, ["airline", "flight_date"], "n_flights")


def flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights per airline."""
    distinct = dedup.distinct_rows(_flights(spark, data_dir))
    return aggregate.count_per_key(distinct, ["airline"], "n_flights")


def flights_per_airport_pair_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights per 'arrival-departure' pair and flight date."""
    distinct = dedup.distinct_rows(_flights(spark, data_dir))
    paired = distinct.select(pair("arrival_airport", "departure_airport").alias("airport_pair"), "flight_date")
    return aggregate.count_per_key(paired, ["airport_pair", "flight_date"], "n_flights")


def flights_per_geohash_cell(spark: SparkSession, data_dir: str, precision: int = 5) -> DataFrame:
    """Distinct flights per geohash cell (5 characters by default)."""
    distinct = dedup.distinct_rows(_flights(spark, data_dir))
    cells = enrich.add_geohash(distinct.select("latitude", "longitude"), precision=precision, name="cell")
    return aggregate.count_per_key(cells, ["cell"], "n_flights")


# --- collections and medians -------------------------------------------------

def collect_dates_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight date of each airline, sorted, copies included."""
    out = aggregate.collect_sorted_per_key(_flights(spark, data_dir), ["airline"], "flight_date", "dates")
    return out.select("airline", F.col("n").cast("int").alias("n"), "dates")


def median_date_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower and upper middle flight date of each airline."""
    return aggregate.median_per_key(_flights(spark, data_dir), ["airline"], "flight_date")


def median_date_per_arrival_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower and upper middle flight date of each arrival airport."""
    return aggregate.median_per_key(_flights(spark, data_dir), ["arrival_airport"], "flight_date")


# --- joins ------------------------------------------------------------------

def join_flights_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight paired with every observation at its arrival airport on its date."""
    return joins.inner_join(_flights(spark, data_dir), _weather(spark, data_dir),
                            FLIGHT_JOIN_KEY, WEATHER_JOIN_KEY)


def cogroup_flights_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (airport, date) on either side: both sides' sizes, airlines and observation times."""
    return joins.cogroup_summary(_flights(spark, data_dir), _weather(spark, data_dir),
                                 FLIGHT_JOIN_KEY, WEATHER_JOIN_KEY, ["airport", "flight_date"],
                                 "airline", "obs_time", ("n_flights", "airlines"), ("n_weather", "obs_times"))


def flights_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with no observation at their arrival airport on their date."""
    return joins.anti_join(_flights(spark, data_dir), _weather(spark, data_dir), FLIGHT_JOIN_KEY, WEATHER_JOIN_KEY)


def weather_without_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations at an airport and date where no flight arrived."""
    return joins.anti_join(_weather(spark, data_dir), _flights(spark, data_dir), WEATHER_JOIN_KEY, FLIGHT_JOIN_KEY)


def join_pairs_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched flights and flight-weather pairs per arrival airport, without building the pairs."""
    out = joins.join_pair_counts(_flights(spark, data_dir), _weather(spark, data_dir),
                                 FLIGHT_JOIN_KEY, WEATHER_JOIN_KEY, "arrival_airport")
    return out.select(F.col("arrival_airport").alias("airport"),
                      F.col("n_left_matched").alias("n_flights_matched"), "n_pairs")


# --- sequences and key lists ------------------------------------------------

def _key_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return tables.key_orders(spark, data_dir).where(F.col("list_name") == F.lit(list_name)).select("keys")


def order_by_key_list(spark: SparkSession, data_dir: str, list_name: str = "arrival_priority") -> DataFrame:
    """Flights' arrival airports ordered by their position in a priority list."""
    ranks = sequence.key_list_ranks(_key_list(spark, data_dir, list_name))
    flights = tables.flight_records(spark, data_dir).select("arrival_airport")
    ordered = sequence.order_by_key_list(flights, "arrival_airport", ranks)
    return ordered.select("arrival_airport", "key_rank")


def project_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """(airline, flight_date, 1) per flight: the keyed pairs the counting jobs group."""
    f = tables.flight_records(spark, data_dir)
    return f.select("airline", "flight_date", F.lit(1).alias("one"))


def sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit total of each integer sequence, nulls as 0."""
    return aggregate.sum_per_key(tables.int_sequences(spark, data_dir), ["seq_id"], "value")


def balanced_split_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and where each sequence splits into two runs of equal sum."""
    return sequence.balanced_split(tables.int_sequences(spark, data_dir), ["seq_id"], ["pos"], "value")


# --- enrichment -------------------------------------------------------------

def merge_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival airport replaced by 'arrival-departure'; departure airport dropped."""
    return enrich.merge_columns(_flights(spark, data_dir), "arrival_airport", "departure_airport", "airport_pair")


def pad_path_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path order padded on the right with zeros to ten characters."""
    f = tables.flight_records(spark, data_dir)
    return f.select("path_order", pad_right("path_order", 10).alias("padded"))


def pad_path_order_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path order followed by ten minus the airport pair's length zeros."""
    f = tables.flight_records(spark, data_dir)
    p = pair("arrival_airport", "departure_airport")
    return f.select("path_order", p.alias("airport_pair"),
                    pad_right("path_order", 10, measure=p).alias("padded"))


def _distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir).select("latitude", "longitude").distinct()


def add_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight coordinate pair with its 12-character geohash."""
    return enrich.add_geohash(_distinct_points(spark, data_dir), precision=12)


def add_geohash_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight coordinate pair with the first 11 geohash characters."""
    return enrich.add_geohash(_distinct_points(spark, data_dir), precision=11)


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four text keys: airline-day label, join key, dedup key with and without commas."""
    f = tables.flight_records(spark, data_dir)
    return f.select(day_label("airline", "flight_date").alias("count_key"),
                    airport_day_key("arrival_airport", "flight_date").alias("join_key"),
                    flight_key_text("flight_date", "airline_code", "route", ",").alias("dedup_key"),
                    flight_key_text("flight_date", "airline_code", "route", "").alias("dedup_key_plain"))


def enriched_flight_records(flights: DataFrame) -> DataFrame:
    """One enriched row per flight key: airport pair, padded path order, geohash."""
    one = dedup.distinct_by_key(flights.select(*FLIGHT_COLUMNS), FLIGHT_KEY)
    merged = enrich.merge_columns(one, "arrival_airport", "departure_airport", "airport_pair")
    padded = enrich.pad_column(merged, "path_order", 10)
    return enrich.add_geohash(padded, precision=12)


def write_enriched_flight_records(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write the enriched flight table as Parquet into a new folder."""
    enriched_flight_records(tables.flight_records(spark, data_dir)).write.mode("errorifexists").parquet(output_path)


def enrich_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flight table (one row per key), written as Parquet and read back."""
    out = scratch_path(spark, "enrich_flight_records")
    write_enriched_flight_records(spark, data_dir, out)
    return spark.read.parquet(out)


# --- approximate aggregates and sampling -----------------------------------------

def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str,
                                   relative_error: float = 0.001) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival delay per airline."""
    return aggregate.approx_quantiles_per_key(_flights(spark, data_dir), ["airline"], "arrival_delay",
                                              [0.5, 0.9, 0.99], ["p50", "p90", "p99"], relative_error)


def approx_median_date_per_airline(spark: SparkSession, data_dir: str,
                                   relative_error: float = 0.001) -> DataFrame:
    """Approximate middle flight date per airline in one pass."""
    return aggregate.approx_quantiles_per_key(_flights(spark, data_dir), ["airline"], "flight_date",
                                              [0.5], ["median_approx"], relative_error)


def approx_distinct_flights_per_airline(spark: SparkSession, data_dir: str,
                                        relative_sd: float = 0.01) -> DataFrame:
    """Row count and an estimate of distinct flight rows per airline."""
    f = _flights(spark, data_dir)
    return aggregate.approx_distinct_per_key(f, ["airline"], F.struct(*FLIGHT_COLUMNS), relative_sd)


def approx_top_arrival_airports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest arrival airports with their flight counts."""
    return aggregate.top_counts(tables.flight_records(spark, data_dir), "arrival_airport", k, "est_count")


def sample_flights_per_airline(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 20160101) -> DataFrame:
    """A repeatable 1% sample of distinct flights, at least one per airline."""
    distinct = dedup.distinct_rows(_flights(spark, data_dir))
    return sample.stratified_sample(distinct, ["airline"], fraction, seed)


# --- airport network -----------------------------------------------------------

def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with the smallest airport code of its connected network."""
    f = tables.flight_records(spark, data_dir).select("departure_airport", "arrival_airport")
    comps = graph.connected_components(graph.airport_vertices(f), graph.directed_edges(f))
    return comps.select(F.col("id").alias("airport"), F.col("label").alias("component"))


def hops_from_hub(spark: SparkSession, data_dir: str, list_name: str = "arrival_priority") -> DataFrame:
    """Fewest flight legs from the first airport of a priority list to each airport."""
    f = tables.flight_records(spark, data_dir).select("departure_airport", "arrival_airport")
    source = _key_list(spark, data_dir, list_name).select(F.get("keys", 0).alias("id"))
    hops = graph.bfs_hops(graph.directed_edges(f), source)
    return hops.select(F.col("id").alias("airport"), F.col("hops").cast("int").alias("hops"))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports in the flight network weighted by flight count."""
    f = tables.flight_records(spark, data_dir).select("departure_airport", "arrival_airport")
    ranks = graph.pagerank(graph.airport_vertices(f), graph.directed_edges(f, weight="w"), "w")
    return ranks.select(F.col("id").alias("airport"), "rank")


# --- learned models ----------------------------------------------------------

def _features_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = models.flight_features(_flights(spark, data_dir), _weather(spark, data_dir))
    return feats.withColumn("split", models.holdout_split(FLIGHT_KEY + ["airline", "arrival_airport"]))


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay per flight from a model trained on the 'train' split.

    Returns every flight with its key, recorded delay, prediction and split,
    so held-out accuracy can be measured on the 'test' rows.
    """
    feats = _features_with_split(spark, data_dir).persist()
    try:
        model = models.fit_delay_regressor(feats.where(F.col("split") == "train"))
    finally:
        feats.unpersist()
    scored = models.score(model, feats)
    return scored.select(*FLIGHT_KEY, "airline", "arrival_airport", "arrival_delay",
                         F.col("prediction").alias("predicted_delay"), "split")


def delayed_flight_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each flight arrives 15 or more minutes late, from a model trained on 'train'."""
    feats = _features_with_split(spark, data_dir).persist()
    try:
        model = models.fit_delay_classifier(feats.where(F.col("split") == "train"))
    finally:
        feats.unpersist()
    scored = models.score(model, feats)
    return scored.select(*FLIGHT_KEY, "airline", "arrival_airport", "arrival_delay",
                         (F.col("arrival_delay") >= models.DELAY_THRESHOLD).alias("delayed"),
                         F.get(vector_to_array("probability"), 1).alias("p_delayed"),
                         (F.col("prediction") == 1.0).alias("predicted_delayed"), "split")


def airport_location_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Departure airports grouped into ``k`` regional clusters by their coordinates."""
    points = models.departure_points(tables.flight_records(spark, data_dir))
    clustered = models.cluster_points(points, k)
    return clustered.select(F.col("departure_airport").alias("airport"), "latitude", "longitude",
                            "n_departures", F.col("cluster").cast("int").alias("cluster"))


# --- punctuality reports ---------------------------------------------------------

ON_TIME_MINUTES = 15


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per route and month over distinct flights.

    Per (route, month of flight date): flights, flights with a recorded
    arrival delay, their mean delay, the share under 15 minutes late, and
    the worst delay.
    """
    distinct = dedup.distinct_rows(_flights(spark, data_dir))
    month = F.date_trunc("month", "flight_date").cast("date").alias("month")
    d = F.col("arrival_delay")
    return distinct.groupBy("route", month).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(d).alias("n_with_delay"),
        F.avg(d).alias("mean_arrival_delay"),
        F.try_divide(F.sum(F.when(d < ON_TIME_MINUTES, 1).otherwise(0)), F.count(d)).alias("on_time_share"),
        F.max(d).alias("max_arrival_delay"))


SNOW_BANDS = [(0.0, "none"), (5.0, "light")]


def weather_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay by the day's deepest snow at the arrival airport.

    Copies of a flight are dropped and weather is reduced to one row per
    (airport, date) before the join, so every flight is counted once. Bands: 'none' (0), 'light' (up to 5),
    'heavy' (over 5) and 'unknown' (no reading).
    """
    flights = dedup.distinct_rows(_flights(spark, data_dir).where(F.col("arrival_delay").isNotNull()))
    snow = models.weather_by_day(_weather(spark, data_dir)).select("airport", "weather_date", "snow")
    joined = flights.join(snow, (flights["arrival_airport"] == snow["airport"])
                          & (flights["flight_date"] == snow["weather_date"]), "left")
    s = F.col("snow")
    band = (F.when(s.isNull(), "unknown").when(s <= SNOW_BANDS[0][0], SNOW_BANDS[0][1])
            .when(s <= SNOW_BANDS[1][0], SNOW_BANDS[1][1]).otherwise("heavy"))
    d = F.col("arrival_delay")
    return joined.groupBy(band.alias("snow_band")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(d).alias("mean_arrival_delay"),
        (F.sum(F.when(d >= ON_TIME_MINUTES, 1).otherwise(0)) / F.count(F.lit(1))).alias("delayed_share"))


def airline_daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of each airline over the seven days that end on each of its flight dates."""
    return aggregate.trailing_days_mean(dedup.distinct_rows(_flights(spark, data_dir)), ["airline"], "flight_date",
                                        "arrival_delay", 7, "n_delays_7d", "mean_delay_7d")


# --- weather at the time of arrival ---------------------------------------------

def add_weather_at_arrival(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Every flight with the last reading at its arrival airport before it was due.

    A flight is due at its scheduled arrival: on its flight date, or the day
    after if it was to leave later in the day than it was to arrive. Readings
    older than 24 hours don't count.
    """
    overnight = F.coalesce(clock_time("departure_schedule") > clock_time("arrival_schedule"), F.lit(False))
    due_day = F.date_add("flight_date", F.when(overnight, 1).otherwise(0))
    due = flights.withColumn("__due", at_clock_time(due_day, "arrival_schedule"))
    taken = weather.withColumn("reading_at", at_clock_time("weather_date", "obs_time"))
    return asof.latest_within_a_day(due, taken, "arrival_airport", "airport", "__due", "reading_at",
                                    ["temperature", "snow", "wind"]).drop("__due")


def weather_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight, copies included, with the weather reading that was current when it was due."""
    return add_weather_at_arrival(_flights(spark, data_dir), _weather(spark, data_dir))


def suspect_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose temperature is implausible for their airport and calendar month."""
    readings = dedup.distinct_rows(_weather(spark, data_dir)).where(
        "airport is not null and weather_date is not null and abs(temperature) < double('infinity')")
    monthly = readings.withColumn("__month", F.month("weather_date"))
    found = aggregate.outliers(monthly, ["airport", "__month"], "temperature", 5, 10, 1.0, "normal_temperature", "spread")
    return found.select(*WEATHER_COLUMNS, "normal_temperature", "spread")


# --- runs of late departures ------------------------------------------------------

def late_runs(flights: DataFrame, late_minutes: int = 15, apart_minutes: int = 60) -> DataFrame:
    """Unbroken runs of late departures per airport: each leaves at most ``apart_minutes`` after the one before.

    Departures are first summed per airport and minute, so that runs are made
    of minutes, however many flights a busy airport has.
    """
    left = at_clock_time("flight_date", "departure_schedule") + F.make_dt_interval(mins="departure_delay")
    late = flights.where(F.col("departure_delay") >= late_minutes).select("departure_airport", left.alias("__left"), "departure_delay")
    minutes = late.where("departure_airport is not null and __left is not null").groupBy("departure_airport", "__left").agg(
        F.count(F.lit(1)).alias("n_late"), F.max("departure_delay").alias("max_delay"))
    # Flights leave at whole minutes, and a session ends just before its gap is over.
    run = F.session_window("__left", f"{apart_minutes + 1} minutes")
    return minutes.groupBy("departure_airport", run).agg(
        F.min("__left").alias("started_at"), F.max("__left").alias("ended_at"), F.sum("n_late").alias("n_late"),
        F.max("max_delay").alias("max_delay")).drop("session_window")


def late_departure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which an airport's flights kept leaving 15 or more minutes late."""
    return late_runs(dedup.distinct_rows(_flights(spark, data_dir)))
