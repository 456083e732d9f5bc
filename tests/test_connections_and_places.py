"""Connections and nearest places against plain searches."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd

from contrail.operators import connections
from contrail.operators.connections import count_connections
from contrail.operators.nearest import EARTH_RADIUS_KM, nearest

FLIGHT = ("flight_date date, departure_airport string, arrival_airport string, departure_schedule int, "
          "arrival_schedule int, departure_delay int, arrival_delay int")


def test_connections_equal_a_search_of_all_pairs(spark):
    # Made-up flights between three airports on two days, some over midnight, some with impossible times.
    rng = random.Random(4)
    clock = lambda: rng.choice([rng.randrange(24) * 100 + rng.randrange(60)] * 12 + [2400, 1270, None])
    rows = [(dt.date(2018, 3, rng.choice([8, 9])), rng.choice("ABC"), rng.choice("ABC"), clock(), clock(),
             rng.randrange(-30, 300), rng.randrange(-30, 300)) for _ in range(400)]
    timed = []
    for day, start, end, leaves, lands, late_out, late_in in rows:
        if all(t is not None and t < 2400 and t % 100 < 60 for t in (leaves, lands)):
            at = lambda t: dt.datetime.combine(day, dt.time(t // 100, t % 100))
            landing = at(lands) + dt.timedelta(days=leaves > lands)
            timed.append((start, end, at(leaves), landing, late_out, late_in))
    minutes = lambda n: dt.timedelta(minutes=n)
    want = {}
    for start, end, _, landing, _, late_in in timed:
        for start2, end2, leaving, _, late_out, _ in timed:
            if start2 == end and end2 != start and minutes(30) <= leaving - landing <= minutes(240):
                n = want.setdefault((end, landing.date()), [0, 0])
                n[0] += 1
                n[1] += leaving + minutes(late_out) < landing + minutes(late_in + 30)
    got = {(r.airport, r.connection_date): [r.n_connections, r.n_missed] for r in count_connections(
        spark.createDataFrame(rows, FLIGHT)).collect()}
    assert got == want and len(want) >= 6
    assert count_connections(spark.createDataFrame([], FLIGHT)).count() == 0


def test_nearest_place_equals_a_search_of_all_places(spark):
    # Made-up positions everywhere on the sphere, the poles, both sides of the date line and two equal places included.
    rng = random.Random(5)
    spot = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    places = [("north", 90.0, 0.0), ("south", -90.0, 50.0), ("west", 1.0, -179.9), ("east", 1.0, 179.9), ("also east", 1.0, 179.9)]
    offered = [(day, name, *at) for day, n in ((1, 2), (2, 60)) for name, *at in places[-n:] + [(f"p{i}", *spot()) for i in range(n)]]
    wanted = [(day, *spot()) for day in (1, 2) for _ in range(60)] + [(2, 1.0, 180.0), (2, -90.0, 0.0), (3, 0.0, 0.0), (2, None, 0.0)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1)))

    got = nearest(spark.createDataFrame(wanted, "day int, latitude double, longitude double"), spark.createDataFrame(
        offered, "day int, name string, latitude double, longitude double"), "day", "name").collect()
    assert len(got) == len(wanted)
    for r in got:
        near = min(((km(r.latitude, r.longitude, lat, lon), name) for day, name, lat, lon in offered if day == r.day),
                   default=None) if r.latitude is not None else None
        assert (r.name is None and r.distance_km is None) if near is None else (r.name == near[1] and abs(r.distance_km - near[0]) < 1e-6)


def test_blocks_are_counted_whole_however_rows_arrive(monkeypatch):
    rng = np.random.default_rng(6)
    # Made-up departures and arrivals of two airports, sorted by airport and block as the operator does it.
    rows = pd.DataFrame({"airport": np.repeat(["A", "B"], 300), "block": np.tile(np.repeat([7, 8, 9], 100), 2), "other": rng.choice(list("CDE"), 600)})
    rows["first"] = rows["block"] * 256 + rng.integers(0, 256, 600)
    rows["day"] = np.where(rng.random(600) < 0.5, 1.0, np.nan)
    rows["last"] = rows["first"] + np.where(rows["day"].notna(), 210, 0)
    rows["at"] = rows["first"] + rng.integers(-30, 300, 600)

    def counted(size, at_once):
        monkeypatch.setattr(connections, "AT_ONCE", at_once)
        parts = connections._count_blocks(8)(rows[i:i + size].reset_index(drop=True) for i in range(0, len(rows), size))
        return pd.concat(parts).groupby(["airport", "day"]).sum().to_dict()

    assert counted(600, 10**6) == counted(7, 20) == counted(130, 1)
    assert all(n > 0 for n in counted(600, 10**6)["n_missed"].values())
