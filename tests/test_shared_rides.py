"""Shared rides against a plain search over all trips in order of time."""

from __future__ import annotations

import datetime as dt
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from statline.functions.geo import EARTH_RADIUS_KM
from statline.plans import shared_rides
from statline.plans.trips import clean_trips
from statline.sources.tables import read_table


def _km(p, q):
    (a, b), (c, d) = (tuple(map(radians, x)) for x in (p, q))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))


def _plain(rows):
    trips = sorted((r.pickup_datetime, r.trip_id, r.passenger_count, (r.pickup_latitude, r.pickup_longitude), (r.dropoff_latitude, r.dropoff_longitude)) for r in rows)
    pairs = []
    for i, (time, a, n, start, end) in enumerate(trips):
        for later, b, m, start_b, end_b in trips[i + 1:]:
            if (later - time).total_seconds() > 600:
                break
            if n + m <= 6 and _km(start, start_b) <= 1:
                route = _km(start, start_b) + min(_km(start_b, end), _km(start_b, end_b)) + _km(end, end_b)
                saved = _km(start, end) + _km(start_b, end_b) - route
                if saved > 0:
                    pairs.append((-saved, a, b, (later - time).total_seconds()))
    used, taken = set(), {}
    for saved, a, b, gap in sorted(pairs):
        if not {a, b} & used:
            used |= {a, b}
            taken[a, b] = (gap, -saved)
    return taken


@pytest.mark.parametrize("same_day", [False, True])
def test_shared_rides_equal_a_plain_search(spark, sf001, same_day):
    trips = clean_trips(read_table(spark, sf001, "taxi_trips"))
    if same_day:  # many more trips near each other, so that pairs compete
        trips = trips.where("trip_id % 3 = 0").selectExpr("* EXCEPT (pickup_datetime)", "pickup_datetime - make_dt_interval(dayofyear(pickup_datetime)) AS pickup_datetime")
    trips = trips.select("trip_id", "pickup_datetime", "passenger_count", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    got = {(r["a"], r["b"]): (r["pickup_gap_secs"], r["saved_km"]) for r in shared_rides.match_pairs(shared_rides.possible_pairs(trips)).collect()}
    want = _plain(trips.collect())
    assert got.keys() == want.keys() and len(got) > (100 if same_day else 0)
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_no_trips_give_no_pairs(spark, sf001):
    trips = clean_trips(read_table(spark, sf001, "taxi_trips")).limit(0)
    assert shared_rides.match_pairs(shared_rides.possible_pairs(trips)).collect() == []


def test_trips_far_north_and_with_odd_places_meet_as_in_a_plain_search(spark):
    rows = []
    for lat, lon in ((40.75, -73.98), (-73.98, 40.75), (69.65, 18.95), (0.0001, 0.0001), (-33.87, 151.2)):
        for i in range(12):  # a step of about 0.4 km, over borders of cells and of times
            start = (lat + 0.002 * (i % 4), lon + 0.003 * (i % 3) / cos(radians(lat)))
            rows.append((len(rows), dt.datetime(2013, 1, 1, 0, 5) + dt.timedelta(seconds=97 * (i // 2)), 1 + i % 4, *start, start[0] + 0.05, start[1] + 0.01 * (i % 2)))
    schema = "trip_id BIGINT, pickup_datetime TIMESTAMP_NTZ, passenger_count INT, pickup_latitude DOUBLE, pickup_longitude DOUBLE, dropoff_latitude DOUBLE, dropoff_longitude DOUBLE"
    trips = spark.createDataFrame(rows, schema)
    nowhere = trips.limit(2).withColumn("trip_id", F.col("trip_id") + 1000)
    odd = nowhere.withColumn("pickup_latitude", F.lit(None).cast("double")).unionByName(nowhere.withColumn("pickup_longitude", F.lit("NaN").cast("double")))
    got = {(r["a"], r["b"]): (r["pickup_gap_secs"], r["saved_km"]) for r in shared_rides.match_pairs(shared_rides.possible_pairs(trips.unionByName(odd))).collect()}
    want = _plain(trips.collect())
    assert got.keys() == want.keys() and len({a // 12 for a, _ in got}) == 5
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_a_trip_is_listed_under_few_cells(spark, sf001, monkeypatch):
    listed = []
    search = shared_rides.partner_cells
    monkeypatch.setattr(shared_rides, "partner_cells", lambda trips: listed.append(search(trips)) or listed[-1])
    trips = clean_trips(read_table(spark, sf001, "taxi_trips"))
    shared_rides.possible_pairs(trips)
    assert trips.count() < listed[0].count() < 8 * trips.count()
