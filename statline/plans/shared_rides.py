"""Trips that could have shared one cab, and the driving that this would save."""

from __future__ import annotations

from functools import reduce
from math import degrees

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.geo import EARTH_RADIUS_KM, haversine_km
from statline.functions.time import seconds_between
from statline.plans.trips import clean_trips
from statline.session import discard, stored
from statline.sources.tables import read_table

MAX_GAP_SECONDS = 600
MAX_PICKUP_KM = 1.0
SEATS = 6
#: Cells are a bit wider than the area that is searched around a trip: with smaller ones, far more rows are shuffled; with larger ones, more trips are compared.
CELL_DEG = 0.03
#: Radians between places that are as far apart as pickups can be. A bit more allows for rounding.
REACH = MAX_PICKUP_KM * 1.001 / EARTH_RADIUS_KM


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL_DEG)


def partner_cells(trips: DataFrame) -> DataFrame:
    """Each trip under all cells ``slot, row, column`` of time and place that a later partner's pickup may lie in."""
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    return (trips.withColumn("slot", F.explode(F.array(F.col("slot"), F.col("slot") + 1)))
            .withColumn("row", F.explode(F.sequence(_cell(lat - degrees(REACH)), _cell(lat + degrees(REACH)))))
            .withColumn("column", F.explode(F.sequence(_cell(lon - F.col("aside")), _cell(lon + F.col("aside"))))))


def possible_pairs(trips: DataFrame) -> DataFrame:
    """All pairs of trips that could be shared: ``a, b, pickup_gap_secs, saved_km``.

    Each trip is listed under the cells of place and time that its partner's pickup may lie in, so trips
    meet only those near them. The number of pairs grows with how busy a neighbourhood is, not with the years of data.
    """
    place = lambda end: [F.col(f"{end}_latitude"), F.col(f"{end}_longitude")]
    km = lambda p, q: haversine_km(*place(p), *place(q))
    lat, lon = place("pickup")
    # Degrees of longitude that a pickup can be away; they are shorter far from the equator.
    aside = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.lit(REACH)) / F.abs(F.cos(F.radians(lat))))))
    slot = F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), "pickup_datetime") / MAX_GAP_SECONDS)
    t = trips.select("trip_id", "pickup_datetime", "passenger_count", *place("pickup"), *place("dropoff"), km("pickup", "dropoff").alias("own_km"),
                     slot.alias("slot"), _cell(lat).alias("row"), _cell(lon).alias("column"), aside.alias("aside"))
    side = lambda table, name: table.select("slot", "row", "column", *(F.col(c).alias(f"{name}_{c}") for c in t.columns if c not in ("slot", "row", "column")))
    gap = seconds_between("a_pickup_datetime", "b_pickup_datetime")
    order = F.struct("a_pickup_datetime", "a_trip_id") < F.struct("b_pickup_datetime", "b_trip_id")
    # Most trips of a cell are too far away, which differences in degrees tell at less cost than distances.
    apart = lambda c: F.abs(F.col(f"a_pickup_{c}") - F.col(f"b_pickup_{c}"))
    close = (apart("latitude") <= degrees(REACH)) & (apart("longitude") <= F.col("b_aside"))
    between = km("a_pickup", "b_pickup")
    route = between + km("a_dropoff", "b_dropoff") + F.least(km("b_pickup", "a_dropoff"), km("b_pickup", "b_dropoff"))
    fits = close & (gap <= MAX_GAP_SECONDS) & order & (F.col("a_passenger_count") + F.col("b_passenger_count") <= SEATS) & (between <= MAX_PICKUP_KM)
    return (side(partner_cells(t), "a").join(side(t, "b"), ["slot", "row", "column"]).where(fits)
            .select(F.col("a_trip_id").alias("a"), F.col("b_trip_id").alias("b"), gap.alias("pickup_gap_secs"),
                    (F.col("a_own_km") + F.col("b_own_km") - route).alias("saved_km")).where("saved_km > 0"))


def _ends(pairs: DataFrame, *columns: Column) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("trip"), *columns)


def match_pairs(pairs: DataFrame) -> DataFrame:
    """Take pairs by ``saved_km`` from the top (ties: smaller ``a``, then ``b``), each trip at most once.

    A pair that is the best one left for both its trips is taken in any case, wherever it stands in the list. So each
    pass takes all such pairs of the whole table at once and drops those that share a trip with them. The
    best pair left is always among them, so the passes end.
    """
    left, taken = stored(pairs, "ride_pairs"), []
    while not left.isEmpty():
        pair = F.struct("saved_km", (-F.col("a")).alias("a"), (-F.col("b")).alias("b"), "pickup_gap_secs").alias("pair")
        best = _ends(left, pair).groupBy("trip").agg(F.max("pair").alias("pair"))
        mutual = best.groupBy("pair").count().where("count = 2").select(
            (-F.col("pair.a")).alias("a"), (-F.col("pair.b")).alias("b"), "pair.pickup_gap_secs", "pair.saved_km")
        taken.append(stored(mutual, "ride_pairs_taken"))
        gone = _ends(taken[-1])
        rest = stored(left.join(gone.withColumnRenamed("trip", "a"), "a", "left_anti").join(gone.withColumnRenamed("trip", "b"), "b", "left_anti")
                      .select(*left.columns), "ride_pairs_left")
        discard(left)
        left = rest
    return reduce(DataFrame.unionByName, taken, left)


def shared_ride_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair trips that start within ten minutes and a kilometre of each other, best savings first."""
    pairs = match_pairs(possible_pairs(clean_trips(read_table(spark, tables_dir, "taxi_trips"))))
    return pairs.select(F.col("a").alias("first_trip_id"), F.col("b").alias("second_trip_id"), "pickup_gap_secs", "saved_km")
