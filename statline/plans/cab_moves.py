"""Where free cabs should drive empty, so that zones short of cabs are served with the least driving."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.geo import EARTH_RADIUS_KM
from statline.functions.time import iso_weekday
from statline.plans.trips import clean_trips, fill_zones, zone_boxes
from statline.sources.tables import read_table

MOVES_DDL = "hour_of_week INT, from_zone INT, to_zone INT, n_cabs BIGINT, km DOUBLE"
#: A way must be shorter by this many kilometres to count as shorter, so rounding can't lead in circles.
SHORTER_KM = 1e-9


def _distances(start: pd.DataFrame, end: pd.DataFrame) -> np.ndarray:
    """Great-circle distances in km from each row of ``start`` to each of ``end``."""
    (a, b), (c, d) = ((np.radians(x.lat.to_numpy()), np.radians(x.lon.to_numpy())) for x in (start, end))
    h = np.sin((c - a[:, None]) / 2) ** 2 + np.cos(a)[:, None] * np.cos(c) * np.sin((d - b[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def least_driving(surplus: np.ndarray, need: np.ndarray, km: np.ndarray) -> np.ndarray:
    """How many cabs go from each surplus to each need, moving as many as possible over the fewest kilometres.

    Cabs are sent along the shortest way from any zone with cabs left to any zone still in need. A way may take
    back earlier moves, whose cabs then go elsewhere, and this keeps the plan the best one for its number of cabs.
    """
    moves, surplus, need = np.zeros(km.shape, np.int64), surplus.copy(), need.copy()
    while surplus.any() and need.any():
        to_start, start_from = np.where(surplus > 0, 0.0, np.inf), np.full(len(surplus), -1)
        to_end, end_from = np.full(len(need), np.inf), np.full(len(need), -1)
        while True:
            ways = to_start[:, None] + km
            shorter = ways.min(axis=0) < to_end - SHORTER_KM
            to_end[shorter], end_from[shorter] = ways.min(axis=0)[shorter], ways.argmin(axis=0)[shorter]
            back = np.where(moves > 0, to_end - km, np.inf)
            shorter = back.min(axis=1) < to_start - SHORTER_KM
            if not shorter.any():
                break
            to_start[shorter], start_from[shorter] = back.min(axis=1)[shorter], back.argmin(axis=1)[shorter]
        last = end = int(np.where(need > 0, to_end, np.inf).argmin())
        way, cabs = [], need[last]
        while True:
            start = end_from[end]
            way.append((start, end, 1))
            end = start_from[start]
            if end < 0:
                break
            way.append((start, end, -1))
            cabs = min(cabs, moves[start, end])
        cabs = min(cabs, surplus[start])
        for i, j, sign in way:
            moves[i, j] += sign * cabs
        surplus[start] -= cabs
        need[last] -= cabs
    return moves


def _plan_hour(zones: pd.DataFrame) -> pd.DataFrame:
    zones = zones.sort_values("zone_id")
    start, end = zones[zones.balance > 0], zones[zones.balance < 0]
    km = _distances(start, end)
    moves = least_driving(start.balance.to_numpy(), -end.balance.to_numpy(), km)
    i, j = np.nonzero(moves)
    return pd.DataFrame({"hour_of_week": np.full(len(i), zones.hour_of_week.iloc[0]), "from_zone": start.zone_id.to_numpy()[i],
                         "to_zone": end.zone_id.to_numpy()[j], "n_cabs": moves[i, j], "km": km[i, j]})


def zone_balances(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Dropoffs less pickups of each zone and hour of the week, with the centre of the zone's box."""
    how = lambda time: ((iso_weekday(time) - 1) * 24 + F.hour(time)).cast("int").alias("hour_of_week")
    end = lambda name, sign: trips.select(F.col(f"{name}_zone_filled").alias("zone_id"), how(f"{name}_datetime"), F.lit(sign).alias("cabs"))
    centres = zone_boxes(zones).select("zone_id", ((F.col("min_lat") + F.col("max_lat")) / 2).alias("lat"), ((F.col("min_lon") + F.col("max_lon")) / 2).alias("lon"))
    return (end("dropoff", 1).unionByName(end("pickup", -1)).groupBy("hour_of_week", "zone_id").agg(F.sum("cabs").alias("balance"))
            .join(centres, "zone_id"))


def empty_cab_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the empty drives of each hour of the week, over all weeks.

    Spark sums the trips up to one row for each zone and hour of the week. The plan of an hour needs
    all its zones at once; they are as many as the city has, however many trips there are.
    """
    zones = read_table(spark, tables_dir, "taxi_zones")
    trips = fill_zones(clean_trips(read_table(spark, tables_dir, "taxi_trips")), zones)
    return zone_balances(trips, zones).groupBy("hour_of_week").applyInPandas(_plan_hour, MOVES_DDL)
