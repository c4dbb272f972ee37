"""Monthly trip flows between areas for publication, without figures about few drivers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.time import month_start
from statline.plans.trips import FILL_TRIP_ZONES_SQL, LOAD_TRIPS_SQL, clean_trips, fill_zones
from statline.session import discard, new_run_dir, stored
from statline.sources.tables import read_table

LEAST_DRIVERS = 5
#: Areas that trips are grouped by, from fine to coarse.
LEVELS = [("pickup_zone", "dropoff_zone"), ("pickup_zone", "dropoff_borough"), ("pickup_borough", "dropoff_borough")]
RELEASE_DDL = ("month DATE, level INT, pickup_area STRING, dropoff_area STRING, n_trips BIGINT, "
               "n_drivers BIGINT, mean_distance DOUBLE")


def release_flows(trips: DataFrame, least: int = LEAST_DRIVERS) -> tuple[DataFrame, DataFrame]:
    """Flows that cover at least ``least`` drivers each, and the number of trips in no such flow.

    ``trips`` needs ``month, hack_license, trip_distance`` and the areas of ``LEVELS``. A trip counts in
    one flow only, the finest that can be published, so flows can't be subtracted from each other to
    single out a driver. Trips are added up by driver and pair of zones first; all levels work on those sums.
    """
    areas = ["pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough"]
    left = stored(trips.groupBy("month", *areas, "hack_license").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trip_distance").alias("distance")), "flows_by_driver")
    parts, steps = [], [left]
    for level, (start, end) in enumerate(LEVELS, 1):
        keys = ["month", start, end]
        flows = stored(left.groupBy(*keys).agg(
            F.sum("n").alias("n_trips"), F.count_distinct("hack_license").alias("n_drivers"), F.sum("distance").alias("distance")), f"flows_{level}")
        parts.append(flows.where(F.col("n_drivers") >= least).select(
            "month", F.lit(level).alias("level"), F.col(start).cast("string").alias("pickup_area"), F.col(end).cast("string").alias("dropoff_area"),
            "n_trips", "n_drivers", (F.col("distance") / F.col("n_trips")).alias("mean_distance")))
        left = stored(left.join(flows.where(F.col("n_drivers") < least).select(*keys), keys, "left_semi"), f"flows_left_{level}")
        steps += [flows, left]
    release = stored(reduce(DataFrame.unionByName, parts), "flow_release_rows")
    withheld = stored(left.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("withheld_trips")), "withheld_trips")
    for step in steps:
        discard(step)
    return release, withheld


def trip_flow_release(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish how many trips go from where to where in each month, as finely as privacy allows.

    Writes the flows to ``out/release`` and, apart from them, the number of withheld trips to
    ``out/withheld`` (a fresh folder by default). Zones that the zone table doesn't list are in
    the borough ``Unknown``.
    """
    zones = read_table(spark, tables_dir, "taxi_zones")
    trips = fill_zones(clean_trips(read_table(spark, tables_dir, "taxi_trips")), zones).select(
        month_start("pickup_datetime").alias("month"), "hack_license", "trip_distance",
        F.col("pickup_zone_filled").alias("pickup_zone"), F.col("dropoff_zone_filled").alias("dropoff_zone"))
    for end in ("pickup", "dropoff"):
        borough = zones.select(F.col("zone_id").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough"))
        trips = trips.join(borough, f"{end}_zone", "left").fillna("Unknown", [f"{end}_borough"])
    release, withheld = release_flows(trips)
    out = out or new_run_dir(spark, "flow_release")
    release.write.parquet(f"{out}/release")
    withheld.write.parquet(f"{out}/withheld")
    discard(release)
    discard(withheld)
    return spark.read.schema(RELEASE_DDL).parquet(f"{out}/release")


TRIP_FLOW_RELEASE_SQL = f"""
WITH c AS ({LOAD_TRIPS_SQL}), z AS ({FILL_TRIP_ZONES_SQL}),
t AS (SELECT c.trip_id, date_trunc('month', pickup_datetime)::DATE AS month, hack_license, trip_distance,
             pickup_zone_filled::VARCHAR AS pz, dropoff_zone_filled::VARCHAR AS dz,
             coalesce(p.borough, 'Unknown') AS pb, coalesce(d.borough, 'Unknown') AS db
      FROM c JOIN z USING (trip_id) LEFT JOIN taxi_zones p ON p.zone_id = pickup_zone_filled LEFT JOIN taxi_zones d ON d.zone_id = dropoff_zone_filled),
g1 AS (SELECT month, pz, dz, count(*) AS n, count(DISTINCT hack_license) AS d, avg(trip_distance) AS m FROM t GROUP BY ALL),
t2 AS (SELECT t.* FROM t JOIN g1 USING (month, pz, dz) WHERE d < 5),
g2 AS (SELECT month, pz, db, count(*) AS n, count(DISTINCT hack_license) AS d, avg(trip_distance) AS m FROM t2 GROUP BY ALL),
t3 AS (SELECT t2.* FROM t2 JOIN g2 USING (month, pz, db) WHERE d < 5),
g3 AS (SELECT month, pb, db, count(*) AS n, count(DISTINCT hack_license) AS d, avg(trip_distance) AS m FROM t3 GROUP BY ALL)
SELECT month, 1 AS level, pz AS pickup_area, dz AS dropoff_area, n AS n_trips, d AS n_drivers, m AS mean_distance FROM g1 WHERE d >= 5
UNION ALL SELECT month, 2, pz, db, n, d, m FROM g2 WHERE d >= 5
UNION ALL SELECT month, 3, pb, db, n, d, m FROM g3 WHERE d >= 5
"""
