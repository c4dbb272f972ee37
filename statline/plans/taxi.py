"""Taxi fleet analytics over the trip fact table, the clean trips and the meter feed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions.geo import EARTH_RADIUS_KM, KM_PER_MILE, haversine_km
from statline.functions.text import letter_tokens, lower_code, nfc
from statline.functions.time import (
    hour_floor, iso_weekday, month_start, seconds_between, week_monday)
from statline.operators.approx import misra_gries
from statline.operators.describe import fixed_width_histogram, safe_corr
from statline.operators.graph import connected_components, pagerank
from statline.operators.intervals import asof_join, overlapping_pairs
from statline.operators.quantiles import exact_quantiles, quantiles_wide
from statline.operators.sampling import bernoulli_sample, poisson_bootstrap_means
from statline.operators.sequences import sessionize, with_neighbour
from statline.plans.trips import (
    FARE_AMOUNTS, FILL_TRIP_ZONES_SQL, LOAD_TRIPS_SQL, OUTSIDE_ZONE, TRIP_FARE_FACTS_SQL, UNKNOWN_ZONE,
    UPSERT_FARES_SQL, WEATHER_GAP_FILL_SQL, clean_trips, clean_weather, current_fares,
    distinct_trips, facts, fill_zones, gap_filled_weather)
from statline.sources.tables import read_table

SPECIAL_ZONES = [UNKNOWN_ZONE, OUTSIDE_ZONE]


def _trips(spark, d):
    return read_table(spark, d, "taxi_trips")


def _zones(spark, d):
    return read_table(spark, d, "taxi_zones")


def _day_spine(counts: DataFrame, day: str) -> DataFrame:
    """Every date from the first to the last date present (one row per calendar day)."""
    span = counts.agg(F.min(day).alias("a"), F.max(day).alias("b"))
    return span.select(F.explode(F.sequence("a", "b")).alias(day))


# ---------------------------------------------------------------------------
# Revenue and demand over time
# ---------------------------------------------------------------------------

def daily_revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and revenue with a trailing seven-day moving average of revenue."""
    f = facts(spark, tables_dir)
    daily = f.groupBy(F.to_date("pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))
    full = _day_spine(daily, "day").join(daily, "day", "left").fillna(0, ["n_trips", "revenue"])
    # One row per calendar day: the moving window runs over a few hundred rows.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return full.select("day", F.col("n_trips").cast("long").alias("n_trips"),
                       F.col("revenue").cast("double").alias("revenue"),
                       F.avg("revenue").over(w).alias("revenue_7d_avg"))


def cumulative_revenue_per_cab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per cab with a running year-to-date total."""
    f = facts(spark, tables_dir)
    m = f.groupBy("medallion", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))
    w = (Window.partitionBy("medallion", F.year("month")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.withColumn("ytd_revenue", F.sum("revenue").over(w))


def _clean_with_zones(spark, d) -> DataFrame:
    return fill_zones(clean_trips(_trips(spark, d)), _zones(spark, d))


def top_routes_by_month(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten most frequent pickup-dropoff zone pairs of each month, with zone names."""
    t = _clean_with_zones(spark, tables_dir).where(
        ~F.col("pickup_zone_filled").isin(SPECIAL_ZONES) & ~F.col("dropoff_zone_filled").isin(SPECIAL_ZONES))
    pairs = t.groupBy(month_start("pickup_datetime").alias("month"),
                      F.col("pickup_zone_filled").alias("pickup_zone"),
                      F.col("dropoff_zone_filled").alias("dropoff_zone")).agg(
        F.count(F.lit(1)).alias("n_trips"))
    # At most zones^2 pairs per month, so the per-month window is small.
    w = Window.partitionBy("month").orderBy(F.desc("n_trips"), "pickup_zone", "dropoff_zone")
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    z = _zones(spark, tables_dir).select("zone_id", "zone_name")
    pz = z.select(F.col("zone_id").alias("pickup_zone"), F.col("zone_name").alias("pickup_name"))
    dz = z.select(F.col("zone_id").alias("dropoff_zone"), F.col("zone_name").alias("dropoff_name"))
    return (ranked.join(F.broadcast(pz), "pickup_zone", "left").join(F.broadcast(dz), "dropoff_zone", "left")
            .select("month", "rank", "pickup_zone", "dropoff_zone", "pickup_name", "dropoff_name",
                    "n_trips"))


def driver_revenue_rank(spark: SparkSession, tables_dir: str, top: int = 20,
                        min_trips: int = 10) -> DataFrame:
    """Drivers ranked each month by revenue per driving hour (dense rank, top twenty)."""
    f = facts(spark, tables_dir)
    g = f.groupBy(month_start("pickup_datetime").alias("month"), "hack_license").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
        (F.sum("minutes") / 60.0).alias("hours"))
    g = g.where(F.col("n_trips") >= min_trips).withColumn(
        "revenue_per_hour", F.col("revenue") / F.col("hours"))
    w = Window.partitionBy("month").orderBy(F.desc("revenue_per_hour"))
    return (g.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)
            .select("month", "hack_license", "n_trips", "revenue", "hours", "revenue_per_hour",
                    F.col("rank").cast("int")))


def daily_count_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 2.5) -> DataFrame:
    """Days whose trip count is unusual for their weekday (|z| above 2.5)."""
    t = distinct_trips(_trips(spark, tables_dir).select("trip_id", "pickup_datetime"))
    daily = t.groupBy(F.to_date("pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"))
    full = (_day_spine(daily, "day").join(daily, "day", "left").fillna(0, ["n_trips"])
            .withColumn("weekday", iso_weekday("day")))
    w = Window.partitionBy("weekday")
    full = full.withColumn("weekday_mean", F.avg("n_trips").over(w)).withColumn(
        "_sd", F.stddev_samp("n_trips").over(w))
    z = (F.col("n_trips") - F.col("weekday_mean")) / F.col("_sd")
    full = full.withColumn("z", F.when(F.col("_sd") > 0, z))
    return full.where(F.abs("z") > threshold).select(
        "day", "weekday", F.col("n_trips").cast("long").alias("n_trips"), "weekday_mean", "z")


def speed_outliers(spark: SparkSession, tables_dir: str, limit_kmh: float = 120.0) -> DataFrame:
    """Trips whose implied average speed exceeds 120 km/h."""
    t = _trips(spark, tables_dir).where(F.col("trip_time_in_secs") > 0)
    speed = F.col("trip_distance") * KM_PER_MILE / (F.col("trip_time_in_secs") / 3600.0)
    return (distinct_trips(t.withColumn("speed_kmh", speed).where(F.col("speed_kmh") > limit_kmh))
            .select("trip_id", "medallion", "trip_distance", "trip_time_in_secs", "speed_kmh"))


def fare_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Missing fares, orphan fares and current fares whose total does not add up."""
    trip_ids = _trips(spark, tables_dir).select("trip_id").distinct().withColumn("trip", F.lit(True))
    cur = current_fares(read_table(spark, tables_dir, "taxi_fares"), FARE_AMOUNTS).withColumn("fare", F.lit(True))
    parts = (F.col("fare_amount") + F.col("surcharge") + F.col("mta_tax")
             + F.coalesce("tip_amount", F.lit(0.0)) + F.col("tolls_amount"))
    diff = F.col("total_amount") - parts
    found = lambda condition, name, value=F.lit(None).cast("double"): F.when(
        condition, F.struct(F.lit(name).alias("problem"), value.alias("diff")))
    problems = F.array(found(F.col("fare").isNull(), "missing_fare"), found(F.col("trip").isNull(), "orphan_fare"),
                       found(F.abs(diff) > tolerance, "total_mismatch", diff))
    return trip_ids.join(cur, "trip_id", "full").select("trip_id", F.inline(F.array_compact(problems)))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: raw rows, late rows (over 24 h), repeats and the largest lag."""
    t = _trips(spark, tables_dir).select("trip_id", "pickup_datetime", "ingested_at")
    lag = seconds_between("pickup_datetime", "ingested_at") / 3600.0
    per_day = t.groupBy(F.to_date("ingested_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > 24, 1)).alias("n_late"),
        F.max(lag).alias("max_lag_hours"))
    firsts = (t.groupBy("trip_id").agg(F.min("ingested_at").alias("first"))
              .groupBy(F.to_date("first").alias("arrival_day")).agg(F.count(F.lit(1)).alias("_firsts")))
    return (per_day.join(firsts, "arrival_day", "left")
            .select("arrival_day", "n_rows", "n_late",
                    (F.col("n_rows") - F.coalesce("_firsts", F.lit(0))).alias("n_repeats"),
                    "max_lag_hours"))


def hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips per pickup hour over every hour from the first to the last (0 if none)."""
    t = distinct_trips(_trips(spark, tables_dir).select("trip_id", "pickup_datetime"))
    hourly = t.groupBy(hour_floor("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    span = hourly.agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    spine = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return spine.join(hourly, "hour", "left").fillna(0, ["trips"])


def weather_demand_hourly(spark: SparkSession, tables_dir: str, station: int = 101) -> DataFrame:
    """Trips per hour by weather condition, and their correlation with precipitation."""
    hours = hourly_trip_counts(spark, tables_dir)
    wx = (gap_filled_weather(read_table(spark, tables_dir, "weather_hourly")
                             .where(F.col("station_id") == station))
          .select(F.col("obs_hour").alias("hour"), "conditions", "precip_mm"))
    j = hours.join(wx, "hour", "left")
    has_p = F.col("precip_mm").isNotNull()
    g = j.groupBy("conditions").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("trips").alias("mean_trips"),
        safe_corr(F.col("trips").cast("double"), F.col("precip_mm")).alias("_r"),
        F.var_pop(F.when(has_p, F.col("trips"))).alias("_vt"),
        F.var_pop(F.when(has_p, F.col("precip_mm"))).alias("_vp"),
        F.count(F.when(has_p, 1)).alias("_np"))
    ok = (F.col("_np") >= 2) & (F.col("_vt") > 0) & (F.col("_vp") > 0)
    return g.select("conditions", "n_hours", "mean_trips", F.when(ok, F.col("_r")).alias("corr_precip"))


def zone_hour_of_week_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by pickup zone and hour of the week, with each zone's share per hour."""
    t = fill_zones(distinct_trips(_trips(spark, tables_dir)), _zones(spark, tables_dir))
    how = (iso_weekday("pickup_datetime") - 1) * 24 + F.hour("pickup_datetime")
    g = t.groupBy(F.col("pickup_zone_filled").alias("pickup_zone"), how.alias("hour_of_week")).agg(
        F.count(F.lit(1)).alias("n_trips"))
    # At most 168 rows per zone.
    g = g.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy("pickup_zone")))
    b = _zones(spark, tables_dir).select(F.col("zone_id").alias("pickup_zone"), "borough")
    return g.join(F.broadcast(b), "pickup_zone", "left").select(
        "pickup_zone", "borough", F.col("hour_of_week").cast("int"), "n_trips", "share")


def approx_distinct_cabs_daily(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct cabs and drivers per pickup day from HyperLogLog sketches.

    The DataSketches HLL aggregate keeps exact coupon lists while a day's set is
    small and a 2^12-bucket sketch (about 1.6% standard error) beyond that; the
    sketches are mergeable, so the same aggregate rolls days up into weeks.
    """
    t = _trips(spark, tables_dir)
    return t.groupBy(F.to_date("pickup_datetime").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("medallion", lg_k)).alias("cabs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hack_license", lg_k)).alias("drivers"))


def stratified_sample_trips(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 2025) -> DataFrame:
    """Repeatable 1% Bernoulli sample of clean trips, labelled with vendor and tariff stratum."""
    t = clean_trips(_trips(spark, tables_dir))
    return bernoulli_sample(t, "trip_id", fraction, seed).select("trip_id", "vendor_id", "rate_code")


def _card_tip_rates_by_borough(spark, d) -> DataFrame:
    f = facts(spark, d).where((F.col("payment_type") == "CRD") & F.col("tip_rate").isNotNull()
                              & F.col("pickup_zone").isNotNull())
    b = _zones(spark, d).select(F.col("zone_id").alias("pickup_zone"), "borough")
    return f.join(F.broadcast(b), "pickup_zone", "inner")


def bootstrap_tip_interval(spark: SparkSession, tables_dir: str, replicates: int = 200,
                           level: float = 0.95) -> DataFrame:
    """Percentile bootstrap confidence interval of the mean card tip rate per borough.

    Uses a Poisson bootstrap: each trip gets an independent Poisson(1) weight per
    replicate from a hash of (seed, replicate, trip_id), so replicates are computed
    with grouped aggregates and never gather a borough's rows in one place.
    """
    rows = _card_tip_rates_by_borough(spark, tables_dir)
    point = rows.groupBy("borough").agg(F.count(F.lit(1)).alias("n"),
                                        F.avg("tip_rate").alias("mean_tip_rate"))
    reps = poisson_bootstrap_means(rows, ["borough"], "tip_rate", "trip_id", replicates)
    a = (1 - level) / 2
    ci = quantiles_wide(reps, ["borough"], "mean", {"ci_low": a, "ci_high": 1 - a})
    return point.join(ci, "borough", "left").select(
        "borough", "n", "mean_tip_rate", "ci_low", "ci_high",
        F.lit(replicates).alias("replicates"))


@F.pandas_udf(T.DoubleType())
def _direct_km(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    p1, p2 = np.radians(lat1.astype(float)), np.radians(lat2.astype(float))
    dphi = p2 - p1
    dl = np.radians(lon2.astype(float)) - np.radians(lon1.astype(float))
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    d = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))
    nofix = ((lat1 == 0.0) & (lon1 == 0.0)) | ((lat2 == 0.0) & (lon2 == 0.0))
    return pd.Series(np.where(nofix, np.nan, d), index=lat1.index).where(
        lat1.notna() & lon1.notna() & lat2.notna() & lon2.notna() & ~nofix)


def trip_direct_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance of each trip (a vectorised per-row user function) and its detour factor."""
    t = distinct_trips(_trips(spark, tables_dir))
    d = t.select("trip_id", "trip_distance",
                 _direct_km("pickup_latitude", "pickup_longitude", "dropoff_latitude",
                            "dropoff_longitude").alias("direct_km"))
    detour = F.col("trip_distance") * KM_PER_MILE / F.col("direct_km")
    return d.withColumn("detour", F.when(F.col("direct_km") != 0, detour))


def zone_pair_fare_matrix(spark: SparkSession, tables_dir: str, min_trips: int = 20) -> DataFrame:
    """Typical standard-tariff fare between zone pairs with at least 20 trips."""
    f = (facts(spark, tables_dir, with_zones=True).where(F.col("rate_code") == 1)
         .where(~F.col("pickup_zone_filled").isin(SPECIAL_ZONES)
                & ~F.col("dropoff_zone_filled").isin(SPECIAL_ZONES))
         .select(F.col("pickup_zone_filled").alias("pickup_zone"),
                 F.col("dropoff_zone_filled").alias("dropoff_zone"), "fare_amount", "minutes"))
    g = f.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("minutes").alias("mean_minutes")).where(F.col("n_trips") >= min_trips)
    med = quantiles_wide(f.join(g.select("pickup_zone", "dropoff_zone"),
                                ["pickup_zone", "dropoff_zone"], "left_semi"),
                         ["pickup_zone", "dropoff_zone"], "fare_amount", {"median_fare": 0.5})
    z = _zones(spark, tables_dir)
    pb = z.select(F.col("zone_id").alias("pickup_zone"), F.col("borough").alias("pickup_borough"))
    db = z.select(F.col("zone_id").alias("dropoff_zone"), F.col("borough").alias("dropoff_borough"))
    return (g.join(med, ["pickup_zone", "dropoff_zone"], "left")
            .join(F.broadcast(pb), "pickup_zone", "left").join(F.broadcast(db), "dropoff_zone", "left")
            .select("pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough", "n_trips",
                    "mean_fare", "median_fare", "mean_minutes"))


def driver_weekly_hours(spark: SparkSession, tables_dir: str, limit_hours: float = 60.0) -> DataFrame:
    """Weekly driving hours, trips and cabs per driver, flagging weeks over sixty hours."""
    t = clean_trips(_trips(spark, tables_dir))
    g = t.groupBy("hack_license", week_monday("pickup_datetime").alias("week")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("medallion").alias("n_cabs"),
        (F.sum("trip_time_in_secs") / 3600.0).alias("hours"))
    return g.withColumn("over_limit", F.col("hours") > limit_hours)


def histogram_trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-mile histogram of clean trip distances (bins 0-59, and 60 for 30 miles and more)."""
    t = clean_trips(_trips(spark, tables_dir)).select("trip_distance")
    return fixed_width_histogram(spark, t, "trip_distance", 0.5, 60)


# ---------------------------------------------------------------------------
# Joins in time: weather as-of, overlaps, meter matches, sessions
# ---------------------------------------------------------------------------

def trips_with_weather_asof(spark: SparkSession, tables_dir: str, station: int = 101) -> DataFrame:
    """Each clean trip with the latest station reading at or before pickup (within 3 hours)."""
    t = clean_trips(_trips(spark, tables_dir)).select("trip_id", "pickup_datetime")
    wx = read_table(spark, tables_dir, "weather_hourly").where(F.col("station_id") == station).distinct()
    temp = F.col("temp_c")
    wx = wx.withColumn("temp_c", F.when((temp >= -60) & (temp <= 60), temp))
    return asof_join(t, wx, "pickup_datetime", "obs_time", [], 3 * 3600,
                     ["temp_c", "precip_mm", "snow_cm", "conditions"], "trip_id")


def overlapping_cab_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips whose time span overlaps another trip of the same cab."""
    t = clean_trips(_trips(spark, tables_dir))
    pairs = overlapping_pairs(t, "medallion", "trip_id", "pickup_datetime", "dropoff_datetime")
    return pairs.groupBy(F.col("id").alias("trip_id"), "medallion").agg(
        F.count(F.lit(1)).alias("n_overlapping"), F.min("other_id").alias("first_overlapping"),
        F.max("shared_secs").alias("max_overlap_secs"))


def driver_cab_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected networks of drivers and cabs that share use, one row per driver."""
    t = _trips(spark, tables_dir).select("medallion", "hack_license").distinct()
    # Node names keep drivers and cabs apart even when the same string is both.
    edges = t.select(F.concat(F.lit("d:"), "hack_license").alias("src"),
                     F.concat(F.lit("c:"), "medallion").alias("dst"))
    comp = connected_components(edges)
    is_driver = F.col("node").startswith("d:")
    g = comp.groupBy("component").agg(
        F.min(F.when(is_driver, F.substring("node", 3, 1 << 30))).alias("first_driver"),
        F.count(F.when(is_driver, 1)).alias("n_drivers"),
        F.count(F.when(~is_driver, 1)).alias("n_cabs"))
    drivers = comp.where(is_driver).select(F.substring("node", 3, 1 << 30).alias("hack_license"),
                                           "component")
    return drivers.join(g, "component").select(
        "hack_license", F.col("first_driver").alias("component"), "n_drivers", "n_cabs")


def approx_heavy_cabs(spark: SparkSession, tables_dir: str, min_share: float = 0.05,
                      counters: int = 400) -> DataFrame:
    """Cabs holding a large share of trip records, from a one-pass Misra-Gries sketch.

    With 400 counters each estimate is at most N/401 below the truth; reporting at
    0.045 N therefore finds every cab with a 5% share and none under 4%.
    """
    mg = misra_gries(_trips(spark, tables_dir), "medallion", counters)
    report_at = min_share - 1.0 / (counters + 1) - 0.0025
    return (mg.where(F.col("est_rows") >= F.col("n") * report_at)
            .select(F.col("item").alias("medallion"), "est_rows",
                    (F.col("est_rows") / F.col("n")).alias("share_estimate")))


MAX_GRAPH_ZONES = 1_000_000


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of city zones in the trip flow graph (damping 0.85)."""
    zones = _zones(spark, tables_dir)
    boxed = zones.where(F.col("min_lat").isNotNull()).select("zone_id", "zone_name")
    # Zones are a city dimension; the bound keeps the node list small on the driver.
    node_rows = boxed.orderBy("zone_id").limit(MAX_GRAPH_ZONES + 1).collect()
    if len(node_rows) > MAX_GRAPH_ZONES:
        raise ValueError(f"more than {MAX_GRAPH_ZONES} zones")
    node_ids = [r["zone_id"] for r in node_rows]
    t = fill_zones(clean_trips(_trips(spark, tables_dir)), zones)
    ids = boxed.select("zone_id")
    w = (t.where(F.col("pickup_zone_filled") != F.col("dropoff_zone_filled"))
         .join(ids.withColumnRenamed("zone_id", "pickup_zone_filled"), "pickup_zone_filled", "left_semi")
         .join(ids.withColumnRenamed("zone_id", "dropoff_zone_filled"), "dropoff_zone_filled", "left_semi")
         .groupBy(F.col("pickup_zone_filled").alias("a"), F.col("dropoff_zone_filled").alias("b"))
         .agg(F.count(F.lit(1)).alias("w")))
    ranks = pagerank(spark, w, node_ids)
    out = [(int(z), float(r)) for z, r in zip(node_ids, ranks)]
    rdf = spark.createDataFrame(out, "zone_id int, rank double")
    return boxed.join(rdf, "zone_id").select("zone_id", "zone_name", "rank")


def meter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct meter events with status trimmed and lower-cased."""
    e = read_table(spark, tables_dir, "meter_events").dropDuplicates(["event_id"])
    return e.withColumn("status", lower_code("status"))


def hired_event_trip_match(spark: SparkSession, tables_dir: str, max_gap: int = 60) -> DataFrame:
    """Each meter 'hired' event with the trip of the same cab picked up nearest in time (within 60 s)."""
    ev = meter_events(spark, tables_dir).where(F.col("status") == "hired").select(
        "event_id", "medallion", "event_time")
    tr = distinct_trips(_trips(spark, tables_dir)).select("trip_id", "medallion", "pickup_datetime")
    # Minute buckets: a trip is copied into its own and both neighbouring minutes.
    mb = lambda c: F.floor(F.unix_micros(F.col(c).cast("timestamp")) / 60_000_000).cast("long")
    trb = tr.select("*", F.explode(F.array(mb("pickup_datetime") - 1, mb("pickup_datetime"),
                                           mb("pickup_datetime") + 1)).alias("_m"))
    evb = ev.withColumn("_m", mb("event_time"))
    gap = F.abs(seconds_between(evb["event_time"], trb["pickup_datetime"]))
    j = evb.join(trb, (evb["medallion"] == trb["medallion"]) & (evb["_m"] == trb["_m"])
                 & (gap <= max_gap), "inner")
    best = j.groupBy(evb["event_id"]).agg(F.min(F.struct(gap.alias("g"), trb["trip_id"].alias("t")))
                                          .alias("b"))
    return (ev.join(best, "event_id", "left")
            .select("event_id", "medallion", F.col("b.t").alias("trip_id"),
                    F.col("b.g").alias("gap_secs")))


def shift_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Meter activity sessions per cab (a silence over 30 minutes ends a session)."""
    ev = meter_events(spark, tables_dir)
    s = sessionize(ev, "medallion", "event_time", "event_id", gap_minutes * 60)
    return s.groupBy("medallion", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("status") == "hired", 1)).alias("n_hired"))


def shift_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per cab shift: each trip's current fare credited to the session it started in."""
    sess = shift_sessions(spark, tables_dir).select("medallion", "session_start", "session_end")
    f = facts(spark, tables_dir).select("trip_id", "medallion", "pickup_datetime", "total_amount",
                                        "tip_amount")
    # Sessions are copied into each hour they span; a trip probes only its pickup hour.
    hb = lambda c: F.floor(F.unix_micros(F.col(c).cast("timestamp")) / 3_600_000_000).cast("long")
    sb = sess.select("*", F.explode(F.sequence(hb("session_start"), hb("session_end"))).alias("_h"))
    fb = f.withColumn("_h", hb("pickup_datetime"))
    j = sb.join(fb, (fb["medallion"] == sb["medallion"]) & (fb["_h"] == sb["_h"])
                & (sb["session_start"] <= fb["pickup_datetime"])
                & (fb["pickup_datetime"] <= sb["session_end"]), "left")
    return j.groupBy(sb["medallion"], "session_start", "session_end").agg(
        F.count("trip_id").alias("n_trips"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips"))


def cab_utilization_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hired seconds per cab and day from the meter status sequence, split at midnight."""
    ev = meter_events(spark, tables_dir).select("event_id", "medallion", "event_time", "status")
    nx = with_neighbour(ev, "medallion", "event_time", "event_id", [], direction="next", prefix="n_")
    # Each event counts on its own day; a hire also lasts until the next event, over as many days as that takes.
    hired = F.coalesce(F.col("status") == "hired", F.lit(False))
    until = F.when(hired, F.col("n_event_time"))
    days = F.sequence(F.to_date("event_time"), F.to_date(F.coalesce(until, "event_time")))
    pieces = nx.select("medallion", "event_time", hired.alias("hired"), until.alias("until"), F.explode(days).alias("day"))
    lo = F.greatest(F.col("event_time"), F.col("day").cast("timestamp_ntz"))
    hi = F.least(F.col("until"), F.date_add("day", 1).cast("timestamp_ntz"))
    return pieces.groupBy("medallion", "day").agg(
        F.coalesce(F.sum(F.when(F.col("until").isNotNull(), seconds_between(lo, hi))), F.lit(0.0)).alias("hired_secs"),
        F.count(F.when(F.col("hired") & (F.col("day") == F.to_date("event_time")), 1)).alias("n_hired"))


def gps_trace_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres driven per cab and day from consecutive meter positions."""
    ev = (meter_events(spark, tables_dir)
          .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
          .select("event_id", "medallion", "event_time", "latitude", "longitude"))
    pv = with_neighbour(ev, "medallion", "event_time", "event_id", ["latitude", "longitude"],
                        direction="previous", prefix="p_")
    same_day = F.to_date("p_event_time") == F.to_date("event_time")
    leg = F.when(same_day, haversine_km("p_latitude", "p_longitude", "latitude", "longitude"))
    return pv.groupBy("medallion", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(leg), F.lit(0.0)).alias("km"),
        F.coalesce(F.max(leg), F.lit(0.0)).alias("max_leg_km"))


# ---------------------------------------------------------------------------
# Rider feedback
# ---------------------------------------------------------------------------

def feedback_term_frequency(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The twenty most frequent words of rider comments per language."""
    fb = read_table(spark, tables_dir, "trip_feedback").where(
        F.col("comment").isNotNull() & F.col("lang").isNotNull())
    toks = fb.select("lang", "feedback_id",
                     F.explode(letter_tokens(F.lower(nfc("comment")))).alias("token"))
    g = toks.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_distinct("feedback_id").alias("n_docs"))
    w = Window.partitionBy("lang").orderBy(F.desc("n"), "token")
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("int"), "token", "n", "n_docs"))


def feedback_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag mentions by channel, with the mean rating of the tagged feedback."""
    fb = read_table(spark, tables_dir, "trip_feedback")
    ex = fb.select("feedback_id", "rating", lower_code("channel").alias("channel"),
                   F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    ex = ex.withColumn("tag", lower_code("tag"))
    per = ex.groupBy("channel", "tag", "feedback_id").agg(
        F.count(F.lit(1)).alias("m"), F.first("rating").alias("rating"))
    return per.groupBy("channel", "tag").agg(
        F.sum("m").alias("n_mentions"), F.count(F.lit(1)).alias("n_feedback"),
        F.avg("rating").alias("mean_rating"))


def driver_rating_summary(spark: SparkSession, tables_dir: str, prior_weight: float = 10.0) -> DataFrame:
    """Mean rider rating per driver, shrunk toward the overall mean with a weight of ten ratings."""
    fb = read_table(spark, tables_dir, "trip_feedback").where(F.col("rating").isNotNull())
    tr = distinct_trips(_trips(spark, tables_dir).select("trip_id", "hack_license"))
    j = fb.join(tr, "trip_id", "inner")
    g = j.groupBy("hack_license").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_s"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating") <= 2, 1.0).otherwise(0.0)).alias("low_share"))
    overall = g.agg((F.sum("_s") / F.sum("n_ratings")).alias("_mean"))
    m = F.col("_mean")
    return g.join(overall).select("hack_license", "n_ratings", "mean_rating",
                    ((F.col("_s") + prior_weight * m) / (F.col("n_ratings") + prior_weight))
                    .alias("shrunk_rating"), "low_share")


def rating_vs_tip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip share and mean tip rate per rider rating."""
    fb = read_table(spark, tables_dir, "trip_feedback").where(F.col("rating").isNotNull()) \
        .select("trip_id", "rating")
    f = facts(spark, tables_dir).select("trip_id", "tipped", "tip_rate")
    return fb.join(f, "trip_id", "inner").groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("tipped").cast("double")).alias("tip_share"),
        F.avg("tip_rate").alias("mean_tip_rate"))


# ---------------------------------------------------------------------------
# DuckDB forms of the analytics jobs, over tables registered under their names
# ---------------------------------------------------------------------------

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
WITH f AS ({TRIP_FARE_FACTS_SQL}),
d AS (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS n, sum(total_amount) AS rev FROM f GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, coalesce(n, 0)::BIGINT AS n_trips, coalesce(rev, 0)::DOUBLE AS revenue,
       avg(coalesce(rev, 0)) OVER (ORDER BY s.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d_avg
FROM s LEFT JOIN d USING (day)
"""

CUMULATIVE_REVENUE_PER_CAB_SQL = f"""
WITH f AS ({TRIP_FARE_FACTS_SQL}),
m AS (SELECT medallion, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS n_trips,
             sum(total_amount) AS revenue FROM f GROUP BY 1, 2)
SELECT medallion, month, n_trips, revenue,
       sum(revenue) OVER (PARTITION BY medallion, year(month) ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM m
"""

_CLEAN_FILLED = f"""
SELECT c.*, z.pickup_zone_filled, z.dropoff_zone_filled
FROM ({LOAD_TRIPS_SQL}) c JOIN ({FILL_TRIP_ZONES_SQL}) z USING (trip_id)
"""

TOP_ROUTES_BY_MONTH_SQL = f"""
WITH t AS ({_CLEAN_FILLED}),
p AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_zone_filled AS pz,
             dropoff_zone_filled AS dz, count(*) AS n FROM t
      WHERE pickup_zone_filled NOT IN (264, 265) AND dropoff_zone_filled NOT IN (264, 265) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, pz, dz) AS rk FROM p)
SELECT month, rk::INT AS rank, pz AS pickup_zone, dz AS dropoff_zone, a.zone_name AS pickup_name,
       b.zone_name AS dropoff_name, n AS n_trips
FROM r LEFT JOIN taxi_zones a ON a.zone_id = pz LEFT JOIN taxi_zones b ON b.zone_id = dz WHERE rk <= 10
"""

DRIVER_REVENUE_RANK_SQL = f"""
WITH f AS ({TRIP_FARE_FACTS_SQL}),
g AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, hack_license, count(*) AS n_trips,
             sum(total_amount) AS revenue, sum(minutes) / 60.0 AS hours
      FROM f GROUP BY 1, 2 HAVING count(*) >= 10),
r AS (SELECT *, revenue / hours AS revenue_per_hour,
             dense_rank() OVER (PARTITION BY month ORDER BY revenue / hours DESC) AS rk FROM g)
SELECT month, hack_license, n_trips, revenue, hours, revenue_per_hour, rk::INT AS rank FROM r WHERE rk <= 20
"""

DAILY_COUNT_ANOMALIES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, pickup_datetime FROM taxi_trips),
d AS (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
a AS (SELECT s.day, isodow(s.day)::INT AS weekday, coalesce(n, 0) AS n FROM s LEFT JOIN d USING (day)),
z AS (SELECT *, avg(n) OVER (PARTITION BY weekday) AS m, stddev_samp(n) OVER (PARTITION BY weekday) AS sd FROM a)
SELECT day, weekday, n::BIGINT AS n_trips, m AS weekday_mean, (n - m) / sd AS z
FROM z WHERE sd > 0 AND abs((n - m) / sd) > 2.5
"""

SPEED_OUTLIERS_SQL = """
SELECT DISTINCT trip_id, medallion, trip_distance, trip_time_in_secs,
       trip_distance * 1.609344 / (trip_time_in_secs / 3600.0) AS speed_kmh
FROM taxi_trips
WHERE trip_time_in_secs > 0 AND trip_distance * 1.609344 / (trip_time_in_secs / 3600.0) > 120
"""

FARE_RECONCILIATION_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id FROM taxi_trips),
cur AS ({UPSERT_FARES_SQL}),
d AS (SELECT trip_id, total_amount - (fare_amount + surcharge + mta_tax + coalesce(tip_amount, 0) + tolls_amount) AS diff FROM cur)
SELECT trip_id, 'missing_fare' AS problem, NULL::DOUBLE AS diff FROM t WHERE trip_id NOT IN (SELECT trip_id FROM cur)
UNION ALL SELECT trip_id, 'orphan_fare', NULL::DOUBLE FROM cur WHERE trip_id NOT IN (SELECT trip_id FROM t)
UNION ALL SELECT trip_id, 'total_mismatch', diff FROM d WHERE abs(diff) > 0.005
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT *, epoch_us(ingested_at - pickup_datetime) / 3600e6 AS lag FROM taxi_trips),
f AS (SELECT CAST(min(ingested_at) AS DATE) AS d FROM taxi_trips GROUP BY trip_id),
fc AS (SELECT d, count(*) AS c FROM f GROUP BY d)
SELECT CAST(r.ingested_at AS DATE) AS arrival_day, count(*) AS n_rows, count(*) FILTER (WHERE lag > 24) AS n_late,
       count(*) - coalesce(any_value(fc.c), 0) AS n_repeats, max(lag) AS max_lag_hours
FROM r LEFT JOIN fc ON fc.d = CAST(r.ingested_at AS DATE) GROUP BY 1
"""

ZONE_HOUR_OF_WEEK_DEMAND_SQL = f"""
WITH z AS ({FILL_TRIP_ZONES_SQL}), t AS (SELECT DISTINCT trip_id, pickup_datetime FROM taxi_trips),
j AS (SELECT z.pickup_zone_filled AS pz, ((isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime))::INT AS how
      FROM t JOIN z USING (trip_id)),
g AS (SELECT pz, how, count(*) AS n FROM j GROUP BY 1, 2)
SELECT pz AS pickup_zone, zz.borough, how AS hour_of_week, n AS n_trips, n / sum(n) OVER (PARTITION BY pz) AS share
FROM g LEFT JOIN taxi_zones zz ON zz.zone_id = pz
"""

DRIVER_WEEKLY_HOURS_SQL = f"""
WITH c AS ({LOAD_TRIPS_SQL})
SELECT hack_license, CAST(date_trunc('week', pickup_datetime) AS DATE) AS week, count(*) AS n_trips,
       count(DISTINCT medallion) AS n_cabs, sum(trip_time_in_secs) / 3600.0 AS hours,
       sum(trip_time_in_secs) / 3600.0 > 60 AS over_limit
FROM c GROUP BY 1, 2
"""

HISTOGRAM_TRIP_DISTANCE_SQL = f"""
WITH c AS ({LOAD_TRIPS_SQL}),
b AS (SELECT CASE WHEN trip_distance >= 30 THEN 60 ELSE floor(trip_distance / 0.5)::INT END AS bin FROM c),
s AS (SELECT unnest(range(0, 61))::INT AS bin), g AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT s.bin, s.bin * 0.5 AS bin_start, coalesce(n, 0)::BIGINT AS n_trips,
       coalesce(n, 0) / (SELECT count(*) FROM c) AS share
FROM s LEFT JOIN g USING (bin)
"""

TRIPS_WITH_WEATHER_ASOF_SQL = f"""
WITH c AS ({LOAD_TRIPS_SQL}),
w AS (SELECT DISTINCT obs_time, CASE WHEN temp_c BETWEEN -60 AND 60 THEN temp_c END AS temp_c, precip_mm,
             snow_cm, conditions FROM weather_hourly WHERE station_id = 101),
m AS (SELECT c.trip_id, c.pickup_datetime, w.obs_time, w.temp_c, w.precip_mm, w.snow_cm, w.conditions,
             row_number() OVER (PARTITION BY c.trip_id ORDER BY w.obs_time DESC) AS rn
      FROM c LEFT JOIN w ON w.obs_time <= c.pickup_datetime AND w.obs_time > c.pickup_datetime - INTERVAL 3 HOUR)
SELECT trip_id, pickup_datetime, obs_time, temp_c, precip_mm, snow_cm, conditions FROM m WHERE rn = 1
"""

OVERLAPPING_CAB_TRIPS_SQL = f"""
WITH c AS ({LOAD_TRIPS_SQL})
SELECT a.trip_id, a.medallion, count(*) AS n_overlapping, min(b.trip_id) AS first_overlapping,
       max(epoch_us(least(a.dropoff_datetime, b.dropoff_datetime)
                    - greatest(a.pickup_datetime, b.pickup_datetime)) / 1e6) AS max_overlap_secs
FROM c a JOIN c b ON a.medallion = b.medallion AND a.trip_id <> b.trip_id
     AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
GROUP BY 1, 2
"""

HIRED_EVENT_TRIP_MATCH_SQL = """
WITH e AS (SELECT DISTINCT event_id, medallion, event_time FROM meter_events WHERE lower(trim(status)) = 'hired'),
t AS (SELECT DISTINCT trip_id, medallion, pickup_datetime FROM taxi_trips),
m AS (SELECT e.event_id, e.medallion, t.trip_id, abs(epoch_us(e.event_time - t.pickup_datetime)) / 1e6 AS gap,
             row_number() OVER (PARTITION BY e.event_id
                                ORDER BY abs(epoch_us(e.event_time - t.pickup_datetime)), t.trip_id) AS rn
      FROM e LEFT JOIN t ON t.medallion = e.medallion
           AND abs(epoch_us(e.event_time - t.pickup_datetime)) <= 60000000)
SELECT event_id, medallion, trip_id, gap AS gap_secs FROM m WHERE rn = 1
"""

CAB_UTILIZATION_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, medallion, event_time, lower(trim(status)) AS status FROM meter_events),
n AS (SELECT *, lead(event_time) OVER (PARTITION BY medallion ORDER BY event_time, event_id) AS nt FROM e),
iv AS (SELECT medallion, event_time AS s, nt FROM n WHERE status = 'hired' AND nt IS NOT NULL),
days AS (SELECT medallion, s, nt,
                CAST(unnest(generate_series(CAST(s AS DATE), CAST(nt AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM iv),
secs AS (SELECT medallion, day,
                sum(epoch_us(least(nt, day + INTERVAL 1 DAY) - greatest(s, CAST(day AS TIMESTAMP))) / 1e6) AS hs
         FROM days GROUP BY 1, 2),
cnt AS (SELECT medallion, CAST(event_time AS DATE) AS day, count(*) FILTER (WHERE status = 'hired') AS nh
        FROM e GROUP BY 1, 2)
SELECT coalesce(cnt.medallion, secs.medallion) AS medallion, coalesce(cnt.day, secs.day) AS day,
       coalesce(hs, 0.0) AS hired_secs, coalesce(nh, 0)::BIGINT AS n_hired
FROM cnt FULL JOIN secs ON cnt.medallion = secs.medallion AND cnt.day = secs.day
"""

GPS_TRACE_DISTANCE_SQL = """
WITH e AS (SELECT DISTINCT event_id, medallion, event_time, latitude, longitude FROM meter_events
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM e WINDOW w AS (PARTITION BY medallion ORDER BY event_time, event_id)),
l AS (SELECT medallion, CAST(event_time AS DATE) AS day,
             CASE WHEN CAST(pt AS DATE) = CAST(event_time AS DATE) THEN
               2 * 6371.0088 * asin(sqrt(least(1, greatest(0, pow(sin(radians(latitude - plat) / 2), 2)
                 + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))))
             END AS leg FROM p)
SELECT medallion, day, count(*) AS n_points, coalesce(sum(leg), 0) AS km, coalesce(max(leg), 0) AS max_leg_km
FROM l GROUP BY 1, 2
"""

FEEDBACK_TERM_FREQUENCY_SQL = r"""
WITH c AS (SELECT feedback_id, lang,
                  unnest(regexp_extract_all(lower(nfc_normalize(comment)), '\p{L}+')) AS token
           FROM trip_feedback WHERE comment IS NOT NULL AND lang IS NOT NULL),
g AS (SELECT lang, token, count(*) AS n, count(DISTINCT feedback_id) AS n_docs FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, token) AS rk FROM g)
SELECT lang, rk::INT AS rank, token, n, n_docs FROM r WHERE rk <= 20
"""

FEEDBACK_TAG_COUNTS_SQL = """
WITH x AS (SELECT feedback_id, rating, lower(trim(channel)) AS channel, lower(trim(unnest(tags))) AS tag
           FROM trip_feedback),
per AS (SELECT channel, tag, feedback_id, count(*) AS m, any_value(rating) AS rating
        FROM x WHERE tag IS NOT NULL GROUP BY 1, 2, 3)
SELECT channel, tag, sum(m)::BIGINT AS n_mentions, count(*) AS n_feedback, avg(rating) AS mean_rating
FROM per GROUP BY 1, 2
"""

DRIVER_RATING_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT trip_id, hack_license FROM taxi_trips),
j AS (SELECT hack_license, rating FROM trip_feedback f JOIN t USING (trip_id) WHERE rating IS NOT NULL),
m AS (SELECT avg(rating) AS m FROM j)
SELECT hack_license, count(*) AS n_ratings, avg(rating) AS mean_rating,
       (sum(rating) + 10 * (SELECT m FROM m)) / (count(*) + 10) AS shrunk_rating,
       avg(CASE WHEN rating <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM j GROUP BY 1
"""

RATING_VS_TIP_SQL = f"""
WITH f AS ({TRIP_FARE_FACTS_SQL})
SELECT rating, count(*) AS n, avg(CASE WHEN tipped THEN 1.0 WHEN NOT tipped THEN 0.0 END) AS tip_share,
       avg(tip_rate) AS mean_tip_rate
FROM trip_feedback fb JOIN f USING (trip_id) WHERE rating IS NOT NULL GROUP BY rating
"""

ZONE_PAIR_FARE_MATRIX_SQL = f"""
WITH f AS ({TRIP_FARE_FACTS_SQL}), z AS ({FILL_TRIP_ZONES_SQL}),
j AS (SELECT z.pickup_zone_filled AS pz, z.dropoff_zone_filled AS dz, fare_amount, minutes
      FROM f JOIN z USING (trip_id)
      WHERE rate_code = 1 AND z.pickup_zone_filled NOT IN (264, 265) AND z.dropoff_zone_filled NOT IN (264, 265)),
g AS (SELECT pz, dz, count(*) AS n, avg(fare_amount) AS mf, quantile_cont(fare_amount, 0.5) AS med,
             avg(minutes) AS mm FROM j GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT pz AS pickup_zone, dz AS dropoff_zone, a.borough AS pickup_borough, b.borough AS dropoff_borough,
       n AS n_trips, mf AS mean_fare, med AS median_fare, mm AS mean_minutes
FROM g LEFT JOIN taxi_zones a ON a.zone_id = pz LEFT JOIN taxi_zones b ON b.zone_id = dz
"""

WEATHER_DEMAND_HOURLY_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, pickup_datetime FROM taxi_trips),
h AS (SELECT date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips FROM t GROUP BY 1),
s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h),
hc AS (SELECT s.hour, coalesce(trips, 0) AS trips FROM s LEFT JOIN h USING (hour)),
w AS (SELECT obs_hour AS hour, conditions, precip_mm FROM ({WEATHER_GAP_FILL_SQL}) g
      WHERE station_id = 101),
j AS (SELECT hc.trips, w.conditions, w.precip_mm FROM hc LEFT JOIN w USING (hour))
SELECT conditions, count(*) AS n_hours, avg(trips) AS mean_trips,
       CASE WHEN count(precip_mm) >= 2 AND var_pop(trips) FILTER (WHERE precip_mm IS NOT NULL) > 0
                 AND var_pop(precip_mm) > 0 THEN corr(trips, precip_mm) END AS corr_precip
FROM j GROUP BY conditions
"""

SHIFT_REVENUE_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, medallion, event_time FROM meter_events),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY medallion ORDER BY event_time, event_id) AS pt FROM e),
g AS (SELECT *, sum(CASE WHEN pt IS NULL OR epoch_us(event_time - pt) > 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY medallion ORDER BY event_time, event_id) AS sid FROM p),
s AS (SELECT medallion, min(event_time) AS session_start, max(event_time) AS session_end FROM g GROUP BY medallion, sid),
f AS ({TRIP_FARE_FACTS_SQL}),
m AS (SELECT s.medallion, s.session_start, count(*) AS n, sum(total_amount) AS rev, sum(tip_amount) AS tips
      FROM s JOIN f ON f.medallion = s.medallion AND f.pickup_datetime BETWEEN s.session_start AND s.session_end
      GROUP BY 1, 2)
SELECT s.medallion, s.session_start, s.session_end, coalesce(n, 0)::BIGINT AS n_trips,
       coalesce(rev, 0.0) AS revenue, coalesce(tips, 0.0) AS tips
FROM s LEFT JOIN m USING (medallion, session_start)
"""
