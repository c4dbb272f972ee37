"""Rides of the streamed ride table by cab and day, reconciled with the cabs' hired time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.time import seconds_between
from statline.plans.taxi import CAB_UTILIZATION_DAILY_SQL, cab_utilization_daily
from statline.streaming.meter import read_rides, stream_rides


def rides_by_day(rides: DataFrame, hired: DataFrame) -> DataFrame:
    """Adds the number of rides that start on each cab's day and their time, split at midnight, to its hired time."""
    days = rides.select("medallion", "start_time", "end_time", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    since = F.greatest(F.col("start_time"), F.col("day").cast("timestamp_ntz"))
    until = F.least(F.col("end_time"), F.date_add("day", 1).cast("timestamp_ntz"))
    driven = days.groupBy("medallion", "day").agg(F.count(F.when(F.to_date("start_time") == F.col("day"), 1)).alias("n_rides"),
                                                  F.sum(seconds_between(since, until)).alias("ride_secs"))
    secs = F.coalesce("ride_secs", F.lit(0.0))
    return hired.join(driven, ["medallion", "day"], "left").select(
        "medallion", "day", F.coalesce("n_rides", F.lit(0)).cast("bigint").alias("n_rides"), F.round(secs, 6).alias("ride_secs"), "n_hired",
        F.round("hired_secs", 6).alias("hired_secs"), F.round(F.col("hired_secs") - secs, 6).alias("unmatched_secs"))


def meter_rides_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and hired time for each cab and day; the difference is hired time that belongs to no ride."""
    return rides_by_day(read_rides(spark, stream_rides(spark, tables_dir)), cab_utilization_daily(spark, tables_dir))


METER_RIDES_DAILY_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, medallion, event_time, lower(trim(status)) AS status FROM meter_events),
n AS (SELECT *, lead(event_time) OVER w AS until, lead(status) OVER w AS following FROM e WINDOW w AS (PARTITION BY medallion ORDER BY event_time, event_id)),
r AS (SELECT * FROM n WHERE status = 'hired' AND following = 'free' AND until <= event_time + INTERVAL 6 HOUR),
d AS (SELECT *, unnest(generate_series(date_trunc('day', event_time)::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM r),
s AS (SELECT medallion, midnight::DATE AS day, count(*) FILTER (WHERE event_time >= midnight) AS n_rides,
             sum(epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(event_time, midnight))) / 1e6 AS ride_secs FROM d GROUP BY ALL)
SELECT medallion, day, coalesce(n_rides, 0) AS n_rides, round(coalesce(ride_secs, 0), 6) AS ride_secs, n_hired, round(hired_secs, 6) AS hired_secs,
       round(hired_secs - coalesce(ride_secs, 0), 6) AS unmatched_secs
FROM ({CAB_UTILIZATION_DAILY_SQL}) LEFT JOIN s USING (medallion, day)
"""
