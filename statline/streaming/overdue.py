"""Alerts on trips whose fare, or fares whose trip, is missing for over a day.

Trips and fares arrive as two feeds. Spark's state store keeps the first arrival of both sides of
each trip. What this module stores itself are the trips that wait for less than a day, a small table, and two
tables that only grow: alerts raised and alerts resolved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import new_run_dir
from statline.sources.replay import arrival_slots, slot_files
from statline.sources.tables import read_table
from statline.streaming.state_tables import commit_version, committed_versions

WAIT_HOURS = 24
ARRIVAL_DDL = "trip_id BIGINT, at TIMESTAMP_NTZ"
PAIR_DDL = "trip_id BIGINT, trip_at TIMESTAMP_NTZ, fare_at TIMESTAMP_NTZ"
RAISED_DDL = "trip_id BIGINT, missing STRING, waiting_since TIMESTAMP_NTZ, alert_at TIMESTAMP_NTZ"
RESOLVED_DDL = "trip_id BIGINT, resolved_at TIMESTAMP_NTZ"


def _read(spark: SparkSession, store: str, name: str, ddl: str, versions: list[int]) -> DataFrame:
    paths = [f"{store}/{name}/v={v}" for v in versions]
    return spark.read.schema(ddl).parquet(*paths) if paths else spark.createDataFrame([], ddl)


def update_alerts(arrived: DataFrame, store: str, version: int) -> None:
    """Raise the alerts that have fallen due, and resolve those whose missing record has come.

    ``arrived`` has, for each trip with new records, the first arrival of either side so far and the
    last arrival of any (``trip_id, trip_at, fare_at, last_at``). The newest arrival is the clock. Each alert is
    raised and resolved once: trips that come again, with repeats or corrections, are looked up among the
    alerts before. A version that a stop has left half-way is written again.
    """
    spark = arrived.sparkSession
    arrived = arrived.persist()
    try:
        clock = arrived.agg(F.max("last_at")).first()[0]
        before = [v for v in committed_versions(spark, store) if v < version]
        waiting = _read(spark, store, "waiting", PAIR_DDL, before[-1:])
        pairs = waiting.join(arrived, "trip_id", "left_anti").unionByName(arrived.select("trip_id", "trip_at", "fare_at"))
        since, complete = F.least("trip_at", "fare_at"), F.col("trip_at").isNotNull() & F.col("fare_at").isNotNull()
        alert_at = since + F.make_dt_interval(hours=F.lit(WAIT_HOURS))
        until = F.when(complete, F.greatest("trip_at", "fare_at")).otherwise(F.lit(None if clock is None else clock.isoformat(" ")).cast("timestamp_ntz"))
        due = F.coalesce(until > alert_at, F.lit(False))
        late_fare = F.col("fare_at").isNull() | F.coalesce(F.col("trip_at") < F.col("fare_at"), F.lit(False))
        raised = pairs.where(due).select("trip_id", F.when(late_fare, "fare").otherwise("trip").alias("missing"), since.alias("waiting_since"), alert_at.alias("alert_at"))
        resolved = pairs.where(due & complete).select("trip_id", until.alias("resolved_at"))
        for name, ddl, new in (("raised", RAISED_DDL, raised), ("resolved", RESOLVED_DDL, resolved)):
            known = _read(spark, store, name, ddl, before).select("trip_id")
            new.join(known, "trip_id", "left_anti").write.mode("overwrite").parquet(f"{store}/{name}/v={version}")
        pairs.where(~due & ~complete).write.mode("overwrite").parquet(f"{store}/waiting/v={version}")
        commit_version(spark, store, version)
    finally:
        arrived.unpersist()


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts so far; ``resolved_at`` is null while the record is missing."""
    versions = committed_versions(spark, store)
    return _read(spark, store, "raised", RAISED_DDL, versions).join(_read(spark, store, "resolved", RESOLVED_DDL, versions), "trip_id", "left")


def take_in(spark: SparkSession, landing: str, store: str, checkpoint: str) -> None:
    """Process all records that have landed since the last call, then stop.

    ``landing`` holds the folders ``trips`` and ``fares``. A restart goes on where the last call ended.
    """
    side = lambda name, trip, fare: (spark.readStream.schema(ARRIVAL_DDL).parquet(f"{landing}/{name}")
                                     .select("trip_id", trip.cast("timestamp_ntz").alias("trip_at"), fare.cast("timestamp_ntz").alias("fare_at"), "at"))
    both = side("trips", F.col("at"), F.lit(None)).unionByName(side("fares", F.lit(None), F.col("at")))
    firsts = both.groupBy("trip_id").agg(F.min("trip_at").alias("trip_at"), F.min("fare_at").alias("fare_at"), F.max("at").alias("last_at"))
    query = (firsts.writeStream.outputMode("update").foreachBatch(lambda batch, version: update_alerts(batch, store, version))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def deliver(trips: DataFrame, fares: DataFrame, landing: str, n_slots: int) -> Iterator[None]:
    """Land both feeds in arrival order, slot by slot with the same borders; yields after each slot."""
    feeds = [trips.select("trip_id", F.col("ingested_at").alias("at"), F.lit("trips").alias("feed")),
             fares.select("trip_id", F.col("updated_at").alias("at"), F.lit("fares").alias("feed"))]
    for k, rows in enumerate(arrival_slots(reduce(DataFrame.unionByName, feeds), "at", n_slots)):
        for name in ("trips", "fares"):
            (rows.where(F.col("feed") == name).select("trip_id", "at").repartition(slot_files(trips.sparkSession))
             .write.mode("append").parquet(f"{landing}/{name}"))
        yield


def trip_fare_overdue_alerts(spark: SparkSession, tables_dir: str, n_slots: int = 4) -> DataFrame:
    """Replay trips and fares as two streams, stopped and restarted after each slot; returns all alerts."""
    run = new_run_dir(spark, "overdue_alerts")
    for _ in deliver(read_table(spark, tables_dir, "taxi_trips"), read_table(spark, tables_dir, "taxi_fares"), f"{run}/landing", n_slots):
        take_in(spark, f"{run}/landing", f"{run}/alerts", f"{run}/checkpoint")
    return read_alerts(spark, f"{run}/alerts")


TRIP_FARE_OVERDUE_ALERTS_SQL = """
WITH t AS (SELECT trip_id, min(ingested_at) AS t FROM taxi_trips GROUP BY 1), f AS (SELECT trip_id, min(updated_at) AS f FROM taxi_fares GROUP BY 1),
e AS (SELECT greatest((SELECT max(ingested_at) FROM taxi_trips), (SELECT max(updated_at) FROM taxi_fares)) AS last),
w AS (SELECT trip_id, t, f, least(t, f) AS since, CASE WHEN t IS NOT NULL AND f IS NOT NULL THEN greatest(t, f) END AS arrived, last
      FROM t FULL JOIN f USING (trip_id), e)
SELECT trip_id, CASE WHEN f IS NULL OR t < f THEN 'fare' ELSE 'trip' END AS missing, since AS waiting_since,
       since + INTERVAL 24 HOUR AS alert_at, arrived AS resolved_at
FROM w WHERE coalesce(arrived, last) > since + INTERVAL 24 HOUR
"""
