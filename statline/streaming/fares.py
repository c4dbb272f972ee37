"""Daily revenue kept current while the fare feed streams in with corrections.

State: each trip's current record, cut to what its day and its order need, and the
daily table. A merged trip keeps the record that the batch has replaced. For the trips
a batch changes, that record is subtracted from its day and the new one added, so the
daily table is updated in place and a correction replaces, never adds to, its trip's
amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import new_run_dir
from statline.sources.replay import landed_stream, replay
from statline.sources.tables import SCHEMAS, read_table
from statline.streaming.state_tables import read_state, versioned_sink

DAILY_DDL = "day DATE, n_trips BIGINT, revenue DOUBLE, tips DOUBLE"
FARE_DDL = SCHEMAS["taxi_fares"]
#: Records of a trip are ordered by these columns in turn, nulls lowest; the greatest one is current.
RECORD = ["updated_at", "total_amount", "fare_amount", "tip_amount", "pickup_datetime"]
_RECORD_DDL = "STRUCT<updated_at: TIMESTAMP_NTZ, total_amount: DOUBLE, fare_amount: DOUBLE, tip_amount: DOUBLE, pickup_datetime: TIMESTAMP_NTZ>"
LATEST_FARES_DDL = f"trip_id BIGINT, r {_RECORD_DDL}, replaced {_RECORD_DDL}, changed BOOLEAN"


def _merge(state, batch: DataFrame):
    fares = batch.select("trip_id", F.struct(*RECORD).alias("r"), F.lit(False).alias("stored"))
    if state is not None:
        fares = fares.unionByName(state["fares"].select("trip_id", "r", F.lit(True).alias("stored")))
    # Rows are dealt first, as a trip rarely has two that a task could merge before.
    newest = fares.repartition("trip_id").groupBy("trip_id").agg(F.max("r").alias("r"), F.max(F.when(F.col("stored"), F.col("r"))).alias("old"))
    changed = F.col("old").isNull() | (F.col("r") > F.col("old"))
    fares = newest.select("trip_id", "r", F.when(changed, F.col("old")).alias("replaced"), changed.alias("changed"))

    def daily(written):
        now = written["fares"].where("changed")
        days = now.select("r.*", F.lit(1).alias("sign")).unionByName(now.where("replaced IS NOT NULL").select("replaced.*", F.lit(-1).alias("sign")))
        days = days.groupBy(F.to_date("pickup_datetime").alias("day")).agg(
            F.sum("sign").alias("n_trips"), F.sum(F.col("total_amount") * F.col("sign")).alias("revenue"),
            F.coalesce(F.sum(F.col("tip_amount") * F.col("sign")), F.lit(0.0)).alias("tips"))
        if state is not None:
            days = state["daily"].unionByName(days).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("n_trips", "revenue", "tips")))
        return days.where("n_trips > 0")

    return {"fares": fares, "daily": daily}


def fare_stream_daily_revenue(spark: SparkSession, tables_dir: str, n_slots: int = 6) -> DataFrame:
    """Replay the fare feed in updated_at order through a stream with one stop and
    restart; returns the final daily revenue table."""
    run = new_run_dir(spark, "fare_stream")
    landing, store, ck = f"{run}/landing", f"{run}/state", f"{run}/ck"
    schemas = {"fares": LATEST_FARES_DDL, "daily": DAILY_DDL}
    sink = versioned_sink(store, schemas, _merge)
    for _ in replay(read_table(spark, tables_dir, "taxi_fares"), "updated_at", landing, n_slots):
        q = (landed_stream(spark, FARE_DDL, landing).writeStream.foreachBatch(sink).option("checkpointLocation", ck)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return read_state(spark, store, schemas)["daily"].select("day", "n_trips", "revenue", "tips")


FARE_STREAM_DAILY_REVENUE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC,
      total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST) rn FROM taxi_fares) WHERE rn = 1)
SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS n_trips, sum(total_amount) AS revenue,
       coalesce(sum(tip_amount), 0) AS tips
FROM cur GROUP BY 1
"""
