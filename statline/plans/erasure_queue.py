"""Drivers' erasure requests as lasting rules, worked off while records go on arriving.

A request covers what its driver did before it, also the records that arrive afterwards. So a
request is never just a deletion: it stays as a rule, and each run applies all rules to the stored
tables and to the new arrivals together. Of a removed record only the trip's number, its time of
arrival and the request are kept, for the report and so that fares and feedback of a removed trip
are still known when they come in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.text import lower_code
from statline.plans.privacy import TableStore, stage_tables
from statline.session import new_run_dir
from statline.sources.tables import SCHEMAS, read_table

#: When a record of each table arrives.
ARRIVAL = {"taxi_trips": "ingested_at", "taxi_fares": "updated_at", "trip_feedback": "submitted_at"}
REMOVED_DDL = ("table_name STRING, trip_id BIGINT, arrived TIMESTAMP_NTZ, "
               "request STRUCT<requested_at: TIMESTAMP_NTZ, request_id: BIGINT>")


def deletion_rules(requests: DataFrame) -> DataFrame:
    """For each driver, the spans of pickup times that a request is the first to cover.

    A request covers all pickups before it, so the first one to cover a pickup is the next one after
    it. Spans of a driver don't overlap, and a record matches at most one. Of requests with
    the same time the smallest request_id counts.
    """
    own = (requests.select(lower_code("hack_license").alias("driver"), "requested_at", "request_id").where("driver IS NOT NULL")
           .groupBy("driver", "requested_at").agg(F.min("request_id").alias("request_id")))
    before = F.lag("requested_at").over(Window.partitionBy("driver").orderBy("requested_at"))
    return own.select("driver", before.alias("since"), F.struct("requested_at", "request_id").alias("request"))


def _covered(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``request``, the first one that covers the record by its driver and pickup time."""
    pickup = F.col("pickup_datetime")
    match = ((F.col("hack_license") == F.col("driver")) & (pickup < F.col("request.requested_at"))
             & (F.col("since").isNull() | (pickup >= F.col("since"))))
    return records.join(rules, match, "left").drop("driver", "since")


def _first_of_trip(removed: DataFrame) -> DataFrame:
    return removed.groupBy("trip_id").agg(F.min("request").alias("trip_request"))


def work_off(store: TableStore, requests: DataFrame, arrivals: dict[str, DataFrame]) -> None:
    """Take in new requests and new records, and remove all records that any request so far covers.

    The tables, the finished requests and the list of removed records change together, in one
    new version. A run that stops before has changed nothing and is repeated as it was.
    """
    if requests.isEmpty() and all(rows.isEmpty() for rows in arrivals.values()):
        return
    finished = store.read("requests").unionByName(requests)
    rules = deletion_rules(finished)
    rows = {name: store.read(name).unionByName(arrivals[name]) for name in ARRIVAL}
    gone = lambda judged, name: judged.where("request IS NOT NULL").select(
        F.lit(name).alias("table_name"), "trip_id", F.col(ARRIVAL[name]).alias("arrived"), "request")
    judged = {"taxi_trips": _covered(rows["taxi_trips"], rules)}
    removed = store.read("removed")
    trips = _first_of_trip(removed.where("table_name = 'taxi_trips'").unionByName(gone(judged["taxi_trips"], "taxi_trips")))
    judged["taxi_fares"] = (_covered(rows["taxi_fares"], rules).join(trips, "trip_id", "left")
                            .withColumn("request", F.least("request", "trip_request")))
    judged["trip_feedback"] = rows["trip_feedback"].join(trips, "trip_id", "left").withColumnRenamed("trip_request", "request")
    tables = {name: judged[name].where("request IS NULL").select(*rows[name].columns) for name in ARRIVAL}
    tables["removed"] = reduce(DataFrame.unionByName, (gone(judged[name], name) for name in ARRIVAL), removed)
    tables["requests"] = finished
    store.commit(store.version() + 1, tables, [(None, name, None, None, None) for name in tables])


def erasure_report(store: TableStore) -> DataFrame:
    """For each finished request and table, the records removed that were there at its time, and those that came later."""
    removed = store.read("removed")
    trips = _first_of_trip(removed.where("table_name = 'taxi_trips'"))
    in_time = F.col("arrived") <= F.col("request.requested_at")
    counts = (removed.join(trips, "trip_id", "left").withColumn("request", F.least("request", "trip_request"))
              .groupBy("request.request_id", "table_name")
              .agg(F.count(F.when(in_time, 1)).alias("n_erased"), F.count(F.when(~in_time, 1)).alias("n_blocked")))
    every = store.read("requests").select("request_id", F.explode(F.array(*map(F.lit, ARRIVAL))).alias("table_name"))
    return every.join(counts, ["request_id", "table_name"], "left").fillna(0, ["n_erased", "n_blocked"])


def new_queue(spark: SparkSession, root: str) -> TableStore:
    """An empty store for the three tables and their requests."""
    store = TableStore(spark, root)
    schemas = {name: SCHEMAS[name] for name in ARRIVAL} | {"requests": SCHEMAS["erasure_requests"], "removed": REMOVED_DDL}
    stage_tables(store, {name: spark.createDataFrame([], ddl) for name, ddl in schemas.items()})
    return store


def erasure_request_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work off all erasure requests in two runs, each with what had arrived by then, and report them.

    The first run ends half-way through the time of the requests, so rules of the first run meet
    records that only arrive in the second.
    """
    requests = read_table(spark, tables_dir, "erasure_requests")
    store = new_queue(spark, new_run_dir(spark, "erasure_queue"))
    first, last = requests.agg(F.min("requested_at"), F.max("requested_at")).first()
    if first is not None:
        half = F.lit((first + (last - first) / 2).isoformat(" ")).cast("timestamp_ntz")
        early = lambda time: F.coalesce(F.col(time) <= half, F.lit(False))
        work_off(store, requests.where(early("requested_at")), {t: read_table(spark, tables_dir, t).where(early(c)) for t, c in ARRIVAL.items()})
        work_off(store, requests.where(~early("requested_at")), {t: read_table(spark, tables_dir, t).where(~early(c)) for t, c in ARRIVAL.items()})
    return erasure_report(store)


ERASURE_REQUEST_QUEUE_SQL = """
WITH r AS (SELECT request_id, requested_at, lower(trim(hack_license)) AS driver FROM erasure_requests),
t AS (SELECT row_number() OVER () AS i, * FROM taxi_trips),
f AS (SELECT row_number() OVER () AS i, * FROM taxi_fares),
trip AS (SELECT i, trip_id, ingested_at AS arrived, requested_at, request_id
         FROM t JOIN r ON hack_license = driver AND pickup_datetime < requested_at),
pairs AS (
  SELECT 'taxi_trips' AS table_name, i, arrived, requested_at, request_id FROM trip
  UNION ALL SELECT 'taxi_fares', i, updated_at, requested_at, request_id
  FROM f JOIN r ON hack_license = driver AND pickup_datetime < requested_at
  UNION ALL SELECT 'taxi_fares', f.i, updated_at, requested_at, request_id FROM f JOIN trip USING (trip_id)
  UNION ALL SELECT 'trip_feedback', feedback_id, submitted_at, requested_at, request_id FROM trip_feedback JOIN trip USING (trip_id)),
firsts AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY table_name, i ORDER BY requested_at, request_id) = 1),
n AS (SELECT request_id, table_name, count(*) FILTER (WHERE arrived <= requested_at) AS n_erased,
             count(*) FILTER (WHERE arrived > requested_at) AS n_blocked FROM firsts GROUP BY ALL)
SELECT request_id, table_name, coalesce(n_erased, 0) AS n_erased, coalesce(n_blocked, 0) AS n_blocked
FROM r CROSS JOIN (VALUES ('taxi_trips'), ('taxi_fares'), ('trip_feedback')) AS names(table_name) LEFT JOIN n USING (request_id, table_name)
"""
