"""Privacy jobs: erasure of a driver's records on request, and a pseudonymised trip
export with keyed hashes and coarsened times and positions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.hashing import hmac_sha256_hex
from statline.functions.time import minute_floor, month_start
from statline.sources.sinks import write_partitioned

ERASE_TABLES = ["taxi_trips", "taxi_fares", "trip_feedback"]
COMMIT_DDL = ("version BIGINT, request_id STRING, table_name STRING, rows_before BIGINT, "
              "rows_deleted BIGINT, rows_after BIGINT, committed_at TIMESTAMP")


class TableStore:
    """Tables that change together, in versions under one folder.

    A version becomes current with the one file that logs it, after all its tables are
    written. What a stopped run has written before that is never read, and is overwritten by the
    next one. Older versions are removed if this object wrote them; those of earlier runs
    are left to the storage's retention rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root, []

    def log(self) -> DataFrame:
        """One row for each table and committed change."""
        return self.spark.read.schema(COMMIT_DDL).parquet(f"{self.root}/log")

    def version(self) -> int:
        return self.log().agg(F.max("version")).first()[0]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={self.version()}/{table}")

    def commit(self, version: int, tables: dict[str, DataFrame] | None, rows: list[tuple]) -> None:
        """Write ``tables`` as ``version`` if given, then log it with ``rows``: request, table, rows before, deleted and after."""
        for name, df in (tables or {}).items():
            df.write.mode("overwrite").parquet(f"{self.root}/v={version}/{name}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        log = self.spark.createDataFrame([(version, *row, now) for row in rows], COMMIT_DDL)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        if tables:
            for old in self.written:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={old}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written = [version]


def stage_tables(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Write the first version of the tables."""
    store.commit(0, tables, [(None, name, None, None, None) for name in tables])


def erase_drivers(store: TableStore, licenses: list[str], request_id: str | None = None) -> DataFrame:
    """Delete every record of the given drivers from the stored trip, fare and feedback tables.

    Trip rows of the drivers go; fare rows go when they name a listed driver or
    belong to a deleted trip; feedback rows go when they belong to a deleted trip.
    All three tables switch to their new version together, with the audit row of each, so
    a run that stops before has changed nothing and can be repeated. A rerun after the
    end finds nothing to delete and writes no new version.
    """
    spark, request_id, version = store.spark, request_id or uuid.uuid4().hex, store.version()
    hit = spark.createDataFrame([(x,) for x in sorted(set(licenses))], "hack_license STRING")
    before = {t: store.read(t) for t in ERASE_TABLES}
    gone_trips = before["taxi_trips"].join(hit, "hack_license", "left_semi").select("trip_id").distinct()
    keep = {
        "taxi_trips": before["taxi_trips"].join(hit, "hack_license", "left_anti"),
        "taxi_fares": before["taxi_fares"].join(hit, "hack_license", "left_anti").join(gone_trips, "trip_id", "left_anti"),
        "trip_feedback": before["trip_feedback"].join(gone_trips, "trip_id", "left_anti"),
    }
    counts = {t: (before[t].count(), keep[t].count()) for t in ERASE_TABLES}
    rows = [(request_id, t, b, b - a, a) for t, (b, a) in counts.items()]
    changed = any(b != a for b, a in counts.values())
    store.commit(version + changed, keep if changed else None, rows)
    return spark.createDataFrame([row[1:] for row in rows],
                                 "table_name STRING, rows_before BIGINT, rows_deleted BIGINT, rows_after BIGINT")


def pseudonymize_trips(trips: DataFrame, key: str) -> DataFrame:
    """Trips with keyed-hash ids, minute-truncated times and 3-decimal positions."""
    return trips.select(
        "trip_id",
        hmac_sha256_hex("medallion", key).alias("medallion_hash"),
        hmac_sha256_hex("hack_license", key).alias("hack_hash"),
        minute_floor("pickup_datetime").alias("pickup_minute"),
        minute_floor("dropoff_datetime").alias("dropoff_minute"),
        *[F.round(c, 3).alias(c) for c in ("pickup_latitude", "pickup_longitude",
                                            "dropoff_latitude", "dropoff_longitude")],
        "pickup_zone", "dropoff_zone", "trip_distance")


EXPORT_DDL = (
    "trip_id BIGINT, medallion_hash STRING, hack_hash STRING, pickup_minute TIMESTAMP_NTZ, "
    "dropoff_minute TIMESTAMP_NTZ, pickup_latitude DOUBLE, pickup_longitude DOUBLE, "
    "dropoff_latitude DOUBLE, dropoff_longitude DOUBLE, pickup_zone INT, dropoff_zone INT, "
    "trip_distance DOUBLE, pickup_month DATE")


def export_pseudonymized(spark: SparkSession, trips: DataFrame, key: str, out: str) -> DataFrame:
    """Write the pseudonymised export partitioned by pickup month; return the stored files."""
    write_partitioned(pseudonymize_trips(trips, key).withColumn("pickup_month",
                                                                month_start("pickup_minute")),
                      out, "pickup_month", "trip_id")
    return spark.read.schema(EXPORT_DDL).parquet(out).drop("pickup_month")
