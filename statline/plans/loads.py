"""Incremental and versioned loads: trips in daily arrival batches with a
high-water mark, and the full version history (SCD type 2) of each trip's fare.

Tables written here are plain Parquet folders. Re-running a step rewrites only
the partitions that step owns (dynamic partition overwrite), which is what makes
a restart after a stop free of duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.text import upper_code
from statline.session import new_run_dir
from statline.sources.marks import read_marks, set_mark
from statline.sources.sinks import write_partitioned
from statline.sources.tables import read_table

ARRIVED_DDL = "trip_id BIGINT, n_rows BIGINT, is_new BOOLEAN, batch DATE"
#: Arrival dates whose rows are written by one job. A stop costs at most so many dates.
DATES_PER_JOB = 62


def high_water_mark(spark: SparkSession, store: str) -> dt.date | None:
    """Last finished arrival batch, or None before the first load."""
    marks = read_marks(spark, f"{store}/marks")
    return dt.date.fromisoformat(marks[-1]) if marks else None


def _arrived(spark: SparkSession, store: str, mark: dt.date | None) -> DataFrame:
    """The rows of all finished batches."""
    if mark is None:
        return spark.createDataFrame([], ARRIVED_DDL)
    return spark.read.schema(ARRIVED_DDL).parquet(f"{store}/arrived").where(F.col("batch") <= F.lit(mark))


def load_trip_batches(spark: SparkSession, raw: DataFrame, store: str,
                      until: dt.date | None = None) -> dt.date | None:
    """Load every arrival batch after the high-water mark up to ``until`` (inclusive).

    A batch is one date of ``ingested_at``. The table of arrived trips is partitioned by it and
    has one row for each trip and batch, which says how many raw rows came and whether the trip
    was new. Dates are finished one by one, in order, each with its own mark. A job writes some
    weeks of them at a time, because single days make far more jobs than data. Readers see
    nothing beyond the last mark, and the next run writes the dates after it again, whatever has
    arrived since. Returns the new mark.
    """
    mark = high_water_mark(spark, store)
    pending = raw.select("trip_id", F.to_date("ingested_at").alias("batch")).where("batch IS NOT NULL")
    if mark is not None:
        pending = pending.where(F.col("batch") > F.lit(mark))
    if until is not None:
        pending = pending.where(F.col("batch") <= F.lit(until))
    dates = [r["batch"] for r in pending.select("batch").distinct().orderBy("batch").collect()]
    for start in range(0, len(dates), DATES_PER_JOB):
        own = dates[start:start + DATES_PER_JOB]
        came = pending.where(F.col("batch").between(own[0], own[-1])).groupBy("trip_id", "batch").agg(F.count(F.lit(1)).alias("n_rows"))
        known = _arrived(spark, store, mark).where("is_new").select("trip_id", F.lit(True).alias("known"))
        first = F.min("batch").over(Window.partitionBy("trip_id"))  # a trip comes on few dates
        rows = (came.join(known, "trip_id", "left")
                .select("trip_id", "n_rows", (F.col("known").isNull() & (F.col("batch") == first)).alias("is_new"), "batch"))
        write_partitioned(rows, f"{store}/arrived", "batch", "trip_id", replace_written_only=True)
        for mark in own:
            set_mark(spark, f"{store}/marks", mark.isoformat())
    return mark


def loaded_trips(spark: SparkSession, store: str) -> DataFrame:
    """One row for each loaded trip: its first arrival batch and the number of raw rows seen, up to the high-water mark."""
    return (_arrived(spark, store, high_water_mark(spark, store)).groupBy("trip_id")
            .agg(F.max(F.when(F.col("is_new"), F.col("batch"))).alias("load_batch"), F.sum("n_rows").cast("int").alias("n_rows_seen")))


def incremental_trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load trips by arrival day with a stop half-way through the arrival range and a
    resume from the high-water mark; returns the final loaded table."""
    raw = read_table(spark, tables_dir, "taxi_trips")
    store = new_run_dir(spark, "trip_loads")
    span = raw.agg(F.min(F.to_date("ingested_at")), F.max(F.to_date("ingested_at"))).first()
    if span[0] is not None:
        stop = span[0] + (span[1] - span[0]) / 2
        load_trip_batches(spark, raw, store, until=stop)
        load_trip_batches(spark, raw, store)
    return loaded_trips(spark, store)


# ---------------------------------------------------------------------------
# Fare version history
# ---------------------------------------------------------------------------

RAW_FARE_COLUMNS = ["trip_id", "medallion", "hack_license", "pickup_datetime", "payment_type",
                    "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount",
                    "total_amount", "updated_at"]
HISTORY_COLUMNS = ["trip_id", "version", "valid_from", "valid_to", "is_current", "payment_type",
                   "fare_amount", "tip_amount", "total_amount"]


def _versions(records: DataFrame) -> DataFrame:
    """Number the distinct records of each trip and give them validity intervals."""
    order = [F.col("updated_at"), F.col("total_amount"), F.col("fare_amount"),
             F.col("tip_amount").asc_nulls_first(), F.col("payment_type").asc_nulls_first(),
             F.col("surcharge"), F.col("mta_tax"), F.col("tolls_amount"), F.col("medallion"),
             F.col("hack_license"), F.col("pickup_datetime")]
    w = Window.partitionBy("trip_id").orderBy(*order)
    nxt = F.lead("updated_at").over(w)
    return records.select(*RAW_FARE_COLUMNS, F.row_number().over(w).cast("int").alias("version"),
                          nxt.alias("valid_to"))


def merge_fare_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of fare records into the history table.

    Trips untouched by the batch keep their rows; for the trips in the batch the
    stored records and the new ones are combined, de-duplicated and renumbered, so
    the current version is closed, late records slot in by time, and replaying a
    batch changes nothing. The per-trip window sees only that trip's few versions.
    """
    new = batch.select(*RAW_FARE_COLUMNS)
    if history is None:
        return _versions(new.distinct())
    touched = new.select("trip_id").distinct()
    keep = history.join(touched, "trip_id", "left_anti")
    redo = history.join(touched, "trip_id", "left_semi").select(*RAW_FARE_COLUMNS)
    return keep.unionByName(_versions(redo.unionByName(new).distinct()))


def history_view(history: DataFrame) -> DataFrame:
    return history.select(
        "trip_id", "version", F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        upper_code("payment_type").alias("payment_type"), "fare_amount", "tip_amount",
        "total_amount")


HISTORY_DDL = (
    "trip_id BIGINT, medallion STRING, hack_license STRING, pickup_datetime TIMESTAMP_NTZ, "
    "payment_type STRING, fare_amount DOUBLE, surcharge DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, "
    "tolls_amount DOUBLE, total_amount DOUBLE, updated_at TIMESTAMP_NTZ, version INT, "
    "valid_to TIMESTAMP_NTZ")


def fare_history_scd2(spark: SparkSession, tables_dir: str, n_batches: int = 3) -> DataFrame:
    """Build the fare version history by merging the feed in hash-split batches (not in
    time order), writing each merged table before the next batch."""
    fares = read_table(spark, tables_dir, "taxi_fares")
    run = new_run_dir(spark, "fare_history")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in RAW_FARE_COLUMNS]), F.lit(n_batches))
    history = None
    for b in range(n_batches):
        merged = merge_fare_history(history, fares.where(bucket == b))
        path = f"{run}/v{b}"
        merged.write.mode("overwrite").parquet(path)
        history = spark.read.schema(HISTORY_DDL).parquet(path)
    return history_view(history)


FARE_HISTORY_SCD2_SQL = """
WITH d AS (SELECT DISTINCT * FROM taxi_fares),
v AS (SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS valid_to FROM d
      WINDOW w AS (PARTITION BY trip_id ORDER BY updated_at, total_amount, fare_amount,
                   tip_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST, surcharge, mta_tax,
                   tolls_amount, medallion, hack_license, pickup_datetime))
SELECT trip_id, version::INT AS version, updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current, upper(trim(payment_type)) AS payment_type,
       fare_amount, tip_amount, total_amount
FROM v
"""
