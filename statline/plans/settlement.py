"""Monthly settlement of drivers' fares as a ledger.

The first record of a trip's fare books its amount. Each later record takes the amount before
it back from the driver who had it and posts its own, in the month in which it is made. So a
month that has been settled never changes, and a driver's balance always adds up to the fares
as they stand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.time import month_start
from statline.session import new_run_dir
from statline.sources.marks import read_marks, set_mark
from statline.sources.sinks import write_partitioned
from statline.sources.tables import read_table

MONEY = "decimal(18,2)"
SETTLEMENT_DDL = (f"hack_license STRING, n_new BIGINT, n_corrections BIGINT, booked {MONEY}, adjusted {MONEY}, "
                  f"balance {MONEY}, month DATE")


def postings(fares: DataFrame) -> DataFrame:
    """All entries of the ledger: ``hack_license, month, n_new, n_corrections, booked, adjusted``.

    Versions of a trip's fare are its distinct records in order of time, then of amounts.
    """
    versions = Window.partitionBy("trip_id").orderBy("updated_at", "total_amount", "fare_amount", "tip_amount", "hack_license")  # nulls first
    amount = F.col("total_amount").cast(MONEY)
    v = fares.distinct().select(month_start("updated_at").alias("month"), "hack_license", amount.alias("amount"),
                                F.lag(F.struct("hack_license", amount.alias("amount"))).over(versions).alias("before"))
    entry = lambda driver, new, correction, booked, adjusted: F.struct(
        driver.alias("hack_license"), F.lit(new).cast("bigint").alias("n_new"), F.lit(correction).cast("bigint").alias("n_corrections"),
        booked.cast(MONEY).alias("booked"), adjusted.cast(MONEY).alias("adjusted"))
    nothing = F.lit(0)
    first = F.array(entry(F.col("hack_license"), 1, 0, F.col("amount"), nothing))
    later = F.array(entry(F.col("hack_license"), 0, 1, nothing, F.col("amount")),
                    entry(F.col("before.hack_license"), 0, 0, nothing, -F.col("before.amount")))
    return v.select("month", F.explode(F.when(F.col("before").isNull(), first).otherwise(later)).alias("entry")).select("month", "entry.*")


def _settled(spark: SparkSession, store: str, last: dt.date | None) -> DataFrame:
    if last is None:
        return spark.createDataFrame([], SETTLEMENT_DDL)
    return spark.read.schema(SETTLEMENT_DDL).parquet(f"{store}/months").where(F.col("month") <= F.lit(last))


def last_settled_month(spark: SparkSession, store: str) -> dt.date | None:
    months = read_marks(spark, f"{store}/settled")
    return dt.date.fromisoformat(months[-1]) if months else None


def settle_months(fares: DataFrame, store: str, until: dt.date | None = None) -> DataFrame:
    """Settle all months after the last settled one, up to ``until``, and return the whole settlement.

    Each month is a partition of the table in ``store``. Balances go on from the last settled
    month, and months up to it are only read. A month counts once it is marked as settled; what a
    stopped run has written is written again.
    """
    spark = fares.sparkSession
    last = last_settled_month(spark, store)
    new = postings(fares if until is None else fares.where(month_start("updated_at") <= F.lit(until)))
    if last is not None:
        new = new.where(F.col("month") > F.lit(last))
    sums = new.groupBy("hack_license", "month").agg(*(F.sum(c).alias(c) for c in ("n_new", "n_corrections", "booked", "adjusted")))
    before = _settled(spark, store, last).groupBy("hack_license").agg(F.max_by("balance", "month").alias("before"))
    so_far = Window.partitionBy("hack_license").orderBy("month")  # one row for each month
    balance = F.coalesce("before", F.lit(0)) + F.sum(F.col("booked") + F.col("adjusted")).over(so_far)
    rows = sums.join(before, "hack_license", "left").select(
        "hack_license", "n_new", "n_corrections", *(F.col(c).cast(MONEY).alias(c) for c in ("booked", "adjusted")), balance.cast(MONEY).alias("balance"), "month")
    months = [r["month"] for r in new.select("month").distinct().orderBy("month").collect()]
    if months:
        write_partitioned(rows, f"{store}/months", "month", "hack_license", replace_written_only=True)
    for last in months:
        set_mark(spark, f"{store}/settled", last.isoformat())
    return _settled(spark, store, last).select("hack_license", "month", "n_new", "n_corrections",
                                               *(F.col(c).cast("double").alias(c) for c in ("booked", "adjusted", "balance")))


def driver_monthly_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle all months of the fare feed in two runs, the second one for the months after the first."""
    fares = read_table(spark, tables_dir, "taxi_fares")
    store = new_run_dir(spark, "settlement")
    first, last = fares.agg(F.min("updated_at"), F.max("updated_at")).first()
    if first is not None:
        settle_months(fares, store, (first + (last - first) / 2).date().replace(day=1))
    return settle_months(fares, store)


DRIVER_MONTHLY_SETTLEMENT_SQL = """
WITH v AS (SELECT *, date_trunc('month', updated_at)::DATE AS month, lag(total_amount) OVER w AS old_amount, lag(hack_license) OVER w AS old_driver
           FROM (SELECT DISTINCT * FROM taxi_fares)
           WINDOW w AS (PARTITION BY trip_id ORDER BY updated_at, total_amount, fare_amount, tip_amount NULLS FIRST, hack_license)),
p AS (SELECT hack_license, month, (old_driver IS NULL)::INT AS n_new, (old_driver IS NOT NULL)::INT AS n_corrections,
             CASE WHEN old_driver IS NULL THEN total_amount ELSE 0 END AS booked, CASE WHEN old_driver IS NULL THEN 0 ELSE total_amount END AS adjusted FROM v
      UNION ALL SELECT old_driver, month, 0, 0, 0, -old_amount FROM v WHERE old_driver IS NOT NULL),
m AS (SELECT hack_license, month, sum(n_new)::BIGINT AS n_new, sum(n_corrections)::BIGINT AS n_corrections, sum(booked) AS booked, sum(adjusted) AS adjusted
      FROM p GROUP BY ALL)
SELECT hack_license, month, n_new, n_corrections, round(booked, 2) AS booked, round(adjusted, 2) AS adjusted,
       round(sum(booked + adjusted) OVER (PARTITION BY hack_license ORDER BY month), 2) AS balance
FROM m
"""
