"""Monthly versions of the current-fare table, and removal of those that are out of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.time import month_start
from statline.plans.trips import CURRENT_FARES_STATE_DDL, fare_state, newest_fares
from statline.session import new_run_dir
from statline.sources.bucketed_table import BucketedTable
from statline.sources.tables import read_table

KEPT_VERSIONS = 3
HISTORY_DDL = "version INT, batch_month DATE, n_rows BIGINT, revenue DOUBLE"


def build_fare_versions(fares: DataFrame, table: BucketedTable) -> DataFrame:
    """Merge the fare records month by month, each as a new version; returns one row for each version."""
    spark, month = fares.sparkSession, month_start("updated_at")
    history = []
    for (first,) in fares.select(month).distinct().orderBy(month).collect():
        # A range of times, so the scan can skip files and row groups.
        time, start = F.col("updated_at"), F.lit(first).cast("timestamp_ntz")
        rows = fares.where((time >= start) & (time < F.add_months(F.lit(first), 1).cast("timestamp_ntz")))
        version = table.change(fare_state(rows), newest_fares)
        total = F.sum(F.col("r.total_amount").cast("decimal(18,2)")).cast("double")
        history.append((version, first, *table.read(version).agg(F.count("*"), total).first()))
    return spark.createDataFrame(history, HISTORY_DDL)


def fare_table_version_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the monthly versions of the fare table, keep the newest three and report all."""
    table = BucketedTable(spark, new_run_dir(spark, "fare_versions"), CURRENT_FARES_STATE_DDL, "trip_id")
    history = build_fare_versions(read_table(spark, tables_dir, "taxi_fares"), table)
    table.remove_old(KEPT_VERSIONS)
    return history.withColumn("kept", F.col("version").isin(table.versions()))


FARE_TABLE_VERSION_CLEANUP_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', updated_at)::DATE AS batch_month FROM taxi_fares),
c AS (SELECT batch_month, total_amount FROM m JOIN taxi_fares f ON date_trunc('month', f.updated_at) <= batch_month
      QUALIFY row_number() OVER (PARTITION BY batch_month, trip_id ORDER BY updated_at DESC, total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST) = 1)
SELECT row_number() OVER (ORDER BY batch_month)::INT AS version, batch_month, count(*) AS n_rows, sum(total_amount) AS revenue,
       row_number() OVER (ORDER BY batch_month DESC) <= 3 AS kept
FROM c GROUP BY batch_month
"""
