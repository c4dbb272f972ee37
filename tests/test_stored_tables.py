"""Stored tables that outlive a run: current fares, models and scores, each in one place over several runs."""

from __future__ import annotations

from pyspark.sql import functions as F
from statline.plans import models, trips
from statline.session import new_run_dir
from statline.sources.tables import read_table
from tests.helpers import assert_rows_close


def test_fares_merge_into_an_existing_table(spark, odd_dir):
    fares = read_table(spark, odd_dir, "taxi_fares")
    store = new_run_dir(spark, "fares_test")
    early = F.col("trip_id") % 3 == 0
    trips.upsert_fare_records(fares.where(early | (F.dayofmonth("updated_at") < 15)), store)
    trips.upsert_fare_records(fares.where(~early), store)
    again = trips.upsert_fare_records(fares.where(~early), store)
    assert_rows_close(again.collect(), trips.upsert_fares(spark, odd_dir).collect())
