"""Loads and erasures that stop half-way, and statistics of very large counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statline.operators.hypothesis import chi_square_independence
from statline.plans import customers, loads
from statline.plans.privacy import ERASE_TABLES, TableStore, erase_drivers, stage_tables
from statline.plans.trips import current_fares
from statline.session import new_run_dir
from statline.sources import marks
from statline.sources.tables import read_table


@pytest.mark.parametrize("marks_before_stop", [0, 1])
def test_load_resumes_after_a_stop_between_dates(spark, monkeypatch, marks_before_stop):
    day = lambda d: dt.datetime(2025, 1, d, 12)
    rows = [(1, day(1)), (1, day(1)), (2, day(2)), (1, day(3)), (3, day(3)), (3, day(4)), (4, day(5))]
    raw = spark.createDataFrame(rows, "trip_id BIGINT, ingested_at TIMESTAMP_NTZ")
    store = new_run_dir(spark, "stopped_load")
    assert loads.load_trip_batches(spark, raw, store, dt.date(2025, 1, 1)) == dt.date(2025, 1, 1)
    done = []

    def stopping(*args):
        if len(done) == marks_before_stop:
            raise KeyboardInterrupt
        done.append(args)
        marks.set_mark(*args)

    with monkeypatch.context() as m:
        m.setattr(loads, "set_mark", stopping)
        with pytest.raises(KeyboardInterrupt):
            loads.load_trip_batches(spark, raw, store, dt.date(2025, 1, 3))
    first, second = (1, dt.date(2025, 1, 1), 2), (2, dt.date(2025, 1, 2), 1)
    assert sorted(map(tuple, loads.loaded_trips(spark, store).collect())) == [first, second][:1 + marks_before_stop]
    loads.load_trip_batches(spark, raw, store)
    got = sorted(map(tuple, loads.loaded_trips(spark, store).collect()))
    assert got == [(1, dt.date(2025, 1, 1), 3), (2, dt.date(2025, 1, 2), 1), (3, dt.date(2025, 1, 3), 2),
                   (4, dt.date(2025, 1, 5), 1)]
    assert marks.read_marks(spark, f"{store}/marks") == [f"2025-01-0{d}" for d in range(1, 6)]


def test_loads_in_many_jobs_equal_one(spark, sf0001, monkeypatch):
    whole = sorted(map(tuple, loads.incremental_trip_load(spark, sf0001).collect()))
    monkeypatch.setattr(loads, "DATES_PER_JOB", 100)
    assert sorted(map(tuple, loads.incremental_trip_load(spark, sf0001).collect())) == whole


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_erasure_repeats_after_a_stop(spark, sf0001, monkeypatch, stop_after):
    store = TableStore(spark, new_run_dir(spark, "stopped_erasure"))
    stage_tables(store, {t: read_table(spark, sf0001, t) for t in ERASE_TABLES})
    driver = store.read("taxi_trips").groupBy("hack_license").count().orderBy(F.desc("count"), "hack_license").first()[0]
    trips = {r[0] for r in store.read("taxi_trips").where(F.col("hack_license") == driver).select("trip_id").collect()}
    written = []
    writer = type(spark.range(1).write)
    plain = writer.parquet

    def stopping(self, path, *args, **kwargs):
        if len(written) == stop_after:
            raise KeyboardInterrupt
        written.append(path)
        return plain(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(writer, "parquet", stopping)
        with pytest.raises(KeyboardInterrupt):
            erase_drivers(store, [driver])
    assert store.version() == 0
    report = {r["table_name"]: r for r in erase_drivers(store, [driver]).collect()}
    assert report["taxi_trips"]["rows_deleted"] >= len(trips) > 0
    assert store.read("taxi_trips").where(F.col("hack_license") == driver).count() == 0
    for table in ("taxi_fares", "trip_feedback"):
        assert store.read(table).where(F.col("trip_id").isin(list(trips))).count() == 0
    again = erase_drivers(store, [driver]).collect()
    assert store.version() == 1 and all(r["rows_deleted"] == 0 for r in again)


def test_every_event_keeps_its_row(spark, odd_dir):
    events = read_table(spark, odd_dir, "events")
    scored = customers.events_user_zscore(spark, odd_dir)
    assert scored.count() == events.count()
    assert scored.where("user_id IS NULL").count() == events.where("user_id IS NULL").count() > 0


def test_chi_square_of_billions(spark, monkeypatch):
    # Counts of five billion rows stand in for the rows themselves.
    cells = spark.createDataFrame([("a", "x", 5_000_000_000), ("a", "y", 5_000_000_000), ("b", "x", 5_000_000_000),
                                   ("b", "y", 5_000_000_000)], "a STRING, b STRING, rows BIGINT")
    monkeypatch.setattr(F, "count", lambda _: F.sum("rows"))
    got = chi_square_independence(cells, "a", "b").first()
    assert got["n"] == 20_000_000_000 and abs(got["statistic"]) < 1e-3


def test_fare_columns_are_pruned(spark, sf0001):
    fares = read_table(spark, sf0001, "taxi_fares")
    plan = current_fares(fares, ["fare_amount", "tip_amount"])._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split(">")[0]
    assert {c for c in fares.columns if c in read} == {"trip_id", "updated_at", "total_amount", "fare_amount", "tip_amount"}
