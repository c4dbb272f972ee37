"""Alerts fall due without the missing record, stay, and are raised and resolved once."""

from __future__ import annotations

from statline.streaming import overdue


def _land(spark, folder, name, rows):
    spark.sql("SELECT * FROM VALUES " + ", ".join(f"({i}L, TIMESTAMP_NTZ'2025-01-{at}')" for i, at in rows) + " AS t(trip_id, at)").write.mode("append").parquet(f"{folder}/{name}")


def test_alerts_over_three_loads(spark, tmp_path):
    landing, store, checkpoint = (str(tmp_path / x) for x in ("landing", "alerts", "checkpoint"))
    alerts = lambda: {r["trip_id"]: (r["missing"], r["resolved_at"] and r["resolved_at"].day) for r in overdue.read_alerts(spark, store).collect()}
    _land(spark, landing, "trips", [(1, "01 00:00:00"), (2, "01 00:00:00"), (3, "03 00:00:00")])
    _land(spark, landing, "fares", [(2, "02 00:00:00"), (4, "01 12:00:00")])
    overdue.take_in(spark, landing, store, checkpoint)
    assert alerts() == {1: ("fare", None), 4: ("trip", None)}  # a wait of exactly a day is no alert
    _land(spark, landing, "fares", [(1, "05 00:00:00"), (2, "05 00:00:00")])
    _land(spark, landing, "trips", [(1, "01 00:00:00")])
    overdue.take_in(spark, landing, store, checkpoint)
    assert alerts() == {1: ("fare", 5), 3: ("fare", None), 4: ("trip", None)}
    _land(spark, landing, "fares", [(1, "09 00:00:00"), (3, "09 00:00:00")])
    overdue.take_in(spark, landing, store, checkpoint)
    assert alerts() == {1: ("fare", 5), 3: ("fare", 9), 4: ("trip", None)}
    assert overdue.read_alerts(spark, store).count() == 3

    # A version that was written but not finished is written again, with the same result.
    last = overdue.committed_versions(spark, store)[-1]
    again = spark.sql("SELECT 3L AS trip_id, TIMESTAMP_NTZ'2025-01-03' AS trip_at, TIMESTAMP_NTZ'2025-01-09' AS fare_at, TIMESTAMP_NTZ'2025-01-09' AS last_at")
    overdue.update_alerts(again, store, last)
    assert alerts() == {1: ("fare", 5), 3: ("fare", 9), 4: ("trip", None)}
