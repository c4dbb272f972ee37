"""Jobs whose tables last: one run or several, and stops half-way, give the same tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from statline.operators.ranking import grouped_auc
from statline.plans import erasure_queue, fare_versions, model_upkeep, settlement
from statline.plans.trips import CURRENT_FARES_STATE_DDL
from statline.session import new_run_dir
from statline.sources import bucketed_table
from statline.sources.bucketed_table import BucketedTable
from statline.sources.tables import read_table
from tests.helpers import assert_rows_close


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def test_erasure_queue_in_one_run_or_several(spark, odd_dir, monkeypatch):
    requests = read_table(spark, odd_dir, "erasure_requests")
    tables = {t: read_table(spark, odd_dir, t) for t in erasure_queue.ARRIVAL}
    once = erasure_queue.new_queue(spark, new_run_dir(spark, "queue_once"))
    erasure_queue.work_off(once, requests, tables)
    often = erasure_queue.new_queue(spark, new_run_dir(spark, "queue_often"))
    times = [dt.datetime(2000, 1, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 9, 1), dt.datetime(2100, 1, 1)]
    for a, b in zip(times, times[1:]):
        part = lambda rows, column: rows.where(F.col(column).between(F.lit(a), F.lit(b - dt.timedelta(microseconds=1))))
        new = part(requests, "requested_at"), {t: part(tables[t], c) for t, c in erasure_queue.ARRIVAL.items()}
        version = often.version()
        with monkeypatch.context() as m:
            m.setattr(type(often), "commit", stop)
            with pytest.raises(KeyboardInterrupt):
                erasure_queue.work_off(often, *new)
        assert often.version() == version
        erasure_queue.work_off(often, *new)
    report = sorted(map(tuple, erasure_queue.erasure_report(once).collect()))
    assert sorted(map(tuple, erasure_queue.erasure_report(often).collect())) == report
    assert sum(r[2] for r in report) > 0 and len(report) == 3 * requests.count()
    for name, rows in tables.items():
        left = once.read(name)
        assert left.exceptAll(often.read(name)).isEmpty() and often.read(name).exceptAll(left).isEmpty()
        assert left.exceptAll(rows).isEmpty()
        assert rows.count() - left.count() == sum(r[2] + r[3] for r in report if r[1] == name)
    version = once.version()
    erasure_queue.work_off(once, requests.where("false"), {t: rows.where("false") for t, rows in tables.items()})
    assert once.version() == version


def test_settled_months_never_change(spark, odd_dir, monkeypatch):
    fares = read_table(spark, odd_dir, "taxi_fares")
    whole = settlement.driver_monthly_settlement(spark, odd_dir).collect()
    store, early = new_run_dir(spark, "settlement_test"), dt.date(2025, 5, 1)
    first = settlement.settle_months(fares, store, early).collect()
    assert first and all(r["month"] <= early for r in first)
    with monkeypatch.context() as m:
        m.setattr(settlement, "set_mark", stop)
        with pytest.raises(KeyboardInterrupt):
            settlement.settle_months(fares, store)
    assert settlement.last_settled_month(spark, store) == max(r["month"] for r in first)
    assert_rows_close(settlement.settle_months(fares, store).collect(), whole)
    # Corrections made after the last settled month.
    late = fares.withColumns({"updated_at": F.lit(dt.datetime(2026, 6, 5)).cast("timestamp_ntz"), "total_amount": F.col("total_amount") + 1})
    settled = settlement.settle_months(fares.unionByName(late), store).collect()
    assert_rows_close([r for r in settled if r["month"] < dt.date(2026, 6, 1)], whole)
    assert sum(r["n_corrections"] for r in settled if r["month"] == dt.date(2026, 6, 1)) == late.distinct().count()


def test_kept_fare_versions_stay_readable(spark, odd_dir, monkeypatch):
    table = BucketedTable(spark, new_run_dir(spark, "versions_test"), CURRENT_FARES_STATE_DDL, "trip_id", 4)
    history = {r["version"]: r for r in fare_versions.build_fare_versions(read_table(spark, odd_dir, "taxi_fares"), table).collect()}
    assert table.versions() == sorted(history) and len(history) > 4

    def readable():
        for version in table.versions()[-3:]:
            n, revenue = table.read(version).agg(F.count("*"), F.sum("r.total_amount")).first()
            assert n == history[version]["n_rows"] and revenue == pytest.approx(history[version]["revenue"])

    deleted = []

    def stopping(spark, path):
        if len(deleted) == 2:
            raise KeyboardInterrupt
        deleted.append(path)
        bucketed_table_delete(spark, path)

    bucketed_table_delete = bucketed_table.delete_folder
    with monkeypatch.context() as m:
        m.setattr(bucketed_table, "delete_folder", stopping)
        with pytest.raises(KeyboardInterrupt):
            table.remove_old(3)
    readable()
    assert table.remove_old(3) and table.remove_old(3) == []
    readable()
    assert table.versions() == sorted(history)[-3:]
    assert table.written == {p for v in table.versions() for p in table.folders(v).values()}


def test_grouped_auc_matches_all_pairs(spark):
    rng = random.Random(1)
    rows = [(g, rng.random() < 0.4, rng.choice([0.0, 1.0, 0.5, round(rng.random(), 3)])) for g in "abc" for _ in range(200)] + [("d", True, 0.5)]
    got = {r["g"]: r["auc"] for r in grouped_auc(spark.createDataFrame(rows, "g STRING, y BOOLEAN, p DOUBLE"), ["g"], "y", "p").collect()}
    for g in "abc":
        pos, neg = ([p for h, y, p in rows if h == g and y == label] for label in (True, False))
        assert got[g] == pytest.approx(sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg))
    assert got["d"] is None


def test_retraining_goes_on_from_the_register(spark, sf001):
    rows = model_upkeep.arrived_tip_rows(spark, sf001).persist()
    store = new_run_dir(spark, "retrain_test")
    first = model_upkeep.retrain_monthly(rows.where("ingested_at < '2025-06-01'"), store).orderBy("month").collect()
    register = model_upkeep.retrain_monthly(rows, store).orderBy("month").collect()
    assert register[:len(first)] == first and len({r["model_id"] for r in register}) == len(register) > len(first) == 4
    in_use = None
    for row in register:
        assert row["promoted"] == (in_use is None or row["auc_new"] > row["auc_in_use"])
        in_use = row["model_id"] if row["promoted"] else in_use
        assert row["in_use_id"] == in_use
    assert sum(r["auc_new"] * r["n_test"] for r in register) / sum(r["n_test"] for r in register) >= 0.8
    again = model_upkeep.retrain_monthly(rows, store)
    assert again.count() == len(register)


def test_drift_keeps_its_laws(spark, sf001):
    weeks = model_upkeep.tip_model_drift(spark, sf001).collect()
    n = sum(w["n_trips"] for w in weeks)
    assert all(w["calibration_error"] >= abs(w["mean_probability"] - w["tip_share"]) - 1e-9 and w["week"].weekday() == 0 for w in weeks)
    assert sum(w["n_trips"] * w["auc"] for w in weeks if w["auc"] is not None) / n >= 0.8
    assert sum(w["n_trips"] * abs(w["mean_probability"] - w["tip_share"]) for w in weeks) / n <= 0.1
