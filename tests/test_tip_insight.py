"""Odds of a tip against a plain fit in numpy, and published flows that hide few drivers."""

from __future__ import annotations

import numpy as np
import pytest

from statline.plans import flow_release, tip_insight
from statline.plans.trips import facts
from tests.conftest import duck_for


def _fit(x: np.ndarray, y: np.ndarray, cabs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        hessian = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(hessian, x.T @ (y - p))
    meat = sum(np.outer(g, g) for g in (x[cabs == c].T @ (y - p)[cabs == c] for c in np.unique(cabs)))
    inverse = np.linalg.inv(hessian)
    return b, np.sqrt(np.diag(inverse @ meat @ inverse))


def test_card_tip_odds_equal_a_plain_fit(spark, sf001):
    got = {r["term"]: r for r in tip_insight.card_tip_odds(spark, sf001).collect()}
    t = facts(spark, sf001).where("payment_type = 'CRD' AND tipped IS NOT NULL").toPandas()
    vendors = sorted(t.vendor_id.unique())[1:]
    x = np.column_stack([np.ones(len(t)), *(t.vendor_id == v for v in vendors), t.trip_distance, t.pickup_hour < 6, t.weekday >= 6]).astype(float)
    b, s = _fit(x, t.tipped.to_numpy(float), t.medallion.to_numpy(str))
    assert list(got) == ["intercept", *(f"vendor_{v}" for v in vendors), "trip_distance", "night", "weekend"]
    for row, value, error in zip(got.values(), b, s):
        assert row["odds_ratio"] == pytest.approx(np.exp(value), rel=1e-6)
        assert (row["ci_low"], row["ci_high"]) == pytest.approx((np.exp(value - 1.96 * error), np.exp(value + 1.96 * error)), rel=1e-6)


@pytest.mark.parametrize("tipped", ["id % 2 = 1", "true", "id % 3 = 0"])
def test_odds_without_a_single_maximum_are_null(spark, tipped):
    rows = spark.range(200).selectExpr("cast(id % 7 AS string) AS medallion", "if(id % 2 = 0, 'A', 'B') AS vendor_id", "1.0D + id % 5 AS trip_distance",
                                       "8 AS pickup_hour", "cast(1 + id % 7 AS int) AS weekday", f"{tipped} AS tipped")
    got = tip_insight.tip_odds(rows).collect()
    assert [r["term"] for r in got] == ["intercept", "vendor_B", "trip_distance", "night", "weekend"]
    assert all(r["odds_ratio"] is None and r["ci_low"] is None for r in got)
    assert [r["term"] for r in tip_insight.tip_odds(rows.limit(0)).collect()] == ["intercept", "trip_distance", "night", "weekend"]


def test_published_and_withheld_trips_are_all_trips(spark, sf001, tmp_path):
    release = flow_release.trip_flow_release(spark, sf001, str(tmp_path / "flows"))
    withheld = spark.read.parquet(str(tmp_path / "flows/withheld")).first()[0]
    published, fewest = release.selectExpr("sum(n_trips)", "min(n_drivers)").first()
    assert published + withheld == duck_for(sf001).sql(flow_release.LOAD_TRIPS_SQL).count("*").fetchall()[0][0]
    assert fewest >= flow_release.LEAST_DRIVERS
