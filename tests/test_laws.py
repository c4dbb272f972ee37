"""Queries whose answers are approximate, random-seeded or fitted, checked by the
laws their results must obey (error bounds, convergence, held-out quality)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.plans import customers, models, taxi, trip_stats
from statline.plans.models import auc
from statline.plans.trips import clean_trips
from statline.sources.tables import read_table
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


def test_approx_distinct_cabs_daily(spark, sf001, duck):
    got = {r["day"]: r for r in taxi.approx_distinct_cabs_daily(spark, sf001).collect()}
    exact = duck.sql("SELECT CAST(pickup_datetime AS DATE) d, count(DISTINCT medallion), "
                     "count(DISTINCT hack_license) FROM taxi_trips GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for d, cabs, drivers in exact:
        assert abs(got[d]["cabs"] - cabs) <= 0.05 * cabs
        assert abs(got[d]["drivers"] - drivers) <= 0.05 * drivers


def test_approx_heavy_cabs(spark, sf001, duck):
    got = {r["medallion"]: r for r in taxi.approx_heavy_cabs(spark, sf001).collect()}
    n = duck.sql("SELECT count(*) FROM taxi_trips").fetchall()[0][0]
    true = dict(duck.sql("SELECT medallion, count(*) FROM taxi_trips GROUP BY 1").fetchall())
    for m, c in true.items():
        if c >= 0.05 * n:
            assert m in got
        if c < 0.04 * n:
            assert m not in got
    for m, r in got.items():
        assert abs(r["est_rows"] - true[m]) <= 0.005 * n


def test_approx_quantiles_rank_bound(spark, sf001, duck):
    rows = trip_stats.approx_quantiles_fares(spark, sf001).collect()
    assert len(rows) == 27
    cur = duck.sql("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY "
                   "updated_at DESC, total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST) rn "
                   "FROM taxi_fares) WHERE rn = 1").df()
    for r in rows:
        v = np.sort(cur[r["column_name"]].dropna().to_numpy())
        n = len(v)
        lo, hi = np.searchsorted(v, r["value"], "left"), np.searchsorted(v, r["value"], "right")
        # Some rank of the value lies within 0.01 n of p n.
        assert lo - 0.01 * n - 1 <= r["p"] * n <= hi + 0.01 * n + 1


def test_stratified_sample(spark, sf001):
    s = taxi.stratified_sample_trips(spark, sf001)
    got = s.collect()
    strata = (clean_trips(read_table(spark, sf001, "taxi_trips"))
              .groupBy("vendor_id", "rate_code").count().collect())
    counts = {}
    for r in got:
        counts[(r["vendor_id"], r["rate_code"])] = counts.get((r["vendor_id"], r["rate_code"]), 0) + 1
    for r in strata:
        n = r["count"]
        k = counts.get((r["vendor_id"], r["rate_code"]), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = taxi.stratified_sample_trips(spark, sf001).collect()
    assert sorted(r["trip_id"] for r in got) == sorted(r["trip_id"] for r in again)


def test_driver_cab_components(spark, sf001, duck):
    pairs = duck.sql("SELECT DISTINCT medallion, hack_license FROM taxi_trips").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, h in pairs:
        a, b = find(("c", m)), find(("d", h))
        if a != b:
            parent[a] = b
    members = {}
    for m, h in pairs:
        members.setdefault(find(("d", h)), set()).update({("c", m), ("d", h)})
    got = {r["hack_license"]: r for r in taxi.driver_cab_components(spark, sf001).collect()}
    assert len(got) == len({h for _, h in pairs})
    for comp in members.values():
        drivers = sorted(x for t, x in comp if t == "d")
        cabs = [x for t, x in comp if t == "c"]
        for d in drivers:
            assert got[d]["component"] == drivers[0]
            assert got[d]["n_drivers"] == len(drivers) and got[d]["n_cabs"] == len(cabs)


def test_zone_flow_pagerank(spark, sf001):
    rows = taxi.zone_flow_pagerank(spark, sf001).collect()
    assert len(rows) == 120
    total = sum(r["rank"] for r in rows)
    assert total == pytest.approx(1.0, abs=1e-9) and all(r["rank"] > 0 for r in rows)


def _check_kmeans(points: np.ndarray, centers: np.ndarray, assign: np.ndarray):
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(points)), assign] <= d.min(axis=1) + 1e-12).all()
    for c in range(len(centers)):
        mine = points[assign == c]
        assert len(mine) > 0
        assert np.abs(mine.mean(axis=0) - centers[c]).max() <= 1e-4


def test_kmeans_pickup_hotspots_converged(spark, sf001):
    rows = models.kmeans_pickup_hotspots(spark, sf001).collect()
    centers = np.array([[r["centroid_lat"], r["centroid_lon"]] for r in sorted(rows, key=lambda r: r["cluster"])])
    pts = np.array([[r[0], r[1]] for r in clean_trips(read_table(spark, sf001, "taxi_trips"))
                    .select("pickup_latitude", "pickup_longitude").collect()])
    assign = ((pts[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
    _check_kmeans(pts, centers, assign)
    assert sum(r["n_points"] for r in rows) == len(pts)


def test_embeddings_kmeans_converged(spark, sf001):
    rows = customers.embeddings_kmeans(spark, sf001).collect()
    k = max(r["component"] for r in rows) + 1
    assert k == 10 and len({r["model_id"] for r in rows}) == 1
    centers = np.zeros((k, 64))
    for r in rows:
        centers[r["component"], int(r["term"][1:])] = r["value"]
    pts = np.array([list(map(float, r["embedding"])) for r in
                    read_table(spark, sf001, "embeddings").collect() if r["embedding"] is not None])
    assign = ((pts[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
    _check_kmeans(pts, centers, assign)


def test_tip_scores_quality(spark, sf001):
    s = models.score_tip_probability(spark, sf001).persist()
    assert auc(s) >= 0.8
    r = s.agg(F.avg("probability").alias("p"), F.avg(F.col("tipped").cast("double")).alias("t"),
              F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert abs(r["p"] - r["t"]) <= 0.1 and 0 <= r["lo"] and r["hi"] <= 1
    batch = {x["trip_id"]: x["probability"] for x in models.batch_score_trips(spark, sf001).collect()}
    for x in s.collect():
        assert batch[x["trip_id"]] == pytest.approx(x["probability"], abs=1e-9)


def test_tip_roc_and_calibration(spark, sf001):
    roc = sorted(models.tip_model_roc(spark, sf001).collect(), key=lambda r: r["threshold"])
    assert len(roc) == 21 and roc[0]["tpr"] == 1.0 and roc[0]["fpr"] == 1.0
    for a, b in zip(roc, roc[1:]):
        assert b["tpr"] <= a["tpr"] and b["fpr"] <= a["fpr"] and b["n_flagged"] <= a["n_flagged"]
    pts = [(r["fpr"], r["tpr"]) for r in roc] + [(0.0, 0.0)]
    area = sum((x0 - x1) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area >= 0.78
    cal = models.tip_model_calibration(spark, sf001).collect()
    n = sum(r["n"] for r in cal)
    for r in cal:
        assert 0.1 * r["band"] - 1e-12 <= r["mean_probability"] <= 0.1 * (r["band"] + 1) + 1e-12
    assert sum(r["n"] * abs(r["mean_probability"] - r["tip_share"]) for r in cal) / n <= 0.1


def test_cross_validation_and_tuning(spark, sf001):
    cv = models.cross_validate_tip_model(spark, sf001).collect()
    aucs = [r["auc"] for r in cv]
    assert len(cv) == 5 and min(aucs) >= 0.8 and max(aucs) - min(aucs) <= 0.15
    tune = models.tune_tip_model(spark, sf001).collect()
    assert len(tune) >= 4 and sum(r["chosen"] for r in tune) == 1
    chosen = [r for r in tune if r["chosen"]][0]
    assert chosen["mean_auc"] == max(r["mean_auc"] for r in tune)
    assert chosen["test_auc"] >= 0.8


def test_tree_and_forest_quality(spark, sf001):
    tree = models.tip_class_tree(spark, sf001).collect()
    acc = sum(r["tip_class"] == r["predicted_class"] for r in tree) / len(tree)
    classes = [r["tip_class"] for r in tree]
    majority = max(classes.count(c) for c in set(classes)) / len(classes)
    assert acc >= majority + 0.1
    forest = models.trip_duration_forest(spark, sf001).collect()
    y = np.array([r["actual_secs"] for r in forest], dtype=float)
    p = np.array([r["predicted_secs"] for r in forest])
    assert (p > 0).all()
    assert 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.5


def test_high_spender_logistic(spark, sf001):
    m = {r["term"]: r["value"] for r in customers.customer_high_spender_logistic(spark, sf001).collect()}
    assert set(m) == {"intercept", "n_orders", "c_acctbal"} and m["n_orders"] > 0
    feats = customers._features_with_split(spark, sf001)
    med = float(np.median([r["spend"] for r in feats.select("spend").collect()]))
    test = feats.where(F.col("split") == "test").withColumn(
        "high", F.col("spend") > med).withColumn(
        "probability", 1 / (1 + F.exp(-(F.lit(m["intercept"]) + m["n_orders"] * F.col("n_orders")
                                         + m["c_acctbal"] * F.col("c_acctbal")))))
    assert auc(test, "high") >= 0.85


def test_fit_fare_model_matches_numpy(spark, sf001):
    rows = {r["term"]: r for r in models.fit_fare_model(spark, sf001).collect()}
    data = (models._fare_rows(spark, sf001).select("fare_amount", "trip_distance", "minutes").toPandas())
    x = np.column_stack([np.ones(len(data)), data["trip_distance"], data["minutes"]])
    beta, *_ = np.linalg.lstsq(x, data["fare_amount"].to_numpy(), rcond=None)
    assert rows["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-6)
    assert rows["trip_distance"]["estimate"] == pytest.approx(beta[1], rel=1e-6)
    assert rows["minutes"]["n_rows"] == len(data)
