"""Operators on small hand-made frames (with nulls, NaN, ties and repeated keys),
checked against brute-force computations in plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.functions.hashing import hmac_sha256_hex, md5_unit
from statline.operators.approx import misra_gries
from statline.operators.describe import pairwise_correlations, profile
from statline.operators.graph import connected_components, pagerank
from statline.operators.hypothesis import chi_square_independence, one_way_anova, welch_t
from statline.operators.intervals import asof_join, overlapping_pairs
from statline.operators.quantiles import exact_quantiles
from statline.operators.regression import grouped_line_fit, ols_fit
from statline.operators.sampling import hash_split
from statline.plans.loads import history_view, merge_fare_history
from statline.plans.trips import current_fares, fares_from_state, merge_fares


def interp_quantile(values, p):
    v = sorted(values)
    k = p * (len(v) - 1)
    lo = math.floor(k)
    hi = math.ceil(k)
    return v[lo] + (k - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_exact_quantiles(spark, partitions):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        _check_exact_quantiles(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def _check_exact_quantiles(spark):
    rnd = random.Random(3)
    rows = []
    # The largest group has a null key: it must still be its own group.
    keys = [0, 1, None]
    for g, n in zip(keys, [1, 7, 3000]):
        for _ in range(n):
            # Many ties and a heavy value, plus nulls and NaN that must be ignored.
            rows.append((g, float(rnd.choice([rnd.random(), 0.5, 0.5, 2.0]))))
        rows.append((g, None))
        rows.append((g, float("nan")))
    df = spark.createDataFrame(rows, "g int, x double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"]
           for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    assert {g for g, _ in got} == set(keys)
    for g in keys:
        vals = [x for gg, x in rows if gg == g and x is not None and not math.isnan(x)]
        for p in probs:
            assert got[(g, p)] == pytest.approx(interp_quantile(vals, p), abs=1e-12)


def test_profile_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "a double")
    r = profile(df, ["a"]).first()
    assert (r["n_rows"], r["n_null"]) == (4, 2)
    assert r["mean"] == 2.0 and r["min"] == 1.0 and r["max"] == 3.0
    assert r["median"] == 2.0 and r["q1"] == 1.5
    single = profile(spark.createDataFrame([(5.0,)], "a double"), ["a"]).first()
    assert single["stddev"] is None


def test_correlations_constant_and_pairwise(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, None, 7.0), (4.0, 8.2, 7.0)], "a double, b double, c double")
    rows = {(r["col_a"], r["col_b"]): r for r in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    ab = rows[("a", "b")]
    assert ab["n"] == 3
    a, b = np.array([1.0, 2.0, 4.0]), np.array([2.0, 4.1, 8.2])
    assert ab["covariance"] == pytest.approx(np.cov(a, b)[0, 1])
    assert ab["correlation"] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert rows[("a", "c")]["correlation"] is None


def test_line_fit_nulls_and_constant(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 2.0, 4.5), ("a", 3.0, 6.1), ("b", 1.0, 1.0), ("b", 1.0, 2.0),
         ("c", 5.0, 1.0), (None, 1.0, 1.0), (None, 2.0, 3.0)], "g string, x double, y double")
    rows = {r["g"]: r for r in grouped_line_fit(df, ["g"], "y", "x").collect()}
    slope, intercept = np.polyfit([1, 2, 3], [2.0, 4.5, 6.1], 1)
    assert rows["a"]["slope"] == pytest.approx(slope)
    assert rows["a"]["intercept"] == pytest.approx(intercept)
    assert rows["b"]["slope"] is None and rows["b"]["n"] == 2
    assert rows["c"]["slope"] is None
    assert rows[None]["slope"] == pytest.approx(2.0)


def test_ols_matches_numpy(spark):
    rnd = np.random.default_rng(0)
    x1, x2 = rnd.normal(size=200) * 1000 + 5e6, rnd.normal(size=200)
    y = 3.0 + 0.002 * x1 - 4.0 * x2 + rnd.normal(size=200) * 0.1
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)]
                               + [(None, 1.0, 1.0)], "y double, x1 double, x2 double")
    res = ols_fit(df, "y", ["x1", "x2"])
    x = np.column_stack([np.ones(200), x1, x2])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert res.n_rows == 200
    assert res.coefficients == pytest.approx(list(beta), rel=1e-6)


def test_chi_square_matches_full_table(spark):
    rows = [("x", "p")] * 10 + [("x", "q")] * 5 + [("y", "p")] * 2 + [("z", "r")] * 4 + [(None, "p")]
    df = spark.createDataFrame(rows, "a string, b string")
    r = chi_square_independence(df, "a", "b").first()
    obs = {}
    for a, b in rows:
        if a is not None:
            obs[(a, b)] = obs.get((a, b), 0) + 1
    la, lb = sorted({a for a, _ in obs}), sorted({b for _, b in obs})
    n = sum(obs.values())
    ra = {a: sum(v for (x, _), v in obs.items() if x == a) for a in la}
    cb = {b: sum(v for (_, y), v in obs.items() if y == b) for b in lb}
    stat = sum((obs.get((a, b), 0) - ra[a] * cb[b] / n) ** 2 / (ra[a] * cb[b] / n) for a in la for b in lb)
    assert (r["n"], r["n_rows"], r["n_cols"], r["dof"]) == (n, 3, 3, 4)
    assert r["statistic"] == pytest.approx(stat)


def test_anova_and_welch(spark):
    groups = {"a": [1.0, 2.0, 3.0], "b": [2.0, 4.0, 6.0, 8.0], "c": [5.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("a", None)],
                               "g string, y double")
    r = one_way_anova(df, "g", "y").first()
    allv = [v for vs in groups.values() for v in vs]
    m = np.mean(allv)
    ssb = sum(len(vs) * (np.mean(vs) - m) ** 2 for vs in groups.values())
    ssw = sum(sum((v - np.mean(vs)) ** 2 for v in vs) for vs in groups.values())
    assert (r["k"], r["n"]) == (3, 8)
    assert r["ss_between"] == pytest.approx(ssb) and r["ss_within"] == pytest.approx(ssw)
    assert r["f"] == pytest.approx((ssb / 2) / (ssw / 5))
    w = spark.createDataFrame([(True, 1.0), (True, 2.0), (True, 4.0), (False, 3.0), (False, 5.0)],
                              "flag boolean, y double")
    t = welch_t(w, "flag", "y", "a", "b").first()
    a, b = np.array([1.0, 2.0, 4.0]), np.array([3.0, 5.0])
    va, vb = a.var(ddof=1) / 3, b.var(ddof=1) / 2
    assert t["t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(va + vb))
    assert t["dof"] == pytest.approx((va + vb) ** 2 / (va ** 2 / 2 + vb ** 2 / 1))


def test_hash_split_is_partition_independent(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in hash_split(df, "k").collect()}
    b = {r["k"]: r["split"] for r in hash_split(df.repartition(7).orderBy(F.rand(1)), "k").collect()}
    assert a == b
    for k in (0, 1, 999):
        h = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 4294967296
        assert a[k] == ("test" if h < 0.2 else "train")
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25


def test_md5_unit_value(spark):
    v = spark.range(1).select(md5_unit(7, F.lit(12345)).alias("u")).first()["u"]
    assert v == int(hashlib.md5(b"7:12345").hexdigest()[:8], 16) / 4294967296


def test_hmac_matches_python(spark):
    # Made-up keys and ids for the test.
    for key in ["k", "a" * 100, "clé-é"]:
        df = spark.createDataFrame([("abc",), ("ü",), ("",)], "s string")
        got = [r["h"] for r in df.select(hmac_sha256_hex("s", key).alias("h")).collect()]
        want = [hmac.new(key.encode(), s.encode(), hashlib.sha256).hexdigest() for s in ["abc", "ü", ""]]
        assert got == want
        # Made-up ids for the test.
        plan = df.select(hmac_sha256_hex("s", key).alias("h"))._jdf.queryExecution().toString()
        inner = bytes(b ^ 0x36 for b in key.encode().ljust(64, b"\0")[:64])
        assert inner.hex() not in plan.lower() and f"'{key}'" not in plan


def test_misra_gries_bound(spark):
    rnd = random.Random(5)
    items = ["hot"] * 3000 + ["warm"] * 500 + [f"c{rnd.randint(0, 3000)}" for _ in range(6500)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "m string").repartition(6)
    k = 50
    est = {r["item"]: (r["est_rows"], r["n"]) for r in misra_gries(df, "m", k).collect()}
    n = len(items)
    assert est["hot"][1] == n
    for name, true in (("hot", 3000), ("warm", 500)):
        e = est.get(name, (0, n))[0]
        assert true - n / (k + 1) <= e <= true


def test_connected_components_against_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"n{rnd.randint(0, 60)}", f"n{rnd.randint(0, 60)}") for _ in range(50)]
    edges += [("n100", "n101"), ("n101", "n102"), ("n103", "n103")]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    comp = {}
    for x in nodes:
        comp.setdefault(find(x), []).append(x)
    want = {x: min(members) for members in comp.values() for x in members}
    assert got == want


def test_pagerank_fixed_point(spark):
    w = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 1, 2)], "a int, b int, w long")
    nodes = [1, 2, 3, 4]
    r = pagerank(spark, w, nodes)
    assert r.sum() == pytest.approx(1.0) and (r > 0).all()
    wm = np.zeros((4, 4))
    wm[0, 1], wm[1, 0], wm[1, 2], wm[2, 0] = 3, 1, 1, 2
    out = wm.sum(axis=1)
    nxt = np.full(4, 0.15 / 4)
    for a in range(4):
        if out[a] > 0:
            nxt += 0.85 * r[a] * wm[a] / out[a]
        else:
            nxt += 0.85 * r[a] / 4
    assert np.abs(nxt - r).max() < 1e-9


def _ts(minutes):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)


def test_overlapping_pairs_brute_force(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(250):
        s = rnd.randint(0, 3000)
        rows.append((i, rnd.choice(["a", "hot", "hot"]), _ts(s), _ts(s + rnd.choice([0, 5, 20, 200]))))
    df = spark.createDataFrame(rows, "id long, k string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r["id"], r["other_id"], round(r["shared_secs"], 6))
                 for r in overlapping_pairs(df, "k", "id", "s", "e", bucket_seconds=600).collect())
    want = sorted((a[0], b[0], round((min(a[3], b[3]) - max(a[2], b[2])).total_seconds(), 6))
                  for a in rows for b in rows
                  if a[0] != b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3])
    assert got == want


def test_asof_join_brute_force(spark):
    rnd = random.Random(6)
    left = [(i, _ts(rnd.randint(0, 2000))) for i in range(200)]
    right = [(_ts(rnd.randint(0, 2000)), float(j)) for j in range(40)]
    ldf = spark.createDataFrame(left, "id long, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rt timestamp_ntz, v double").dropDuplicates(["rt"])
    right = {r["rt"]: r["v"] for r in rdf.collect()}
    got = {r["id"]: (r["rt"], r["v"]) for r in asof_join(ldf, rdf, "t", "rt", [], 180 * 60, ["v"], "id").collect()}
    for i, t in left:
        cands = [rt for rt in right if rt <= t and (t - rt).total_seconds() < 180 * 60]
        best = max(cands) if cands else None
        assert got[i] == ((best, right[best]) if best else (None, None))


FARES_DDL = ("trip_id BIGINT, medallion STRING, hack_license STRING, pickup_datetime TIMESTAMP_NTZ, "
             "payment_type STRING, fare_amount DOUBLE, surcharge DOUBLE, mta_tax DOUBLE, "
             "tip_amount DOUBLE, tolls_amount DOUBLE, total_amount DOUBLE, updated_at TIMESTAMP_NTZ")


def _fare_rows():
    p = _ts(0)
    return [
        (1, "m", "h", p, " crd", 5.0, 0.0, 0.5, 1.0, 0.0, 6.5, _ts(10)),
        (1, "m", "h", p, "CRD", 5.0, 0.0, 0.5, 2.0, 0.0, 7.5, _ts(20)),
        (1, "m", "h", p, "CRD", 5.0, 0.0, 0.5, 2.0, 0.0, 7.5, _ts(20)),
        (1, "m", "h", p, "CRD", 5.0, 0.0, 0.5, None, 0.0, 7.5, _ts(20)),
        (2, "m", "h", p, None, 4.0, 0.0, 0.5, None, 0.0, 4.5, _ts(5)),
        (3, "n", "g", p, "csh", 9.0, 0.0, 0.5, 0.0, 0.0, 9.5, _ts(5)),
        (3, "n", "g", p, "CSH", 9.5, 0.0, 0.5, 0.0, 0.0, 10.0, _ts(1)),
    ]


def test_fare_merge_is_order_and_batch_independent(spark):
    rows = _fare_rows()
    full = sorted(map(tuple, current_fares(spark.createDataFrame(rows, FARES_DDL)).collect()))
    for seed in range(3):
        r = rows[:]
        random.Random(seed).shuffle(r)
        state = None
        for chunk in (r[:2], r[2:5], r[5:], r[:3]):
            state = merge_fares(state, spark.createDataFrame(chunk, FARES_DDL))
        assert sorted(map(tuple, fares_from_state(state).collect())) == full
    winner = {r["trip_id"]: r for r in current_fares(spark.createDataFrame(rows, FARES_DDL)).collect()}
    assert winner[1]["tip_amount"] == 2.0 and winner[1]["n_versions"] == 2
    assert winner[1]["payment_type"] == "CRD" and winner[2]["payment_type"] is None
    assert winner[3]["fare_amount"] == 9.0


def test_fare_history_batches(spark):
    rows = _fare_rows()
    once = merge_fare_history(None, spark.createDataFrame(rows, FARES_DDL))
    want = sorted(map(tuple, history_view(once).collect()))
    state = None
    for chunk in (rows[4:], rows[:2], rows[2:4], rows[:2]):
        state = merge_fare_history(state, spark.createDataFrame(chunk, FARES_DDL))
    assert sorted(map(tuple, history_view(state).collect())) == want
    trip1 = sorted([r for r in want if r[0] == 1], key=lambda r: r[1])
    assert [r[1] for r in trip1] == [1, 2, 3]
    assert trip1[1][3] == trip1[1][2]  # valid_to equals valid_from when the next shares its time
    assert [r[4] for r in trip1] == [False, False, True]
