"""Descriptive statistics and classical tests over the trip fact table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators.describe import pairwise_correlations, profile, to_long
from statline.operators.hypothesis import chi_square_independence, one_way_anova, welch_t
from statline.operators.quantiles import quantiles_wide
from statline.operators.regression import grouped_line_fit
from statline.operators.user_functions import apply_groups_split
from statline.plans.trips import (
    TRIP_FARE_FACTS_SQL, chi_square_sql, correlations_sql, current_fares, facts, profile_sql)
from statline.sources.tables import read_table

PROFILE_COLUMNS = ["trip_distance", "minutes", "passenger_count", "fare_amount", "tip_amount",
                   "total_amount", "tip_rate"]


def profile_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, mean, spread, range and exact quartiles of each numeric fact column."""
    return profile(facts(spark, tables_dir), PROFILE_COLUMNS)


QUANTILE_PROBS = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def approx_quantiles_fares(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles (rank error at most n / 1000) of fare, tip and total
    over current fares, from one sketch per column."""
    cur = current_fares(read_table(spark, tables_dir, "taxi_fares"))
    long = to_long(cur, ["fare_amount", "tip_amount", "total_amount"])
    g = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.percentile_approx("value", QUANTILE_PROBS, accuracy).alias("q"))
    return g.select("column_name", F.posexplode("q").alias("_i", "value")).select(
        "column_name", F.element_at(F.array(*[F.lit(p) for p in QUANTILE_PROBS]),
                                    F.col("_i") + 1).alias("p"), "value")


CORRELATION_COLUMNS = ["trip_distance", "minutes", "passenger_count", "fare_amount", "tip_amount"]


def correlation_matrix_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariance and Pearson correlation of every pair of numeric trip features."""
    return pairwise_correlations(facts(spark, tables_dir), CORRELATION_COLUMNS)


def chi_square_payment_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence of payment type and meter vendor."""
    f = facts(spark, tables_dir).where(F.col("payment_type").isNotNull())
    return chi_square_independence(f, "payment_type", "vendor_id")


def crosstab_payment_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, tipped trips, tip share and mean tip by payment type and pickup hour."""
    f = facts(spark, tables_dir)
    return f.groupBy("payment_type", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(F.col("tipped"), 1)).alias("n_tipped"),
        F.avg(F.col("tipped").cast("double")).alias("tip_share"),
        F.avg("tip_amount").alias("mean_tip"))


def cube_fare_vendor_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, total and mean fare for every combination of vendor, tariff and weekend,
    with all subtotals (a cube); ``level`` marks grouped (1) and rolled-up (0) columns."""
    f = facts(spark, tables_dir).withColumn("weekend", F.col("weekday") >= 6)
    g = f.cube("vendor_id", "rate_code", "weekend").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("mean_fare"),
        F.grouping("vendor_id").alias("_g1"), F.grouping("rate_code").alias("_g2"),
        F.grouping("weekend").alias("_g3"))
    level = F.concat(*[(1 - F.col(c)).cast("string") for c in ("_g1", "_g2", "_g3")])
    return g.select("vendor_id", "rate_code", "weekend", level.alias("level"), "n_trips",
                    "total_fare", "mean_fare")


def _card_tips(spark, d) -> DataFrame:
    return facts(spark, d).where((F.col("payment_type") == "CRD") & F.col("tip_rate").isNotNull())


def welch_t_test_tip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t comparing card tip rates on weekends against weekdays."""
    f = _card_tips(spark, tables_dir).withColumn("weekend", F.col("weekday") >= 6)
    return welch_t(f, "weekend", "tip_rate", "weekend", "weekday").select(
        "n_weekend", "mean_weekend", "var_weekend", "n_weekday", "mean_weekday", "var_weekday",
        "t", "dof")


def anova_fare_per_mile_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of standard-tariff fare per mile across pickup boroughs."""
    f = facts(spark, tables_dir).where((F.col("rate_code") == 1) & F.col("pickup_zone").isNotNull())
    z = read_table(spark, tables_dir, "taxi_zones").select(F.col("zone_id").alias("pickup_zone"),
                                                           "borough")
    y = F.col("fare_amount") / F.col("trip_distance")
    return one_way_anova(f.join(F.broadcast(z), "pickup_zone").withColumn("y", y), "borough", "y")


def grouped_regression_fare_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: least-squares line of standard-tariff fare on distance."""
    f = facts(spark, tables_dir).where(F.col("rate_code") == 1)
    return grouped_line_fit(f, ["vendor_id"], "fare_amount", "trip_distance")


def _slope_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per cab in one batch: sums for a line fit, shifted by the cab's first point."""
    x, y = pdf["trip_distance"].astype(float), pdf["fare_amount"].astype(float)
    g = pdf.assign(_x=x, _y=y)
    x0 = g.groupby("medallion")["_x"].transform("first")
    y0 = g.groupby("medallion")["_y"].transform("first")
    dx, dy = g["_x"] - x0, g["_y"] - y0
    tr = pdf["tip_rate"].astype(float)
    g = g.assign(x0=x0, y0=y0, dx=dx, dy=dy, dxx=dx * dx, dxy=dx * dy, dyy=dy * dy,
                 t=tr.fillna(0.0), tn=tr.notna().astype("int64"))
    agg = g.groupby("medallion").agg(
        n=("_x", "size"), x0=("x0", "first"), y0=("y0", "first"), sx=("dx", "sum"),
        sy=("dy", "sum"), sxx=("dxx", "sum"), sxy=("dxy", "sum"), syy=("dyy", "sum"),
        xmin=("_x", "min"), xmax=("_x", "max"), nt=("tn", "sum"), st=("t", "sum"))
    return agg.reset_index()


def _slope_combine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Re-centre every batch's sums on a common origin per cab, then solve the line."""
    ox = pdf.groupby("medallion", dropna=False)["x0"].transform("first")
    oy = pdf.groupby("medallion", dropna=False)["y0"].transform("first")
    n = pdf["n"].astype(float)
    ax, ay = pdf["x0"] - ox, pdf["y0"] - oy
    t = pdf.assign(
        _ox=ox, _oy=oy, _n=n, _sx=pdf["sx"] + n * ax, _sy=pdf["sy"] + n * ay,
        _sxx=pdf["sxx"] + 2 * ax * pdf["sx"] + n * ax * ax,
        _sxy=pdf["sxy"] + ax * pdf["sy"] + ay * pdf["sx"] + n * ax * ay)
    g = t.groupby("medallion", dropna=False).agg(
        n=("_n", "sum"), ox=("_ox", "first"), oy=("_oy", "first"), sx=("_sx", "sum"),
        sy=("_sy", "sum"), sxx=("_sxx", "sum"), sxy=("_sxy", "sum"), xmin=("xmin", "min"),
        xmax=("xmax", "max"), nt=("nt", "sum"), st=("st", "sum")).reset_index()
    with np.errstate(divide="ignore", invalid="ignore"):
        vx = g["sxx"] - g["sx"] ** 2 / g["n"]
        ok = (g["n"] >= 2) & (g["xmin"] < g["xmax"]) & (vx > 0)
        slope = (g["sxy"] - g["sx"] * g["sy"] / g["n"]) / vx
        intercept = (g["oy"] + g["sy"] / g["n"]) - slope * (g["ox"] + g["sx"] / g["n"])
        tip = g["st"] / g["nt"]
    return pd.DataFrame({"medallion": g["medallion"], "n": g["n"].astype("int64"),
                         "slope": slope.where(ok, None), "intercept": intercept.where(ok, None),
                         "mean_tip_rate": tip.where(g["nt"] > 0, None)})


def per_cab_fare_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cab user function fitting fare per mile. Its partial step runs map-side on
    every batch, so the pooled cab with a tenth of all trips is spread over many tasks."""
    f = facts(spark, tables_dir).where(F.col("rate_code") == 1).select(
        "trip_id", "medallion", "trip_distance", "fare_amount", "tip_rate")
    return apply_groups_split(
        f, ["medallion"], _slope_partial,
        "medallion string, n long, x0 double, y0 double, sx double, sy double, sxx double, "
        "sxy double, syy double, xmin double, xmax double, nt long, st double",
        _slope_combine, "medallion string, n long, slope double, intercept double, "
        "mean_tip_rate double")


def tip_rate_percentiles_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of card tip rate per pickup zone."""
    f = _card_tips(spark, tables_dir).where(F.col("pickup_zone").isNotNull())
    n = f.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("n"))
    q = quantiles_wide(f, ["pickup_zone"], "tip_rate", {"median": 0.5, "p90": 0.9})
    return n.join(q, "pickup_zone").select("pickup_zone", "n", "median", "p90")


PCA_COLUMNS = ["trip_distance", "minutes", "fare_amount", "tip_amount", "passenger_count"]


def pca_trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal components of the standardised trip features (eigen-decomposition of
    their correlation matrix; the 5 x 5 matrix is one aggregate pass)."""
    f = facts(spark, tables_dir).select(*PCA_COLUMNS).dropna()
    pairs = pairwise_correlations(f, PCA_COLUMNS).collect()
    k = len(PCA_COLUMNS)
    idx = {c: i for i, c in enumerate(PCA_COLUMNS)}
    c = np.eye(k)
    for r in pairs:
        v = 0.0 if r["correlation"] is None else float(r["correlation"])
        c[idx[r["col_a"]], idx[r["col_b"]]] = c[idx[r["col_b"]], idx[r["col_a"]]] = v
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    rows = []
    for comp, j in enumerate(order, start=1):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((comp, float(vals[j]), float(vals[j] / k), [float(x) for x in v]))
    return spark.createDataFrame(
        rows, "component int, eigenvalue double, explained double, loadings array<double>")


# ---------------------------------------------------------------------------
# DuckDB forms of the statistics jobs, over tables registered under their names
# ---------------------------------------------------------------------------

PROFILE_TRIP_COLUMNS_SQL = profile_sql(TRIP_FARE_FACTS_SQL, PROFILE_COLUMNS)

CORRELATION_MATRIX_TRIPS_SQL = correlations_sql(TRIP_FARE_FACTS_SQL, CORRELATION_COLUMNS)

CHI_SQUARE_PAYMENT_VENDOR_SQL = chi_square_sql(TRIP_FARE_FACTS_SQL, "payment_type", "vendor_id")

CROSSTAB_PAYMENT_HOUR_SQL = f"""
WITH f AS ({TRIP_FARE_FACTS_SQL})
SELECT payment_type, pickup_hour, count(*) AS n_trips, count(*) FILTER (WHERE tipped) AS n_tipped,
       avg(CASE WHEN tipped THEN 1.0 WHEN NOT tipped THEN 0.0 END) AS tip_share, avg(tip_amount) AS mean_tip
FROM f GROUP BY 1, 2
"""

CUBE_FARE_VENDOR_RATE_SQL = f"""
WITH f AS (SELECT *, weekday >= 6 AS weekend FROM ({TRIP_FARE_FACTS_SQL}))
SELECT vendor_id, rate_code, weekend,
       (1 - grouping(vendor_id))::VARCHAR || (1 - grouping(rate_code))::VARCHAR || (1 - grouping(weekend))::VARCHAR AS level,
       count(*) AS n_trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS mean_fare
FROM f GROUP BY CUBE (vendor_id, rate_code, weekend)
"""

WELCH_T_TEST_TIP_RATE_SQL = f"""
WITH f AS (SELECT weekday >= 6 AS we, tip_rate FROM ({TRIP_FARE_FACTS_SQL})
           WHERE payment_type = 'CRD' AND tip_rate IS NOT NULL),
s AS (SELECT count(*) FILTER (WHERE we) AS n1, avg(tip_rate) FILTER (WHERE we) AS m1,
             var_samp(tip_rate) FILTER (WHERE we) AS v1, count(*) FILTER (WHERE NOT we) AS n2,
             avg(tip_rate) FILTER (WHERE NOT we) AS m2, var_samp(tip_rate) FILTER (WHERE NOT we) AS v2 FROM f)
SELECT n1 AS n_weekend, m1 AS mean_weekend, v1 AS var_weekend, n2 AS n_weekday, m2 AS mean_weekday,
       v2 AS var_weekday, (m1 - m2) / sqrt(v1 / n1 + v2 / n2) AS t,
       power(v1 / n1 + v2 / n2, 2) / (power(v1 / n1, 2) / (n1 - 1) + power(v2 / n2, 2) / (n2 - 1)) AS dof
FROM s
"""

ANOVA_FARE_PER_MILE_BOROUGH_SQL = f"""
WITH f AS (SELECT z.borough AS g, fare_amount / trip_distance AS y FROM ({TRIP_FARE_FACTS_SQL}) t
           JOIN taxi_zones z ON z.zone_id = t.pickup_zone WHERE rate_code = 1 AND pickup_zone IS NOT NULL),
m AS (SELECT avg(y) AS grand FROM f),
gs AS (SELECT g, count(*) AS ng, avg(y) AS mg FROM f GROUP BY g),
w AS (SELECT sum(power(y - mg, 2)) AS ssw FROM f JOIN gs USING (g))
SELECT (SELECT count(*) FROM gs)::INT AS k, (SELECT count(*) FROM f) AS n,
       (SELECT sum(ng * power(mg - (SELECT grand FROM m), 2)) FROM gs) AS ss_between,
       (SELECT ssw FROM w) AS ss_within,
       CASE WHEN (SELECT count(*) FROM gs) >= 2 AND (SELECT ssw FROM w) > 0 THEN
         ((SELECT sum(ng * power(mg - (SELECT grand FROM m), 2)) FROM gs) / ((SELECT count(*) FROM gs) - 1))
         / ((SELECT ssw FROM w) / ((SELECT count(*) FROM f) - (SELECT count(*) FROM gs))) END AS f
"""


def _line_fit_sql(source: str, key: str, y: str, x: str, n_name: str = "n",
                  extra: str = "") -> str:
    ok = f"count(*) >= 2 AND var_pop({x}) > 0"
    return f"""
WITH f AS ({source})
SELECT {key}, count(*) AS {n_name},
       CASE WHEN {ok} THEN regr_slope({y}, {x}) END AS slope,
       CASE WHEN {ok} THEN regr_intercept({y}, {x}) END AS intercept{extra}
FROM f GROUP BY {key}
"""


GROUPED_REGRESSION_FARE_VENDOR_SQL = _line_fit_sql(
    f"SELECT * FROM ({TRIP_FARE_FACTS_SQL}) WHERE rate_code = 1", "vendor_id", "fare_amount",
    "trip_distance", extra=",\n       CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0 "
                           "THEN regr_r2(fare_amount, trip_distance) END AS r2")

PER_CAB_FARE_SLOPE_SQL = _line_fit_sql(
    f"SELECT * FROM ({TRIP_FARE_FACTS_SQL}) WHERE rate_code = 1", "medallion", "fare_amount",
    "trip_distance", extra=",\n       avg(tip_rate) AS mean_tip_rate")

TIP_RATE_PERCENTILES_ZONE_SQL = f"""
WITH f AS (SELECT * FROM ({TRIP_FARE_FACTS_SQL})
           WHERE payment_type = 'CRD' AND tip_rate IS NOT NULL AND pickup_zone IS NOT NULL)
SELECT pickup_zone, count(*) AS n, quantile_cont(tip_rate, 0.5) AS median, quantile_cont(tip_rate, 0.9) AS p90
FROM f GROUP BY pickup_zone
"""
