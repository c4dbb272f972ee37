"""Customer and order analytics: feature tables, descriptive statistics, user
functions, a seeded split and a fit / store / score / evaluate loop."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators.describe import pairwise_correlations, profile
from statline.operators.hypothesis import chi_square_independence
from statline.operators.models import (
    fit_logistic, kmeans_fit, linear_predictor, load_terms, model_frame, new_model_id,
    read_model_table, write_model, MODEL_COLUMNS)
from statline.operators.quantiles import quantiles_wide
from statline.operators.regression import grouped_line_fit, ols_fit
from statline.operators.sampling import hash_split
from statline.operators.user_functions import apply_batches, apply_groups_split
from statline.plans.trips import correlations_sql, profile_sql
from statline.session import new_run_dir
from statline.sources.tables import read_table

# DuckDB form of segment_spend_regression, over tables registered under their names.
SEGMENT_SPEND_REGRESSION_SQL = """
WITH features AS (
  SELECT c_custkey, c_mktsegment AS segment, count(*) AS n_orders, sum(o_totalprice) AS spend
  FROM customer JOIN orders ON o_custkey = c_custkey
  GROUP BY c_custkey, c_mktsegment)
SELECT segment, count(*) AS n_customers,
       CASE WHEN count(*) >= 2 AND var_pop(n_orders) > 0 THEN regr_slope(spend, n_orders) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(n_orders) > 0 THEN regr_intercept(spend, n_orders) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(n_orders) > 0 THEN regr_r2(spend, n_orders) END AS r2
FROM features GROUP BY segment
"""


def spend_per_customer(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """n_orders and spend per customer with at least one order (orders pre-aggregated
    per customer before the join, so the join sees one row per customer)."""
    per_cust = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("o_totalprice").alias("spend"))
    return customer.join(per_cust, customer.c_custkey == per_cust.o_custkey, "inner").drop("o_custkey")


def segment_spend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market segment: how much more a customer spends per extra order."""
    feats = spend_per_customer(read_table(spark, tables_dir, "customer"),
                               read_table(spark, tables_dir, "orders"))
    fit = grouped_line_fit(feats.withColumnRenamed("c_mktsegment", "segment"),
                           ["segment"], "spend", "n_orders", n_name="n_customers")
    return fit


CUSTOMER_ORDER_FEATURES_SQL = """
WITH lines AS (
  SELECT l_orderkey, count(*) AS n_lines, sum(l_extendedprice * (1 - l_discount)) AS net_value
  FROM lineitem GROUP BY l_orderkey),
o AS (
  SELECT o_custkey, count(*) AS n_orders, sum(o_totalprice) AS spend,
         min(o_orderdate) AS first_order, max(o_orderdate) AS last_order,
         sum(coalesce(n_lines, 0)) AS n_lines, sum(coalesce(net_value, 0)) AS net_value
  FROM orders LEFT JOIN lines ON l_orderkey = o_orderkey GROUP BY o_custkey)
SELECT c_custkey, c_mktsegment, c_nationkey, n_orders, spend, spend / n_orders AS avg_order,
       first_order, last_order, n_lines, net_value
FROM customer JOIN o ON o_custkey = c_custkey
"""


def customer_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per customer with orders: order counts, spend, dates and line totals.

    Line items are aggregated per order first (partial aggregation on the largest
    table), then per customer; both joins see pre-aggregated sides.
    """
    customer = read_table(spark, tables_dir, "customer")
    orders = read_table(spark, tables_dir, "orders")
    lines = read_table(spark, tables_dir, "lineitem")
    per_order = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_value"))
    o = (orders.join(per_order, orders.o_orderkey == per_order.l_orderkey, "left")
         .groupBy("o_custkey").agg(
             F.count(F.lit(1)).alias("n_orders"),
             F.sum("o_totalprice").alias("spend"),
             F.min("o_orderdate").alias("first_order"),
             F.max("o_orderdate").alias("last_order"),
             F.sum(F.coalesce("n_lines", F.lit(0))).cast("long").alias("n_lines"),
             F.sum(F.coalesce("net_value", F.lit(0.0))).alias("net_value")))
    return (customer.join(o, customer.c_custkey == o.o_custkey, "inner")
            .select("c_custkey", "c_mktsegment", "c_nationkey", "n_orders", "spend",
                    (F.col("spend") / F.col("n_orders")).alias("avg_order"),
                    "first_order", "last_order", "n_lines", "net_value"))


LINEITEM_COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, mean, spread, range and exact quartiles of line item numbers."""
    return profile(read_table(spark, tables_dir, "lineitem"), LINEITEM_COLUMNS)


CUSTOMER_FEATURE_COLUMNS = ["n_orders", "spend", "avg_order", "n_lines", "net_value", "c_acctbal"]


def customer_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariance and correlation of every pair of customer features."""
    feats = customer_order_features(spark, tables_dir)
    acct = read_table(spark, tables_dir, "customer").select("c_custkey", "c_acctbal")
    return pairwise_correlations(feats.join(acct, "c_custkey"), CUSTOMER_FEATURE_COLUMNS)


ORDER_STATUS_PRIORITY_CHI_SQUARE_SQL = """
WITH cells AS (
  SELECT o_orderstatus a, o_orderpriority b, count(*) o FROM orders
  WHERE o_orderstatus IS NOT NULL AND o_orderpriority IS NOT NULL GROUP BY 1, 2),
ra AS (SELECT a, sum(o) r FROM cells GROUP BY a),
cb AS (SELECT b, sum(o) c FROM cells GROUP BY b),
n AS (SELECT sum(o) n FROM cells),
grid AS (SELECT ra.a, cb.b, r, c FROM ra CROSS JOIN cb)
SELECT (SELECT n FROM n)::BIGINT AS n, (SELECT count(*) FROM ra)::INT AS n_rows,
       (SELECT count(*) FROM cb)::INT AS n_cols,
       sum(power(coalesce(o, 0) - r * c / (SELECT n FROM n), 2) / (r * c / (SELECT n FROM n))) AS statistic,
       (((SELECT count(*) FROM ra) - 1) * ((SELECT count(*) FROM cb) - 1))::INT AS dof
FROM grid LEFT JOIN cells USING (a, b)
"""


def order_status_priority_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence of order status and priority."""
    return chi_square_independence(read_table(spark, tables_dir, "orders"),
                                   "o_orderstatus", "o_orderpriority")


def line_values(pdf: pd.DataFrame) -> pd.DataFrame:
    """Row-wise net and gross value and a quantity band (the batch function)."""
    net = pdf["l_extendedprice"] * (1.0 - pdf["l_discount"])
    gross = net * (1.0 + pdf["l_tax"])
    q = pdf["l_quantity"]
    band = np.where(q < 10, "small", np.where(q < 30, "medium", "large"))
    band = pd.Series(band, index=pdf.index, dtype=object).where(q.notna(), None)
    return pd.DataFrame({"l_orderkey": pdf["l_orderkey"], "l_linenumber": pdf["l_linenumber"],
                         "net": net, "gross": gross, "band": band})


LINEITEM_BATCH_FUNCTION_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS net,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS gross,
       CASE WHEN l_quantity IS NULL THEN NULL WHEN l_quantity < 10 THEN 'small'
            WHEN l_quantity < 30 THEN 'medium' ELSE 'large' END AS band
FROM lineitem
"""


def lineitem_batch_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the row-independent line-value function to line items in Arrow batches."""
    lines = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax")
    return apply_batches(lines, line_values,
                         "l_orderkey long, l_linenumber int, net double, gross double, band string")


def _moments_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per user in one batch: rows, non-null values and their power sums about a shift."""
    v = pdf["value"].astype(float)
    g = pdf.assign(_v=v, _k=v.notna().astype("int64"))
    shift = g.groupby("user_id", dropna=False)["_v"].transform("first").fillna(0.0)
    g = g.assign(_d=g["_v"] - shift, _d2=(g["_v"] - shift) ** 2, _shift=shift)
    agg = g.groupby("user_id", dropna=False).agg(rows=("_k", "size"), k=("_k", "sum"),
                                   s=("_d", "sum"), ss=("_d2", "sum"), shift=("_shift", "first"))
    return agg.reset_index()


def _moments_combine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge shifted power sums per user into mean and sample standard deviation."""
    c = pdf.groupby("user_id", dropna=False)["shift"].transform("first")
    a = pdf["shift"] - c
    k = pdf["k"].astype(float)
    t = pdf.assign(_c=c, _s=pdf["s"] + k * a, _ss=pdf["ss"] + 2 * a * pdf["s"] + k * a * a, _k=k)
    g = t.groupby("user_id", dropna=False).agg(n_user=("rows", "sum"), k=("_k", "sum"), s=("_s", "sum"),
                                 ss=("_ss", "sum"), c=("_c", "first")).reset_index()
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(g["k"] > 0, g["c"] + g["s"] / g["k"], np.nan)
        var = np.where(g["k"] >= 2, (g["ss"] - g["s"] ** 2 / g["k"]) / (g["k"] - 1), np.nan)
    sd = np.sqrt(np.maximum(var, 0.0))
    return pd.DataFrame({"user_id": g["user_id"], "n_user": g["n_user"].astype("int64"),
                         "mean": pd.Series(mean).where(g["k"] > 0, None),
                         "sd": pd.Series(sd).where(g["k"] >= 2, None)})


EVENTS_USER_ZSCORE_SQL = """
WITH s AS (SELECT user_id, count(*) n_user, avg(value) m, stddev_samp(value) sd,
                  count(value) k FROM events GROUP BY user_id)
SELECT event_id, e.user_id, value,
       CASE WHEN value IS NULL OR k < 2 OR sd = 0 OR sd IS NULL THEN NULL ELSE (value - m) / sd END AS z,
       n_user
FROM events e JOIN s ON e.user_id IS NOT DISTINCT FROM s.user_id
"""


def events_user_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise each event value within its user, with a per-user function.

    The user function is split into a partial step (power sums per user within
    each batch, map-side) and a combine step, so a user with a huge share of
    events is spread over many tasks; the z-scores are then a narrow projection
    after a join on user_id.
    """
    events = read_table(spark, tables_dir, "events").select("event_id", "user_id", "value")
    stats = apply_groups_split(
        events.select(F.col("user_id").cast("string").alias("user_id"), "value"), ["user_id"],
        _moments_partial, "user_id string, rows long, k long, s double, ss double, shift double",
        _moments_combine, "user_id string, n_user long, mean double, sd double")
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    # Events without a user are one group; the text form keeps null ids apart from numbers in pandas.
    same_user = events["user_id"].cast("string").eqNullSafe(stats["user_id"])
    return (events.join(stats, same_user)
            .select("event_id", events["user_id"], "value",
                    F.when(F.col("value").isNotNull() & (F.col("sd") > 0), z).alias("z"),
                    "n_user"))


CUSTOMER_TRAIN_TEST_SPLIT_SQL = """
SELECT c_custkey,
       CASE WHEN ('0x' || substr(md5('42:' || c_custkey::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM customer
"""


def customer_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded md5 split of customers (seed 42, test fraction 0.2)."""
    return hash_split(read_table(spark, tables_dir, "customer").select("c_custkey"),
                      "c_custkey", seed=42, test_fraction=0.2)


def _features_with_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = customer_order_features(spark, tables_dir)
    cust = read_table(spark, tables_dir, "customer").select("c_custkey", "c_acctbal")
    split = customer_train_test_split(spark, tables_dir)
    return feats.join(cust, "c_custkey").join(split, "c_custkey")


SPEND_TERMS = ["n_orders", "c_acctbal"]


def fit_spend_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """OLS of spend on n_orders and c_acctbal over training customers; writes the model."""
    train = _features_with_split(spark, tables_dir).where(F.col("split") == "train")
    res = ols_fit(train, "spend", SPEND_TERMS)
    model = model_frame(spark, "spend_linear", "linear",
                        [(0, t, c) for t, c in zip(res.terms, res.coefficients)])
    write_model(model, model_path, mode="overwrite")
    return read_model_table(spark, model_path).select(*MODEL_COLUMNS)


def customer_spend_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear spend model and store it as a model table."""
    return fit_spend_model(spark, tables_dir, new_run_dir(spark, "spend_model") + "/model")


def score_spend(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Score every customer with the spend model read back from ``model_path``."""
    terms = load_terms(spark, model_path, "spend_linear")
    feats = _features_with_split(spark, tables_dir)
    inputs_ok = F.col("n_orders").isNotNull() & F.col("c_acctbal").isNotNull()
    return feats.select("c_custkey", "split", "spend",
                        F.when(inputs_ok, linear_predictor(terms)).alias("prediction"))


def customer_spend_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the spend model, then score customers with the stored copy."""
    path = new_run_dir(spark, "spend_model") + "/model"
    fit_spend_model(spark, tables_dir, path)
    return score_spend(spark, tables_dir, path)


def regression_metrics(scored: DataFrame, by: list[str], y: str, pred: str) -> DataFrame:
    """n, RMSE, MAE and R^2 (null when y is constant) per group."""
    d = scored.where(F.col(pred).isNotNull() & F.col(y).isNotNull())
    err = F.col(y) - F.col(pred)
    g = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"))
    return g.select(*by, "n", "rmse", "mae",
                    F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def customer_spend_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R^2 of the stored spend model per split."""
    return regression_metrics(customer_spend_scoring(spark, tables_dir), ["split"],
                              "spend", "prediction")


def customer_high_spender_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model of 'spend above the median' on n_orders and c_acctbal, stored as rows."""
    feats = _features_with_split(spark, tables_dir)
    median = quantiles_wide(feats, [], "spend", {"median": 0.5}).first()["median"]
    labelled = feats.withColumn("high", (F.col("spend") > F.lit(median)).cast("int"))
    terms = fit_logistic(labelled.where(F.col("split") == "train"), "high",
                         ["intercept", *SPEND_TERMS], reg_param=0.0)
    model = model_frame(spark, new_model_id("high_spender"), "logistic", terms)
    path = new_run_dir(spark, "high_spender") + "/model"
    write_model(model, path)
    return read_model_table(spark, path).select(*MODEL_COLUMNS)


def embeddings_kmeans(spark: SparkSession, tables_dir: str, k: int = 10,
                      dim: int = 64) -> DataFrame:
    """k-means of the embedding vectors (k = 10), centroids stored as a model table."""
    emb = read_table(spark, tables_dir, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    ok = (vec.isNotNull() & (F.size(vec) == dim)
          & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x)))
    points = emb.where(ok).select(vec.alias("v"))
    centers, _ = kmeans_fit(points, "v", dim, k, seed=7)
    rows = [(ci, f"d{j}", float(centers[ci, j])) for ci in range(k) for j in range(dim)]
    model = model_frame(spark, new_model_id("embeddings_kmeans"), "kmeans", rows)
    path = new_run_dir(spark, "embeddings_kmeans") + "/model"
    write_model(model, path)
    return read_model_table(spark, path).select(*MODEL_COLUMNS)


# DuckDB forms of the line item profile and the customer feature correlations.
LINEITEM_PROFILE_SQL = profile_sql("SELECT * FROM lineitem", LINEITEM_COLUMNS)
CUSTOMER_FEATURE_CORRELATIONS_SQL = correlations_sql(
    f"SELECT f.*, c.c_acctbal FROM ({CUSTOMER_ORDER_FEATURES_SQL}) f JOIN customer c USING (c_custkey)",
    CUSTOMER_FEATURE_COLUMNS)
