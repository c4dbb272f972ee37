"""Models stored as rows, fitted with MLlib or distributed normal equations.

A fitted model is a table ``(model_id, kind, component, term, value)``: one row
per coefficient (or per centroid coordinate). Scoring reads that table back,
checks that it is small (its size depends on the number of terms, never on the
data), and turns it into one native column expression, so scoring is a narrow
projection inside whole-stage code generation -- no Python, no join, no UDF.

Term names: ``intercept``; a column name for a numeric feature; ``col=level`` for
an indicator of a categorical level (null and unseen levels give 0).
"""

from __future__ import annotations

import time
import uuid

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_COLUMNS = ["model_id", "kind", "component", "term", "value"]
MODEL_DDL = "model_id STRING, kind STRING, component INT, term STRING, value DOUBLE"
STORED_DDL = MODEL_DDL + ", created_at TIMESTAMP"
# A model table larger than this is not a model but data; refuse to pull it to the driver.
MAX_MODEL_TERMS = 100_000


class NotConverged(RuntimeError):
    """A fit has not reached its optimum within the allowed iterations."""


def new_model_id(prefix: str) -> str:
    """Time-ordered unique id: newer fits sort after older ones."""
    return f"{prefix}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def model_frame(spark: SparkSession, model_id: str, kind: str,
                rows: list[tuple[int, str, float]]) -> DataFrame:
    """A model table from ``(component, term, value)`` triples built on the driver."""
    data = [(model_id, kind, int(c), str(t), None if v is None else float(v)) for c, t, v in rows]
    return spark.createDataFrame(data, MODEL_DDL)


def write_model(model: DataFrame, path: str, mode: str = "append") -> None:
    """Store model rows with their creation time; ``append`` keeps older versions."""
    (model.select(*MODEL_COLUMNS, F.current_timestamp().alias("created_at"))
     .coalesce(1).write.mode(mode).parquet(path))


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_DDL).parquet(path)


def newest_model_id(spark: SparkSession, path: str, kind: str | None = None) -> str:
    t = read_model_table(spark, path)
    if kind is not None:
        t = t.where(F.col("kind") == kind)
    row = t.agg(F.max_by("model_id", F.struct("created_at", "model_id")).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError(f"no model in {path}")
    return row["m"]


def load_terms(spark: SparkSession, path: str, model_id: str) -> list[tuple[int, str, float]]:
    """Read one model's rows back from storage (bounded by MAX_MODEL_TERMS)."""
    t = read_model_table(spark, path).where(F.col("model_id") == model_id)
    rows = t.select("component", "term", "value").limit(MAX_MODEL_TERMS + 1).collect()
    if len(rows) > MAX_MODEL_TERMS:
        raise ValueError(f"model {model_id} has more than {MAX_MODEL_TERMS} terms")
    if not rows:
        raise ValueError(f"model {model_id} not found in {path}")
    return [(r["component"], r["term"], r["value"]) for r in rows]


def term_column(term: str) -> Column:
    """The feature column a term multiplies."""
    if term == "intercept":
        return F.lit(1.0)
    if "=" in term:
        name, level = term.split("=", 1)
        return F.when(F.col(name) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(term).cast("double")


def linear_predictor(terms: list[tuple[int, str, float]], component: int = 0) -> Column:
    """``sum(value * feature)`` over one component's terms, as one expression."""
    expr = F.lit(0.0)
    for comp, term, value in sorted(terms, key=lambda t: t[1]):
        if comp == component and value is not None:
            expr = expr + F.lit(float(value)) * term_column(term)
    return expr


def logistic_probability(terms: list[tuple[int, str, float]]) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(terms)))


def indicator_terms(df: DataFrame, column: str, max_levels: int = 1000) -> list[str]:
    """``col=level`` terms for the levels seen in ``df`` (all but the most frequent,
    which is the baseline). Level count is bounded and checked."""
    levels = (df.where(F.col(column).isNotNull()).groupBy(column).count()
              .orderBy(F.desc("count"), column).limit(max_levels + 1).collect())
    if len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return [f"{column}={r[column]}" for r in levels[1:]]


def _newton_sums(data: DataFrame, p: int, betas: np.ndarray):
    """Log-loss gradient and Hessian sums of several fits at once.

    Fit ``j`` uses the rows whose mask column ``_m<j>`` is 1. numpy does the work
    per Arrow batch inside the tasks, and each task emits one vector of partial sums.
    """
    j_fits = betas.shape[0]
    xcols = [f"_x{i}" for i in range(p)]
    mcols = [f"_m{j}" for j in range(j_fits)]
    b = betas.copy()

    def run(batches):
        n, g, h = np.zeros(j_fits), np.zeros((j_fits, p)), np.zeros((j_fits, p, p))
        for pdf in batches:
            x = pdf[xcols].to_numpy(dtype=float)
            y = pdf["_y"].to_numpy(dtype=float)
            m = pdf[mcols].to_numpy(dtype=float)
            pr = 1.0 / (1.0 + np.exp(-np.clip(x @ b.T, -500, 500)))
            for j in range(j_fits):
                mj = m[:, j]
                g[j] += x.T @ ((y - pr[:, j]) * mj)
                h[j] += (x * (pr[:, j] * (1.0 - pr[:, j]) * mj)[:, None]).T @ x
                n[j] += mj.sum()
        yield pd.DataFrame({"v": [np.concatenate([n, g.ravel(), h.ravel()]).tolist()]})

    # Per-task vectors are summed element-wise by Spark (partial sums before the
    # shuffle), so the driver receives one vector however many tasks there are.
    parts = data.mapInPandas(run, "v array<double>")
    sums = (parts.select(F.posexplode("v").alias("i", "x")).groupBy("i")
            .agg(F.sum("x").alias("x")).collect())
    v = np.zeros(j_fits * (1 + p + p * p))
    for r in sums:
        v[r["i"]] = r["x"]
    n = v[:j_fits]
    g = v[j_fits:j_fits + j_fits * p].reshape(j_fits, p)
    h = v[j_fits + j_fits * p:].reshape(j_fits, p, p)
    return n, g, h


def fit_logistic_many(df: DataFrame, label: str, terms: list[str],
                      fits: list[tuple[Column, float]], max_iter: int = 50,
                      tol: float = 1e-9) -> list[list[tuple[int, str, float]]]:
    """Several binary logistic regressions in one set of data passes.

    Each fit is ``(row mask, L2 strength)``: cross-validation folds or a grid of
    regularisation settings share every pass over the cached rows. Newton's
    method (iteratively reweighted least squares) on mean log-loss plus
    ``reg / 2 * ||w||^2`` (intercept not penalised); only gradients and p x p
    Hessians reach the driver, so driver memory depends on the terms alone.
    """
    names = [t for t in terms if t != "intercept"]
    cols = ["intercept", *names]
    p, j_fits = len(cols), len(fits)
    data = df.select(F.col(label).cast("double").alias("_y"),
                     *[term_column(t).alias(f"_x{i}") for i, t in enumerate(cols)],
                     *[F.coalesce(m, F.lit(False)).cast("double").alias(f"_m{j}")
                       for j, (m, _) in enumerate(fits)]).dropna()
    data = data.persist()
    betas = np.zeros((j_fits, p))
    active = np.ones(j_fits, dtype=bool)
    try:
        for _ in range(max_iter):
            n, g, h = _newton_sums(data, p, betas)
            for j, (_, reg) in enumerate(fits):
                if not active[j]:
                    continue
                if n[j] == 0:
                    raise ValueError("a fit has no rows")
                pen = np.full(p, float(reg))
                pen[0] = 0.0
                grad = g[j] / n[j] - pen * betas[j]
                hess = h[j] / n[j] + np.diag(pen) + 1e-12 * np.eye(p)
                step = np.linalg.solve(hess, grad)
                betas[j] = betas[j] + step
                if np.max(np.abs(step)) < tol * (1.0 + np.max(np.abs(betas[j]))):
                    active[j] = False
            if not active.any():
                break
        else:
            raise NotConverged(f"a logistic fit has not converged in {max_iter} iterations")
    finally:
        data.unpersist()
    return [[(0, t, float(v)) for t, v in zip(cols, betas[j])] for j in range(j_fits)]


def fit_logistic(df: DataFrame, label: str, terms: list[str], reg_param: float = 0.0,
                 max_iter: int = 50, tol: float = 1e-9) -> list[tuple[int, str, float]]:
    """Binary logistic regression by Newton's method on all rows of ``df``
    (see :func:`fit_logistic_many`). Returns model triples."""
    return fit_logistic_many(df, label, terms, [(F.lit(True), reg_param)], max_iter, tol)[0]


def _assign_expr(centers: np.ndarray, vec: str) -> Column:
    """Index of the nearest center (first on ties) for an ``array<double>`` column."""
    dists = []
    for c in centers:
        lit_c = F.array(*[F.lit(float(x)) for x in c])
        d = F.aggregate(F.zip_with(F.col(vec), lit_c, lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, x: acc + x)
        dists.append(d)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


#: Relative movement of centres that counts as none.
STANDSTILL = 1e-9


def _pack_points(batches):
    """Each batch of equally long vectors as one block of doubles."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"points": [batch.column(0).flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()]})


def _cluster_sums(batches, centers: np.ndarray):
    """Number and sum of the points nearest to each centre (the first on ties), one row for all blocks of a task."""
    k, dim = centers.shape
    sums = np.zeros((k, dim + 1))
    for batch in batches:
        for block in batch.column(0):
            points = np.frombuffer(block.as_py(), "<f8").reshape(-1, dim)
            nearest = np.argmin([((points - c) ** 2).sum(axis=1) for c in centers], axis=0)
            sums[:, 0] += np.bincount(nearest, minlength=k)
            sums[:, 1:] += (nearest == np.arange(k)[:, None]).astype(float) @ points
    yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})


def cluster_means(blocks: DataFrame, centers: np.ndarray) -> np.ndarray:
    """One Lloyd step: the mean of the points nearest to each centre. A centre without points stays."""
    rows = blocks.mapInArrow(lambda batches: _cluster_sums(batches, centers), "sums BINARY").collect()
    sums = sum((np.frombuffer(r["sums"]).reshape(len(centers), -1) for r in rows), np.zeros((len(centers), centers.shape[1] + 1)))
    return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centers)


def kmeans_fit(points: DataFrame, vec: str, dim: int, k: int, seed: int = 1,
               max_iter: int = 5000) -> tuple[np.ndarray, DataFrame]:
    """k-means (Euclidean) on an ``array<double>`` column of length ``dim``.

    MLlib's k-means|| finds the first centres. Lloyd steps over blocks of points then run
    until the centres stand still but for rounding. Every point then belongs to its nearest
    centroid and every centroid is the mean of its points. Only the k x dim centre matrix and
    each task's sums of that size come to the driver.
    Returns the centres and the points with their ``cluster``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # Kept as they are dealt here, so the seed gives the same first centres each time.
    pts = points.select("*", array_to_vector(F.col(vec)).alias("_v")).persist()
    model = KMeans(k=k, seed=seed, maxIter=1, featuresCol="_v", initMode="k-means||").fit(pts)
    centers = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])
    blocks = pts.select(vec).mapInArrow(_pack_points, "points BINARY").persist()
    try:
        for _ in range(max_iter):
            before, centers = centers, cluster_means(blocks, centers)
            if np.abs(centers - before).max() <= STANDSTILL * max(1.0, np.abs(centers).max()):
                break
        else:
            raise NotConverged(f"k-means has not converged in {max_iter} steps")
    finally:
        blocks.unpersist()
        pts.unpersist()
    return centers, points.withColumn("cluster", _assign_expr(centers, vec))
