"""Least-squares fits computed with distributed aggregates.

``grouped_line_fit`` is a one-pass grouped aggregate with Spark's ``regr_*``
functions. ``ols_fit`` solves the normal equations of a multiple regression: the
data pass builds the centred cross-product matrix with one ``agg`` (partial
aggregation on every executor), and only that p x p matrix reaches the driver,
so its size depends on the number of features, never on the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_line_fit(df: DataFrame, by: list[str], y: str, x: str,
                     n_name: str = "n") -> DataFrame:
    """Per group: row count, slope, intercept and R^2 of ``y = intercept + slope * x``.

    Fit statistics are null when fewer than two rows or ``x`` is constant.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    fit_ok = F.var_pop(F.when(both, F.col(x))) > 0
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias(n_name),
            F.regr_slope(y, x).alias("_slope"),
            F.regr_intercept(y, x).alias("_intercept"),
            F.regr_r2(y, x).alias("_r2"),
            F.regr_count(y, x).alias("_m"),
            fit_ok.alias("_ok"),
        )
        .select(
            *by, n_name,
            *[F.when((F.col("_m") >= 2) & F.col("_ok"), F.col(f"_{c}")).alias(c)
              for c in ("slope", "intercept", "r2")],
        )
    )


@dataclass
class OlsResult:
    terms: list[str]
    coefficients: list[float]
    n_rows: int
    r2: float | None


def ols_fit(df: DataFrame, y: str, xs: list[str]) -> OlsResult:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept.

    Rows with a null in ``y`` or any ``xs`` are left out. Two aggregate passes:
    means, then centred cross-products (numerically stable for large values).
    """
    cols = [y, *xs]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    first = data.agg(F.count(F.lit(1)).alias("n"),
                     *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    if n == 0:
        return OlsResult(["intercept", *xs], [None] * (len(xs) + 1), 0, None)
    means = {c: float(first[c]) for c in cols}
    centred = [(F.col(c) - F.lit(means[c])) for c in cols]
    prods = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            prods.append(F.sum(centred[i] * centred[j]).alias(f"s_{i}_{j}"))
    row = data.agg(*prods).first()
    p = len(cols)
    s = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            s[i, j] = s[j, i] = float(row[f"s_{i}_{j}"])
    sxx, sxy, syy = s[1:, 1:], s[1:, 0], s[0, 0]
    beta, *_ = np.linalg.lstsq(sxx, sxy, rcond=None)
    intercept = means[y] - float(np.dot(beta, [means[c] for c in xs]))
    sse = float(syy - 2 * beta @ sxy + beta @ sxx @ beta)
    r2 = None if syy == 0 else float(1.0 - sse / syy)
    return OlsResult(["intercept", *xs], [intercept, *map(float, beta)], n, r2)
