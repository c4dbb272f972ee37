"""Descriptive statistics: column profiles, pairwise correlations, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.operators.quantiles import quantiles_wide


def safe_corr(a, b):
    """Pearson correlation aggregate that is null (never an error) when either side
    is constant or has fewer than two rows; rows with a null on either side are skipped."""
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a), F.when(both, b)
    den = F.sqrt(F.var_pop(xa) * F.var_pop(xb))
    return F.try_divide(F.covar_pop(xa, xb), F.when(den > 0, den))


def to_long(df: DataFrame, cols: list[str], name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Unpivot numeric columns into ``(name_col, value_col)`` rows (narrow, no shuffle)."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, name_col, value_col)


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: n_rows, n_null (null or NaN), mean, stddev, min, quartiles, max.

    The columns are unpivoted so every statistic is a grouped aggregate keyed by
    column name, with partial aggregation before the shuffle.
    """
    long = to_long(df, cols)
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    v = F.when(ok, F.col("value"))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_null"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quart = quantiles_wide(long, ["column_name"], "value",
                           {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return basic.join(quart, "column_name", "left").select(
        "column_name", "n_rows", "n_null", "mean", "stddev", "min", "q1", "median", "q3", "max")


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per pair ``col_a`` before ``col_b`` (in the given order): pairwise
    non-null row count ``n``, sample covariance and Pearson correlation.

    All pairs come from a single aggregate pass. Correlation is null when
    ``n < 2`` or either column is constant over the pair's rows.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{k}"),
            F.covar_samp(xa, xb).alias(f"c{k}"),
            safe_corr(F.col(a), F.col(b)).alias(f"r{k}"),
            F.var_pop(xa).alias(f"va{k}"),
            F.var_pop(xb).alias(f"vb{k}"),
        ]
    wide = data.agg(*aggs)
    rows = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"n{k}").alias("n"),
                 F.when(F.col(f"n{k}") >= 2, F.col(f"c{k}")).alias("covariance"),
                 F.when((F.col(f"n{k}") >= 2) & (F.col(f"va{k}") > 0) & (F.col(f"vb{k}") > 0),
                        F.col(f"r{k}")).alias("correlation"))
        for k, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fixed_width_histogram(spark: SparkSession, df: DataFrame, value: str, width: float,
                          n_bins: int) -> DataFrame:
    """Counts in bins ``[width*b, width*(b+1))`` for b < n_bins; larger values go to
    bin ``n_bins``. Every bin 0..n_bins has a row; ``share`` is over all counted rows.
    Values below 0 or null are not counted.
    """
    v = F.col(value)
    b = F.when(v >= width * n_bins, F.lit(n_bins)).otherwise(F.floor(v / width)).cast("int")
    counts = (df.where(v.isNotNull() & (v >= 0)).select(b.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n_trips")))
    # The bin spine has n_bins + 1 rows by construction.
    spine = spark.range(n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(F.broadcast(counts), "bin", "left").fillna(0, ["n_trips"])
    total = F.sum("n_trips").over(Window.partitionBy())
    return out.select(
        "bin", (F.col("bin") * width).cast("double").alias("bin_start"),
        F.col("n_trips").cast("long").alias("n_trips"),
        (F.col("n_trips") / total).alias("share"))
