"""Classical tests from grouped aggregates: chi-square independence, one-way
ANOVA and Welch's t. Every data pass is a grouped aggregate; the final arithmetic
runs on the (tiny) table of group statistics, still as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns.

    Empty cells of the full level-by-level table count with observed 0. Because
    ``sum (O - E)^2 / E = sum O^2 / E - n`` over all cells, only observed cells
    are needed: the table of all level pairs is never materialised.
    Rows with a null in either column are left out.
    """
    cells = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .groupBy(a, b).agg(F.count(F.lit(1)).alias("o")))
    rows = cells.groupBy(a).agg(F.sum("o").alias("ra"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("cb"))
    # Margins hold one row per level, so they are bounded by the level count.
    joined = cells.join(rows, a).join(cols, b)
    stats = joined.agg(
        F.sum("o").alias("n"),
        F.count_distinct(a).alias("n_rows"),
        F.count_distinct(b).alias("n_cols"),
        F.sum(F.pow("o", F.lit(2.0)) / (F.col("ra").cast("double") * F.col("cb"))).alias("q"),
    )
    return stats.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("n_rows").cast("int").alias("n_rows"),
        F.col("n_cols").cast("int").alias("n_cols"),
        (F.col("q") * F.col("n").cast("double") - F.col("n")).cast("double").alias("statistic"),
        ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("int").alias("dof"),
    )


def one_way_anova(df: DataFrame, group: str, y: str) -> DataFrame:
    """One row: k groups, n rows, between- and within-group sums of squares, F.

    The data pass is one grouped aggregate; the between-group sum is then taken
    around the grand mean on the k-row group table.
    """
    g = (df.where(F.col(y).isNotNull() & ~F.isnan(y) & F.col(group).isNotNull())
         .groupBy(group).agg(F.count(F.lit(1)).alias("ng"), F.avg(y).alias("mg"),
                             F.var_pop(y).alias("vg")))
    w = Window.partitionBy()
    grand = F.sum(F.col("ng") * F.col("mg")).over(w) / F.sum("ng").over(w)
    g = g.withColumn("grand", grand)
    tot = g.agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("ng").cast("long").alias("n"),
        F.sum(F.col("ng") * F.pow(F.col("mg") - F.col("grand"), 2)).alias("ss_between"),
        F.sum(F.col("ng") * F.col("vg")).alias("ss_within"),
    )
    f = ((F.col("ss_between") / (F.col("k") - 1)) / (F.col("ss_within") / (F.col("n") - F.col("k"))))
    return tot.select(
        "k", "n", "ss_between", "ss_within",
        F.when((F.col("k") >= 2) & (F.col("ss_within") > 0) & (F.col("n") > F.col("k")), f)
        .alias("f"))


def welch_t(df: DataFrame, flag: str, y: str, true_name: str, false_name: str) -> DataFrame:
    """Welch's two-sample t statistic and Welch-Satterthwaite degrees of freedom,
    comparing rows where ``flag`` is true against rows where it is false."""
    t_, f_ = F.col(flag), ~F.col(flag)
    yv = F.col(y)
    s = df.where(yv.isNotNull() & F.col(flag).isNotNull()).agg(
        F.count(F.when(t_, 1)).alias(f"n_{true_name}"),
        F.avg(F.when(t_, yv)).alias(f"mean_{true_name}"),
        F.var_samp(F.when(t_, yv)).alias(f"var_{true_name}"),
        F.count(F.when(f_, 1)).alias(f"n_{false_name}"),
        F.avg(F.when(f_, yv)).alias(f"mean_{false_name}"),
        F.var_samp(F.when(f_, yv)).alias(f"var_{false_name}"),
    )
    a = F.col(f"var_{true_name}") / F.col(f"n_{true_name}")
    b = F.col(f"var_{false_name}") / F.col(f"n_{false_name}")
    t = (F.col(f"mean_{true_name}") - F.col(f"mean_{false_name}")) / F.sqrt(a + b)
    dof = F.pow(a + b, 2) / (F.pow(a, 2) / (F.col(f"n_{true_name}") - 1)
                             + F.pow(b, 2) / (F.col(f"n_{false_name}") - 1))
    return s.select("*", F.when(a + b > 0, t).alias("t"), F.when(a + b > 0, dof).alias("dof"))
