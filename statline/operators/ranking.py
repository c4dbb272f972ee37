"""How well scores rank positive rows before negative ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def grouped_auc(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve of every group, ties counting half: ``by``, ``auc``.

    It is the share of pairs of a positive and a negative row in which the positive one has the
    greater score. Scores lie between 0 and 1. Rows are first counted by distinct score. The
    negatives below a score are those in lower buckets of scores plus those below it in its own
    bucket, so a large group is ordered by many tasks. ``auc`` is null where all rows have one label.
    """
    bucket = F.floor(F.col(score) * BUCKETS).alias("_bucket")
    cells = scored.groupBy(*by, bucket, F.col(score).alias("_score")).agg(
        F.count(F.when(F.col(label), 1)).alias("_pos"), F.count(F.when(~F.col(label), 1)).alias("_neg"))
    lower = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("_neg").over(lower(Window.partitionBy(*by, "_bucket").orderBy("_score"))), F.lit(0))
    buckets = (cells.withColumn("_below", inside).groupBy(*by, "_bucket")
               .agg(F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2)).alias("_won"), F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")))
    before = F.coalesce(F.sum("_neg").over(lower(Window.partitionBy(*by).orderBy("_bucket"))), F.lit(0))
    pairs = (F.sum("_pos") * F.sum("_neg")).cast("double")
    return (buckets.withColumn("_won", F.col("_won") + F.col("_pos") * before).groupBy(*by)
            .agg((F.sum("_won") / F.when(pairs > 0, pairs)).alias("auc")))
