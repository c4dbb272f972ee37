"""One-pass sketches: Misra-Gries heavy hitters.

Each task summarises its rows with at most ``k`` counters; summaries are merged
with the mergeable Misra-Gries rule (Agarwal et al., "Mergeable Summaries",
2012): add counters, subtract the (k+1)-th largest count, keep positive ones.
Every estimate undercounts by at most N / (k + 1), whatever the split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    counts = counts.sort_values(ascending=False)
    cut = counts.iloc[k]
    kept = counts.iloc[:k] - cut
    return kept[kept > 0]


def misra_gries(df: DataFrame, item: str, k: int) -> DataFrame:
    """Heavy-hitter candidates ``(item, est_rows)`` plus ``n`` (rows seen) from one pass.

    Partial summaries (at most ``k`` rows per task) are produced by ``mapInPandas``.
    Spark adds them up by item over all tasks, and only the largest sums meet in one place.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            acc = _reduce(acc.add(pdf[item].value_counts(), fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": acc.index.astype(str), "c": acc.values.astype("int64"),
                            "n": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "c": [0], "n": [n]})])

    partial = df.select(F.col(item).cast("string").alias(item)).mapInPandas(
        summarise, "item string, c long, n long")
    # Summing all summaries and reducing once removes at least (k+1) times the cut from
    # the total mass, so the N / (k+1) bound of pairwise merges holds. The row without an
    # item holds n; with it and the k+1 largest sums, the rest is arithmetic on k+2 rows.
    sums = partial.groupBy("item").agg(F.sum("c").alias("c"), F.sum("n").alias("n"))
    top = sums.orderBy(F.col("item").isNotNull(), F.desc("c"), "item").limit(k + 2)
    everything = Window.partitionBy(F.lit(0))
    cut = F.when(F.count("item").over(everything) > k, F.min(F.when(F.col("item").isNotNull(), F.col("c"))).over(everything)).otherwise(0)
    return (top.select("item", (F.col("c") - cut).alias("est_rows"), F.max("n").over(everything).alias("n"))
            .where("item IS NOT NULL AND est_rows > 0"))
