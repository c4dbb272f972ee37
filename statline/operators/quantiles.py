"""Exact quantiles (linear interpolation between order statistics) for groups of any size.

For each group the value at quantile ``p`` is ``v[floor(k)] + (k - floor(k)) *
(v[ceil(k)] - v[floor(k)])`` with ``k = p (n - 1)`` over the sorted non-null values.

One method serves every size. Equal values of a group are counted first. The counts are
range-partitioned by (group, value), so a large group is spread over many tasks, and
written. The total of each group in each partition then places every value in its
group's order, and only the values at the wanted places go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.session import stored


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """Long result: ``by..., p, value`` for every group and probability.

    Nulls and NaN are ignored; groups with no values give no rows. A null is a group key
    like any other.
    """
    # One struct of the group columns: joins on it also match keys that hold nulls.
    key = F.struct(*by) if by else F.struct(F.lit(0).alias("_all"))
    values = df.select(key.alias("_g"), F.col(value).cast("double").alias("_x"))
    counts = (values.where(F.col("_x").isNotNull() & ~F.isnan("_x"))
              .groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_c")))
    placed = stored(counts.repartitionByRange("_g", "_x").withColumn("_part", F.spark_partition_id()),
                    "quantile_counts")

    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_g", "_part").agg(F.sum("_c").alias("_c")).select(
        "_g", "_part", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_earlier"),
        F.sum("_c").over(Window.partitionBy("_g")).alias("_n"))
    so_far = Window.partitionBy("_g", "_part").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (placed.select("_g", "_part", "_x", "_c", F.sum("_c").over(so_far).alias("_end"))
              .join(parts, ["_g", "_part"]).withColumn("_end", F.col("_earlier") + F.col("_end")))

    wanted = F.transform(F.array(*[F.lit(float(p)) for p in sorted(probs)]),
                         lambda p: F.struct(p.alias("p"), (p * (F.col("_n") - 1)).alias("k")))
    holds = lambda place: (place >= F.col("_end") - F.col("_c")) & (place < F.col("_end"))
    hits = ranked.select("_g", "_x", "_end", "_c", F.explode(F.filter(
        wanted, lambda q: holds(F.floor(q["k"])) | holds(F.ceil(q["k"])))).alias("_q"))
    ends = hits.groupBy("_g", "_q").agg(F.min("_x").alias("_low"), F.max("_x").alias("_high"))
    between = F.col("_q.k") - F.floor("_q.k")
    return ends.select(*[F.col("_g")[c].alias(c) for c in by], F.col("_q.p").alias("p"),
                       (F.col("_low") + between * (F.col("_high") - F.col("_low"))).alias("value"))


def quantiles_wide(df: DataFrame, by: list[str], value: str, named: dict[str, float]) -> DataFrame:
    """Exact quantiles as one column per name, one row per group."""
    long = exact_quantiles(df, by, value, list(named.values()))
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in named.items()]
    return long.groupBy(*by).agg(*aggs) if by else long.agg(*aggs)
