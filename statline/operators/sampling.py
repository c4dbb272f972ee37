"""Deterministic splits, samples and bootstrap replicates.

Every random choice is a hash of a seed and a row key, so results do not depend
on partitioning, ordering or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.hashing import md5_unit


def hash_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.2,
               name: str = "split") -> DataFrame:
    """Adds ``split`` = 'test' when md5-based unit value < test_fraction, else 'train'."""
    return df.withColumn(
        name, F.when(md5_unit(seed, key) < F.lit(test_fraction), "test").otherwise("train"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 7) -> DataFrame:
    """Keep each row independently with chance ``fraction`` (hash of seed and key)."""
    return df.where(md5_unit(seed, key) < F.lit(fraction))


def _unit_hash(*cols) -> Column:
    """Uniform value in [0, 1) from xxhash64 of the given columns."""
    h = F.xxhash64(*cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


# Cumulative distribution of Poisson(1) at 0..9: P(K <= j) = e^-1 * sum_{i<=j} 1/i!.
def _poisson1_cdf() -> list[float]:
    import math
    out, term, acc = [], math.exp(-1.0), 0.0
    for j in range(10):
        acc += term
        out.append(acc)
        term /= (j + 1)
    return out


def poisson_weight(seed: int, replicate: Column, key: Column) -> Column:
    """Poisson(1) bootstrap weight of one row in one replicate (inverse CDF of a hash)."""
    u = _unit_hash(F.lit(seed), replicate, key)
    w = F.lit(10)
    for j, c in reversed(list(enumerate(_poisson1_cdf()))):
        w = F.when(u < F.lit(c), F.lit(j)).otherwise(w)
    return w


def poisson_bootstrap_means(df: DataFrame, by: list[str], value: str, key: str,
                            replicates: int = 200, seed: int = 11, blocks: int = 1024) -> DataFrame:
    """Mean of ``value`` per group in each of ``replicates`` Poisson-bootstrap samples.

    Rows are first summed into ``blocks`` random blocks per group (a hash of the row
    key), in one aggregate pass with partial aggregation. Each replicate then gives
    every block an independent Poisson(1) weight from a hash of (seed, replicate,
    block) and takes the weighted mean of the block sums. The replicate work is
    groups x blocks x replicates rows whatever the data size; with random blocks
    the spread of the mean matches a row-level bootstrap, and groups with fewer
    rows than blocks fall back to (nearly) one row per block.
    """
    x = df.select(*by, F.col(value).cast("double").alias("_y"), F.col(key).alias("_k"))
    x = x.where(F.col("_y").isNotNull())
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("_k")), F.lit(blocks))
    sums = x.groupBy(*by, block.alias("_b")).agg(F.sum("_y").alias("_s"),
                                                F.count(F.lit(1)).alias("_n"))
    reps = F.sequence(F.lit(0), F.lit(replicates - 1))
    rep = sums.select(*by, "_b", "_s", "_n", F.explode(reps).alias("replicate"))
    rep = rep.withColumn("_w", poisson_weight(seed, F.col("replicate"), F.col("_b")))
    return (rep.groupBy(*by, "replicate")
            .agg(F.try_divide(F.sum(F.col("_w") * F.col("_s")),
                              F.sum(F.col("_w") * F.col("_n"))).alias("mean")))
