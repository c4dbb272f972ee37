"""Time-range joins expressed as equi-joins on time buckets.

Spark has no native as-of or interval join; a join on the entity key alone
would pair every row of a hot key with every other. Bucketing time turns each
range condition into an equi-join on (key, bucket) plus a residual filter, so
work is proportional to the rows that can actually match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.time import seconds_between


def _bucket_of(ts, seconds: int):
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / (seconds * 1_000_000)).cast("long")


def asof_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
              by: list[str], max_lag_seconds: int, right_cols: list[str],
              left_key: str) -> DataFrame:
    """For each left row, the right row of the same ``by`` with the greatest
    ``right_time`` at or before ``left_time`` and less than ``max_lag_seconds``
    earlier. Left rows without one keep nulls. ``left_key`` must identify left rows.

    Right rows are copied into every bucket (of ``max_lag_seconds`` width) their
    validity window reaches -- at most two -- so each left row meets only
    candidates from its own bucket.
    """
    w = max_lag_seconds
    r = right.select(*by, F.col(right_time).alias("_rt"), *right_cols)
    r = r.withColumn("_b0", _bucket_of("_rt", w))
    r = r.select("*", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_bk")).drop("_b0")
    lt = left.withColumn("_bk", _bucket_of(left_time, w))
    cond = [lt[c] == r[c] for c in by] + [lt["_bk"] == r["_bk"],
                                          r["_rt"] <= lt[left_time],
                                          seconds_between(r["_rt"], lt[left_time]) < w]
    j = lt.join(r, cond, "left")
    rec = F.struct(F.col("_rt").alias(right_time), *[r[c].alias(c) for c in right_cols])
    best = j.groupBy(lt[left_key]).agg(F.max_by(rec, F.col("_rt")).alias("_m"))
    return (left.join(best, left_key, "left")
            .select(*left.columns, *[F.col(f"_m.{c}").alias(c) for c in [right_time, *right_cols]]))


def overlapping_pairs(spans: DataFrame, key: str, id_col: str, start: str, end: str,
                      bucket_seconds: int = 900) -> DataFrame:
    """All ordered pairs ``(id, other_id, shared_secs)`` of spans of the same key whose
    open intervals overlap (``a.start < b.end`` and ``b.start < a.end``).

    Each pair is found once from the span that starts first (ties by id): the other
    span's start lies in ``[a.start, a.end)``, so ``a`` probes only the start
    buckets its own span covers. Candidates are therefore the overlapping spans
    plus those starting in two partial buckets -- never all spans of a hot key.
    The result holds both directions of every pair.
    """
    s = spans.select(F.col(key).alias("_k"), F.col(id_col).alias("_id"),
                     F.col(start).alias("_s"), F.col(end).alias("_e"))
    b0, b1 = _bucket_of("_s", bucket_seconds), _bucket_of("_e", bucket_seconds)
    probes = s.select("*", F.explode(F.sequence(b0, b1)).alias("_bk"))
    starts = s.select(F.col("_k").alias("_k2"), F.col("_id").alias("_id2"),
                      F.col("_s").alias("_s2"), F.col("_e").alias("_e2"),
                      b0.alias("_bk2"))
    a, b = probes, starts
    cond = [a["_k"] == b["_k2"], a["_bk"] == b["_bk2"],
            (b["_s2"] > a["_s"]) | ((b["_s2"] == a["_s"]) & (b["_id2"] > a["_id"])),
            b["_s2"] < a["_e"], a["_s"] < b["_e2"]]
    pairs = a.join(b, cond, "inner")
    shared = seconds_between(F.greatest("_s", "_s2"), F.least("_e", "_e2"))
    one = pairs.select(F.col("_k").alias(key), F.col("_id").alias("id"),
                       F.col("_id2").alias("other_id"), shared.alias("shared_secs"))
    other = one.select(key, F.col("other_id").alias("id"), F.col("id").alias("other_id"),
                       "shared_secs")
    return one.unionByName(other)
