"""Plans and helpers that keep what is moved and held in memory small."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from statline.llm import collocations, top_k
from statline.operators.models import cluster_means
from statline.plans import taxi
from statline.plans.trips import CURRENT_FARES_STATE_DDL, fare_state, newest_fares
from statline.session import new_run_dir
from statline.sources.bucketed_table import BucketedTable
from statline.sources.tables import read_table
from statline.streaming import fares as fare_stream


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_sends_no_table_through_the_driver(spark):
    vectors = spark.range(40).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    assert "BroadcastExchange" not in plan_of(top_k.top_k_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 3))


def test_filter_of_frequent_phrases_loses_none(spark):
    hashes = np.random.default_rng(5).integers(-2**63, 2**63, 3000)
    known = collocations._filter_of(spark.createDataFrame([(int(h),) for h in hashes[:2000]], "hash BIGINT"))
    passed = collocations._passes(known, hashes.view(np.uint64))
    assert passed[:2000].all() and passed[2000:].sum() < 10 and known.nbytes == 2**collocations.FILTER_POWER // 8


def test_phrase_shards_are_read_one_by_one(spark, monkeypatch):
    def shards_in_batch(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"lang": str(batch.num_rows), "n": 1}])

    kept = []
    monkeypatch.setattr(collocations, "_count_languages", shards_in_batch)
    monkeypatch.setattr(collocations, "discard", kept.append)
    words = F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: (F.col("id") * 1000 + i) * 7919 % 5003)
    _, batches = collocations.count_phrases(spark.range(0, 2500, 1, 1).select(F.lit("en").alias("lang"), F.array_join(words, " ").alias("text")))
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in kept[-1].inputFiles()]
    n_shards = sum(f.num_rows for f in files)
    assert n_shards > 2 and sum(f.num_row_groups for f in files) == n_shards
    assert [tuple(row) for row in batches.collect()] == [("1", n_shards)]


def test_cluster_means_of_blocks(spark):
    points = np.random.default_rng(6).normal(size=(200, 3))
    centers = np.vstack([points[:4], [[99.0, 99.0, 99.0]]])
    blocks = spark.createDataFrame([(bytearray(points[i:i + 50].tobytes()),) for i in range(0, 200, 50)], "points BINARY")
    nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    want = [points[nearest == c].mean(axis=0) for c in range(4)] + [centers[4]]
    assert np.allclose(cluster_means(blocks, centers), want, atol=1e-12)


def test_fare_reconciliation_reads_each_table_once(spark, odd_dir):
    assert plan_of(taxi.fare_reconciliation(spark, odd_dir)).count("FileScan parquet") == 2


def test_change_of_fare_table_moves_rows_once(spark, odd_dir):
    plans = []

    def merge(rows):
        merged = newest_fares(rows)
        plans.append(plan_of(merged))
        return merged

    table = BucketedTable(spark, new_run_dir(spark, "change_test"), CURRENT_FARES_STATE_DDL, "trip_id", 4)
    rows = fare_state(read_table(spark, odd_dir, "taxi_fares"))
    for _ in range(2):
        table.change(rows, merge)
    assert [p.count("Exchange") for p in plans] == [1, 1]
    stored = spark.read.parquet(f"{table.root}/data/v=2")
    assert stored.select("bucket", F.input_file_name()).distinct().count() == stored.select("bucket").distinct().count()


def test_fare_stream_merge_moves_fares_once(spark, odd_dir):
    batch = read_table(spark, odd_dir, "taxi_fares")
    state = {"fares": spark.createDataFrame([], fare_stream.LATEST_FARES_DDL), "daily": spark.createDataFrame([], fare_stream.DAILY_DDL)}
    assert plan_of(fare_stream._merge(state, batch)["fares"]).count("Exchange") == 1


def test_shift_revenue_reads_events_for_sessions_only(spark, odd_dir):
    # Events are read for the sessions' times and for the events in them; trips and fares once each.
    assert plan_of(taxi.shift_revenue(spark, odd_dir)).count("FileScan parquet") <= 4
