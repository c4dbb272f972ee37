"""Exact top-k search by inner product in three phases with a uniform threshold.

The dimensions are cut into ``PARTS`` parts, or into single ones if there are fewer. The score of
a vector is then the sum of its part scores, and a sum of at least t has a part score of at least
t / PARTS.

1. Each block of vectors gives, for each query, its local lists: the best entries of every
   part, scored in full. The k-th best of all lists is a cutoff that the result can't be below.
2. The cutoffs go out with the queries. Blocks collect the vectors that have a part score of
   at least cutoff / PARTS; all others are out for certain.
3. Only those are scored in full, and what reaches the cutoff is ranked.

Queries are compared with all vectors in blocks, so a task holds one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.tables import read_corpus
from statline.session import stored

PARTS = 4
SCALE = 1024
EXACT = 2**53

_BLOCK = "width INT, ids BINARY, vectors BINARY, cutoffs BINARY"


def _pack(batches):
    """Each batch as blocks of whole-number vectors, one for each length of vectors."""
    for batch in batches:
        column = batch.column("embedding")
        widths = np.diff(column.offsets.to_numpy())
        values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        starts = np.cumsum(widths) - widths
        ids = batch.column("vec_id").to_numpy()
        cutoffs = batch.column("cutoff").to_numpy(zero_copy_only=False).astype(np.float64)
        rows = []
        for width in np.unique(widths[widths > 0]):
            own = np.flatnonzero(widths == width)
            rows.append({"width": int(width), "ids": ids[own].astype("<i8").tobytes(),
                         "vectors": values[starts[own][:, None] + np.arange(width)].tobytes(), "cutoffs": cutoffs[own].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("cutoffs", pa.binary())]))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; doubles are exact up to 2 to the 53."""
    if not len(queries) or not len(vectors) or np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < EXACT:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _entries(batches, k: int, local_lists: bool):
    """Entries (query_id, vec_id, score) of each pair of blocks: local lists, or all that may reach the cutoff."""
    for batch in batches:
        for row in batch.to_pylist():
            read = lambda name, kind: np.frombuffer(row[name], kind)
            query_ids, vec_ids = read("query_ids", "<i8"), read("ids", "<i8")
            queries, vectors = (read(c, np.float64).reshape(-1, row["width"]) for c in ("queries", "vectors"))
            cutoffs = read("query_cutoffs", np.float64)
            wanted = np.zeros((len(queries), len(vectors)), dtype=bool)
            own = query_ids[:, None] == vec_ids[None]
            parts = min(PARTS, row["width"])
            for dims in np.array_split(np.arange(row["width"]), parts):
                part = np.where(own, -np.inf, _scores(queries[:, dims], vectors[:, dims]))
                if local_lists:
                    best = np.argpartition(-part, min(k, len(vectors)) - 1, axis=1)[:, :k]
                    np.put_along_axis(wanted, best, True, axis=1)
                else:
                    wanted |= part >= (cutoffs / parts)[:, None]
            q, v = np.nonzero(wanted & ~own)
            total = _scores(queries, vectors)[q, v]
            if not local_lists:
                q, v, total = (x[total >= cutoffs[q]] for x in (q, v, total))
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(vec_ids[v]), pa.array(total.astype(np.int64))],
                                             names=["query_id", "vec_id", "score"])


def top_k_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest score for each query: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Components
    become whole numbers, floor(1024 * x), and a score is their inner product, which must fit a
    long. Equal scores rank by the smaller vec_id. A query isn't compared with vectors of its own
    vec_id, nor with those of another length. Rows without vec_id, without components, or with a
    null or non-finite component take no part. Rows that repeat a vec_id count once, with the
    greatest embedding. A query with fewer than ``k`` others gets them all.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
                .select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("embedding"))
                .groupBy("vec_id").agg(F.max("embedding").alias("embedding")))

    everything = stored(usable(vectors).withColumn("cutoff", F.lit(float("-inf"))), "top_k_vectors")
    asked = stored(usable(queries), "top_k_queries")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def entries(cutoffs: DataFrame, local_lists: bool) -> DataFrame:
        blocks = everything.mapInArrow(_pack, _BLOCK).withColumn("task", F.monotonically_increasing_id() % tasks)
        own = (cutoffs.mapInArrow(_pack, _BLOCK).select(
            "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("cutoffs").alias("query_cutoffs"),
            F.explode(F.expr(f"sequence(0L, {tasks - 1}L)")).alias("task")))
        # The queries are there once for each task. Blocks look small to the planner, which would send all of them through the driver.
        found = own.join(blocks.hint("merge"), ["task", "width"]).select("width", "query_ids", "queries", "query_cutoffs", "ids", "vectors").mapInArrow(
            lambda b: _entries(b, k, local_lists), "query_id BIGINT, vec_id BIGINT, score BIGINT")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    lists = entries(asked.withColumn("cutoff", F.lit(float("-inf"))), True)
    cutoff = lists.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff"))
    cut = asked.join(cutoff, "vec_id", "left").select("vec_id", "embedding", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))
    return entries(cut, False).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches for every hundredth embedding among all others."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return top_k_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
