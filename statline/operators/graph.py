"""Graph algorithms on edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import checkpoint_cut


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of distinct edges; equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: ``(node, component)`` where the
    component label is the smallest node id in it.

    Alternating large-star / small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): every round is a few grouped
    aggregates and joins over the edge list, the number of rounds grows with the
    logarithm of the graph size, and the lineage is cut by a reliable checkpoint
    each round so long chains survive executor loss. Rounds go on until the edges
    no longer change.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    nodes = edges.select(F.col(src).alias("n")).union(edges.select(F.col(dst).alias("n"))).distinct()
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    e = checkpoint_cut(e)
    seen = _fingerprint(e)
    while True:
        # Large star: connect every strictly larger neighbour of u to min(N(u) + u).
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m"))
        ls = (both.join(m, "u").where(F.col("v") > F.col("u"))
              .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))
        ls = ls.where(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        # Small star: connect u and its smaller neighbours to the smallest of them.
        m2 = ls.groupBy("v").agg(F.min("u").alias("m")).withColumnRenamed("v", "x")
        ss = (ls.join(m2, ls.v == m2.x)
              .select(F.col("u").alias("a"), F.col("m").alias("b"))
              .union(m2.select(F.col("x").alias("a"), F.col("m").alias("b"))))
        ss = ss.where(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()
        e = checkpoint_cut(ss)
        last, seen = seen, _fingerprint(e)
        if seen == last:
            break
    # At convergence every edge joins a node to its component's smallest node.
    label = e.groupBy("v").agg(F.min("u").alias("c"))
    return (nodes.join(label, nodes.n == label.v, "left")
            .select(F.col("n").alias("node"), F.coalesce("c", "n").alias("component")))


def pagerank(spark: SparkSession, weights: DataFrame, nodes: list, damping: float = 0.85,
             tol: float = 1e-12, max_iter: int = 1000, max_edges: int = 5_000_000):
    """PageRank with dangling-node redistribution on a weighted graph over a node
    dimension (``nodes``). Spark aggregates the weighted edge list ``(a, b, w)``; the
    power iteration then runs on the edge arrays, so memory is linear in the edge
    count, which is checked against ``max_edges`` before any edge is fetched."""
    n = len(nodes)
    rows = weights.select("a", "b", "w").limit(max_edges + 1).collect()
    if len(rows) > max_edges:
        raise ValueError(f"the graph has more than {max_edges} edges")
    index = {v: i for i, v in enumerate(nodes)}
    a = np.fromiter((index[r["a"]] for r in rows), dtype=np.int64, count=len(rows))
    b = np.fromiter((index[r["b"]] for r in rows), dtype=np.int64, count=len(rows))
    w = np.fromiter((float(r["w"]) for r in rows), dtype=float, count=len(rows))
    out = np.bincount(a, weights=w, minlength=n)
    dangling = out == 0
    share = w / out[a] if len(rows) else w
    r = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        nr = (1 - damping) / n + damping * (np.bincount(b, weights=r[a] * share, minlength=n)
                                            + r[dangling].sum() / n)
        done = np.abs(nr - r).sum() < tol
        r = nr
        if done:
            return r / r.sum()
    raise RuntimeError(f"PageRank has not converged in {max_iter} iterations")
