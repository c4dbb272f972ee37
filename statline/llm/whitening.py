"""Whitening of embeddings along their strongest directions.

The components are the eigenvectors of the vectors' covariance with the greatest eigenvalues.
The covariance itself is never built: one pass over the vectors multiplies it with a narrow
block of columns. A Chebyshev polynomial of the covariance, applied by its recurrence with one
pass for each degree, damps all directions below the block's smallest Ritz value. Then the
block is made orthonormal (QR) and turned to its Ritz vectors (Rayleigh-Ritz), until the
residual of every wanted component certifies it to double precision.

Vectors are stored once as blocks of whole numbers. Tasks add up their own blocks, and the sums
of tasks are added up in two levels, so the driver gets one matrix of dimensions by columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.tables import read_corpus
from statline.session import stored

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Columns beyond the wanted ones; with them the damped part of the spectrum begins further down.
GUARD_COLUMNS = 24
DEGREE = 8
#: Greatest residual of a certified component, relative to the greatest eigenvalue.
TOLERANCE = 1e-12
MAX_ROUNDS = 200
#: Tasks that add up the sums of all others before the last one.
ADDING_TASKS = 4
#: Entries from here on aren't exact as doubles after scaling.
TOO_LARGE = 2.0**40

_BLOCK = "ids ARRAY<BIGINT>, vectors BINARY"
_RESULT = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype("<i8")
            yield pa.RecordBatch.from_pylist([{"ids": batch.column("vec_id").to_pylist(), "vectors": vectors.tobytes()}],
                                             schema=pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["ids"], np.frombuffer(row["vectors"], "<i8").reshape(-1, width)


def _added(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all blocks, as a flat array of the type that ``work`` returns."""
    def pack(total) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_pydict({"kind": [total.dtype.str], "total": [total.tobytes()]})

    def of_blocks(batches):
        total = None
        for _, vectors in _matrices(batches, width):
            part = work(vectors).ravel()
            total = part if total is None else total + part
        yield from pack(total)

    def of_sums(batches):
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(row["total"], row["kind"])
                total = part if total is None else total + part
        yield from pack(total)

    sums = blocks.mapInArrow(of_blocks, "kind STRING, total BINARY")
    for tasks in (ADDING_TASKS, 1):
        sums = sums.repartition(tasks).mapInArrow(of_sums, "kind STRING, total BINARY")
    row = sums.collect()[0]
    return np.frombuffer(row["total"], row["kind"])


def _damp(apply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, applied: np.ndarray, low: float, high: float) -> np.ndarray:
    """The Chebyshev polynomial that stays small on [0, low], applied to ``q`` and scaled to about 1 at ``high``."""
    half = low / 2
    ratio = first = half / (high - half)
    before, now = q, (applied - half * q) * (ratio / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, (apply(now) - half * now) * (2 * following / half) - ratio * following * before
        ratio = following
    return now


def leading_components(apply: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and unit eigenvectors of the symmetric matrix that ``apply`` multiplies with."""
    columns = min(width, k + GUARD_COLUMNS)
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(width, columns)))[0]
    for _ in range(MAX_ROUNDS):
        applied = apply(q)
        inner = q.T @ applied
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, applied = q @ turn, applied @ turn
        residuals = np.linalg.norm(applied - q * values, axis=0)[:k]
        if residuals.max() <= TOLERANCE * values[0]:
            return values[:k], q[:, :k]
        q = np.linalg.qr(_damp(apply, q, applied, max(values[-1], 1e-6 * values[0]), values[0]))[0]
    raise RuntimeError(f"the components aren't certified after {MAX_ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of all vectors along the strongest ``components``, scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. An entry c becomes
    the whole number floor(1024 * c) + 100000. Returns for each row and component: ``n`` vectors,
    ``deviation`` (squared distance from the mean, times n squared; null if it doesn't fit a
    long), the coordinate ``whitened``, the component's share ``explained`` of the whole variance,
    and ``identity_error``, how far the covariance of all coordinates is from the identity.

    Rows without a vector, with an empty one, or with an entry that is null, not finite or beyond
    2 to the 40 are left out, and so are vectors of another length than the most frequent one
    (the greater of several). Repeated rows and rows without vec_id count like all others.
    Directions without variance are no components: equal vectors or an empty table give no rows.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint") + SHIFT)
    kept = vectors.where((F.size("embedding") > 0) & usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("x"))
    spark, lengths = vectors.sparkSession, kept.groupBy(F.size("x").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], _RESULT)
    width, n = common["width"], common["count"]
    blocks = stored(kept.where(F.size("x") == width).mapInArrow(_pack, _BLOCK), "whitening_blocks")
    sums = _added(blocks, width, lambda x: x.sum(axis=0))
    centred = lambda x: (n * x - sums) / n
    variance = _added(blocks, width, lambda x: np.square(centred(x)).sum(keepdims=True))[0] / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def product(x):
            c = centred(x)
            return c.T @ (c @ q)
        return _added(blocks, width, product).reshape(q.shape) / n

    values, directions = leading_components(covariance_times, width, min(components, width))
    real = values > TOLERANCE * max(variance, 1e-300)
    values, directions = values[real], directions[:, real]
    k = len(values)
    if not k:
        return spark.createDataFrame([], _RESULT)
    project = directions / np.sqrt(values)
    mean = _added(blocks, width, lambda x: (centred(x) @ project).sum(axis=0)) / n

    def spread(x):
        w = centred(x) @ project - mean
        return w.T @ w
    error = float(np.abs(_added(blocks, width, spread).reshape(k, k) / n - np.eye(k)).max())

    def coordinates(batches):
        for ids, x in _matrices(batches, width):
            y = n * x - sums
            if float(np.abs(y).max()) ** 2 * width < 2.0**62:
                deviation = np.square(y).sum(axis=1).tolist()
            else:
                exact = [sum(v * v for v in row) for row in y.tolist()]
                deviation = [v if v < 2**63 else None for v in exact]
            m = len(ids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(m), k))), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), m),
                "n": np.full(m * k, n), "deviation": pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                "whitened": (centred(x) @ project).ravel(), "explained": np.tile(values / variance, m), "identity_error": np.full(m * k, error)})

    return blocks.mapInArrow(coordinates, _RESULT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight strongest components."""
    return whiten(read_corpus(spark, tables_dir, "embeddings"))
