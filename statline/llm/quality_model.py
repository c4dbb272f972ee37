"""Quality classifier for documents: attention-based multiple-instance learning.

A label says whether a document is good, not which passage makes it so. Every passage of
the whole text is encoded as a small vector, a gated attention layer learns from the document
labels how much each passage counts, and the weighted mean of the passages is scored. One
passage of junk in a long text can so decide the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.samples import fold, pick
from statline.llm.tables import read_corpus
from statline.llm.text_arrays import TextBlock, ranges, text_blocks

PASSAGE_BYTES = 400
MAX_TRAINING_DOCS = 6000
ACCEPT_FROM = 0.3
HIDDEN = 16
GRAMS = 256
PASSAGES_AT_ONCE = 1024

#: Classes of bytes that a passage is described by: single symbols, then groups.
_SINGLES = b" \n\t.,;:!?#*$%&|<>-_'\"()[]{}=/\\@+"
_CLASS = np.full(256, len(_SINGLES), dtype=np.int64)
_CLASS[list(range(ord("a"), ord("z") + 1))] = len(_SINGLES) + 1
_CLASS[list(range(ord("A"), ord("Z") + 1))] = len(_SINGLES) + 2
_CLASS[list(range(ord("0"), ord("9") + 1))] = len(_SINGLES) + 3
_CLASS[0x80:] = len(_SINGLES) + 4
_CLASS[list(_SINGLES)] = np.arange(len(_SINGLES))
N_CLASSES = len(_SINGLES) + 5
N_FEATURES = N_CLASSES + 4


def _count_bytes(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each passage has each class of bytes, and each hash of three bytes in a row."""
    passage = np.repeat(np.arange(len(lengths)), lengths)
    shares = np.bincount(passage * N_CLASSES + _CLASS[data], minlength=len(lengths) * N_CLASSES).reshape(-1, N_CLASSES)
    data = data.astype(np.uint32)
    grams = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> np.uint32(24)
    inside = passage[:-2] == passage[2:]
    seen = np.bincount(passage[:-2][inside] * GRAMS + grams[inside], minlength=len(lengths) * GRAMS).reshape(-1, GRAMS)
    return shares, seen


def passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of all texts, and the number of passages of each text.

    A passage has ``PASSAGE_BYTES`` bytes, the last one of a text fewer; an empty text has
    one empty passage. Features are the shares of byte classes, how varied the passage's
    three-byte sequences are, the passage's size and the text's.
    """
    sizes = np.diff(block.bounds)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    order = ranges(np.zeros(len(counts), np.int64), counts)
    lengths = np.minimum(np.repeat(sizes, counts) - order * PASSAGE_BYTES, PASSAGE_BYTES)
    ends = np.cumsum(lengths)
    shares = np.zeros((len(lengths), N_CLASSES), np.int32)
    varied, commonest = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Passages are counted a part at a time, since that takes many times the size of their text.
    for first in range(0, len(lengths), PASSAGES_AT_ONCE):
        own = slice(first, first + PASSAGES_AT_ONCE)
        data = block.data[ends[first] - lengths[first]:ends[own][-1]]
        shares[own], seen = _count_bytes(data, lengths[own])
        varied[own], commonest[own] = (seen > 0).sum(axis=1), seen.max(axis=1)
    n = np.maximum(lengths, 1)
    features = np.column_stack([
        np.sqrt(shares / n[:, None]), varied / np.minimum(n, GRAMS), commonest / n,
        lengths / PASSAGE_BYTES, np.log1p(np.repeat(sizes, counts)) / 10])
    return features.astype(np.float32), counts


@dataclass(frozen=True)
class QualityModel:
    """Weights of the passage encoder, the two halves of the gated attention, and the output."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Score of each document from its passages, and what training needs for gradients."""
        w = self.weights
        first = np.cumsum(counts) - counts
        h = np.tanh((x - w["mean"]) / w["spread"] @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        logit = (t * g) @ w["attend"]
        a = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), counts))
        a /= np.repeat(np.add.reduceat(a, first), counts)
        z = np.add.reduceat(a[:, None] * h, first, axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_bias"], -30, 30)))
        return score, {"h": h, "t": t, "g": g, "a": a, "z": z}


def _gradients(model: QualityModel, x: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
    w = model.weights
    score, s = model.forward(x, counts)
    error = (score - truth) / len(truth)
    each = np.repeat(error, counts)
    # The attention's softmax passes on how far each passage lies from its document's mean.
    to_logit = s["a"] * each * ((s["h"] - np.repeat(s["z"], counts, axis=0)) @ w["out"])
    to_t = to_logit[:, None] * w["attend"] * s["g"] * (1 - s["t"] ** 2)
    to_g = to_logit[:, None] * w["attend"] * s["t"] * s["g"] * (1 - s["g"])
    to_h = ((s["a"] * each)[:, None] * w["out"] + to_t @ w["tanh"].T + to_g @ w["gate"].T) * (1 - s["h"] ** 2)
    return {"encode": ((x - w["mean"]) / w["spread"]).T @ to_h, "encode_bias": to_h.sum(axis=0), "tanh": s["h"].T @ to_t, "gate": s["h"].T @ to_g,
            "attend": (s["t"] * s["g"]).T @ to_logit, "out": s["z"].T @ error, "out_bias": error.sum(keepdims=True)}


def fit_quality_model(bags: list[np.ndarray], truth: np.ndarray, epochs: int = 40, rate: float = 0.01) -> QualityModel:
    """Fit the network to documents given as passage features, with Adam on batches of 64."""
    rng = np.random.default_rng(3)
    stacked = np.concatenate(bags)
    shape = {"encode": (N_FEATURES, HIDDEN), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,)}
    w = {k: rng.normal(0, s[0] ** -0.5, s) for k, s in shape.items()} | {"encode_bias": np.zeros(HIDDEN), "out_bias": np.zeros(1)}
    fixed = {"mean": stacked.mean(axis=0), "spread": stacked.std(axis=0) + 0.01}
    first, second, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for own in np.split(order, range(64, len(order), 64)):
            counts = np.array([len(bags[i]) for i in own])
            found = _gradients(QualityModel(w | fixed), np.concatenate([bags[i] for i in own]), counts, truth[own])
            step += 1
            for k, gradient in found.items():
                gradient = gradient + 1e-4 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.99 * second[k] + 0.01 * gradient**2
                w[k] = w[k] - rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(w | fixed)


def _passage_rows(batches):
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            features, counts = passages(block)
            blobs = [x.tobytes() for x in np.split(features, np.cumsum(counts)[:-1])]
            own = batch.slice(block.first, block.last - block.first)
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("quality"), pa.array(blobs, pa.binary())], names=["doc_id", "quality", "features"])


class NothingLabelled(ValueError):
    """There is nothing to learn from."""


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Learn from the ``text`` of at most ``most`` documents with a ``quality`` label of 0 or 1.

    Documents are picked by the hash of ``doc_id``. Raises NothingLabelled if none has a label.
    """
    chosen = pick(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality"), "doc_id", most)
    # At most `most` labels, so they go to every task and the texts stay where they are.
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_passage_rows, "doc_id BIGINT, quality INT, features BINARY").collect())
    if not rows:
        raise NothingLabelled("no labelled document to learn from")
    rows.sort(key=lambda r: (r["doc_id"], r["features"]))
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    return fit_quality_model(bags, np.array([r["quality"] for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``ACCEPT_FROM`` on, else 0) to every row.

    The score depends on the whole text alone. A null text is scored like an empty one.
    Without a model every text gets 0.5, so none is rejected. Columns of ``docs`` with these two
    names are replaced. Repeated rows get equal results, and an empty table gives no rows.
    """
    docs = docs.drop("score", "predicted")
    if model is None:
        return docs.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})

    def scored(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                score, _ = model.forward(*passages(block))
                own = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(score)], names=[*own.schema.names, "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scored, f"{columns}, score DOUBLE").withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def quality_model_for(spark: SparkSession, tables_dir: str) -> QualityModel | None:
    """Train on the labelled documents outside the held-out fifth; None if there are none."""
    labels = read_corpus(spark, tables_dir, "labels")
    try:
        return train_quality_model(read_corpus(spark, tables_dir, "documents"), labels.where(fold(F.col("doc_id"), 5) != 0))
    except NothingLabelled:
        return None


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents, from a model that never saw the labels of a fifth of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model_for(spark, tables_dir)).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
