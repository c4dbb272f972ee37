"""Language identification: averaged subword embeddings with a linear softmax.

A text is the mean of the embeddings of its three-byte subwords, hashed to a table of
``BUCKETS`` rows, and a linear layer on that mean gives a score for each language. Embeddings
and layer are trained together by stochastic gradient descent. As both are linear, they are
multiplied once after training: a text then costs one table lookup for each byte.

Part of the labelled texts is kept from training to set the temperature of the softmax and
the score below which a prediction is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.samples import fold, pick
from statline.llm.tables import read_corpus
from statline.llm.text_arrays import LOWER_ASCII, TextBlock, text_blocks

BUCKETS = 1 << 15
WIDTH = 8
MAX_TRAINING_TEXTS = 3000
#: Share of right predictions that rejection may cost.
REJECTED_SHARE = 0.005
UNKNOWN = "und"


def subwords(block: TextBlock) -> np.ndarray:
    """Bucket of the three bytes at every place; ``BUCKETS`` where the text ends before."""
    data = LOWER_ASCII[block.data].astype(np.uint32)
    codes = np.full(len(data), BUCKETS, dtype=np.int32)
    codes[:-2] = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> np.uint32(17)
    ends = block.bounds[1:]
    codes[ends[ends > 0] - 1] = BUCKETS
    codes[np.maximum(ends - 2, block.bounds[:-1])[np.diff(block.bounds) > 1]] = BUCKETS
    return codes


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # score of each bucket for each language; the last row is zero
    bias: np.ndarray
    temperature: float
    least_score: float

    def scores(self, block: TextBlock) -> np.ndarray:
        """Probability of each language for each text."""
        sizes = np.diff(block.bounds)
        total = np.zeros((len(sizes), len(self.languages)))
        if len(block.data):
            total[sizes > 0] = np.add.reduceat(self.table[subwords(block)], block.bounds[:-1][sizes > 0], axis=0, dtype=np.float64)
        return softmax((total / np.maximum(sizes - 2, 1)[:, None] + self.bias) * self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def _bags(batches):
    """Distinct buckets of each text and their shares."""
    for batch in batches:
        rows = []
        for block in text_blocks(batch.column("text")):
            codes = subwords(block)
            for a, b in zip(block.bounds[:-1], block.bounds[1:]):
                own, counts = np.unique(codes[a:b], return_counts=True)
                own, counts = own[own < BUCKETS], counts[own < BUCKETS]
                rows.append((own.astype("<i4").tobytes(), (counts / max(counts.sum(), 1)).astype("<f4").tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), *(pa.array(c, pa.binary()) for c in zip(*rows))], names=["lang", "buckets", "shares"])


class NothingLabelled(ValueError):
    """There is nothing to learn from."""


def train_language_model(labelled: DataFrame, most: int = MAX_TRAINING_TEXTS, epochs: int = 12, rate: float = 4.0) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of at most ``most`` rows, picked by the hash of ``doc_id``.

    Raises NothingLabelled if no row has both.
    """
    chosen = pick(labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id"), "doc_id", most).distinct()
    # At most `most` ids, so they go to every task and the texts stay where they are.
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = texts.select("lang", "text").mapInArrow(_bags, "lang STRING, buckets BINARY, shares BINARY").collect()
    if not rows:
        raise NothingLabelled("no text with a known language to learn from")
    rows.sort(key=lambda r: (r["lang"], r["buckets"]))
    languages = sorted({r["lang"] for r in rows})
    truth = np.array([languages.index(r["lang"]) for r in rows])
    bags = [(np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["shares"], "<f4")) for r in rows]
    rng = np.random.default_rng(7)
    order = rng.permutation(len(rows))
    tuning, training = order[:len(rows) // 5], order[len(rows) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = rng.normal(0, 0.3, (WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(training):
            buckets, shares = bags[i]
            mean = shares @ embeddings[buckets]
            error = softmax((mean @ layer + bias)[None])[0]
            error[truth[i]] -= 1
            embeddings[buckets] -= 10 * step * shares[:, None] * (layer @ error)
            layer -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
    logits = np.array([shares @ embeddings[buckets] @ layer + bias for buckets, shares in (bags[i] for i in tuning)]).reshape(-1, len(languages))
    temperature, least = 1.0, 0.0
    if len(tuning):
        own = truth[tuning]
        loss = lambda t: -np.log(softmax(logits * t)[np.arange(len(own)), own] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        chances = softmax(logits * temperature)
        right = chances.max(axis=1)[chances.argmax(axis=1) == own]
        least = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    table = np.vstack([embeddings @ layer, np.zeros((1, len(languages)))]).astype(np.float32)
    return LanguageModel(languages, table, bias, float(temperature), least)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for the whole text of every row.

    A null text, or one without a letter, gets ``und`` with score 0 and is rejected, and so does
    every text without a model. Other columns are ignored; repeated rows get equal results, and
    an empty table gives no rows.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))

    def predicted(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                own = batch.slice(block.first, block.last - block.first)
                chances = model.scores(block)
                score = chances.max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("has_letter"),
                     pa.array(np.array(model.languages, dtype=object)[chances.argmax(axis=1)], pa.string()), pa.array(score)],
                    names=["doc_id", "has_letter", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", has_letter.alias("has_letter")).mapInArrow(
        predicted, "doc_id BIGINT, has_letter BOOLEAN, lang_pred STRING, score DOUBLE")
    return found.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
                        (~F.col("has_letter") | (F.col("score") < model.least_score)).alias("rejected"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, from a model that never saw a third of them."""
    docs = read_corpus(spark, tables_dir, "documents")
    try:
        model = train_language_model(docs.where(fold(F.col("doc_id"), 3) != 1))
    except NothingLabelled:
        model = None
    return predict_language(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
