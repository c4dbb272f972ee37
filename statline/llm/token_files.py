"""Token ids on storage: byte-aligned variable-length codes with separate control bytes.

A file holds blocks of whole documents in ascending ``doc_id`` order. In a block, ids are
replaced by their rank of frequency, so the most frequent 256 take one byte and the next
65,280 two. The lengths stand apart from the data, two bits for each id, four ids to a
control byte. A reader therefore finds all lengths of a block with one table lookup on the
control bytes, and all ids with one gather, without a loop.

Blocks are rows of a Parquet table, whose writer commits whole tasks only: a task that is
lost with its executor and runs again leaves no half-written or double block.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.tables import read_corpus
from statline.llm.text_arrays import text_blocks
from statline.llm.token_ids import ByteBpe
from statline.session import new_run_dir

END_ID = 2
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = ("part INT, block INT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, "
                "ids_by_rank BINARY, control BINARY, data BINARY")

#: Lengths in bytes of the four ids of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a file, with what it has learned so far; one for each Python worker."""
    return ByteBpe(path)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Code ids as (ids by rank, control bytes, data bytes)."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype="<u4")
    rank[by_rank] = np.arange(len(by_rank))
    ranks = rank[ids]
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    codes = np.zeros(-len(ids) % 4 + len(ids), dtype=np.uint8)
    codes[:len(ids)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(by_rank: bytes, control: bytes, data: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` has coded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n_ids]
    at = np.cumsum(lengths) - lengths
    words = np.ndarray(shape=(len(data) + 1,), dtype="<u4", buffer=data + bytes(4), strides=(1,))
    return np.frombuffer(by_rank, "<u4")[words[at] & _MASKS[lengths]]


def _blocks(batches, tokenizer_path: str, end_id: int):
    tokenizer = load_tokenizer(tokenizer_path)
    part, block = TaskContext.get().partitionId(), 0
    doc_ids, lengths, ids, held = [], [], [], 0

    def row():
        joined_ids = np.concatenate(ids)
        by_rank, control, data = pack_ids(joined_ids)
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": block, "n_ids": len(joined_ids), "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
            "doc_lengths": np.concatenate(lengths).tolist(), "ids_by_rank": by_rank, "control": control, "data": data}],
            schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                              ("ids_by_rank", pa.binary()), ("control", pa.binary()), ("data", pa.binary())]))

    for batch in batches:
        for texts in text_blocks(batch.column("text")):
            found, n = tokenizer.encode(texts)
            ids.append(np.insert(found, np.cumsum(n), end_id))
            lengths.append(n + 1)
            doc_ids.append(batch.column("doc_id").slice(texts.first, texts.last - texts.first))
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield row()
                doc_ids, lengths, ids, held, block = [], [], [], 0, block + 1
    if ids:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode the whole text of every document and write the ids to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each document ends
    with ``end_id``, which is all that a null or empty text has. Rows are written in
    ascending ``doc_id`` order, rows without one first; repeated rows are written again.
    """
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(lambda b: _blocks(b, tokenizer_path, end_id), BLOCK_SCHEMA).write.parquet(path)


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["ids_by_rank"], row["control"], row["data"], row["n_ids"]).astype("<u4")
            lengths = np.array(row["doc_lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            raw = pa.Array.from_buffers(pa.binary(), len(lengths), [
                None, pa.py_buffer((4 * np.concatenate([[0], ends])).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), raw],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: ``doc_id, start, n_tokens, ids`` for each document.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each written file is summed in order; blocks are then placed within their file.
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    starts = (blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start")))
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        _documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold, with a checksum each."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_corpus(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
