"""SentencePiece encoding and decoding, with giant documents split over tasks.

Pieces of a byte-pair vocabulary are built by merges, and every merge makes a piece of the
vocabulary. So where two neighbouring bytes stand in no piece side by side, no merge can
cross, and the text on either side is encoded on its own with the same result. These free
places depend only on the two bytes.

A giant document is cut into chunks of fixed length. A merge may cross a cut, so a chunk
passes on the state at its end: the last free place so far. As a function of the state at
its start that is ``max(state, own last free place)``, minus infinity where a chunk has none:
a max-plus transfer, which combines associatively. A running maximum over the chunks thus tells
each one to whom the text before its first free place belongs; only that text is handed
over, and all chunks are then encoded independently.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.tables import read_corpus
from statline.llm.text_arrays import SpanEncoder, TextBlock, hash_spans, joined, ranges, text_blocks
from statline.llm.token_files import tokenizer_file
from statline.session import stored

CHUNK_CHARS = 1 << 16
#: Ids that are decoded together; a longer document is decoded alone.
DECODE_IDS = 1 << 18
#: How pieces write a space. The character itself in a text is encoded as its bytes.
SPACE_MARK = "▁"


class Pieces:
    """A SentencePiece byte-pair model over blocks of texts."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.first_byte = self.model.piece_to_id("<0x00>")
        pieces = []
        self.side_by_side = np.zeros((256, 256), dtype=bool)
        for i in range(size):
            if self.model.is_byte(i):
                pieces.append(bytes([i - self.first_byte]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                pieces.append(b"")
            else:
                pieces.append(self.model.id_to_piece(i).replace(SPACE_MARK, " ").encode())
                raw = np.frombuffer(pieces[-1], np.uint8)
                self.side_by_side[raw[:-1], raw[1:]] = True
        self.side_by_side[:, 0x80:0xC0] = True  # inside a character
        self.widths = np.array([len(p) for p in pieces])
        self.begins = np.cumsum(self.widths) - self.widths
        self.raw = np.frombuffer(b"".join(pieces), np.uint8)
        self.spans = SpanEncoder(self._encode_spans)

    def _encode_spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts a space before each text; a line break takes that, and both are cut off.
        plain = self.model.encode(["\n" + t for t in texts], num_threads=1)
        found = [ids[2:] for ids in plain]
        for i, text in enumerate(texts):
            if SPACE_MARK in text:
                mark = [self.first_byte + b for b in SPACE_MARK.encode()]
                parts = self.model.encode(["\n" + t for t in text.split(SPACE_MARK)], num_threads=1)
                found[i] = parts[0][2:] + [x for ids in parts[1:] for x in mark + ids[2:]]
        return joined(found)

    def free_places(self, data: np.ndarray) -> np.ndarray:
        """True where a byte begins something that no piece joins with the byte before."""
        free = np.zeros(len(data), dtype=bool)
        free[1:] = ~self.side_by_side[data[:-1], data[1:]]
        return free

    def encode(self, block: TextBlock, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and their number in each; ``opens``: texts that begin a document."""
        if not len(block.data):
            return np.zeros(0, np.int32), np.zeros(len(block.bounds) - 1, np.int64)
        starts = np.flatnonzero(self.free_places(block.data) | block.starts_mask())
        ends = np.append(starts[1:], len(block.data)).astype(np.int64)
        prefix = np.isin(starts, block.bounds[:-1][opens])
        ids, lengths = self.spans(block.data, starts, ends, hash_spans(block.data, starts, ends), prefix)
        total = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, block.bounds)]
        return ids, np.diff(total)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The texts of documents with these ids."""
        widths = self.widths[ids]
        data = self.raw[ranges(self.begins[ids], widths)]
        at = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(lengths)])]
        first = at[:-1][np.diff(at) > 0]
        keep = np.ones(len(data), dtype=bool)
        keep[first[data[first] == 0x20]] = False  # the space before each document
        at = np.concatenate([[0], np.cumsum(keep)])[at]
        texts = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep])])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([t.decode(errors="replace") for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
        return texts


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    """The model of a file, with what it has learned so far; one for each Python worker."""
    return Pieces(path)


def _encoded(batches, model_path: str):
    """Rows with ``text`` and ``opens`` get ``token_ids`` in place of both."""
    pieces = load_pieces(model_path)
    for batch in batches:
        opens = batch.column("opens").to_numpy(zero_copy_only=False)
        rest = batch.drop_columns(["text", "opens"])
        for block in text_blocks(batch.column("text")):
            ids, lengths = pieces.encode(block, opens[block.first:block.last])
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            own = rest.slice(block.first, block.last - block.first)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.ListArray.from_arrays(offsets, pa.array(ids))],
                                             names=[*own.schema.names, "token_ids"])


def _split_heads(batches, model_path: str):
    """Split each chunk at its first free place into ``head`` and ``text``."""
    pieces = load_pieces(model_path)
    for batch in batches:
        heads, texts = [], []
        for text, chunk in zip(batch.column("text").to_pylist(), batch.column("chunk").to_pylist()):
            raw = text.encode()
            free = pieces.free_places(np.frombuffer(raw, np.uint8))
            at = 0 if chunk == 0 else int(free.argmax()) if free.any() else len(raw)
            heads.append(raw[:at].decode())
            texts.append(raw[at:].decode())
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(heads, pa.string()), pa.array(texts, pa.string())],
                                         names=[*rest.schema.names, "head", "text"])


def _columns(df: DataFrame) -> str:
    """The columns of ``df`` as a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _encode_giants(giants: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    chunks = (giants.withColumn("row", F.monotonically_increasing_id())
              .withColumn("chunk", F.explode(F.expr(f"sequence(0L, (length(text) - 1) div {chunk_chars})")))
              .select("kept", "row", "chunk", F.expr(f"substring(text, int(chunk * {chunk_chars} + 1), {chunk_chars})").alias("text")))
    kept = _columns(giants.select("kept"))
    chunks = stored(chunks.mapInArrow(lambda b: _split_heads(b, model_path), f"{kept}, row BIGINT, chunk BIGINT, head STRING, text STRING"),
                    "giant_document_chunks")
    so_far = Window.partitionBy("row").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    owned = chunks.select("row", "chunk", "head", F.max(F.when(F.col("text") != "", F.col("chunk"))).over(so_far).alias("owner"))
    tails = (owned.where("head != ''").groupBy("row", F.col("owner").alias("chunk"))
             .agg(F.array_sort(F.collect_list(F.struct(owned["chunk"].alias("at"), "head"))).alias("heads"))
             .select("row", "chunk", F.array_join("heads.head", "").alias("tail")))
    whole = (chunks.where("text != ''").join(tails, ["row", "chunk"], "left")
             .select("kept", "row", "chunk", F.concat("text", F.coalesce("tail", F.lit(""))).alias("text"), (F.col("chunk") == 0).alias("opens")))
    return (whole.mapInArrow(lambda b: _encoded(b, model_path), f"{kept}, row BIGINT, chunk BIGINT, token_ids ARRAY<INT>")
            .groupBy("row").agg(F.first("kept").alias("kept"), F.array_sort(F.collect_list(F.struct("chunk", "token_ids"))).alias("parts"))
            .select("kept", F.flatten("parts.token_ids").alias("token_ids")))


def encode_pieces(docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Encode whole texts: the columns of ``docs``, with ``token_ids`` in place of ``text``.

    The ids equal those of the ``sentencepiece`` library for the whole text, except that
    the character U+2581, which the library turns into a space, is kept as its three
    bytes. A null or empty text has no ids. Repeated rows are encoded again. Texts of more
    than ``chunk_chars`` characters are split over tasks. A column named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids").select(F.struct(*(c for c in docs.columns if c not in ("text", "token_ids"))).alias("kept"),
                                         F.coalesce("text", F.lit("")).alias("text"))
    is_giant = F.length("text") > chunk_chars
    short = docs.where(~is_giant).withColumn("opens", F.lit(True)).mapInArrow(
        lambda b: _encoded(b, model_path), f"{_columns(docs.select('kept'))}, token_ids ARRAY<INT>")
    return short.unionByName(_encode_giants(docs.where(is_giant), model_path, chunk_chars)).select("kept.*", "token_ids")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn ``token_ids`` back into texts: the columns of ``encoded`` and ``decoded``, the text.

    Without ids the text is empty. Bytes that make no character become U+FFFD. A column
    named ``decoded`` is replaced.
    """
    def texts(batches):
        pieces = load_pieces(model_path)
        for batch in batches:
            column = batch.column("token_ids").fill_null([])
            ends = np.cumsum(np.diff(column.offsets.to_numpy()))
            first = 0
            while first < len(ends):
                done = ends[first - 1] if first else 0
                last = max(int(np.searchsorted(ends, done + DECODE_IDS, side="right")), first + 1)
                part = column.slice(first, last - first)
                lengths = np.diff(ends[first:last], prepend=done)
                decoded = pieces.decode(part.flatten().to_numpy(zero_copy_only=False), lengths)
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*own.columns, decoded.cast(pa.string())], names=[*own.schema.names, "decoded"])
                first = last

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(texts, f"{_columns(encoded)}, decoded STRING")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to piece ids and decode the ids again."""
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return decode_pieces(encoded, path).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")
