"""Removal of passages that a corpus has had before, found in merged Burrows-Wheeler transforms.

A string of ``length`` bytes goes when it also starts earlier. Such strings are compared as suffixes
that share their first ``length`` bytes, which form one interval of the sorted suffixes.

1. Every such string belongs to one anchor, its 32 bytes with the smallest hash. Equal strings
   have equal anchors. The strings of one anchor in a row make a piece of text. A piece whose
   anchor occurs nowhere else has no repeated string and is done with.
2. Pieces that are equal as a whole are kept once, with the place of the first and the count.
3. The different pieces of one anchor meet in one task, in shards. Each shard is sorted into its
   own transform. The transforms are merged without sorting suffixes again: round by round the
   interleave is refined by one more byte, and the borders that appear in round h part suffixes
   with a common prefix of h - 1 bytes. What is unparted after ``length`` rounds is one string.
4. Each document loses the bytes of all strings that aren't the first of their interval.

An anchor with very many different pieces would fill its task. Its strings are spread one by one
instead, by their hashes, and grouped by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.suffix_order import next_ranks, order_suffixes
from statline.llm.tables import read_corpus
from statline.llm.text_arrays import TextBlock, mix, ranges, text_blocks
from statline.session import discard, stored

REPEAT_BYTES = 100
ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 18
#: Pieces that are merged together take about so many bytes.
MERGED_BYTES = 1 << 20
#: Different pieces of one anchor that a task may hold; strings of others are spread.
MOST_PIECES = 4000

#: A place in a document: the upper bits tell texts with one doc_id apart, the lower 40 are the byte.
_BYTE_BITS = 40
_NO_ID = -2**63
_BASE = 0x2545F4914F6CDD1D

_PIECES = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()), ("strings", pa.int64())])
_PIECES_DDL = "anchor BIGINT, piece BIGINT, doc BIGINT, place BIGINT, strings BIGINT"
_SPAN_DDL = "doc BIGINT, place BIGINT, strings BIGINT"


@cache
def _hash_tables() -> tuple[np.ndarray, np.ndarray]:
    """Two random numbers for each byte value."""
    return tuple(np.random.default_rng(1).integers(0, 2**64, (2, 256), dtype=np.uint64))


def _powers(size: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base % 2**64, np.uint64)]))


def _find_pieces(block: TextBlock, length: int, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash, text number, start and number of strings of every piece in a block."""
    data, size = block.data, len(block.data)
    window = length - ANCHOR_BYTES + 1
    sizes = np.diff(block.bounds)
    strings = np.maximum(sizes - length + 1, 0)
    starts = ranges(block.bounds[:-1], strings)
    if not len(starts):
        return (starts,) * 5
    # A hash of any span is a difference of running sums, moved to the first power.
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * powers[:size])]) for table in _hash_tables()]
    grams = mix(mix((sums[0][ANCHOR_BYTES:] - sums[0][:-ANCHOR_BYTES]) * inverses[:size - ANCHOR_BYTES + 1]))
    # The smallest hash of each window, with its place in the lower half; the first of equal ones wins.
    least, wide = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * wide <= window:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    if wide < window:
        least = np.minimum(least[:len(least) - (window - wide)], least[window - wide:])
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    opens = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(np.append(opens, len(anchors)))
    first = starts[opens]
    whole = mix(mix((sums[1][first + counts + length - 1] - sums[1][first]) * inverses[first]))
    return grams[anchors[opens]], whole, np.searchsorted(block.bounds, first, side="right") - 1, first, counts


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    powers = inverses = _powers(0, 1)
    for batch in batches:
        docs, versions = (batch.column(c).to_numpy() for c in ("doc", "version"))
        for block in text_blocks(batch.column("text")):
            if len(powers) <= len(block.data):
                powers, inverses = _powers(len(block.data), _BASE), _powers(len(block.data), pow(_BASE, -1, 2**64))
            anchors, whole, text, first, counts = _find_pieces(block, length, powers, inverses)
            if len(first):
                row = block.first + text
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs[row]),
                    pa.array((versions[row] << _BYTE_BITS) + first - block.bounds[text]), pa.array(counts)], schema=_PIECES)


def merge_transforms(shards: list[np.ndarray], depth: int, places: np.ndarray) -> np.ndarray:
    """Numbers for the suffixes at ``places``; those with equal first ``depth`` symbols get the same one.

    A shard holds sequences that each end with a 0, and places count through all shards. Each
    suffix must have ``depth`` symbols before its 0.
    """
    orders = [order_suffixes(shard) for shard in shards]
    starts = np.cumsum([0, *map(len, shards)])
    symbols = np.concatenate([shard[order - 1] for shard, order in zip(shards, orders)]).astype(np.uint8)
    before, rank = np.empty((2, len(symbols)), np.int32)
    for start, order, end in zip(starts, orders, starts[1:]):
        # From each rank to that of the suffix one symbol longer: the transform's last-to-first mapping.
        before[next_ranks(symbols[start:end]) + start] = np.arange(start, end)
        rank[order + start] = np.arange(start, end)
    # A round makes each suffix one symbol longer, so the wanted ones begin ``depth`` symbols further on.
    merged = np.sort(rank[places + depth])
    interval = np.zeros(len(merged), np.int32)
    for _ in range(depth):
        led = symbols[merged]
        order = np.argsort(led, kind="stable")
        led, interval, merged = led[order], interval[order], before[merged[order]]
        interval = np.cumsum(np.concatenate([[False], (led[1:] != led[:-1]) | (interval[1:] != interval[:-1])]), dtype=np.int32)
    number = np.empty(len(symbols), np.int32)
    number[merged] = interval
    return number[rank[places]]


def _later_strings(docs: np.ndarray, places: np.ndarray, counts: np.ndarray, texts: pa.Array, length: int) -> pa.RecordBatch:
    """Runs of strings in these pieces that have an equal one at an earlier place."""
    sizes = counts + length - 1
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(ends[-1], np.uint8)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_binary(texts.type) else np.int32)[texts.offset]:]
    symbols[ranges(ends - sizes - 1, sizes)] = data[:sizes.sum()] + 1  # UTF-8 has no byte 255
    cuts = np.unique(np.searchsorted(ends, np.arange(SHARD_BYTES, ends[-1] + SHARD_BYTES, SHARD_BYTES))) + 1
    borders = [0, *ends[np.minimum(cuts, len(ends)) - 1]]
    own = merge_transforms([symbols[a:b] for a, b in zip(borders, borders[1:]) if a < b], length, ranges(ends - sizes - 1, counts))
    doc, place = np.repeat(docs, counts), ranges(places, counts)
    order = np.lexsort((place, doc, own))
    later = np.zeros(len(own), bool)
    later[order[1:]] = own[order[1:]] == own[order[:-1]]
    at = np.flatnonzero(later)
    opens = np.flatnonzero((np.diff(at, prepend=-2) != 1) | np.isin(at, np.cumsum(counts)))
    return pa.RecordBatch.from_arrays([pa.array(doc[at[opens]]), pa.array(place[at[opens]]),
                                       pa.array(np.diff(np.append(opens, len(at))))], names=["doc", "place", "strings"])


def _merge_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Work through rows sorted by group, one group at a time."""
    def merged(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows.column(name).chunk(0)
        return _later_strings(column("doc").to_numpy(), column("place").to_numpy(), column("strings").to_numpy(), column("text"), length)

    waiting, current = [], None
    for batch in batches:
        groups = batch.column("bucket").to_numpy()
        opens = [*np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)), len(groups)] if len(groups) else []
        for a, b in zip(opens, opens[1:]):
            if waiting and groups[a] != current:
                yield merged(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            current = groups[a]
    if waiting:
        yield merged(waiting)


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The texts of wanted pieces."""
    for batch in batches:
        for row in batch.to_pylist():
            raw, pieces = row["text"].encode(), row["pieces"]
            for start in range(0, len(pieces), 10_000):
                part = [(x["anchor"], row["doc"], x["place"], x["strings"], x["spread"]) for x in pieces[start:start + 10_000]]
                begins = [p[2] & ((1 << _BYTE_BITS) - 1) for p in part]
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*part)), pa.array(
                    [raw[b:b + p[3] + length - 1] for b, p in zip(begins, part)], pa.binary())], names=["anchor", "doc", "place", "strings", "spread", "text"])


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text, as counts and a checksum, and the removed runs."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            raw, runs = (text or "").encode(), []
            for span in spans or ():
                start = span["place"] & ((1 << _BYTE_BITS) - 1)
                end = start + span["strings"] + length - 1
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([start, end])
            kept, at = hashlib.sha256(), 0
            for start, end in runs:
                kept.update(raw[at:start])
                at = end
            kept.update(raw[at:])
            rows.append((doc_id, len(raw), sum(b - a for a, b in runs), len(runs), kept.hexdigest(), runs))
        if rows:
            types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Find in each text the bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same text. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored. Returns for each row ``doc_id,
    n_bytes, n_removed, n_spans, kept_sha256`` and ``removed``, the runs of removed bytes as
    [start, end) in UTF-8. A null text is empty, and a text shorter than ``length`` stays whole.

    A row without doc_id comes before all others. Rows with the same doc_id and text get the same
    result and aren't compared; different texts with one doc_id are in order of a hash.
    """
    spark = docs.sparkSession
    version = F.pmod(F.xxhash64("text"), F.lit(1 << 22))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"), version.alias("version"), "doc_id", "text")
    long_ones = texts.where(F.octet_length("text") >= length)
    everything = stored(long_ones.select("doc", "version", "text").mapInArrow(lambda b: _pieces(b, length), _PIECES_DDL), "repeat_pieces")
    shared = everything.groupBy("anchor").count().where("count > 1").select("anchor")
    found = stored(everything.join(shared, "anchor", "left_semi"), "repeat_candidates")
    discard(everything)

    place = F.struct("doc", "place")
    pieces = stored(found.groupBy("anchor", "piece").agg(F.min(place).alias("first"), F.max("strings").alias("strings"), F.count("*").alias("n")),
                    "repeat_distinct")
    copies = (found.join(pieces.where("n > 1").select("anchor", "piece", "first"), ["anchor", "piece"])
              .where(place > F.col("first")).select("doc", "place", "strings"))

    rivals = pieces.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    wanted = (pieces.join(rivals, "anchor").select("anchor", "first.*", "strings", (F.col("rivals") > MOST_PIECES).alias("spread"))
              .withColumn("version", F.shiftright("place", _BYTE_BITS)).groupBy("doc", "version")
              .agg(F.collect_list(F.struct("anchor", "place", "strings", "spread")).alias("pieces")))
    cut = stored(long_ones.dropDuplicates(["doc", "version"]).join(wanted, ["doc", "version"]).select("doc", "text", "pieces").mapInArrow(
        lambda b: _cut_out(b, length), "anchor BIGINT, doc BIGINT, place BIGINT, strings BIGINT, spread BOOLEAN, text BINARY"), "repeat_texts")

    size = cut.where("NOT spread").agg(F.sum(F.col("strings") + length)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(size // MERGED_BYTES + 1))
    merged = (cut.where("NOT spread").withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(lambda b: _merge_groups(b, length), _SPAN_DDL))

    string = F.substring("text", F.col("i") + 1, F.lit(length))
    each = (cut.where("spread").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)))
            .select("doc", (F.col("place") + F.col("i")).alias("place"), F.xxhash64(string).alias("a"), F.xxhash64(string, F.lit(1)).alias("b")))
    spread = (each.join(each.groupBy("a", "b").agg(F.min(place).alias("first")), ["a", "b"]).where(place > F.col("first"))
              .select("doc", "place", F.lit(1).cast("bigint").alias("strings")))

    spans = (copies.unionByName(merged).unionByName(spread).withColumn("version", F.shiftright("place", _BYTE_BITS))
             .groupBy("doc", "version").agg(F.array_sort(F.collect_list(F.struct("place", "strings"))).alias("spans")))
    return texts.join(spans, ["doc", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        lambda b: _remove(b, length),
        "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING, removed ARRAY<ARRAY<BIGINT>>")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 100 bytes or more that were there before."""
    return remove_repeats(read_corpus(spark, tables_dir, "documents"))
