"""Near-duplicate documents by MinHash with tensored banding.

A plain banding index that needs L tables of K hashes computes L * K of them. Here two
small collections of ``HALVES`` half-keys each are computed, and every pair of a left and a
right half-key is a table: HALVES squared tables from 2 * HALVES half-keys, so the number
of hashes grows with the square root of the number of tables.

Steps:

1. One pass over the texts makes each document's half-keys, the size of its shingle set and
   a 128-bit identity of the set. Documents with equal sets form a class and go on as one row.
2. Half-keys that occur once cannot make a shared key, so only shared ones are paired.
3. Within a key, every class is paired with the smallest doc_id. Of these partners, the one with the
   most shared keys is confirmed on the full shingle sets of the texts. That links most copies.
4. All classes that still share a key with another group are joined exactly: sets that reach the
   threshold have one of their rarest shingles in common, so only those are compared, and only
   across groups. A passage that many texts quote is not among the rarest of long texts.

Two documents at the threshold of 0.75 share at least one key with a probability of 0.9999, and
those that share one are compared or already linked, however many others have it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.shingles import shingle_sets
from statline.llm.tables import read_corpus
from statline.llm.text_arrays import mix, text_blocks
from statline.operators.graph import connected_components
from statline.session import stored

MIN_PERCENT = 75
HALVES = 12
HASHES_EACH = 2
#: Equal bytes of two sketches below which a pair isn't compared; at the threshold 36 of 48
#: are expected, and fewer than 21 are seen once in a million pairs.
MIN_EQUAL = 21
#: Counters for how common shingles are. Shingles that share one only look more common.
COUNTERS = 1 << 17
#: Sets with one rare shingle are joined in squares of about so many on a side.
SQUARE = 1000

_RNG = np.random.default_rng(20)
_FLIPS = _RNG.integers(0, 2**63, 2 * HALVES * HASHES_EACH, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 2**63, 2 * HALVES * HASHES_EACH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SIGNATURE = "doc_id BIGINT, n_shingles BIGINT, set_a BIGINT, set_b BIGINT, half_keys ARRAY<BIGINT>, sketch BINARY"


def _signatures(batches):
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            ids = batch.column("doc_id").slice(block.first, block.last - block.first)
            shingles, sizes = shingle_sets(block)
            full = sizes > 0
            at = (np.cumsum(sizes) - sizes)[full]
            identity = np.zeros((2, len(sizes)), dtype=np.uint64)
            minima = np.zeros((len(_FLIPS), int(full.sum())), dtype=np.uint64)
            if len(at):
                identity[0, full] = np.add.reduceat(shingles, at)
                identity[1, full] = np.add.reduceat(mix(shingles), at)
                for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
                    minima[k] = np.minimum.reduceat((shingles ^ flip) * factor, at)
            half_keys = np.zeros((int(full.sum()), 2 * HALVES), dtype=np.uint64)
            for k in range(HASHES_EACH):
                half_keys = mix(half_keys * _FACTORS[0] + minima[k::HASHES_EACH].T)
            offsets = np.concatenate([[0], np.cumsum(full)]) * 2 * HALVES
            sketches = np.ascontiguousarray((minima.T >> np.uint64(40)).astype(np.uint8))
            blobs = iter(sketches)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(sizes.astype(np.int64)),
                pa.array(identity[0].view(np.int64)), pa.array(identity[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(half_keys.reshape(-1).view(np.int64))),
                pa.array([next(blobs).tobytes() if x else b"" for x in full], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "half_keys", "sketch"])


def _likely(batches):
    """Drop pairs whose sketches or set sizes rule the threshold out."""
    for batch in batches:
        sizes = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("size_a", "size_b")]
        near = 100 * np.minimum(*sizes) >= MIN_PERCENT * np.maximum(*sizes)
        sketches = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(near), -1)
                    for c in ("sketch_a", "sketch_b")]
        near &= (sketches[0] == sketches[1]).sum(axis=1) >= MIN_EQUAL
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _confirmed(batches):
    """Keep pairs of texts whose shingle sets reach the threshold."""
    for batch in batches:
        sets = []
        for side in ("text_a", "text_b"):
            own = []
            for block in text_blocks(batch.column(side)):
                shingles, sizes = shingle_sets(block)
                own += np.split(shingles, np.cumsum(sizes)[:-1])
            sets.append(own)
        linked = []
        for a, b in zip(*sets):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(shared > 0 and 100 * shared >= MIN_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shingle_counts(batches):
    """How many sets have a shingle of each counter."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            counts += np.bincount((shingle_sets(block)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def _rarest(batches, counts: np.ndarray):
    """The rarest shingles of each set, so many that two sets at the threshold have one in common, with their places."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            shingles, sizes = shingle_sets(block)
            own = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)], own))
            place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rare = place <= (sizes + -MIN_PERCENT * sizes // 100)[own]
            columns = [batch.column(c).slice(block.first, block.last - block.first).take(pa.array(own[rare])) for c in ("doc_id", "group")]
            yield pa.RecordBatch.from_arrays([
                *columns, pa.array(sizes[own[rare]].astype(np.int64)), pa.array(place[rare]), pa.array(shingles[order][rare].view(np.int64)),
            ], names=["doc_id", "group", "size", "place", "shingle"])


def _shared_half_keys(classes: DataFrame) -> DataFrame:
    """``doc_id``, the ``size`` of its set, and ``own``, its half-keys that other classes have too."""
    halves = classes.select("doc_id", F.col("n_shingles").alias("size"), F.posexplode("half_keys").alias("half", "value"))
    shared = halves.groupBy("half", "value").count().where("count > 1").select("half", "value")
    return halves.join(shared, ["half", "value"], "left_semi").groupBy("doc_id", "size").agg(
        F.collect_list(F.struct("half", "value")).alias("own"))


def _table_keys(halves: DataFrame) -> DataFrame:
    """``doc`` (its id, group and size) and ``key`` for every pair of a left and a right half-key."""
    doc = ["doc_id", "group", "size"]
    left = halves.select(*doc, "own", F.explode(F.filter("own", lambda x: x["half"] < HALVES)).alias("left"))
    return (left.select(*doc, "left", F.explode(F.filter("own", lambda x: x["half"] >= HALVES)).alias("right"))
            .select(F.struct(*doc).alias("doc"), F.xxhash64("left", "right").alias("key")))


def _first_partners(halves: DataFrame) -> DataFrame:
    """A pair (a, b), a < b, for each class b that shares a key with a smaller doc_id.

    Of the smallest doc_ids of its keys, ``a`` is the one at most keys. Sets whose sizes rule the
    threshold out make no pair.
    """
    by_id = Window.partitionBy("key").orderBy("doc.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (_table_keys(halves).select("doc", F.first("doc").over(by_id).alias("other"))
            .where((F.col("other.doc_id") < F.col("doc.doc_id")) & (
                100 * F.least("other.size", "doc.size") >= MIN_PERCENT * F.greatest("other.size", "doc.size")))
            .groupBy(F.col("other.doc_id").alias("a"), F.col("doc.doc_id").alias("b")).agg(F.count("*").alias("n_keys"))
            .groupBy("b").agg(F.max_by("a", F.struct("n_keys", -F.col("a"))).alias("a")))


def _unsettled(halves: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` of the classes that share a key with a class of another group."""
    keys = _table_keys(halves)
    mixed = keys.groupBy("key").agg(F.min("doc.group").alias("least"), F.max("doc.group").alias("most")).where("least < most")
    return keys.join(mixed, "key", "left_semi").select("doc.doc_id", "doc.group").distinct()


def _rare_pairs(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of different groups in ``classes`` whose sets may reach the threshold.

    Shingles have one order, the rarest first. Sets at the threshold share one within the first
    quarter of both, and at the first that they share enough must follow in both.
    """
    members = stored(texts.join(classes.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "near_duplicate_unsettled")
    counted = members.mapInArrow(_shingle_counts, "counter BIGINT, n BIGINT").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = stored(members.mapInArrow(lambda b: _rarest(b, counts), "doc_id BIGINT, group BIGINT, size BIGINT, place BIGINT, shingle BIGINT"),
                  "near_duplicate_rare")
    shared = (rare.groupBy("shingle").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
              .where("least < most").select("shingle", F.ceil(F.col("n") / SQUARE).alias("strips")))
    split = stored(rare.join(shared, "shingle").withColumn("strip", F.pmod(F.xxhash64("doc_id"), "strips")), "near_duplicate_shared")

    def side(name: str, own: str, other: str) -> DataFrame:
        return split.select("shingle", F.col("strip").alias(own), F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias(other),
                            *(F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "group", "size", "place")))

    a, b = side("a", "row", "column").alias("a"), side("b", "column", "row").alias("b")
    possible = F.expr(f"""a.shingle = b.shingle AND a.row = b.row AND a.column = b.column AND doc_id_a < doc_id_b AND group_a <> group_b
        AND {100 + MIN_PERCENT} * least(size_a - place_a, size_b - place_b) >= {MIN_PERCENT} * (size_a + size_b)""")
    return a.join(b, possible).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    members = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # Pairs grow with the corpus, so they are merged with the texts and never sent to every task.
    compared = stored(texts.join(members.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near_duplicate_texts")
    side = lambda name: compared.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_confirmed, "a BIGINT, b BIGINT")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are linked through near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id, n_shingles, component_id, kept``: the size of its set of distinct five-word
    shingles, the smallest doc_id that it reaches over links of 75 % or more shared
    shingles, and whether it is that document itself.

    A null, empty or blank text has no shingles and is linked with nothing. Rows with one
    doc_id are one document and share their result. A row without doc_id is linked with
    nothing: its component is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signatures, _SIGNATURE), "near_duplicate_signatures")
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"))
    signed_classes = named.join(classes.select("doc_id", "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi"
                                ).dropDuplicates(["doc_id"])
    sketches = signed_classes.select("doc_id", F.col("n_shingles").alias("size"), "sketch")
    halves = stored(_shared_half_keys(signed_classes), "near_duplicate_half_keys")

    def likely(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sketches.select(*(F.col(c).alias(f"{c}_{side}" if c != "doc_id" else side)
                                                 for c in sketches.columns)), side)
        return pairs.mapInArrow(_likely, "a BIGINT, b BIGINT")

    def links(pairs: DataFrame) -> DataFrame:
        return stored(_confirm(stored(likely(pairs), "near_duplicate_pairs"), texts), "near_duplicate_links")

    grouped = halves.withColumn("group", F.col("doc_id"))
    first = links(_first_partners(grouped))
    groups = connected_components(first, "a", "b")
    grouped = (halves.join(groups, halves["doc_id"] == groups["node"], "left")
               .select("doc_id", "size", "own", F.coalesce("component", "doc_id").alias("group")))
    groups = connected_components(first.unionByName(links(_rare_pairs(_unsettled(grouped), texts))), "a", "b")

    named_groups = (classes.join(groups, classes["doc_id"] == groups["node"], "left")
                    .where("n_docs > 1 OR component IS NOT NULL")
                    .select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component")))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(named_groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
