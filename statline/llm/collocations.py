"""Phrases whose words occur together far more often than apart.

Each shard of the corpus is an FM-index over word ids: the Burrows-Wheeler transform of its
word sequences. An n-gram is an interval of suffixes. The interval of a longer phrase comes from
two shorter ones, the phrase without its last word and the one without its first, so a level of
lengths is found for the whole shard with a few array operations.

Shards give their counts by a hash of the phrase, and Spark adds them up. A phrase can only be
frequent if both of its shorter parts are frequent in the whole corpus. So each level leaves a
filter of fixed size, a Bloom filter of its frequent phrases, and the next one counts only
phrases whose parts pass it. The filter lets a few others through but holds back no frequent one.
In the end the shards spell out what passes, and exact counts of these texts decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.suffix_order import next_ranks, order_suffixes
from statline.llm.tables import read_corpus
from statline.llm.text_arrays import LOWER_ASCII, TextBlock, hash_spans, mix, text_blocks, word_spans
from statline.session import discard, setting, stored

LEAST_COUNT = 100
LONGEST = 5
REPORTED = 2000
UNKNOWN_LANGUAGE = "und"
#: Words and ends of pieces in one index; only a single longer text makes a larger one.
SHARD_SYMBOLS = 1 << 20
#: A shard is a row of several MB. In a row group and an Arrow batch of its own it is read and moved alone, not with all others of its file.
SHARD_FILES = {"parquet.block.row.count.limit": "1", "compression": "zstd"}
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "1m"

#: Marks that end a piece, and all bytes between words.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BETWEEN_WORDS = ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])

#: The filter of frequent phrases has 2 to this power bits, 8 MB. Each phrase sets two of them.
FILTER_POWER = 26
_STEP = np.uint64(0x9E3779B97F4A7C15)

_SHARD = pa.schema([("words", pa.string()), ("langs", pa.list_(pa.string())), ("lang_of_word", pa.binary()), ("bwt", pa.binary())])
_SHARD_DDL = "words STRING, langs ARRAY<STRING>, lang_of_word BINARY, bwt BINARY"
_PHRASES_DDL = "lang STRING, phrase STRING, n_words INT, n BIGINT"
_ROWS = 1 << 17


def _in_planes(symbols: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all the next ones: the upper ones are mostly 0 and compress well."""
    return symbols.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _with_language(hashes: np.ndarray, langs: list[str], lang_of_word: np.ndarray) -> np.ndarray:
    """Hashes of words that differ between languages."""
    of_lang = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)
    return mix(hashes + of_lang[lang_of_word])


class _Shard:
    """Words gathered for one index. Words of two languages differ, so one index holds all languages."""

    def __init__(self):
        self.parts, self.size, self.n_bytes, self.langs = [], 0, 0, {}

    def add(self, block: TextBlock, langs: list[str]) -> None:
        data = LOWER_ASCII[block.data]
        starts, ends, first = word_spans(TextBlock(block.first, block.last, data, block.bounds), BETWEEN_WORDS)
        if not len(starts):
            return
        marks = np.cumsum(ENDS_PIECE[data])[starts]
        opens = np.concatenate([[True], marks[1:] != marks[:-1]])
        opens[first[:-1][first[:-1] < first[1:]]] = True
        codes = np.array([self.langs.setdefault(x, len(self.langs)) for x in langs], np.int32)
        self.parts.append((data, starts + self.n_bytes, ends + self.n_bytes, opens, np.repeat(codes, np.diff(first)),
                           hash_spans(data, starts, ends)))
        self.size += len(starts) + int(opens.sum())
        self.n_bytes += len(data)

    def index(self) -> pa.RecordBatch:
        data, starts, ends, opens, langs, hashes = map(np.concatenate, zip(*self.parts))
        _, first, ids = np.unique(_with_language(hashes, list(self.langs), langs), return_index=True, return_inverse=True)
        by_count = np.argsort(-np.bincount(ids))
        number = np.empty_like(by_count)
        number[by_count] = np.arange(len(by_count))
        first, ids = first[by_count], number[ids]
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        # Each piece is followed by a 0: the places of words move on by the pieces that ended before.
        symbols = np.zeros(len(ids) + int(opens.sum()), np.int64)
        symbols[np.arange(len(ids)) + np.cumsum(opens) - 1] = ids + 1
        bwt = symbols[order_suffixes(symbols) - 1]
        return pa.RecordBatch.from_pylist([{"words": " ".join(words), "langs": list(self.langs), "lang_of_word": langs[first].astype("<i4").tobytes(),
                                            "bwt": _in_planes(bwt)}], schema=_SHARD)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for block in text_blocks(batch.column("text")):
            # A word and the end of its piece take at least two bytes.
            if shard.parts and shard.size + len(block.data) // 2 + 2 >= SHARD_SYMBOLS:
                yield shard.index()
                shard = _Shard()
            shard.add(block, langs[block.first:block.last])
    if shard.parts:
        yield shard.index()


def _passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both of their bits in the filter ``known``."""
    found = np.ones(len(hashes), dtype=bool)
    for bit in (hashes & np.uint64((1 << FILTER_POWER) - 1), hashes >> np.uint64(64 - FILTER_POWER)):
        found &= (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return found


class _Phrases:
    """The phrases at all suffixes of a shard, in sorted order, from single words on."""

    def __init__(self, words: str, langs: list[str], lang_of_word: bytes, bwt: bytes):
        data, symbols = np.frombuffer(words.encode(), np.uint8), _from_planes(bwt)
        ends = np.append(np.flatnonzero(data == 0x20), len(data))
        hashes = _with_language(hash_spans(data, np.append(0, ends[:-1] + 1), ends), langs, np.frombuffer(lang_of_word, "<i4"))
        self.after = next_ranks(symbols)
        self.first = symbols[self.after].astype(np.int64)
        self.inside = self.first > 0
        self.word = np.concatenate([np.zeros(1, np.uint64), hashes])[self.first]
        self.sums, self.whole = self.word, self.inside

    def hashes(self) -> np.ndarray:
        return mix(self.sums)

    def lengthen(self) -> None:
        self.sums, self.whole = self.word + _STEP * self.sums[self.after], self.inside & self.whole[self.after]


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal hashes; equal phrases are neighbours in sorted order."""
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), dtype=bool), hashes[1:] != hashes[:-1]]))
    return starts, np.diff(np.append(starts, len(hashes)))


def _count_phrases(batches: Iterator[pa.RecordBatch], length: int, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Hash and count of each phrase of ``length`` words in a shard whose two shorter parts pass the filter."""
    for batch in batches:
        for shard in batch.to_pylist():
            phrases = _Phrases(**shard)
            wanted = phrases.whole
            if length > 1:
                for _ in range(length - 2):
                    phrases.lengthen()
                part = phrases.whole & _passes(known, phrases.hashes())
                wanted = phrases.inside & part & part[phrases.after]
                phrases.lengthen()
            found = phrases.hashes()[wanted]
            starts, counts = _runs(found)
            table = pa.RecordBatch.from_arrays([pa.array(found[starts].view(np.int64)), pa.array(counts)], names=["hash", "n"])
            for start in range(0, len(table), _ROWS):
                yield table.slice(start, _ROWS)


def _spell_phrases(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Text and count of each phrase in a shard that passes the filter of its length."""
    for batch in batches:
        for shard in batch.to_pylist():
            phrases, words, langs = _Phrases(**shard), pa.array(shard["words"].split(" ")), pa.array(shard["langs"])
            lang_of_word = np.frombuffer(shard["lang_of_word"], "<i4")
            for length, known in enumerate(filters, 1):
                if length > 1:
                    phrases.lengthen()
                found = phrases.hashes()
                at = np.flatnonzero(phrases.whole & _passes(known, found))
                starts, counts = _runs(found[at])
                for start in range(0, len(starts), _ROWS):
                    place, parts = at[starts[start:start + _ROWS]], []
                    lang = langs.take(pa.array(lang_of_word[phrases.first[place] - 1]))
                    for _ in range(length):
                        parts.append(words.take(pa.array(phrases.first[place] - 1)))
                        place = phrases.after[place]
                    yield pa.RecordBatch.from_arrays([
                        lang, pc.binary_join_element_wise(*parts, " "), pa.array(np.full(len(lang), length, np.int32)),
                        pa.array(counts[start:start + _ROWS])], names=["lang", "phrase", "n_words", "n"])


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each language in a shard."""
    for batch in batches:
        for langs, lang_of_word, bwt in zip(*(batch.column(c) for c in ("langs", "lang_of_word", "bwt"))):
            counts = np.bincount(np.frombuffer(lang_of_word.as_py(), "<i4"), np.bincount(_from_planes(bwt.as_py()))[1:], len(langs.values))
            yield pa.RecordBatch.from_arrays([langs.values, pa.array(counts.astype(np.int64))], names=["lang", "n"])


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``hash``: its size doesn't depend on the number of rows."""
    bits = F.array(F.col("hash").bitwiseAND((1 << FILTER_POWER) - 1), F.shiftrightunsigned("hash", 64 - FILTER_POWER))
    words = (hashes.select(F.explode(bits).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS INT))")).alias("bits")).toArrow())
    known = np.zeros(1 << (FILTER_POWER - 6), np.uint64)
    known[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return known


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that a language has at least ``least`` times, and each language's number of words.

    The first table has ``lang, phrase, n_words, count``, the second ``lang, n``. See
    :func:`find_collocations` for what counts as a word and a phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    with setting(docs.sparkSession, BATCH_LIMIT, BATCH_BYTES):
        shards = stored(texts.mapInArrow(_index_shards, _SHARD_DDL), "phrase_shards", SHARD_FILES)
        totals = stored(shards.select("langs", "lang_of_word", "bwt").mapInArrow(_count_languages, "lang STRING, n BIGINT")
                        .groupBy("lang").agg(F.sum("n").alias("n")), "phrase_totals")
        filters = []
        for length in range(1, longest + 1):
            known = filters[-1] if filters else None
            counts = shards.mapInArrow(lambda batches, k=length, known=known: _count_phrases(batches, k, known), "hash BIGINT, n BIGINT")
            frequent = stored(counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash"), f"frequent_{length}")
            filters.append(_filter_of(frequent))
            discard(frequent)
        phrases = stored(shards.mapInArrow(lambda batches: _spell_phrases(batches, filters), _PHRASES_DDL)
                         .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("count")).where(F.col("count") >= least), "frequent_phrases")
        discard(shards)
    return phrases, totals


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, most: int = REPORTED) -> DataFrame:
    """The ``most`` strongest phrases of two or more words in each language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored, and repeated rows count each
    time. A-Z are lower-cased. Sentence marks and line breaks end a piece, spaces and tabs part
    its words, and a phrase lies within one piece. A null text has no words, and a null language
    is ``und``. An empty table gives no rows.

    Cutting a phrase with count ``a`` in two parts with counts ``l`` and ``r``, in a language with
    ``n`` words, gives the score floor(1000 * a * n / (l * r)). The weakest cut counts, the first
    of several. A phrase that never occurs outside one longer phrase is left out. Returns ``lang,
    rank, phrase, a, l, r, n, score``; equal scores rank by greater ``a``, then by phrase.
    """
    counts, totals = count_phrases(docs, least, longest)
    phrases = counts.where("n_words > 1").withColumnRenamed("count", "a").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    wide = "decimal(38,0)"  # products may pass 64 bits
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumn("left", part(F.lit(1), F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("n_words") - F.col("cut"))))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr(f"(1000 * cast(a AS {wide}) * n) div (cast(l AS {wide}) * r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("weakest")))

    inner = F.expr("flatten(transform(sequence(2, n_words - 1), k -> transform(sequence(1, n_words - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    covered = (phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < weakest.a")
            .select("lang", "phrase", "weakest.*").withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return find_collocations(read_corpus(spark, tables_dir, "documents"))
