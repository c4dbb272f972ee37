"""Credentials in texts, told apart from copied examples by who owns them.

A credential belongs to one owner. The same string in texts of many owners is an example
that people copy from a manual. So all candidates of the corpus are hashed and counted by
distinct documents (repositories) and distinct sources (owners), and those of few owners are
live-looking.

Two sorts of candidates are looked for. Those with a telling form (an assignment to a name
such as ``password``, an access key id, a long hexadecimal run) are always reported. A bare string is reported only if it
looks drawn at random and its ownership makes it live-looking. Links, file paths, names of
packages, dates and UUIDs are strings that few sources have, too, but their letters and digits
come in words and numbers and seldom alternate.

Everything is DataFrame functions. Places of matches come from the lengths of the pieces
between them, and only documents with candidates go on after the one pass over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.expressions import let
from statline.llm.tables import read_corpus
from statline.session import stored

#: At most so many sources may hold a live credential.
MAX_OWNERS = 2
MASK = "[secret]"

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
#: Kind: pattern of the match, group of its value, least length of the value. In the order of ties.
BASE_KINDS = {
    "assign": (ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A whole run of 20 or more letters, digits and +/_.- with a digit. An equals sign may come before it, its padding
#: belongs to it, and the full stop of a sentence doesn't.
BARE = (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{19,}[A-Za-z0-9+/_-](?:={1,2}(?![A-Za-z0-9+/_=.-]))?")
#: Where a string changes between letters and digits, or to a capital letter that begins no word. Random strings change
#: at least MIN_CHANGES times, and once in CHANGE_EVERY characters.
CHANGE = r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z](?![a-z]{2})"
MIN_CHANGES, CHANGE_EVERY = 5, 8
#: UUIDs and timestamps.
PLAIN_FORMS = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9.-]+Z?"
#: What every match of a kind contains; most texts are done with after this test.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA", "hex": r"[0-9a-f]{24}", "bare": r"[A-Za-z0-9+/_.-]{20}"}
SPAN = "array<struct<start:bigint,kind_rank:int,kind:string,end:bigint,hash:string>>"


def looks_random(value: Column) -> Column:
    """Whether letters and digits alternate as in a drawn string; UUIDs and timestamps in it don't count."""
    changes = F.size(F.regexp_extract_all(F.regexp_replace(value, PLAIN_FORMS, ""), F.lit(CHANGE), F.lit(0)))
    return (changes >= MIN_CHANGES) & (changes * CHANGE_EVERY >= F.length(value))


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches without overlaps, as structs with start, end (exclusive) and the value's hash, in code points."""
    regex = F.lit(pattern)

    def spans(matches: Column, values: Column, between: Column) -> Column:
        # The gap before match i and the match itself are at place i of both arrays.
        ends = F.aggregate(
            F.arrays_zip(F.transform(F.slice(between, 1, F.size(matches)), F.length).alias("gap"), F.transform(matches, F.length).alias("own")),
            F.expr("array(0L)"), lambda done, x: F.concat(done, F.array((F.element_at(done, -1) + x["gap"] + x["own"]).cast("bigint"))))
        found = let(ends, lambda e: F.transform(matches, lambda m, i: F.struct(
            (F.get(e, i + 1) - F.length(m)).cast("bigint").alias("start"), F.lit(rank).alias("kind_rank"), F.lit(kind).alias("kind"),
            F.get(e, i + 1).alias("end"), F.get(values, i).alias("value"))))
        wanted = F.filter(found, lambda x: (F.length(x["value"]) >= least) & (looks_random(x["value"]) if kind == "bare" else F.lit(True)))
        return F.transform(wanted, lambda x: F.struct(*(x[c].alias(c) for c in ("start", "kind_rank", "kind", "end")), F.sha2(x["value"], 256).alias("hash")))

    found = let(F.regexp_extract_all(text, regex, F.lit(0)), lambda m: let(
        F.regexp_extract_all(text, regex, F.lit(group)), lambda v: let(F.split(text, pattern, -1), lambda b: spans(m, v, b))))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array()).cast(SPAN)


def scan_secrets(docs: DataFrame, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Find credentials in whole texts.

    Returns for each document with a finding ``doc_id`` and ``found``, an array of structs
    ``start, kind_rank, kind, end, hash, n_documents, n_owners, live`` in order of place. Values
    are known by their SHA-256 hash alone, so no table holds a credential in clear text.
    ``live`` is true if at most ``max_owners`` sources have the value, in however many documents.
    ``docs`` needs ``doc_id, text, source``; a null source is an owner of its own. A null
    text has no findings, and neither has a row without doc_id. Rows that repeat a doc_id
    are one document, whose findings are given once.
    """
    kinds = [find_spans(F.col("text"), kind, rank, *rule) for rank, (kind, rule) in enumerate(BASE_KINDS.items())]
    bare = find_spans(F.col("text"), "bare", len(kinds), BARE, 0, 20)
    apart = lambda base, extra: F.filter(extra, lambda x: ~F.exists(base, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    spans = let(F.concat(*kinds), lambda base: F.concat(base, apart(base, bare)))
    found = stored(docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("source", F.lit("")).alias("owner"), spans.alias("spans"))
                   .where(F.size("spans") > 0), "secret_candidates")
    each = found.select("doc_id", "owner", F.explode("spans").alias("span")).distinct().withColumn("hash", F.col("span.hash"))
    # Distinct pairs first: a value in a third of all documents is then counted in parts.
    count = lambda by: each.select("hash", by).distinct().groupBy("hash").agg(F.count("*").alias(f"n_{by}"))
    owned = count("doc_id").join(count("owner"), "hash")
    live = F.col("n_owner") <= max_owners
    judged = each.join(owned, "hash").withColumn("live", live).where((F.col("span.kind") != "bare") | F.col("live"))
    return judged.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "span.start", "span.kind_rank", "span.kind", "span.end", "hash",
        F.col("n_doc_id").alias("n_documents"), F.col("n_owner").alias("n_owners"), "live"))).alias("found"))


def masked_text(text: Column, found: Column) -> Column:
    """The text with every found span replaced by ``MASK``; overlapping spans are masked together."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["at"], F.concat(
            text.substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(MASK))).otherwise(F.lit(""))
        return F.struct(F.concat(done["text"], gap).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(found, start, step, lambda done: F.concat(
        done["text"], text.substr((done["at"] + 1).cast("int"), F.length(text))))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents: counts by kind, a checksum of the places of telling forms, and all places."""
    docs = read_corpus(spark, tables_dir, "documents")
    found = F.coalesce("found", F.array().cast("array<struct<start:bigint,kind_rank:int,kind:string,end:bigint,"
                                               "hash:string,n_documents:bigint,n_owners:bigint,live:boolean>>"))
    base = F.filter(found, lambda x: x["kind"] != "bare")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return docs.select("doc_id").join(scan_secrets(docs), "doc_id", "left").select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(found).alias("spans"),
        F.size(F.filter(found, lambda x: x["live"])).cast("bigint").alias("n_live"))
