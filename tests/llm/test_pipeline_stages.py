"""The stages from raw documents to token ids, each on small made-up rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from statline.llm.tables import SCHEMAS
from statline.session import new_run_dir

SYLLABLES = ["la", "ve", "ro", "min", "tas", "ker", "dol"]


def prose(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Good and bad documents, with labels for most of them."""
    rng, rows = random.Random(1), []
    for i in range(200):
        text = prose(rng, rng.randrange(60, 120))
        rows.append((i, text if i % 2 else text[:50] + "*** ### $$$ | " * 60, "en", f"s{i % 3}", len(text)))
    rows += [(200, None, None, None, None), (201, "", "en", "s0", 0)]
    folder = new_run_dir(spark, "small_corpus")
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(150)], SCHEMAS["labels"]).write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_low_quality_goes(spark, corpus):
    folder, docs = corpus
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert all(i in ids for i in range(1, 200, 2)) and len([i for i in ids if i < 200]) == 100


def test_one_row_of_near_duplicates_stays(spark, corpus):
    folder, docs = corpus
    text = prose(random.Random(2), 80)
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, text + " end", "en", "b", 1), (3, "other words altogether", "en", "a", 1),
            (4, "", "en", "a", 0), (5, "", "en", "a", 0), (None, "no id", "en", "a", 5), (None, "no id", "en", "a", 5)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, docs.schema), folder).collect()
    assert sorted((r["doc_id"] or 0 for r in kept)) == [0, 0, 1, 3, 4, 5]


def test_secrets_are_masked_and_links_stay(spark, corpus):
    folder, docs = corpus
    # The credential is made up for the test.
    texts = ["See https://en.wikipedia.org/wiki/World_War_2_in_1945 and docs/Chapter12/Section.md", "key zX9kQ2mV7bN4cR8tY1wL5 end", None, "plain"]
    rows = [(i, t, "en", "own", len(t or "")) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in corpus_pipeline.mask_secrets(spark, spark.createDataFrame(rows, docs.schema), folder).collect()}
    assert [got[i]["text"] for i in range(4)] == [texts[0], "key [secret] end", None, "plain"] and got[1]["n_chars"] == 16


def test_mix_keeps_all_rows(spark, corpus):
    folder, docs = corpus
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and sorted(r["doc_id"] for r in mixed.collect()) == list(range(202))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public tokenizer files")
def test_whole_run_and_nothing(spark, corpus):
    folder, docs = corpus
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in tokens if r["doc_id"] < 200} == set(range(1, 200, 2)) and all(r["token_ids"] for r in tokens if r["doc_id"] < 200)
    empty = new_run_dir(spark, "no_corpus")
    for name in ("documents", "labels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []
