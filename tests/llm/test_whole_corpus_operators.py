"""Collocations, repeated passages and whitening against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import collocations, repeated_passages, whitening
from statline.llm.suffix_order import order_suffixes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_collocations(rows, least, most):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i:i + k]] == a}
        rows = []
        for p, a in phrases.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(result)


@pytest.mark.parametrize("shard_symbols", [1 << 21, 600])
def test_collocations_match_brute_force(spark, monkeypatch, shard_symbols):
    rng = random.Random(3)
    text = lambda: "".join(rng.choice(["New", "york", "la", "da", "é", "x#1"]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " "]) for _ in range(60))
    rows = [(text(), rng.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", "xx"), (" .\n", "en"), ("one", "xx"), rows[0], ("la " * 3000, "fr")]
    if shard_symbols < 1000:  # many small shards, and texts longer than one
        monkeypatch.setattr(collocations, "SHARD_SYMBOLS", shard_symbols)
    docs = spark.createDataFrame([(t, lang, 1, "clash") for t, lang in rows], "text STRING, lang STRING, n INT, phrase STRING").repartition(3)
    got = sorted(map(tuple, collocations.find_collocations(docs, least=12, most=40).collect()))
    assert got == brute_collocations(rows, 12, 40) and len(got) > 60
    assert collocations.find_collocations(docs.where("false")).collect() == []


def test_order_of_suffixes():
    rng = np.random.default_rng(2)
    sequences = [rng.integers(1, 3, rng.integers(0, 40)).tolist() for _ in range(30)]
    symbols = [x for s in sequences for x in [*s, 0]]
    ends = [i for i, x in enumerate(symbols) if x == 0]
    suffixes = [(symbols[i:next(e for e in ends if e >= i) + 1], i) for i in range(len(symbols))]
    assert order_suffixes(np.array(symbols)).tolist() == [i for _, i in sorted(suffixes)]


def brute_repeats(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        spans = int((gone[1:] < gone[:-1]).sum())
        result[doc_id] = (len(raw), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, x in zip(raw, gone) if not x)).hexdigest())
    return result


@pytest.mark.parametrize("most_pieces", [4000, 2])
def test_repeated_passages_match_brute_force(spark, monkeypatch, most_pieces):
    rng = random.Random(9)
    words = ["ga", "bu", "zo", "mé", "\U0001f600", "la", "\n", "\0"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    passages = [prose(n) for n in (12, 20, 21, 60)]
    texts = [None, "", "short", "x" * 700, "ab" * 300, "x" * 99, "x" * 100]
    for _ in range(70):
        parts = [prose(rng.randrange(30)), rng.choice(passages), prose(rng.randrange(30)), rng.choice(passages)[rng.randrange(20):]]
        texts.append("".join(parts))
    texts += [texts[-1], texts[-1] + "!", "?" + texts[-1]]
    rows = list(enumerate(texts))
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", most_pieces)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id BIGINT, text STRING, place STRING, n INT").repartition(3)
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == brute_repeats(rows, 100)
    for row in found:
        assert sum(b - a for a, b in row["removed"]) == row["n_removed"]


def test_repeats_of_rows_without_ids_and_of_nothing(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(40)) * 3 + "end of it"
    rows = spark.createDataFrame([(3, text), (3, text), (None, text), (4, "no repeat")], "doc_id BIGINT, text STRING")
    got = {(r["doc_id"], r["n_removed"] == r["n_bytes"]) for r in repeated_passages.remove_repeats(rows).collect()}
    assert got == {(3, True), (None, False), (4, False)}
    assert repeated_passages.remove_repeats(rows.where("false")).collect() == []


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(700, 48)) * np.linspace(3, 1, 48)).astype(np.float32)
    odd = [(900, None), (901, []), (902, [None] * 48), (903, [float("inf")] * 48), (904, [1.0]), (905, [1e30] * 48)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame([(i, v, 1.5) for i, v in rows], "vec_id BIGINT, embedding ARRAY<FLOAT>, n DOUBLE").repartition(3)
    got = whitening.whiten(df).toPandas()
    assert len(got) == 700 * 8 and (got["n"] == 700).all() and got["identity_error"].max() < 1e-9
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 700)
    want = centred @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    have = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(have * np.sign((have * want).sum(axis=0)) - want).max() < 1e-8
    assert got.groupby("component")["explained"].first().to_numpy() == pytest.approx(values[:-9:-1] / values.sum(), rel=1e-10)
    exact = [sum((700 * v - s) ** 2 for v, s in zip(row, x.sum(axis=0).astype(int).tolist())) for row in x.astype(int).tolist()]
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert whitening.whiten(same).collect() == [] and whitening.whiten(same.where("false")).collect() == []
    line = same.select("vec_id", F.array(F.col("vec_id").cast("float"), F.lit(1.0).cast("float")).alias("embedding"))
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}
