"""URL filter: allow and block rules, and gradient-boosted trees where no rule fits.

Rules are written by hand and name a host with all its subdomains and the beginning of a
path. The URLs that they decide are labelled URLs: trees learn from them how allowed and
blocked URLs are written, and judge the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from statline.llm.samples import pick
from statline.llm.tables import read_corpus

MAX_TRAINING_URLS = 20_000
BLOCK_FROM = 0.5

#: Host and path of each rule, and its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty for a null or a string without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def fitting_rule(host: str, path: str, by_host: dict[str, list[str]]) -> str | None:
    """The longest rule that fits: its host is the URL's or a parent, its path begins the URL's."""
    best, at = None, 0
    while True:
        for start in by_host.get(host[at:], ()):
            if path.startswith(start) and (best is None or len(host) - at + len(start) > len(best)):
                best = host[at:] + start
        at = host.find(".", at) + 1
        if not at:
            return best


def rules_by_host(rules: dict[str, str]) -> dict[str, list[str]]:
    """Paths of the rules by host."""
    found: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        found.setdefault(host, []).append(slash + path)
    return found


def _entropy(text: str) -> float:
    counts = np.bincount(np.frombuffer(text.encode(errors="replace"), np.uint8)) if text else np.zeros(1)
    shares = counts[counts > 0] / max(counts.sum(), 1)
    return float(-(shares * np.log2(shares)).sum())


def suffixes(host: str, path: str) -> tuple[str, str]:
    """The last label of the host, and the first folder of the path."""
    return host.rpartition(".")[2], path.split("/")[1] if path.count("/") > 1 else ""


@dataclass(frozen=True)
class UrlModel:
    """Trees, and the share of blocked training URLs for each suffix."""

    trees: BoostedTrees
    blocked: tuple[dict[str, float], dict[str, float]]
    usual: float

    def scores(self, urls: list[str | None]) -> np.ndarray:
        """Chance that each URL is one to block."""
        return self.trees.predict(lexical_features(urls, self.blocked, self.usual))


def lexical_features(urls: list[str | None], blocked: tuple[dict[str, float], dict[str, float]], usual: float) -> np.ndarray:
    """Lengths, depth, shares of digits and hyphens, entropy, parameters and suffix statistics of URLs."""
    rows = np.zeros((len(urls), 11))
    for i, url in enumerate(urls):
        url = url or ""
        host, path = split_url(url)
        n = max(len(url), 1)
        rows[i] = (len(url), len(host), len(path), host.count("."), path.count("/"), sum(c.isdigit() for c in url) / n,
                   host.count("-"), _entropy(host), url.partition("?")[2].count("=") ,
                   *(shares.get(s, usual) for s, shares in zip(suffixes(host, path), blocked)))
    return rows


def _blocked_shares(names: list[str], is_blocked: np.ndarray, usual: float) -> dict[str, float]:
    """Share of blocked URLs for each suffix, smoothed with ten URLs of the usual share."""
    distinct, which = np.unique(np.array(names, dtype=str), return_inverse=True)
    blocked, n = np.bincount(which, is_blocked, len(distinct)), np.bincount(which, minlength=len(distinct))
    return dict(zip(distinct.tolist(), ((blocked + 10 * usual) / (n + 10)).tolist()))


def fit_url_model(urls: list[str], is_blocked: np.ndarray) -> UrlModel:
    """Learn from labelled URLs.

    While learning, the suffix statistics of each half of the URLs come from the other half, so
    that no URL's own label is in them.
    """
    usual = float(is_blocked.mean())
    names = list(zip(*(suffixes(*split_url(u)) for u in urls)))
    blocked = tuple(_blocked_shares(own, is_blocked, usual) for own in names)
    x = lexical_features(urls, blocked, usual)
    half = np.arange(len(urls)) % 2
    for k, own in enumerate(names):
        for side in (0, 1):
            other = _blocked_shares([s for s, h in zip(own, half) if h != side], is_blocked[half != side], usual)
            x[half == side, k - 2] = [other.get(s, usual) for s, h in zip(own, half) if h == side]
    return UrlModel(fit_boosted_trees(x, is_blocked), blocked, usual)


def apply_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, url, host, path, rule`` for every page; ``rule`` is null where none fits."""
    by_host = rules_by_host(rules)

    def judged(batches):
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            columns = [[h for h, _ in parts], [p for _, p in parts], [fitting_rule(h, p, by_host) for h, p in parts]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.string()) for c in columns)],
                                             names=["page_id", "url", "host", "path", "rule"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url").mapInArrow(
        judged, "page_id BIGINT, url STRING, host STRING, path STRING, rule STRING")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, most: int = MAX_TRAINING_URLS) -> DataFrame:
    """Allow or block every page by its URL: ``page_id, host, path, rule, verdict, block_score``.

    The longest fitting rule decides, else the trees do. They learn from at most ``most``
    URLs that rules decide, picked by the hash of the URL; if there are none, pages
    without a rule are allowed with score 0. A null URL, or one without ``://``, has an empty
    host and path and no rule. Other columns are ignored; repeated rows get equal results.
    """
    found = apply_rules(pages, rules)
    rows = pick(found.where("rule IS NOT NULL").select("url", "rule"), "url", most).collect()
    model = fit_url_model([r["url"] for r in rows], np.array([float(rules[r["rule"]] == "block") for r in rows])) if rows else None

    def verdicts(batches):
        for batch in batches:
            scores = model.scores(batch.column("url").to_pylist()) if model else np.zeros(batch.num_rows)
            out = [rules[r] if r is not None else "block" if s >= BLOCK_FROM else "allow"
                   for r, s in zip(batch.column("rule").to_pylist(), scores)]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["page_id", "host", "path", "rule"]).columns, pa.array(out, pa.string()), pa.array(scores)],
                names=["page_id", "host", "path", "rule", "verdict", "block_score"])

    return found.mapInArrow(verdicts, "page_id BIGINT, host STRING, path STRING, rule STRING, verdict STRING, block_score DOUBLE")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block all pages by their URLs."""
    return filter_urls(read_corpus(spark, tables_dir, "pages"))
