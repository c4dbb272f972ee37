"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, parts: int) -> Column:
    """Fold of a document by the checksum of its id: 0 to ``parts - 1``, null without id."""
    return F.crc32(doc_id.cast("string")) % parts


def pick(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same at every run: those whose key has the smallest hash."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
