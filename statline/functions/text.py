"""Normalisation of code-like text columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upper_code(c) -> Column:
    """Trimmed, upper-cased code; null stays null."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def lower_code(c) -> Column:
    """Trimmed, lower-cased code; null stays null."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c) -> Column:
    """Unicode NFC form (Arrow-batched; Spark has no built-in normaliser)."""
    return _nfc(F.col(c) if isinstance(c, str) else c)


def collapse_space(c: Column) -> Column:
    """Zero-width spaces removed, runs of (Unicode) white space collapsed to one
    space, ends trimmed; an empty result becomes null."""
    t = F.regexp_replace(c, r"\x{200B}", "")
    t = F.trim(F.regexp_replace(t, r"(?U)\s+", " "))
    return F.when(F.length(t) > 0, t)


def letter_tokens(c: Column) -> Column:
    """Array of maximal runs of Unicode letters."""
    return F.regexp_extract_all(c, F.lit(r"\p{L}+"), 0)
