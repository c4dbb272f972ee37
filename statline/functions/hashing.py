"""Deterministic hashing for splits, samples and pseudonyms."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def md5_unit(seed: int | str, key) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the seed and the key, so any partitioning or ordering of
    the rows gives the same value.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / _TWO_POW_32


def hmac_sha256_hex(value, key: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of the UTF-8 text under a UTF-8 key (RFC 2104).

    A vectorised function holds the key, so neither the key nor anything that it could
    be worked out from is a literal of the query plan, which event logs keep.
    """
    @F.pandas_udf("string")
    def keyed_hash(values: pd.Series) -> pd.Series:
        start = hmac.new(key.encode(), digestmod="sha256")

        def digest(text: str | None) -> str | None:
            if text is None:
                return None
            own = start.copy()
            own.update(text.encode())
            return own.hexdigest()

        return values.map(digest)

    return keyed_hash(F.col(value) if isinstance(value, str) else value)
