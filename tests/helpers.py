"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def sorted_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_rows_close(got, want, rel=1e-6, abs_=1e-6):
    g, w = sorted_rows(got), sorted_rows(want)
    assert len(g) == len(w), f"{len(g)} rows != {len(w)} rows"
    for rg, rw in zip(g, w):
        assert len(rg) == len(rw)
        for x, y in zip(rg, rw):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (rg, rw)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (rg, rw)
            else:
                assert x == y, (rg, rw)
