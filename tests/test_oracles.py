"""Queries with a SQL statement of what they compute, checked against DuckDB."""

from __future__ import annotations

import pytest

from statline.plans import (customers
                            )


def test_segment_regression_published_values(spark, sf001):
    rows = {r["segment"]: r for r in customers.segment_spend_regression(spark, sf001).collect()}
    auto = rows["AUTOMOBILE"]
    assert auto["n_customers"] == 298
    assert round(auto["slope"], 2) == 259788.58
    assert round(auto["intercept"], 2) == -123902.11
    assert round(auto["r2"], 4) == 0.753
