"""Helpers for computing on whole texts with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters tab to carriage return.
SPACES = r"\x20\x09-\x0D"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def word_array(text: Column) -> Column:
    """The words of a text: runs of characters that aren't white space."""
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
