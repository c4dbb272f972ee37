"""Running user Python functions on Spark, vectorised through Arrow.

* :func:`apply_batches` -- a row-independent function over pandas batches
  (``mapInPandas``); no shuffle, and the result cannot depend on batch borders
  because the function sees each row independently.
* :func:`apply_groups_split` -- a per-group function written as two steps, a
  *partial* step that summarises the rows of each group within one batch and a
  *combine* step that merges the summaries of each group. The partial step runs
  in every task before the shuffle (like a map-side combine), so a group holding
  a third of all rows is processed by many tasks, and the combine step only sees
  one small summary per group and batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; ``fn`` must be row-independent."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_groups_split(df: DataFrame, by: list[str],
                       partial: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str,
                       combine: Callable[[pd.DataFrame], pd.DataFrame], result_schema: str,
                       buckets: int | None = None) -> DataFrame:
    """Run a decomposable per-group function over ``by`` groups of any size.

    ``partial(pdf)`` gets one Arrow batch holding rows of many groups and returns
    one summary row per group present (with the ``by`` columns) -- typically a
    vectorised ``groupby``. It runs map-side in every task, before any shuffle, so
    a group holding a third of all rows is summarised by all tasks in parallel.
    ``combine(pdf)`` gets all summary rows of a set of groups (one row per group
    and batch) and returns one result row per group, again vectorised; summaries
    are shuffled into ``buckets`` hash buckets of the group key so each Python
    call handles many small groups at once. By default there are 16 for each of the
    session's shuffle partitions, which a cluster sizes for its data.
    """
    buckets = buckets or 16 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run_partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield partial(pdf)

    partials = df.mapInPandas(run_partial, partial_schema)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in by]), F.lit(buckets))
    cols = partials.columns

    def run_combine(pdf: pd.DataFrame) -> pd.DataFrame:
        return combine(pdf[cols])

    return partials.groupBy(bucket.alias("_bucket")).applyInPandas(run_combine, result_schema)
