"""Writers for partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, part_col: str, spread_col: str,
                      mode: str = "overwrite", replace_written_only: bool = False) -> None:
    """Write ``df`` partitioned by ``part_col`` with few files per partition.

    With ``replace_written_only``, overwriting keeps the partitions that ``df`` has no rows for.

    Rows are range-partitioned on (``part_col``, ``spread_col``): each task writes a
    contiguous span of partition values, so the file count stays near the number
    of partition values, and a partition value holding a large share of the rows
    is still split across several tasks by ``spread_col``.

    The number of write tasks is the session's ``spark.sql.shuffle.partitions``,
    which a cluster sizes for its data. It is given explicitly because adaptive
    execution would otherwise merge a small shuffle into a single task, and that
    task would then create every partition folder one after another.
    """
    overwritten = "dynamic" if replace_written_only else "static"
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(tasks, part_col, spread_col)
     .write.mode(mode).option("partitionOverwriteMode", overwritten).partitionBy(part_col).parquet(path))
