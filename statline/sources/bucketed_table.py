"""A stored table in versions that share what didn't change.

Rows are dealt to buckets by a hash of their key. A change writes only the buckets that it touches,
and a version is a list of bucket folders, its own and older ones. So versions are cheap to keep,
and removing one deletes only the folders that no kept version lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import delete_folder
from statline.sources.marks import read_marks, set_mark


class BucketedTable:
    """Versions 1, 2 ... of a table with columns ``schema``, keyed by ``key``, in the folder ``root``.

    A version counts once all its folders are written and it is marked as committed. Removal
    deletes only what this object has written; folders of other runs are left to the
    storage's retention rules.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, buckets: int = 16):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets
        self.written: set[str] = set()

    def versions(self) -> list[int]:
        """All versions that can be read, oldest first."""
        removed = set(read_marks(self.spark, f"{self.root}/removed"))
        return sorted(int(v) for v in read_marks(self.spark, f"{self.root}/committed") if v not in removed)

    def folders(self, version: int) -> dict[int, str]:
        """The folder of each bucket in a version."""
        return {int(name.split("-")[0]): f"data/v={name.split('-')[1]}/bucket={name.split('-')[0]}"
                for name in read_marks(self.spark, f"{self.root}/folders/{version}")}

    def read(self, version: int, buckets: list[int] | None = None) -> DataFrame:
        paths = [f"{self.root}/{path}" for b, path in sorted(self.folders(version).items()) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def change(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> int:
        """Commit a new version of the buckets that ``rows`` touch; returns its number.

        ``merge`` gets the stored rows of these buckets together with ``rows`` and gives what is
        stored from now on. It may group by the key without moving rows again: they are dealt by
        the hash that also numbers the buckets, so each task has one bucket and writes it.
        """
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets))
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        made = [int(v) for v in read_marks(self.spark, f"{self.root}/committed")]
        last, version = max(self.versions(), default=None), max(made, default=0) + 1
        before = self.folders(last) if last else {}
        stored = self.read(last, touched) if last else self.spark.createDataFrame([], self.schema)
        dealt = stored.unionByName(rows).repartition(self.buckets, self.key)
        merge(dealt).withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/data/v={version}")
        new = {int(name[7:]): f"data/v={version}/{name}" for name in read_marks(self.spark, f"{self.root}/data/v={version}") if name.startswith("bucket=")}
        self.written |= set(new.values())
        for b, path in ({b: path for b, path in before.items() if b not in touched} | new).items():
            set_mark(self.spark, f"{self.root}/folders/{version}", f"{b}-{path.split('/')[1][2:]}")
        set_mark(self.spark, f"{self.root}/committed", str(version))
        return version

    def remove_old(self, keep: int) -> list[str]:
        """Keep the newest ``keep`` versions and delete the folders that none of them uses; returns those.

        Versions are given up before any file goes. So what can be read is whole at every moment,
        and after a stop the next call deletes the rest.
        """
        versions = self.versions()
        for version in versions[:-keep]:
            set_mark(self.spark, f"{self.root}/removed", str(version))
        used = {path for version in versions[-keep:] for path in self.folders(version).values()}
        gone = sorted(self.written - used)
        for path in gone:
            delete_folder(self.spark, f"{self.root}/{path}")
            self.written.discard(path)
        return gone
