"""Marks of finished steps: empty files whose names say what is done.

A mark appears at once and whole, and setting one takes no Spark job. A job writes its rows
first and then the mark; readers go by the marks, so rows of a stopped step never count.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def set_mark(spark: SparkSession, folder: str, name: str) -> None:
    path, files = _folder(spark, f"{folder}/{name}")
    files.create(path, True).close()


def read_marks(spark: SparkSession, folder: str) -> list[str]:
    """The names of all marks, sorted."""
    path, files = _folder(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []
