"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.sources.tables import table_path

#: Column types of the input tables, in file order.
SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the text tables with its declared columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
