"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before has
kept, and returns the columns of ``documents``; the last one returns token ids. Between
stages the result is a Parquet table in the cluster's shared folder, so a lost executor never
costs more than its running tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.mixing import in_mix_order, mix_sources, tempered_weights
from statline.llm.near_duplicates import near_duplicate_groups
from statline.llm.quality_model import quality_model_for, score_quality
from statline.llm.secrets import masked_text, scan_secrets
from statline.llm.sentence_pieces import encode_pieces
from statline.llm.tables import read_corpus
from statline.llm.token_files import tokenizer_file
from statline.session import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects.

    A null text is judged like an empty one, repeated rows alike. Without labels all stay.
    """
    return score_quality(docs, quality_model_for(spark, sf_dir)).where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Of rows with one doc_id and text one stays. Texts without words and rows without doc_id stay.
    """
    dropped = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    docs_left = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs_left.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = docs_left.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay, and those without a finding as they are.

    A null text stays null, and repeated rows are masked alike.
    """
    masked = masked_text(F.col("text"), F.col("found"))
    return (docs.join(scan_secrets(docs), "doc_id", "left")
            .withColumn("text", F.when(F.col("found").isNull(), F.col("text")).otherwise(masked))
            .withColumn("n_chars", F.when(F.col("found").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint")))
            .select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in an order that holds the sources to their target weights.

    Rows without a source are a source of their own. Every row stays, repeated ones too.
    """
    return in_mix_order(mix_sources(docs, tempered_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their place in the mix: file and row of the stage before.

    Documents that don't come straight from files have no place. A null text has no ids.
    """
    place = {"shard": F.col("_metadata.file_name"), "row_in_shard": F.col("_metadata.row_index")}
    try:
        placed = docs.select("doc_id", "source", "text", *(column.alias(name) for name, column in place.items()))
    except AnalysisException:
        placed = docs.select("doc_id", "source", "text", F.lit(None).cast("string").alias("shard"), F.lit(None).cast("bigint").alias("row_in_shard"))
    return encode_pieces(placed, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
