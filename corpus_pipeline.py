"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept; its result is written as
Parquet to the shared folder and read again, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import bpe
from lakestar.llm.blocks import saved, unused_name
from lakestar.llm.decontamination import decontaminate
from lakestar.llm.jaccard import similar_documents
from lakestar.llm.queries import sampled, table, tokenizer_file
from lakestar.llm.secrets import redact_secrets
from lakestar.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier calls toxic; it learns from the folder's labels."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return without_toxic(docs, fit_toxicity(sampled(table(spark, sf_dir, "documents"), labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, and one of its repeated rows."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    digest = unused_name(docs, "text_digest")
    kept = docs.join(copies, "doc_id", "left_anti").withColumn(digest, F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", digest]).select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words of a benchmark item; items of fewer words remove nothing."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"), least_words=10)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a marker in place of credentials."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("secrets", hide_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
