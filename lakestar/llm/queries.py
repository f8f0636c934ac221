"""Runnable corpus jobs: each takes (spark, folder) and returns a DataFrame over the folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import bpe
from lakestar.llm.decontamination import contamination
from lakestar.llm.jaccard import similar_documents
from lakestar.llm.likelihood import fit_language_model, score_texts
from lakestar.llm.quality import fit_quality, score_quality
from lakestar.llm.ranking import build_index, rank_documents
from lakestar.llm.repeats import remove_repeats
from lakestar.llm.search import nearest_codes, sign_code
from lakestar.llm.secrets import find_secrets
from lakestar.llm.sequences import in_order, read_documents, write_sequences
from lakestar.llm.toxicity import fit_toxicity, score_toxicity
from lakestar.llm.whitening import fit_whitening, whiten
from lakestar.sources.lake import lake_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in a ten-word passage of a benchmark item."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of credentials in its text."""
    return find_secrets(table(spark, folder, "documents"))


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens: how many, and digests of their ids and of the text that they decode to."""
    return bpe.digests(bpe.encode(table(spark, folder, "documents"), tokenizer_file()))


#: Labelled or unlabelled rows that a classifier is fitted on at most.
SAMPLE_ROWS = 20_000


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a row, from its id's text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def sampled(docs: DataFrame, ids: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents of at most ``rows`` rows of ``ids``, chosen by a hash of doc_id, with the columns of ``ids``."""
    chosen = ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of one fold in five are held out of training."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(docs, fit_toxicity(sampled(docs, labels)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from good documents and unlabelled ones; one fold in four is held out."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 4) == 2
    good = table(spark, folder, "labels").where(~held_out & (F.col("quality") == 1)).select("doc_id").distinct()
    unlabelled = docs.where(~held_out).select("doc_id").distinct()
    scores = score_quality(docs, fit_quality(sampled(docs, good), sampled(docs, unlabelled)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one fold in five is held out of the counts."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 1
    model = fit_language_model(docs.where(F.coalesce(~held_out, F.lit(True))), tokenizer_file())
    return score_texts(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and the group of near copies that it belongs to."""
    return similar_documents(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur anywhere else: counts, and a digest of what is left."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest codes of every hundredth embedding, among all embeddings."""
    points = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(points, points.where("id % 100 = 0"))


#: Token id that closes every document in files of sequences.
END_ID = 2


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to files of equal-length sequences, and describe each document as the files hold it."""
    target = lake_root(spark, "sequences")
    write_sequences(in_order(table(spark, folder, "documents")), target, tokenizer_file(), END_ID)
    return read_documents(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first 16 principal components, scaled to unit variance.

    Entries are first rounded down to 64ths and moved to positive whole numbers, so that sums are
    exact.  Rows with a missing or infinite entry are left out, and so are those with one beyond 2^40.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**40, F.lit(False)))
    points = table(spark, folder, "embeddings").where(usable)
    points = points.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    model = fit_whitening(points)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    explained = F.element_at(shares, F.col("component"))
    rows = whiten(points, model)
    return rows.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return rank_documents(build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
