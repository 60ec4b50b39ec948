"""The text operators applied to the tables of a folder: documents, labels, embeddings and benchmark.

Each job takes ``(spark, folder)`` and returns a DataFrame.  Vocabulary files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import (bpe, decontaminate, filter_audit, licenses, line_dedup, prediction, quality, secret_scan,
                           simhash, token_counts, toxicity, vector_search)
from tickweave.llm.texts import held_out, labelled_sample, read_table

RANKS, DEFINITION = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"
QUALITY_SAMPLE, TOXICITY_SAMPLE = 3000, 1500  # labelled texts of each class that a classifier learns from, at most
QUALITY_LIMIT = 0.3
TOKEN_LIMIT = 1024


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, license_id of texts that are a whole licence, and the licences named by notices on single lines."""
    return licenses.license_scan(read_table(spark, folder, "documents"), licenses.known_digests(spark))


def encoded(spark: SparkSession, docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and the columns ``more`` with the packed token ids of each text and the bytes that they decode to."""
    ranks = bpe.rank_file(spark, vocabulary(RANKS))
    return docs.select("doc_id", *more, bpe.encode_and_decode(F.col("text"), ranks).alias("made")).select(
        "doc_id", *more, "made.*")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the token ids and of the bytes that they decode to."""
    return encoded(spark, read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth vector: query_id, rank, vec_id, score.

    Components are scaled by 256 and rounded down.  Vectors with a null, infinite or undefined component are left out.
    """
    rows = read_table(spark, folder, "embeddings").filter(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (x > float("-inf")) & (x < float("inf"))))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return vector_search.largest_products(whole.filter("vec_id % 50 = 0"), whole, 5).select(
        "query_id", "rank", "vec_id", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out (no model learns from it), score and predicted (1: toxic) of every document."""
    docs = read_table(spark, folder, "documents")
    network = toxicity.fit(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", TOXICITY_SAMPLE))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity.toxicity_score(F.col("text"), network, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text is over the limit of 1024 tokens."""
    definition = token_counts.definition_file(spark, vocabulary(DEFINITION))
    return read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), definition).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, how many credentials of each known form a text holds, a digest of their spans, and all spans."""
    def of_kind(kind: int) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long")

    return secret_scan.secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(secret_scan.joined(F.col("known")), 256).alias("base_sha256"),
        secret_scan.joined(F.concat("known", "random")).alias("spans"))


def quality_of(spark: SparkSession, docs: DataFrame, folder: str) -> Column:
    """A score for the text column, learnt from the documents that the folder has labels for."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", QUALITY_SAMPLE)
    return quality.quality_score(F.col("text"), quality.fit(sample), spark)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out (no model learns from it), score and predicted (1: good) of every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_of(spark, docs, folder).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_LIMIT).cast("int"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_lines, n_dropped and a digest of the text without the lines that other documents keep."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, the text's fingerprint in hexadecimal digits, and the least doc_id of its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, item_id, similarity and start_word of every benchmark item that a document holds."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of them and at every step."""
    return filter_audit.interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of bytes and to one of single words, learnt from nine tenths of them all."""
    return prediction.text_scores(read_table(spark, folder, "documents"))
