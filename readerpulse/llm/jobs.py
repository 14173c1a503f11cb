"""Corpus jobs over one data folder; each takes (spark, data_dir) and reads its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm import (bpe_words, graph_search, mixing, near_duplicates, page_text, repeated_windows, suffix_repeats,
                              token_counts, toxicity)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=512)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-BPE ids and of the text decoded from them."""
    file = tokenizer_file("word_bpe_49k.json")
    docs = documents(spark, data_dir).select("doc_id", "text")
    return bpe_words.encode(docs, file, then=bpe_words.decoder(file, digest=True)).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in 50-word passages of an earlier document, and a digest of the rest."""
    found = repeated_windows.remove_repeats(documents(spark, data_dir).select("doc_id", "text"), size=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share at least 80 % of their two-word shingles, and whether it is the one kept."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir), size=2, percent=80)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pass reads each document, and its place in the mixture, when no source is read over 1.5 times."""
    return mixing.mix_sources(documents(spark, data_dir), max_repeats=1.5).select("doc_id", "source", "pass", "slot")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return graph_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many lie in 50-byte strings of an earlier document, and a digest of the rest."""
    found = suffix_repeats.remove_repeated_bytes(documents(spark, data_dir).select("doc_id", "text"), size=50)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without its site's template."""
    return page_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
