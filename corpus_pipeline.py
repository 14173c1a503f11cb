"""From raw documents to token ids: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm import bpe_words, mixing, near_duplicates, repeated_windows, toxicity
from readerpulse.llm.jobs import tokenizer_file
from readerpulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest document of each group that shares 80 % of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, size=5, percent=80)
    gone = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(mixing.within(gone), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 50-word passages of earlier documents; texts with nothing to remove stay as they are."""
    found = repeated_windows.remove_repeats(docs, size=50)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    found = found.where("n_removed = 0 OR n_removed < n_words").withColumn("text", text)
    return found.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources repeated up to 1.5 times on average, with its ``slot`` in the mixture."""
    return mixing.mix_sources(docs, max_repeats=1.5).select(*docs.columns, "slot")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, in the order of the mixture: partition by partition, and so file by file once written."""
    found = bpe_words.encode(docs.select("doc_id", "source", "slot", "text"), tokenizer_file("word_bpe_49k.json"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slots are even from 0 to 1, so they give the partition without a first run that samples them.
    found = found.repartitionById(count, F.floor(F.col("slot") * count).cast("int"))
    return found.sortWithinPartitions("slot", F.xxhash64("doc_id")).drop("slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
