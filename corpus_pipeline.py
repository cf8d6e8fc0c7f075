"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored before the
next one reads it. All but the last return the columns of ``documents``. Nulls, empty texts and
empty tables are handled as the operators' docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import byte_bpe, credentials, decontamination, near_duplicates, quality
from paysight.llm.queries import MIN_GOOD, RANKS, quality_model, tokenizer_file
from paysight.settings import new_run_folder
from paysight.sources.tables import read_table

# Shorter benchmark texts, such as one-word answers, also occur in clean documents.
MIN_PASSAGE_WORDS = 5


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality model takes for junk."""
    return quality.select_good(docs, quality_model(spark, docs, data_dir), MIN_GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, new_run_folder(spark, "near_duplicates"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold a passage of the benchmark, of five words or more."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), min_words=MIN_PASSAGE_WORDS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` counted anew."""
    masked = credentials.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, and the text they decode to."""
    ranks = tokenizer_file(RANKS)
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return coded.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages one after the other, from ``documents`` on; returns what the last one stored."""
    folder, docs = new_run_folder(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
