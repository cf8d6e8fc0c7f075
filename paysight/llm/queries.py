"""The operators applied to the stored tables of a data folder.

Each function takes ``(spark, data_dir)``, works on its whole table and returns one row per
document (or per query and rank). Vocabulary files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import (
    byte_bpe, credentials, decontamination, hard_negatives, importance, mixing, near_duplicates, passages, quality, token_counts, token_files, toxicity, vector_search,
)
from paysight.llm.numbering import numbered
from paysight.settings import new_run_folder
from paysight.sources.tables import read_table

ID_TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
# Ratings tell junk from good text well; at this probability hardly any good text is lost.
MIN_GOOD = 0.3
MIN_TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of the benchmark, and of how many items."""
    found = decontamination.find_benchmark_text(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.whole_numbers().alias("vector"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, new_run_folder(spark, "nearest_vectors"), k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of secrets of each strong kind and where all spans lie."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in credentials.STRONG),
        F.sha2(credentials.spans_text(F.concat(*credentials.STRONG)), 256).alias("base_sha256"),
        credentials.spans_text(F.concat(*credentials.KINDS)).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and describe what the files hold."""
    path = new_run_folder(spark, "token_ids")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file(ID_TOKENIZER), END_ID
    )
    return token_files.token_offsets(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(ID_TOKENIZER), limit=512)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both."""
    ranks = tokenizer_file(RANKS)
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.OrdinalModel | None:
    """Fitted on the documents of ``docs`` that ``labels`` grades."""
    ratings = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("grade"))
    return quality.train_quality(docs, ratings)


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability that it is good, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    rated = quality.rate_quality(docs, quality_model(spark, docs, data_dir))
    return rated.withColumn("keep", F.coalesce(F.col("p_good") >= MIN_GOOD, F.lit(True)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A third of them, by a checksum of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_TOXIC).cast("int").alias("predicted"), "spans"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occurred before."""
    folder = new_run_folder(spark, "passages")
    found = passages.remove_repeats(read_table(spark, data_dir, "documents"), folder)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), new_run_folder(spark, "near_duplicates"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of every document; sources weigh 1, 2, 3 in turn, by name."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_folder(spark, "mix")
    sources = numbered(docs.select(F.col("source").cast("string")).distinct(), [F.asc_nulls_last("source")], "place", folder)
    weights = sources.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))
    return mixing.plan_mix(docs, weights, folder).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark, and the scores of all."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return importance.score_likeness(docs, target, new_run_folder(spark, "importance")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def hard_negative_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50; a seventh of the labels is changed first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    items = read_table(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), vector_search.whole_numbers().alias("vector"))
    return hard_negatives.mine_hard_negatives(items, F.col("vec_id") % 50 == 0, new_run_folder(spark, "hard_negatives"))
