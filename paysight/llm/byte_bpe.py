"""Byte-level BPE: encode texts to token ids and decode ids to the same bytes.

A long text is cut into overlapping chunks that tasks split into pre-tokens side by side. Two
neighbours start their matches at different places but soon agree on a boundary within the
overlap; from there on their pre-tokens are the same. The text is stitched at that boundary
and the pieces are encoded on their own. Chunks that never agree, as in a very long run of one
character class, are joined and encoded as one piece. Decoding concatenates each token's bytes.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices

# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# The pattern looks at most this far past a boundary to set it.
LOOKAHEAD = 4


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


def boundaries(text: str) -> list[int]:
    """Ends of pre-tokens that don't end in white space.

    A text cut there gives the same pre-tokens on both sides as it does uncut.
    """
    import regex

    return [m.end() for m in regex.finditer(PATTERN, text) if not m[0][-1].isspace()]


def _stitched(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """The long texts as pieces (row, doc_id, piece, text) that can be encoded on their own."""

    def split(batches):
        for batch in byte_slices(batches):
            heads, tails = [], []
            for k, text in zip(batch.column("chunk").to_pylist(), batch.column("text").to_pylist()):
                ends = np.array(boundaries(text), np.int64)
                ends = ends[ends <= len(text) - LOOKAHEAD]
                heads.append(k * chunk + ends[ends <= overlap])
                tails.append(k * chunk + ends[ends >= chunk])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], [*batch.schema.names, "head", "tail"]
            )

    order = Window.partitionBy("row").orderBy("chunk")
    chunks = long.select(
        "row", "doc_id", "text",
        F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("chunk"),
    ).select("row", "doc_id", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    return (
        chunks.repartition("row", "chunk")
        .mapInArrow(split, "row long, doc_id long, chunk int, text string, head array<long>, tail array<long>")
        .withColumn("cut", F.array_min(F.array_intersect("tail", F.lead("head").over(order))))
        .withColumn("last_cut", F.lag("cut").over(order))
        .withColumn("piece", F.count("last_cut").over(order))
        .withColumn("start", F.coalesce("last_cut", F.col("chunk") * F.lit(chunk)))
        .withColumn("end", F.coalesce("cut", (F.col("chunk") + 1) * F.lit(chunk)))
        .withColumn("text", F.substring("text", (F.col("start") - F.col("chunk") * chunk + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")))
        .groupBy("row", "doc_id", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
        .select("row", "doc_id", "piece", F.array_join("parts.text", "").alias("text"))
    )


def encode(docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per row of ``docs``: doc_id and ids, the token ids as little-endian 32-bit integers.

    Strings that look like special tokens are ordinary text. A null or empty text has empty
    ids; repeated rows are encoded each; other columns of ``docs`` are ignored.
    ``ranks_path`` must exist on every executor.
    """

    def encoded(batches):
        encoding = _encoding(ranks_path)
        for batch in byte_slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [np.array(encoding.encode_ordinary(text), "<u4").tobytes() for text in texts]
            yield batch.drop_columns(["text"]).append_column("ids", pa.array(ids, pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = texts.where(~is_long).mapInArrow(encoded, "doc_id long, ids binary")
    pieces = _stitched(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), chunk_chars, overlap_chars)
    long = (
        pieces.mapInArrow(encoded, "row long, doc_id long, piece long, ids binary")
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("ids")))).alias("pieces"))
        .select("doc_id", F.unhex(F.array_join("pieces.ids", "")).alias("ids"))
    )
    return short.union(long)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids of ``encode`` stand for. Null ids give null."""

    def joined(batches):
        tokens = _token_bytes(ranks_path)
        for batch in byte_slices(batches, "ids"):
            texts = [
                None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(joined, "doc_id long, ids binary, decoded binary")
