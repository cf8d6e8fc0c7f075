"""Near duplicates: documents whose sets of word shingles overlap by 80% or more.

A set's shingles fall into parts by their codes, and each part keeps the exclusive or of its
codes: a parity sketch. One shingle more or less changes one part, so two sketches differ in
at most as many parts as the sets differ in shingles. A set with more filled parts than that
agrees with each similar set in the others, and a join on equal parts finds them. The rare set
whose shingles fill fewer parts is joined on each of its shingles as well, so no link is missed.

Texts with a common passage agree in a few parts by chance. A set that agrees with others in
fewer parts than it must with a similar one is dropped, and the rest are joined on their rarest
parts only. The groups that remain are verified shingle by shingle.

Equal sets count as one from the start. Inside a group only links that join two components are
kept, and a group too large for one task is compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices, limit_batches, sequence_codes, word_codes
from paysight.llm.components import components, stored
from paysight.settings import broadcast_if_small

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_SHINGLES = 4_000_000
SHINGLE_KIND = 2
# Text cut into shingles at once; its words take some twenty times as much.
SHINGLED_BYTES = 1 << 20
# Parts that two sets at the limit have equal on average, at least.
EQUAL_PARTS = 12


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct codes of each text's word shingles.

    A text with fewer words than ``size`` has one shingle, the whole of it; one without words
    has none.
    """
    codes, starts = word_codes(texts, lower=True)
    runs, out = sequence_codes(codes, size), []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(sequence_codes(codes[a:b], int(b - a)) if b > a else codes[:0])
    return out


def size_band(n: int, percent: int) -> int:
    """Sizes in bands twice as wide as linked sets can be apart, so most have all their links in one."""
    return int(np.log(n) / np.log(100 / percent) / 2 + 1e-9)


def band_top(band: int, percent: int) -> float:
    """The size at which a band ends."""
    return (100 / percent) ** (2 * band + 2)


def most_apart(n: int, band: int, percent: int) -> int:
    """The most shingles in which a set of ``n`` differs from a linked one up to the top of a band."""
    other = min(n * 100 / percent, band_top(band, percent))
    return int((n + other) * (100 - percent) / (100 + percent) + 1e-6)


@lru_cache(maxsize=None)
def band_parts(band: int, percent: int) -> int:
    """Number of parts for sets up to the top of a band.

    An eighth more than linked sets can differ in, so that enough parts are filled although some
    stay empty. Small sets need more, as most of their parts are empty.
    """
    top = band_top(band, percent)
    apart, common = 2 * top * (100 - percent) / (100 + percent), 2 * top * percent / (100 + percent)
    n = int(apart * 9 / 8) + 2
    while n < 4 * top and n * np.exp(-apart / n) * (1 - np.exp(-common / n)) < EQUAL_PARTS:
        n += max(1, n // 16)
    return n


def sketch_keys(codes: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Keys of a set, and how many keys of each kind it has in common with any linked set, at least.

    There is a key for every filled part, in each size band that a linked set of the same or a
    larger size can lie in. Where that promises no common key, the shingles are keys too. The two
    lowest bits tell a key's kind: 0 or 1 for parts of an even or odd band, 2 for shingles.
    """
    keys, least = [], [1, 1, 1]
    for band in sorted({size_band(len(codes), percent), size_band(len(codes) * 100 // percent, percent)}):
        parts, apart = band_parts(band, percent), most_apart(len(codes), band, percent)
        part = ((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        filled = np.bitwise_xor.reduceat(codes, starts) + np.uint64(band * 0x9E3779B97F4A7C15 % 2**64) + part[starts]
        keys.append(filled & ~np.uint64(3) | np.uint64(band % 2))
        least[band % 2] = max(1, len(starts) - apart)
        if len(starts) <= apart:
            keys.append(codes & ~np.uint64(3) | np.uint64(SHINGLE_KIND))
    return np.unique(np.concatenate(keys)), least


def linked_sets(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set, the position of a set that stands for its component of links.

    Two linked sets share one of their rarest elements, so only sets that meet in an index of
    those are compared, and only while their components differ.
    """
    root = np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(s) for s in sets])
    members = [flat[b - len(s) : b] for s, b in zip(sets, ends)]
    index: dict[int, list[int]] = {}
    here = np.zeros(len(counts), bool)
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        own = members[i]
        rare = own[np.argsort(counts[own], kind="stable")[: len(own) - -(-len(own) * percent // 100) + 1]]
        rare = rare[counts[rare] > 1].tolist()
        here[own] = True
        tried: set[int] = set()
        for element in rare:
            for j in index.get(element, ()):
                if j in tried or top(i) == top(j):
                    continue
                tried.add(j)
                both = int(np.count_nonzero(here[members[j]]))
                if 100 * both >= percent * (len(own) + len(members[j]) - both):
                    root[top(i)] = top(j)
            index.setdefault(element, []).append(i)
        here[own] = False
    return np.array([top(i) for i in range(len(sets))])


def set_id(codes: np.ndarray) -> int:
    """A 64-bit name for a set of shingles; equal sets share it."""
    return int.from_bytes(blake2b(codes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _repeated_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node: one for each node of the keys that several nodes have."""
    held, shared = None, False
    for batch in (*batches, None):
        if batch is None or batch.num_rows:
            rows = np.stack([c.to_numpy() for c in batch.columns]) if batch else np.zeros((2, 0), np.int64)
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            if not rows.size:
                continue
            rows = rows[:, np.concatenate([[True], (np.diff(rows) != 0).any(0)])]
            again = np.diff(rows[0]) == 0
            take = np.concatenate([[shared], again]) | np.concatenate([again, [False]])
            # The last row waits for the next one.
            held, shared = (rows[:, -1:], bool(take[-1])) if batch else (None, False)
            done = take[:-1] if batch else take
            found = rows[:, : len(done)][:, done]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["key", "node"])


def _candidates(sketches: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Edges that connect any two sets that can be linked: each set with the first one of its rarest keys.

    Let a set share ``c`` keys of a kind with others, and ``common`` of them with any linked set,
    at least. In one order for all sets, the first key that two linked sets share is then among
    the first ``c - common + 1`` of both. Rare keys come first, so the many sets that share a frequent one
    rarely meet there.
    """
    keys = sketches.select(F.explode("keys").alias("key"), "node")
    shared = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_repeated_keys, "key long, node long")
    shared = stored(shared, f"{folder}/shared")
    counts = shared.groupBy("key").agg(F.count("*").alias("sets"))
    kind = F.col("key").bitwiseAND(3)
    own = Window.partitionBy("node", kind)
    chosen = (
        shared.join(counts, "key").join(classes.select("node", "common"), "node")
        .withColumn("place", F.row_number().over(own.orderBy("sets", "key")))
        .withColumn("c", F.count("*").over(own))
        .where(F.col("place") <= F.col("c") - F.get("common", kind.cast("int")) + 1)
        .select("key", "node")
    )
    chosen = stored(chosen, f"{folder}/chosen")
    hubs = chosen.groupBy("key").agg(F.min("node").alias("hub"))
    return chosen.join(hubs, "key").where("node != hub").select("node", "hub")


def near_duplicates(docs: DataFrame, folder: str, percent: int = MIN_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    Documents link when their shingle sets have ``percent`` of all their shingles in common.
    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A
    null or empty text has no shingles and links with nothing; repeated rows get equal results;
    other columns are ignored. Intermediate tables are stored below ``folder``.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sketched(batches):
        seen = set()
        for batch in byte_slices(batches, limit=SHINGLED_BYTES):
            nodes, sizes, keys, common = [], [], [], []
            for codes in shingle_sets(batch.column("text")):
                node, found = set_id(codes), (None, None)
                if len(codes) and node not in seen:
                    seen.add(node)
                    found = sketch_keys(codes, percent)
                nodes.append(node if len(codes) else None)
                sizes.append(len(codes))
                keys.append(None if found[0] is None else found[0].view(np.int64))
                common.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(common, pa.list_(pa.int32()))],
                ["doc_id", "node", "n", "keys", "common"],
            )

    def verified(table: pa.Table) -> pa.Table:
        sets, nodes = [], []
        for batch in byte_slices(table.to_batches(), limit=SHINGLED_BYTES):
            for node, codes in zip(batch.column("node").to_pylist(), shingle_sets(batch.column("text"))):
                if set_id(codes) == node:  # rows that share a doc_id can have other texts
                    sets.append(codes)
                    nodes.append(node)
        nodes, first = np.unique(np.array(nodes, np.int64), return_index=True)
        return pa.table({"node": nodes, "other": nodes[linked_sets([sets[i] for i in first], percent)]})

    schema = "doc_id long, node long, n long, keys array<long>, common array<int>"
    sketches = stored(texts.mapInArrow(sketched, schema), f"{folder}/sketches")
    classes = stored(
        sketches.where("node IS NOT NULL").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.max("common").alias("common")),
        f"{folder}/classes",
    )
    groups = components(_candidates(sketches, classes, folder), f"{folder}/groups").withColumnRenamed("component", "group")
    grouped = classes.join(groups, "node")
    blocks = grouped.groupBy("group").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
    )
    dealt = broadcast_if_small(grouped.join(blocks, "group").select("doc_id", "node", "group", F.explode(others).alias("pair")))
    links = (
        texts.join(dealt, "doc_id").select("node", "group", "pair", "text")
        .groupBy("group", "pair").applyInArrow(verified, "node long, other long")
    )
    linked = components(links, f"{folder}/links").join(classes.select("node", "doc_id"), "node")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("least"))
    found = classes.join(linked.join(least, "component").select("node", "least"), "node", "left")
    return (
        sketches.select("doc_id", "n", "node")
        .join(found.select("node", F.coalesce("least", "doc_id").alias("component_id")), "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, folder: str, percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their component; all columns stay.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    kept = near_duplicates(docs, folder, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL"))
