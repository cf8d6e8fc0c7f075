"""Repeated passages: find runs of words that occurred earlier in the corpus, and remove them.

Every window of words is represented by the word sequence inside it with the lowest code, its
anchor. Equal windows have equal anchors, and neighbouring windows mostly share one, so a few
rows per document stand for all its windows. Blocks of windows that are equal as a whole are
settled at once: all but the earliest are repeats. Where one anchor has different blocks, at the
ends of a repeated passage, the single windows of each block's first occurrence are compared.

Rows are sorted and read as a stream, so a passage that a third of all documents share needs no
more memory than any other, and repeats within a slice of the input are settled before anything
is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices, mixed, sequence_codes, word_codes
from paysight.llm.components import stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 8

# Windows ``start`` to ``start + n - 1`` of a document; equal ``block`` codes mean equal words.
ROWS = "anchor long, block long, doc_id long, start int, n int, repeat boolean"
FOUND = "doc_id long, start int, n int, repeat boolean"


def _rows(anchor, block, doc, start, n) -> pa.RecordBatch:
    """Rows of one slice. All but the earliest of equal blocks are repeats, spread evenly."""
    order = np.lexsort((start, doc, block))
    anchor, block, doc, start, n = (x[order] for x in (anchor, block, doc, start, n))
    first = np.diff(block, prepend=~block[:1]) != 0
    lead = np.maximum.accumulate(np.where(first, np.arange(len(block)), 0))
    repeat = (doc != doc[lead]) | (start != start[lead])
    anchor = np.where(repeat, mixed(doc.view(np.uint64), start.astype(np.uint64)), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64)), pa.array(doc),
         pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(repeat)],
        ["anchor", "block", "doc_id", "start", "n", "repeat"],
    )


def _blocks(codes: np.ndarray, starts: np.ndarray, docs: np.ndarray, size: int, anchor: int) -> pa.RecordBatch | None:
    """The windows of all texts of a slice, in blocks of neighbours with one anchor."""
    sizes = np.maximum(np.diff(starts) - size + 1, 0)
    if not sizes.any():
        return None
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(starts[:-1], sizes) + within
    grams, windows = sequence_codes(codes, anchor), sequence_codes(codes, size)
    lowest = (np.arange(len(windows)) + sliding_window_view(grams, size - anchor + 1).argmin(1))[at]
    lead = np.flatnonzero((np.diff(lowest, prepend=-1) != 0) | (within == 0))
    n = np.diff([*lead, len(at)])
    ends = mixed(windows[at[lead]], windows[at[lead + n - 1]])
    return _rows(grams[lowest[lead]], mixed(ends, n.astype(np.uint64)), np.repeat(docs, sizes)[lead], within[lead], n)


def settle(batches):
    """Of rows sorted by anchor, block, doc_id and start: repeats, and blocks still to compare.

    A block's first row is to be compared (``repeat`` is false) if its anchor has another block.
    """
    open_row, waiting = None, False  # the current block's first row, and whether it may be due
    for batch in batches:
        done = batch.filter(batch.column("repeat"))
        if done.num_rows:
            yield done.select(["doc_id", "start", "n", "repeat"])
        batch = batch.filter(pc.invert(batch.column("repeat")))
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("anchor", "block", "doc_id", "start", "n")])
        if open_row is not None:
            rows = np.concatenate([open_row[:, None], rows], 1)
        anchor, block, doc, start, n = rows
        first = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(block) != 0)])
        lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        repeat = (doc != doc[lead]) | (start != start[lead])
        heads = np.flatnonzero(first)
        same = np.diff(anchor[heads]) == 0
        due = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        if open_row is not None and not waiting:
            due[0] = False
        pick = np.sort(np.concatenate([heads[due], np.flatnonzero(repeat)]))
        # The last block's first row stays; it is due later only if it wasn't now.
        waiting = not due[-1] and (len(heads) > 1 or open_row is None or waiting)
        open_row = rows[:, heads[-1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[pick]), pa.array(start[pick], pa.int32()), pa.array(n[pick], pa.int32()), pa.array(repeat[pick])],
            ["doc_id", "start", "n", "repeat"],
        )


def _settled(rows: DataFrame) -> DataFrame:
    return rows.repartition("anchor").sortWithinPartitions("anchor", "block", "doc_id", "start").mapInArrow(settle, FOUND)


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def _runs(column: pa.Array) -> list[np.ndarray]:
    """Each document's runs as rows of start and n."""
    runs = column.flatten()
    pairs = np.stack([runs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)], 1).astype(np.int64)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    return np.split(pairs, ends[:-1]) if len(ends) else []


def remove_repeats(docs: DataFrame, folder: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and text.

    Words are runs of characters other than ASCII white space. Removed is every word inside a
    window of ``window_words`` words that also starts earlier: in a document with a smaller
    doc_id, or before it in the same one. ``text`` holds the words that are left, joined by
    single spaces. A null or empty text has no words, and shorter texts than a window stay whole.
    Repeated rows count as one document; a row without a doc_id keeps all its words; other
    columns are ignored. Intermediate rows are stored below ``folder``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = texts.where("doc_id IS NOT NULL")

    def cut(batches):
        for batch in byte_slices(batches):
            codes, starts = word_codes(batch.column("text"))
            rows = _blocks(codes, starts, batch.column("doc_id").to_numpy(), window_words, min(ANCHOR_WORDS, window_words))
            if rows is not None:
                yield rows

    def single(batches):
        for batch in byte_slices(batches):
            codes, starts = word_codes(batch.column("text"))
            windows, runs = sequence_codes(codes, window_words), _runs(batch.column("runs"))
            pairs = np.concatenate(runs)
            doc = np.repeat(batch.column("doc_id").to_numpy(), [len(r) for r in runs])
            base = np.repeat(starts[:-1], [len(r) for r in runs])
            n = pairs[:, 1]
            start = np.repeat(pairs[:, 0], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            code = windows[np.repeat(base, n) + start]
            yield _rows(code, code, np.repeat(doc, n), start, np.ones(len(code), np.int64))

    def removed(batches):
        for batch in byte_slices(batches):
            out = []
            for text, runs in zip(pc.fill_null(batch.column("text"), "").to_pylist(), _runs(batch.column("runs"))):
                words = text.encode().split()
                kept = words
                if len(runs):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, runs[:, 0], 1)
                    np.add.at(edges, runs.sum(1) + window_words - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    found = stored(_settled(known.mapInArrow(cut, ROWS)), f"{folder}/blocks")
    open_blocks = known.join(_by_document(found.where("NOT repeat")), "doc_id")
    singles = _settled(open_blocks.mapInArrow(single, ROWS))
    repeats = _by_document(found.where("repeat").union(singles.where("repeat")))
    return texts.join(repeats, "doc_id", "left").mapInArrow(removed, "doc_id long, n_words long, n_removed long, text string")
