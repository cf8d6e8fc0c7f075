"""Benchmark decontamination: find test questions and answers inside training texts.

Every benchmark text is cut into windows of consecutive normalised words. One Aho-Corasick
automaton holds all windows, so each document is read once however many there are; only a very
large benchmark takes several automata. Matches are reported as word counts and as spans of the
original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices, filter_by_text
from paysight.llm.components import stored
from paysight.settings import new_run_folder

WINDOW_WORDS = 10
# Letters of all windows in one automaton, which takes some 40 bytes for each.
MAX_LETTERS = 8 << 20
# The same words in a text as it was written, capitals included.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Byte to byte: A-Z become a-z; ASCII characters other than letters and digits become spaces.
NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(NORMAL).split()


def benchmark_windows(
    items: Iterable[tuple], size: int = WINDOW_WORDS, max_letters: int = MAX_LETTERS
) -> Iterator[dict[str, set]]:
    """Each window, words between single spaces, with the ids of the items that hold it.

    The windows come in parts of about ``max_letters``. One that several items hold may be in
    several parts. Without windows there is one empty part.
    """
    windows: dict[str, set] = {}
    letters = 0
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            if letters >= max_letters:
                yield windows
                windows, letters = {}, 0
            window = b" ".join([b"", *words[i : i + size], b""]).decode()
            if window not in windows:
                windows[window] = set()
                letters += len(window)
            windows[window].add(item_id)
    yield windows


@lru_cache(maxsize=1)
def _automaton(windows: tuple[str, ...]):
    """One automaton for all windows, or None without any. Built once per process."""
    import ahocorasick

    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for k, window in enumerate(windows):
        automaton.add_word(window, (k, window.count(" ") - 1))
    automaton.make_automaton()
    return automaton


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _scan_for_all(docs: DataFrame, benchmark: DataFrame, scan: Callable, window_words: int, max_letters: int) -> DataFrame:
    """``scan(docs, shared, last)`` for each part of the benchmark's windows, each time on what it returned before.

    ``shared`` holds the windows of a part and their items on every executor. What all scans but
    the last return is stored, so no process holds two automata at once.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string")).distinct().toLocalIterator()
    parts = benchmark_windows(items, window_words, max_letters)
    share = lambda part: spark.sparkContext.broadcast(
        (tuple(part), [tuple(str(i) for i in ids if i is not None) for ids in part.values()])
    )
    shared, folder = share(next(parts)), None
    for n, part in enumerate(parts):
        folder = folder or new_run_folder(spark, "benchmark_text")
        docs = stored(scan(docs, shared, False), f"{folder}/part={n}")
        shared.unpersist()
        shared = share(part)
    return scan(docs, shared, True)


def _hits(text: str | None, automaton) -> tuple[int, str, list]:
    """The number of words, the words between single spaces, and the automaton's matches in them."""
    words = normal_words(text)
    line = b" ".join([b"", *words, b""]).decode()
    return len(words), line, list(automaton.iter(line)) if automaton else []


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, max_letters: int = MAX_LETTERS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, item_ids and spans.

    ``n_hit`` counts the words inside any benchmark window; ``spans`` are their merged ranges in
    the original text, in characters, end exclusive; ``item_ids`` are the items whose windows
    occur, sorted as strings. A benchmark text shorter than a window is one window. Texts that
    are null, empty or without words have no words and no hits; a benchmark item with a null id
    marks words but adds no id; repeated rows of either table change nothing for others.

    An automaton holds windows of about ``max_letters`` letters in all. A larger benchmark takes
    several automata, one after another, and gives the same result.
    """

    def found(text: str | None, runs: list, ids: list, automaton, owners) -> tuple:
        """The number of words, and the runs of hit words and items, those of earlier parts included."""
        n, line, hits = _hits(text, automaton)
        if hits:
            gaps = [i for i, c in enumerate(line) if c == " "]
            ends = [(bisect_right(gaps, end) - 1, size) for end, (_, size) in hits]
            runs = _merged([*map(tuple, runs), *((last - size, last) for last, size in ends)])
            ids = sorted({*ids, *(i for _, (k, _) in hits for i in owners[k])})
        return n, runs, ids

    def places(text: str | None, runs: list) -> list[list[int]]:
        where = [m.span() for m in WORD.finditer(text)] if runs else []
        return [[where[a][0], where[b - 1][1]] for a, b in runs]

    def scan(rows: DataFrame, shared, last: bool) -> DataFrame:
        pairs = pa.list_(pa.list_(pa.int64()))

        def scanned(batches):
            windows, owners = shared.value
            automaton = _automaton(windows)
            for batch in byte_slices(batches):
                ids, texts = batch.column("doc_id"), batch.column("text")
                before = zip(texts.to_pylist(), batch.column("runs").to_pylist(), batch.column("item_ids").to_pylist())
                counts, runs, items = zip(*(found(*row, automaton, owners) for row in before))
                items = pa.array(items, pa.list_(pa.string()))
                if not last:
                    yield pa.RecordBatch.from_arrays([ids, texts, pa.array(runs, pairs), items], ["doc_id", "text", "runs", "item_ids"])
                    continue
                hit = [sum(b - a for a, b in some) for some in runs]
                spans = pa.array(map(places, texts.to_pylist(), runs), pairs)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), items, spans],
                    ["doc_id", "n_words", "n_hit", "item_ids", "spans"],
                )

        results = "n_words long, n_hit long, item_ids array<string>, spans array<array<long>>"
        state = "text string, runs array<array<long>>, item_ids array<string>"
        return rows.mapInArrow(scanned, f"doc_id long, {results if last else state}")

    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.array().cast("array<array<long>>").alias("runs"), F.array().cast("array<string>").alias("item_ids"),
    )
    return _scan_for_all(rows, benchmark, scan, window_words, max_letters)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, max_letters: int = MAX_LETTERS,
    min_words: int = 1,
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window of ``min_words`` or more; all columns stay.

    Only items shorter than a window have windows of fewer words. An answer such as "yes" also
    occurs in clean texts, and with a higher ``min_words`` it doesn't remove them. Null and empty
    texts hold no window and stay. ``max_letters`` is as in ``find_benchmark_text``.
    """

    def scan(rows: DataFrame, shared, last: bool) -> DataFrame:
        def clean(texts: pa.Array) -> list[bool]:
            automaton = _automaton(shared.value[0])
            return [all(size < min_words for _, (_, size) in _hits(text, automaton)[2]) for text in texts.to_pylist()]

        return filter_by_text(rows, clean)

    return _scan_for_all(docs, benchmark, scan, window_words, max_letters)
