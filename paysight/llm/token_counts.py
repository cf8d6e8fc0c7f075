"""Token counts: how many tokens a tokenizer makes of each text, without keeping the tokens.

Texts are cut at boundaries where no token can reach across, and a piece that was seen
before is looked up instead of encoded. New pieces go to the tokenizer in batches of about
equal bytes, so one long text neither stalls a batch nor fills the memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.batches import by_bytes, byte_slices

BATCH_BYTES = 1 << 18
KNOWN_PIECES = 1_200_000
KNOWN_CHARS = 64
# A space behind a visible character: no token reaches across its front.
SAFE_CUT = re.compile(r"(?<=\S) ")


def can_split(tokenizer_path: str) -> bool:
    """Whether texts may be cut between a visible character and a space without changing tokens.

    True for byte-level tokenizers that neither rewrite the text nor add a space in front of
    it, and whose added tokens hold no white space and take none from their surroundings.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    pre = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
            for t in spec.get("added_tokens", [])
        )
    )


def safe_pieces(text: str, size: int) -> list[str]:
    """The text in pieces of about ``size`` characters, cut only where no token reaches across."""
    pieces, start = [], 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]] if pieces else [text]


class PieceEncoder:
    """Encodes texts by a ``tokenizers`` file, each distinct piece of a batch once.

    Texts are cut in front of single spaces; those with other white space around spaces aren't
    looked up by piece, but long ones are cut too. Ids of pieces are remembered from batch to batch,
    or only their number with ``lengths_only``.
    """

    def __init__(self, path: str, lengths_only: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep = len if lengths_only else np.ndarray.tobytes
        self.split, self.known = can_split(path), {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        for group in by_bytes(texts, BATCH_BYTES):
            for found in self.tokenizer.encode_batch_fast(group, add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def _learn(self, pieces: list[str], sizes: np.ndarray) -> list:
        """What is kept of each piece of ``sizes`` bytes: many are encoded, each after a space, as one text and cut apart."""
        found, ends = [], np.cumsum(sizes + 1)
        groups = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=-1)).tolist()
        for a, b in zip(groups, [*groups[1:], len(pieces)]):
            (ids,) = self._ids([" " + " ".join(pieces[a:b])])
            reached = ends[a:b] - (ends[a - 1] if a else 0)
            cuts = [0, *(np.searchsorted(np.cumsum(self.sizes[ids]), reached) + 1).tolist()]
            kept = self.keep(ids)
            found += np.diff(cuts).tolist() if self.keep is len else [kept[4 * i : 4 * j] for i, j in zip(cuts, cuts[1:])]
        return found

    def encode(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """What is kept of each distinct piece, which piece stands where, and where texts begin."""
        fields = pc.split_pattern(texts, " ") if self.split else pa.array([[""]] * len(texts), pa.list_(pa.string()))
        starts = fields.offsets.to_numpy().astype(np.int64)
        starts -= starts[0]
        coded = fields.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        index = coded.indices.to_numpy().astype(np.int64)
        # A cut is safe only behind a visible character; texts with any other cut go to the tokenizer in long pieces.
        ends = pc.utf8_slice_codeunits(coded.dictionary, -1)
        loose = pc.or_(pc.equal(ends, ""), pc.utf8_is_space(ends)).to_numpy(zero_copy_only=False)[index]
        whole = np.diff(np.concatenate([[0], np.cumsum(loose)])[starts]) > 0
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        kept = list(map(self.known.get, pieces))
        new = [k for k, known in enumerate(kept) if known is None]
        sizes = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)[new]
        for k, found in zip(new, self._learn([pieces[k] for k in new], sizes)):
            kept[k] = found
            if len(pieces[k]) <= KNOWN_CHARS:
                self.known[pieces[k]] = found
        kept.append(self.keep(np.zeros(0, "<u4")))
        index[np.repeat(whole, np.diff(starts))] = len(kept) - 1
        # A text's first piece has no space in front of it.
        index[starts[:-1]] = len(kept) + np.arange(len(texts))
        first = pc.if_else(pa.array(whole), texts, pc.list_element(fields, 0)).to_pylist()
        parts = [safe_pieces(text, BATCH_BYTES) if self.split else [text] for text in first]
        ids = self._ids(part for text in parts for part in text)
        joined = (next(ids) if len(text) == 1 else np.concatenate(list(islice(ids, len(text)))) for text in parts)
        return kept + [self.keep(found) for found in joined], index, starts

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        kept, index, starts = self.encode(texts)
        total = np.concatenate([[0], np.cumsum(np.array(kept, np.int64)[index])])
        return np.diff(total[starts])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin."""
        kept, index, starts = self.encode(texts)
        sizes = np.fromiter(map(len, kept), np.int64, len(kept)) // 4
        begins, counts = (np.cumsum(sizes) - sizes)[index], sizes[index]
        total = np.concatenate([[0], np.cumsum(counts)])
        where = np.repeat(begins - total[:-1], counts) + np.arange(total[-1])
        return np.frombuffer(b"".join(kept), "<u4")[where], total[starts]


@lru_cache(maxsize=2)
def length_counter(path: str) -> Callable[[pa.Array], Sequence[int]]:
    """Counts tokens with the library that the file is for: ``.model`` or ``.json``."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [
            len(ids) for group in by_bytes(texts.to_pylist(), BATCH_BYTES) for ids in model.encode(group, num_threads=1)
        ]
    return PieceEncoder(path, lengths_only=True).lengths


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    No tokens are added at the ends, and nothing is truncated. A null or empty text has no
    bytes and no tokens; repeated rows are counted each; an empty table gives an empty one.
    Other columns of ``docs`` are ignored. ``tokenizer_path`` must exist on every executor.
    """

    def counted(batches):
        count = length_counter(tokenizer_path)
        for batch in byte_slices(batches, limit=32 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(count(texts), pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
