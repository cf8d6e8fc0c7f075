"""Secret scans: credentials in texts, and weaker candidates that only their neighbours give away.

Three kinds stand on their own: an assigned secret, an access key id and a long hexadecimal
string. A login name, a bare random-looking string or a service address is common and
harmless alone; it is reported only when a part that completes a credential lies within the
same scope, a number of characters. All work is done by SQL functions inside each row, so
nothing is shuffled and a crowded text costs no other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_CHARS = 200

# Kind: (pattern, group holding the value, least characters of that value).
STRONG = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "login": (r"""(?i:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
    "random": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40})(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]+", 0, 40),
    "endpoint": (r"(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[A-Za-z0-9._~:/?#@!&*+,;=%-]+", 0, 8),
}
KINDS = [*STRONG, *WEAK]

# What completes each weak kind.
COMPLEMENTS = {
    "login": ["assign", "hex", "random"],
    "random": ["access", "login"],
    "endpoint": ["assign", "access", "hex"],
}

SPAN = "struct<start:int,kind:int,end:int>"
# Spans added to one array before the next is begun.
CHUNK = 256


def _gathered(items: Column, state: dict[str, Column], step: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``step`` adds to ``out`` on its way over ``items``, beside the rest of its state.

    Adding to an array copies it, so the spans are gathered in chunks.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def chunk(items: Column, done: Column, at: Column) -> Column:
        kept = lambda of: [of[name].alias(name) for name in state]
        after = lambda last: F.struct(*kept(last), F.concat(done["chunks"], F.array(last["out"])).alias("chunks"))
        return F.aggregate(F.slice(items, at * CHUNK + 1, F.lit(CHUNK)), F.struct(*kept(done), none.alias("out")), step, after)

    def whole(items: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor(F.size(items) / CHUNK).cast("int"))
        start = F.struct(*(value.alias(name) for name, value in state.items()), F.array().cast(f"array<array<{SPAN}>>").alias("chunks"))
        return F.aggregate(chunks, start, lambda done, at: chunk(items, done, at), lambda done: F.flatten(done["chunks"]))

    # In an array of one, so that the items are computed once and not for every chunk.
    return F.get(F.transform(F.array(items), whole), F.lit(0))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The pattern's leftmost non-overlapping matches whose value is long enough, as spans.

    The text splits at the matches, so adding up the lengths of both gives the positions.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length).alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(part["value"] >= least, F.concat(done["out"], F.array(span))).otherwise(done["out"])
        return F.struct(end.alias("at"), found.alias("out"))

    found = _gathered(parts, {"at": F.lit(0)}, step)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _linked(kind: str, scope: int) -> Column:
    """The spans of a weak kind with a completing part at most ``scope`` characters away.

    An interval join in one pass: all spans are visited by start. A weak one is linked if the
    completing parts before it reach close enough; otherwise it waits for the next such part,
    which is the closest one after it.
    """
    tagged = lambda spans, weak: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(weak).alias("weak"), s.alias("span")))
    spans = F.array_sort(F.concat(tagged(F.col(kind), True), tagged(F.concat(*COMPLEMENTS[kind]), False)))
    none = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, one: Column) -> Column:
        own, close = F.array(one["span"]), one["start"] - done["reach"] <= scope
        near = F.filter(done["waiting"], lambda weak: one["start"] - weak["end"] <= scope)
        return F.struct(
            F.when(one["weak"], done["reach"]).otherwise(F.greatest(done["reach"], one["span"]["end"])).alias("reach"),
            F.when(~one["weak"], none).when(close, near).otherwise(F.concat(near, own)).alias("waiting"),
            F.when(~one["weak"], F.concat(done["out"], near)).when(close, F.concat(done["out"], own)).otherwise(done["out"]).alias("out"),
        )

    linked = F.array_sort(_gathered(spans, {"reach": F.lit(-scope - 1), "waiting": none}, step))
    return F.when(F.size(kind) > 0, linked).otherwise(none)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then in the order of ``KINDS``."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def _scanned(docs: DataFrame, scope_chars: int) -> DataFrame:
    """Each row as ``doc``, its text and one array of spans per kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.struct("*").alias("doc"), text.alias("text")).select(
        "doc", "text", *(_spans(F.col("text"), kind, *rule).alias(kind) for kind, rule in {**STRONG, **WEAK}.items())
    )
    return found.select("doc", "text", *STRONG, *(_linked(kind, scope_chars).alias(kind) for kind in WEAK))


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per row of ``docs``: doc_id and an array of spans for each kind.

    A span is (start, kind, end) in characters, end exclusive; ``kind`` is a position in
    ``KINDS``. Weak kinds hold only spans with a completing part within ``scope_chars``. A null
    or empty text has none; repeated rows are scanned each; other columns are ignored.
    """
    return _scanned(docs.select("doc_id", "text"), scope_chars).select("doc.doc_id", *KINDS)


def mask_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span that ``find_secrets`` reports replaced by ``mask`` in the text.

    Overlapping spans are masked as one. Other columns and texts without secrets, nulls
    included, stay as they are.
    """

    def step(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.lit(mask))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), parts.otherwise(done["parts"]).alias("parts")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text")))
    masked = F.aggregate(F.array_sort("spans"), start, step, rest)
    return (
        _scanned(docs, scope_chars)
        .select("doc", "text", F.concat(*KINDS).alias("spans"))
        .select(*(
            F.when(F.size("spans") > 0, masked).otherwise(F.col("doc.text")).alias(c) if c == "text" else F.col("doc")[c].alias(c)
            for c in docs.columns
        ))
    )
