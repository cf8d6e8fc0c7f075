"""Mix the sources of a corpus to target weights, without repeating any text too often.

Every source gets its share of the words by weight. A source that would have to be repeated more
than ``max_epochs`` times is held at that, and the rest of its share goes to the others by their
weights, until no source is above its limit.

A target of 2.3 times a source means two whole repetitions of every text, and a third one of
texts that hold three tenths of the words. Those are the texts with the lowest seeded hashes. A
histogram of the hashes gives the hash up to which texts are taken, so nothing is sorted or
shuffled by source, and a source with a third of all rows costs no more than any other. All work
is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.components import stored
from paysight.settings import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 2024
# Bits of the hash below its histogram bar; there are 65,536 bars.
BAR_BITS = 47


def _sized(seed: int) -> list[Column]:
    """The source of a row, its size in words and a seeded ``ticket``."""
    text = F.col("text").cast("string")
    return [
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 1).alias("ticket"),
    ]


def water_fill(sources: DataFrame, words: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with their ``target`` words.

    Targets are in proportion to the weights and add up to ``words``, but none exceeds
    ``max_epochs`` times its source's size. Sources without a positive weight get 0. Where all
    sources together can't give ``words``, each gets its limit.
    """
    weight, limit = F.greatest(F.coalesce(F.col("weight").cast("decimal(38,12)"), F.lit(0)), F.lit(0)), F.col("source_size") * float(max_epochs)
    level, held = 0.0, -1
    while True:
        # Exact sums, so that the order of rows doesn't matter.
        full = weight.cast("double") * level > limit
        now = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, weight))
        ).first()
        if now[0] == held:
            break
        held, taken, left = now[0], (now[1] or 0) * float(max_epochs), float(now[2] or 0)
        if not left:
            break
        level = max(level, (words - taken) / left)
    return sources.withColumn("target", F.least(weight.cast("double") * level, limit))


def _last_tickets(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``last``: texts up to this ticket belong to the partial repetition."""
    rests = sources.select(F.col("source").alias("name"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    until = lambda order: F.sum("words").over(Window.partitionBy("name").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    named = F.col("source").eqNullSafe(F.col("name"))

    # The bar of the histogram in which the words wanted are reached.
    bars = sized.groupBy("source", F.shiftright("ticket", BAR_BITS).alias("bar")).agg(F.sum("size").alias("words"))
    reached = (
        bars.join(rests, named).withColumn("until", until("bar"))
        .where("until >= rest AND until - words < rest")
        .select("name", "bar", (F.col("rest") - F.col("until") + F.col("words")).alias("rest"))
    )
    # Its texts one by one. The last of them is taken if that comes closer to the target.
    inside = sized.join(broadcast_if_small(reached), named & (F.shiftright("ticket", BAR_BITS) == F.col("bar")))
    inside = inside.groupBy("name", "bar", "rest", "ticket").agg(F.sum("size").alias("words")).withColumn("until", until("ticket"))
    taken = F.max(F.when(F.col("until") - F.col("words") / 2 < F.col("rest"), F.col("ticket")))
    last = inside.groupBy("name", "bar").agg(F.coalesce(taken, F.shiftleft("bar", BAR_BITS) - 1).alias("last"))
    return sources.join(last, named, "left").select(*sources.columns, F.coalesce("last", F.lit(-1)).alias("last"))


def _planned(docs: DataFrame, weights: DataFrame, folder: str, share: float, max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The sizes of all rows, and what the mix takes of each source."""
    sized = stored(docs.select("doc_id", *_sized(seed)), f"{folder}/sizes")
    given = weights.select(F.col("source").cast("string").alias("name"), "weight")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        sources.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select("source", "source_size", "weight"), f"{folder}/sources"
    )
    words, size = (sources.agg(F.sum("source_size")).first()[0] or 0) * share, F.col("source_size")
    filled = water_fill(sources, words, max_epochs).withColumn("whole", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0))
    return sized, broadcast_if_small(_last_tickets(sized, filled).withColumnRenamed("source", "name"))


def _repeats(ticket: Column) -> Column:
    return F.col("whole") + (ticket <= F.col("last")).cast("long")


def plan_mix(
    docs: DataFrame, weights: DataFrame, folder: str, share: float = 1, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target and repeats.

    ``weights`` has one row per source, with ``source`` and ``weight``; other sources get 0. The
    mix holds ``share`` times the words of ``docs``. ``repeats`` says how often it takes the row,
    at most ``max_epochs`` times, rounded up. What a source gives differs from its ``target`` by
    half a text at most. A null source is a source too. A null or empty text has no words, and
    how often it is taken changes nothing. Rows that repeat exactly are taken equally often. An
    empty table gives an empty plan. The result depends on the rows and ``seed`` alone.
    Intermediate tables are stored below ``folder``.
    """
    sized, parts = _planned(docs, weights, folder, share, max_epochs, seed)
    return sized.join(parts, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", _repeats(F.col("ticket")).alias("repeats")
    )


def mix(
    docs: DataFrame, weights: DataFrame, folder: str, share: float = 1, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, all columns kept, each as often as ``plan_mix`` says."""
    _, parts = _planned(docs, weights, folder, share, max_epochs, seed)
    ticket = _sized(seed)[-1]
    boxed = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("of"), ticket)
    taken = boxed.join(parts, F.col("of").eqNullSafe(F.col("name"))).withColumn("times", _repeats(F.col("ticket")).cast("int"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
