"""Mixing sources to target weights by systematic sampling.

A training mix takes more of some sources and less of others than the corpus holds. Each source gets a
target number of words; all its documents then have the same expected number of copies, target over size.
Systematic sampling turns that fraction into whole copies: expected copies are added up along the
source, one random offset is added, and a document is taken once for every whole number that its share
of the sum crosses. Documents lie in order of their size, so what a source gives differs from its target by
little more than its longest document, and never by chance over many documents.

The running sum is taken over one global sort, stored with each row's task and place. A source then
starts at a known place of a few tasks, so even one with most of the corpus is spread over many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL = 1.5
MOST_COPIES = 2.0
# Expected copies are whole multiples of 2^-28, so that sums are exact at any length.
UNIT_BITS = 28
_UNIT = 1 << UNIT_BITS
_PLACE_BITS = 33  # in which monotonically_increasing_id counts the rows of one task


def size_in_words(text: Column) -> Column:
    """The number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: float = TOTAL, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``: their part of ``total`` times all sizes.

    Parts follow the weights. Where one would exceed ``most`` times its source's size it stops there, and the
    others share the excess by weight. Every step finds at least one more full source; only sums leave the tasks.
    """
    if not 0 <= total <= most:
        raise ValueError("sources can't hold more than their largest share")
    limit = most * F.col("source_size")
    full, last, per_weight = F.lit(False), -1, 0.0
    while True:
        wanted, taken, weight, n_full = sources.agg(
            total * F.sum("source_size"), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count_if(full)).first()
        if not weight or n_full == last:
            break
        per_weight = max(wanted - taken, 0.0) / weight
        last, full = n_full, limit <= F.lit(per_weight) * F.col("weight")
    return sources.withColumn("target", F.least(limit, F.lit(per_weight) * F.col("weight")) if weight else limit)


def _sources(rows: DataFrame, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Every source's size and weight, and for each task that holds some of it how many rows come earlier."""
    pieces = stored(rows.groupBy("nameless", "source", "task").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.min("place").alias("first_place")), "source-pieces")
    before = Window.partitionBy("nameless", "source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("nameless", "source", "task", "first_place",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # A source's rank: the sources that start in earlier tasks, and those before it in its own first task.
    sizes = pieces.groupBy("nameless", "source").agg(F.sum("size").alias("source_size"), F.min("task").alias("task"))
    per_task = sizes.groupBy("task").agg(F.count("*").alias("n"))
    started = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    per_task = per_task.select("task", F.coalesce(started, F.lit(0)).alias("started"))
    within = F.row_number().over(Window.partitionBy("task").orderBy("nameless", "source"))
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("started") + within - 1) % len(weights)).cast("int"))
    ranked = sizes.join(per_task, "task").select("nameless", "source", "source_size", weight.alias("weight"))
    return stored(ranked, "sources"), starts


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
        most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often a mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words, ``taken`` is size times copies. Sources in order of their names, null last, have the
    ``weights``, again and again; together they give ``total`` times the corpus's words, each at most ``most``
    times its own. The choice depends on the rows and ``seed`` alone, not on how they are stored.

    Null and empty texts have size 0. Repeated rows are documents of their own; null ids are kept. Other
    columns are left out. An empty table gives no rows.
    """
    sized = stored(documents.select(
        "doc_id", F.col("source").isNull().alias("nameless"), F.coalesce("source", F.lit("")).alias("source"),
        size_in_words(F.col("text")).alias("size")), "sizes")
    # Equal rows may change places, so the last key only keeps many of them from being one range.
    ordered = sized.orderBy("nameless", "source", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id",
                            F.monotonically_increasing_id())
    place = F.monotonically_increasing_id()
    rows = stored(ordered.select("*", F.shiftright(place, _PLACE_BITS).alias("task"),
                                 place.bitwiseAND((1 << _PLACE_BITS) - 1).alias("place")), "ordered")
    sources, starts = _sources(rows, weights)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.xxhash64(F.lit(seed), "nameless", "source").bitwiseAND(_UNIT - 1)
    plan = targets(sources, total, most).select(
        "nameless", "source", "source_size", "target", F.floor(share * _UNIT).cast("long").alias("expected"),
        offset.alias("offset"))
    plan = starts.join(plan, ["nameless", "source"])

    # Only the fraction of the sum before a document decides how many whole numbers its own share crosses.
    documents_before = (F.col("earlier") + F.col("place") - F.col("first_place")).bitwiseAND(_UNIT - 1)
    fraction = (documents_before * F.col("expected") + F.col("offset")).bitwiseAND(_UNIT - 1)
    return (rows.join(plan, ["nameless", "source", "task"])
            .withColumn("copies", F.shiftright(fraction + F.col("expected"), UNIT_BITS))
            .select("doc_id", F.when(~F.col("nameless"), F.col("source")).alias("source"), "size", "source_size",
                    "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
