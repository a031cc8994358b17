"""Benchmark passages in training documents, found by winnowing.

A window is a run of ``window_words`` words of a benchmark item, or a whole shorter
item. To find the windows in documents without keeping every run of words, both
sides keep a few fingerprints: hashes of short runs (half a window long), of which each
window's smallest is kept. A passage that both sides share holds the same smallest hash,
so no shared window is missed. Where a document's fingerprint is known from the benchmark,
the hit is extended: the windows around it are compared by a 128-bit digest of their words.

Tasks test fingerprints and windows first against a fixed-size bit table of the benchmark's, so
that little besides real hits is shuffled; a larger benchmark only makes the table let more through.

Texts are lower-cased (A-Z), and words are runs of letters, digits and all characters beyond
ASCII. Null and empty texts have no words. Items with a null id mark words, but aren't listed.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loglens.llm.batches import slices
from loglens.llm.components import kept
from loglens.llm.rows import row_key

WINDOW_WORDS = 10
TABLE_BITS = 26
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Odd multipliers whose powers weigh the words of a run: for fingerprints and the two halves of a digest.
GRAM, KEY, CHECK = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93
HITS = "array<struct<start:int,size:int,key:long,check:long>>"


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int, multiplier: int) -> np.ndarray:
    """A hash of the ``size`` words from each start."""
    total, weight = np.full(len(starts), size, np.uint64), 1
    for i in range(size):
        weight = weight * multiplier % (1 << 64)
        total += words[starts + i] * np.uint64(weight)
    return total


class Words:
    """Word hashes of several texts in one array; ``left`` counts the words from each to its text's end."""

    def __init__(self, texts: list[str]):
        words = [t.encode().translate(WORD_BYTES).split() for t in texts]
        self.counts = np.array([len(w) for w in words], np.int64)
        total = int(self.counts.sum())
        self.hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
        self.left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(total)

    def kept_runs(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the fingerprints: of each window the smallest hash of a run in it."""
        size = (window + 1) // 2
        total, spread = len(self.hashes), window - size + 1
        if total < window:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        runs = run_hashes(self.hashes, np.arange(total - size + 1), size, GRAM)
        least = runs[:total - window + 1].copy()
        for i in range(1, spread):
            np.minimum(least, runs[i:i + len(least)], out=least)
        whole = self.left[:len(least)] >= window
        is_least = np.zeros(len(runs), bool)
        for i in range(spread):
            is_least[i:i + len(least)] |= whole & (runs[i:i + len(least)] == least)
        starts = np.flatnonzero(is_least)
        return starts, runs[starts]

    def digests(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return (run_hashes(self.hashes, starts, size, KEY), run_hashes(self.hashes, starts, size, CHECK))

    def rows(self, starts: np.ndarray) -> np.ndarray:
        """The text each start lies in."""
        return np.searchsorted(np.cumsum(self.counts), starts, side="right")


def hit_lists(words: Words, found: list[tuple]) -> pa.Array:
    """For each text the list of its windows ``(start, size, key, check)``, from arrays over all texts."""
    starts, sizes, keys, checks = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(starts, kind="stable")
    row = words.rows(starts[order])
    first = (np.cumsum(words.counts) - words.counts)[row]
    offsets = np.searchsorted(row, np.arange(len(words.counts) + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays(
        [pa.array((starts[order] - first).astype(np.int32)), pa.array(sizes[order].astype(np.int32)),
         pa.array(keys[order].view(np.int64)), pa.array(checks[order].view(np.int64))],
        names=["start", "size", "key", "check"])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _column(text: Column, result: str, of_words) -> Column:
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([of_words(Words(part.to_pylist())) for part in slices(texts)]
                                or [of_words(Words([]))])

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, result)(F.coalesce(text, F.lit("")))


def item_windows(text: Column, window: int) -> Column:
    """Every window of an item, and its fingerprints as entries of size 0."""

    def of_words(words: Words) -> pa.Array:
        starts = np.flatnonzero(words.left >= window)
        found = [(starts, np.full(len(starts), window), *words.digests(starts, window))]
        begins = np.cumsum(words.counts) - words.counts
        for size in range(1, window):
            short = begins[words.counts == size]
            found.append((short, np.full(len(short), size), *words.digests(short, size)))
        starts, hashes = words.kept_runs(window)
        found.append((starts, np.zeros(len(starts), np.int64), hashes, hashes))
        return hit_lists(words, found)

    return _column(text, HITS, of_words)


def likely_windows(text: Column, window: int, short_sizes: list[int], table: Broadcast) -> Column:
    """``n_words`` and the windows of a document that are probably in the benchmark."""

    def known(hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - TABLE_BITS)
        return (table.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

    def of_words(words: Words) -> pa.Array:
        found = []
        starts, hashes = words.kept_runs(window)
        starts = starts[known(hashes)]
        near = np.zeros(len(words.hashes), bool)
        for i in range(window - (window + 1) // 2 + 1):
            near[starts[starts >= i] - i] = True
        places = {window: np.flatnonzero(near & (words.left >= window)),
                  **{n: np.flatnonzero(words.left >= n) for n in short_sizes}}
        for size, starts in places.items():
            key, check = words.digests(starts, size)
            real = known(key)
            found.append((starts[real], np.full(int(real.sum()), size), key[real], check[real]))
        return pa.StructArray.from_arrays([pa.array(words.counts), hit_lists(words, found)],
                                          names=["n_words", "hits"])

    return _column(text, f"struct<n_words:long,hits:{HITS}>", of_words)


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of ``2 ** TABLE_BITS`` bits, in which those of the column ``key`` are set."""
    slot = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    cells = (hashes.select(F.shiftright(slot, 6).alias("cell"), slot.bitwiseAND(F.lit(63)).alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, int(bit))")).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def overlaps(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
             id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
             item_text_column: str = "text") -> DataFrame:
    """``doc_id, row, n_words, n_hit, item_ids`` for every row of ``documents``.

    ``n_hit`` counts the words inside any benchmark window; ``item_ids`` lists, as sorted strings,
    the items with a window in the document. ``row`` is the row's key (see ``rows.row_key``); repeated
    rows are returned as often as they come.
    """
    spark = documents.sparkSession
    entries = kept(benchmark.select(
        F.col(f"`{item_column}`").cast("string").alias("item_id"),
        F.explode(item_windows(F.col(f"`{item_text_column}`"), window_words)).alias("w"))
        .select("item_id", "w.size", "w.key", "w.check").distinct())
    table = spark.sparkContext.broadcast(bit_table(entries))
    windows = entries.where("size > 0")
    short_sizes = [r.size for r in windows.where(F.col("size") < window_words)
                   .select("size").distinct().collect()]  # fewer than window_words

    doc_id, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    rows = kept(documents.select(
        doc_id.alias("doc_id"), row_key(doc_id, text).alias("row"),
        likely_windows(text, window_words, short_sizes, table).alias("found"))
        .select("doc_id", "row", "found.n_words", "found.hits"))
    # Windows of the same items are alike: their item lists are looked up once, by a signature.
    keys = ["size", "key", "check"]
    signed = windows.groupBy(*keys).agg(F.struct(
        F.count("item_id"), F.bit_xor(F.xxhash64("item_id")),
        F.bit_xor(F.xxhash64(F.lit(1), "item_id"))).alias("items"))
    hits = kept(rows.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit"))
                .select("row", "hit.*").distinct().join(signed, keys)
                .select("row", "start", "size", "items"))

    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = (hits.select("row", F.greatest(fresh, F.lit(0)).alias("fresh"))
               .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    one_each = signed.groupBy("items").agg(F.min(F.struct(*keys)).alias("one")).select("items", "one.*")
    listed = (hits.select("row", "items").distinct()
              .join(one_each.join(windows, keys).select("items", "item_id"), "items")
              .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (rows.join(covered, "row", "left").join(listed, "row", "left")
            .select("doc_id", "row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
