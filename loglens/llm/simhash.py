"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it. Fingerprints that differ in few bits are linked, and linked
documents form groups.

To find the links, each different fingerprint goes to several shards, so that any
two within the radius meet in at least one: its 64 bits are cut into blocks, and a
shard stands for the values of all but ``radius`` of them. In every shard the
fingerprints form a BK-tree, whose edges carry the distance between parent and
child; a search follows only the edges within the radius of its own distance. The
trees travel by shuffle to where their searches run, as a broadcast of all of them
would grow with the corpus. A shard leaves one link for each member of a group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loglens.llm.batches import ranges, slices
from loglens.llm.components import connected_components, kept
from loglens.llm.rows import row_key

SEED = 42
# Pairs of search and tree node looked at together.
FRONTIER = 1 << 20


def shingle_hashes(text: str, size: int) -> list[int]:
    """Hashes of all runs of ``size`` words, or of the whole text if it has fewer."""
    words = text.encode().lower().split()
    if len(words) <= size:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    runs = zip(*(words[i:] for i in range(size)))
    return [xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)]


def fingerprints(texts: list[str], size: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for texts without words."""
    hashes = [shingle_hashes(t, size) for t in texts]
    counts = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        flat = np.concatenate([np.array(hashes[i], np.uint64) for i in full])
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(counts[full]) - counts[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        majority = 2 * ones > counts[full][:, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long; a null text counts as empty."""

    def of_batch(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(part.to_pylist(), shingle_words) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "long")(F.coalesce(text, F.lit("")))


class Forest:
    """One BK-tree for each group of values; the first value of a group is its root.

    An edge's slot is ``65 * parent + distance``, so the edges of a node within a range of
    distances lie side by side in the sorted slots.
    """

    def __init__(self, values: np.ndarray, root: np.ndarray):
        self.values, self.root = values, root
        waiting = np.flatnonzero(root != np.arange(len(values)))
        at = root[waiting]
        slots, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            slot = 65 * at + np.bitwise_count(values[waiting] ^ values[at])
            taken, first, place = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(waiting[first])
            goes_on = np.ones(len(waiting), bool)
            goes_on[first] = False
            at = waiting[first][place[goes_on]]
            waiting = waiting[goes_on]
        slots, children = np.concatenate(slots), np.concatenate(children)
        order = np.argsort(slots)
        self.slots, self.children = slots[order], children[order]

    def near(self, searches: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searching value and one within ``radius`` of it in its tree, by index."""
        work = [(searches, self.root[searches])]
        while work:
            search, node = work.pop()
            if len(search) > FRONTIER:
                half = len(search) // 2
                work += [(search[:half], node[:half]), (search[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[search] ^ self.values[node]).astype(np.int64)
            close = distance <= radius
            yield search[close], node[close]
            low = np.searchsorted(self.slots, 65 * node + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.slots, 65 * node + np.minimum(distance + radius, 64), "right")
            if (high > low).any():
                work.append((np.repeat(search, high - low), self.children[ranges(low, high - low)]))


def grouped(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` indices the smallest one that the pairs connect it with."""
    label = np.arange(count)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def links_in_shards(shard: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the groups of values within ``radius``, shard by shard.

    The rows of a shard lie side by side, and its values all differ.
    """
    opens = np.r_[True, shard[1:] != shard[:-1]]
    sizes = np.diff(np.r_[np.flatnonzero(opens), len(shard)])
    shared = np.repeat(sizes > 1, sizes)
    values, opens = values[shared], opens[shared]
    root = np.maximum.accumulate(np.where(opens, np.arange(len(values)), 0))
    forest = Forest(values, root)
    label = grouped(len(values), forest.near(np.arange(len(values)), radius))
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column of different longs. With ``radius + 3`` blocks, two
    fingerprints within the radius agree in three whole blocks at least.
    """
    value = F.col(f"`{fingerprints.columns[0]}`")
    edges = [round(i * 64 / (radius + 3)) for i in range(radius + 4)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in some)
             for some in combinations(range(radius + 3), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # The hash only names a shard; the tree tests distances, so shards that share a name do no harm.
    shards = F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    routed = (fingerprints.select(value.alias("value"), F.explode(shards).alias("shard"))
              .repartition("shard").sortWithinPartitions("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(shard: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = links_in_shards(shard, values.view(np.uint64), radius)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        open_shards, open_values = [], []  # rows of the last shard seen, which may go on
        for batch in batches:
            shard, values = (batch.column(c).to_numpy() for c in ("shard", "value"))
            if not len(shard):
                continue
            start = int(np.searchsorted(shard, shard[-1]))
            if start or (open_shards and open_shards[0][0] != shard[0]):
                yield found(np.concatenate([*open_shards, shard[:start]]),
                            np.concatenate([*open_values, values[:start]]))
                open_shards, open_values = [], []
            open_shards.append(shard[start:])
            open_values.append(values[start:])
        if open_shards:
            yield found(np.concatenate(open_shards), np.concatenate(open_values))

    return routed.select("shard", "value").mapInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id, first_row`` for every row of ``documents``.

    ``fingerprint`` is a long. ``component_id`` is the smallest document id in the row's group, and
    ``first_row`` the key (see ``rows.row_key``) of the row to keep of the group. Null and empty texts have
    fingerprint 0 and form a group; a null id never names a group, so it is null only where a whole
    group has no id. Repeated rows are returned as often as they come.
    """
    doc_id, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    rows = kept(documents.select(doc_id.alias("doc_id"), row_key(doc_id, text).alias("row"),
                                 fingerprint(text, shingle_words).alias("fingerprint")))
    different = rows.groupBy("fingerprint").agg(F.min("row").alias("row"))
    roots = connected_components(links(different.select("fingerprint"), radius))
    different = (different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                 .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = different.groupBy("root").agg(F.min("row").alias("first_row"))
    named = different.join(groups, "root").select("fingerprint", "first_row")
    return rows.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first_row.id").alias("component_id"), "first_row")
