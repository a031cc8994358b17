"""Approximate nearest neighbours by inner product, over a neighbour graph.

NN-descent builds the graph. It starts from the best neighbours within blocks of vectors. Blocks come from
halving the table again and again, each time along another random line, so their vectors are near in several
directions and fewer first links need replacing. Then it repeats one Spark join: every vector's
neighbours meet each other, as neighbours of a neighbour are likely to be near, and each keeps the best
it has seen. Those that meet say only what is news to the other, so the links proposed grow with what a round can
improve, not with how closely a group of near copies is knit. A search walks the graph greedily: it starts at the query's own neighbours, looks at the
neighbours of the best vectors found so far, and ends when these lead to nothing better. The best are
then scored by their original vectors in double precision.

While the graph is built and walked, vectors travel as whole numbers with a common factor, precise enough
to tell apart vectors that differ by slight noise, as those of near copies do. Equal vectors are one node of the graph, however many rows share them. Vectors that are null, zero, or hold null
or non-finite components take no part, nor do those with another length than most, or without an id.
Repeated rows count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import kept

#: Neighbours kept for each node, and those that meet at a node when links to it count too.
NEIGHBOURS, MEETING = 24, 48
# The first graph: vectors in a block, how often all vectors are cut into blocks, and the random lines of each time.
BLOCK, DIRECTIONS, LINES = 4096, 3, 6
# The graph is done when a round renews no more than this share of its links, or after so many rounds.
RENEWED, DESCENTS = 0.02, 12
# Of those that meet, the most that each hears of at once.
HEARD = 16
#: Nodes that a search remembers, and those it looks beyond in one step.
BEAM, STEP = 400, 200
# Nodes whose surroundings are one task's work, so that tasks stay small however large the table is.
DEALT = 1024
# Searches that look around one node together; more take turns, so that a row stays small.
TOGETHER = 1024
# Rows hold the vectors around a node. Each task keeps a few batches of them, in Spark and in Python.
BATCH = "8m"
FAR = float(np.finfo(np.float64).min)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hands Python ``BATCH`` bytes at once for what is computed inside, then restores the session's setting."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def packed(vectors: Column, length: int) -> Column:
    """``code`` and ``places`` along random lines of a column of valid vectors."""
    lines = np.random.default_rng(0).normal(size=(length, DIRECTIONS * LINES))
    largest_whole = 2 ** ((53 - length.bit_length()) // 2) - 1  # doubles hold sums of products exactly

    def of_batch(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        factor = np.maximum(np.abs(x).max(axis=1, initial=0), 1e-300) / largest_whole
        whole = np.rint(x / factor[:, None]).astype(np.int32)
        data = np.concatenate([factor[:, None].view(np.uint8), whole.view(np.uint8)], axis=1)
        offsets = np.arange(len(x) + 1, dtype=np.int32) * (4 * length + 8)
        codes = pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
        ends = np.arange(len(x) + 1, dtype=np.int32) * lines.shape[1]
        places = pa.ListArray.from_arrays(pa.array(ends), pa.array((x @ lines).ravel()))
        return pa.StructArray.from_arrays([codes, places], names=["code", "places"])

    of_batch.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "struct<code:binary,places:array<double>>")(vectors)


class Vectors:
    """Unpacked codes. Products of whole numbers are exact, so a pair has one closeness everywhere."""

    def __init__(self, codes: pa.Array):
        data = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
        self.factor = data[:, :8].copy().view(np.float64)[:, 0] if len(data) else np.zeros(0)
        self.whole = data[:, 8:].copy().view(np.int32)

    def closeness(self, some: slice, others: slice) -> np.ndarray:
        factors = self.factor[some][:, None] * self.factor[others]
        return (self.whole[some].astype(np.float64) @ self.whole[others].T.astype(np.float64)) * factors


def largest(table: np.ndarray, most: int) -> np.ndarray:
    """The columns of each row's largest values, in no order."""
    most = min(most, table.shape[1])
    return np.argpartition(-table, most - 1, axis=1)[:, :most]


def along(places: pa.Array, direction: int, halving: int) -> np.ndarray:
    """Places along the line of a halving. Lines take turns if there are more halvings."""
    table = places.flatten().to_numpy(zero_copy_only=False).reshape(len(places), DIRECTIONS * LINES)
    return table[:, direction * LINES + halving % LINES]


def first_block(places: pa.Array, edges: np.ndarray, direction: int, halvings: int) -> np.ndarray:
    """The first of the blocks that a vector may still be in after so many halvings."""
    first, end = np.zeros(len(places), np.int64), np.full(len(places), len(edges) + 1)
    for halving in range(halvings):
        middle = (first + end) // 2
        after = along(places, direction, halving) > edges[middle - 1]
        first, end = np.where(after, middle, first), np.where(after, end, middle)
    return first


def to_halve(places: Column, edges: np.ndarray, halving: int) -> Column:
    """For each direction the blocks that a vector is in so far, and its place along the line that halves them."""

    def of_batch(places: pa.Array) -> pa.Array:
        columns = [np.tile(np.arange(DIRECTIONS), len(places)),
                   np.stack([first_block(places, e, i, halving) for i, e in enumerate(edges)], axis=1).ravel(),
                   np.stack([along(places, i, halving) for i in range(DIRECTIONS)], axis=1).ravel()]
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(places) + 1, dtype=np.int32) * DIRECTIONS),
            pa.StructArray.from_arrays(list(map(pa.array, columns)), names=["direction", "first", "place"]))

    of_batch.__annotations__ = {"places": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<direction:long,first:long,place:double>>")(places)


def block_edges(nodes: DataFrame, count: int) -> np.ndarray:
    """For each direction, the places at which the ``count`` nodes are halved until blocks hold about ``BLOCK``.

    Edge ``i`` lies between the blocks up to ``i`` and those after it, among the blocks that it halves.
    """
    parts = max(1, round(count / BLOCK))
    edges = np.zeros((DIRECTIONS, parts - 1))
    ends = {0: parts}  # of the blocks that are still together, by the first of them
    for halving in range((parts - 1).bit_length()):
        share = {first: (end - first) // 2 / (end - first) for first, end in ends.items()}
        shares = sorted(set(share.values()))
        halves = (nodes.select(F.explode(to_halve(F.col("places"), edges, halving)).alias("cut"))
                  .groupBy("cut.direction", "cut.first").agg(F.percentile_approx("cut.place", shares, 10_000)))
        for direction, first, places in halves.collect():
            if share[first]:
                edges[direction, (first + ends[first]) // 2 - 1] = places[shares.index(share[first])]
        middles = {first: (first + end) // 2 for first, end in ends.items()}
        ends = {a: b for first, end in ends.items() for a, b in ((first, middles[first]), (middles[first], end)) if a < b}
    return edges


def within_blocks(nodes: DataFrame, edges: np.ndarray, direction: int) -> DataFrame:
    """Links of nodes to the best in their block, for a direction's blocks with these ``edges``.

    Blocks are groups, so they are the same however many partitions the session makes.
    """

    def block(places: pa.Array) -> pa.Array:
        return pa.array(first_block(places, edges, direction, len(edges).bit_length()))

    def link(table: pa.Table) -> pa.Table:
        names, vectors = table["node"].to_numpy(), Vectors(table["code"].combine_chunks())
        found = [pa.table({"node": names[:0], "other": names[:0], "near": np.zeros(0)})]
        for start in range(0, len(names) if len(names) > 1 else 0, 512):
            near = vectors.closeness(slice(start, start + 512), slice(None))
            own = np.arange(len(near))
            near[own, own + start] = FAR
            best = largest(near, min(NEIGHBOURS, len(names) - 1))
            found.append(pa.table({"node": np.repeat(names[start:start + 512], best.shape[1]),
                                   "other": names[best].ravel(),
                                   "near": np.take_along_axis(near, best, axis=1).ravel()}))
        return pa.concat_tables(found)

    block.__annotations__ = {"places": pa.Array, "return": pa.Array}
    return (nodes.select("node", "code", F.arrow_udf(block, "long")("places").alias("block"))
            .groupBy("block").applyInArrow(link, "node long, other long, near double"))


def best_links(links: DataFrame, most: int) -> DataFrame:
    """The closest ``most`` links of every node, each once, and ``new`` if all its copies are.

    Equally close nodes go first at different nodes.
    """
    order = (F.desc("near"), F.xxhash64("node", "other"), "other")
    place = F.dense_rank().over(Window.partitionBy("node").orderBy(*order))
    return (links.withColumn("place", place).where(F.col("place") <= most)
            .groupBy("node", "other", "near").agg(F.min("new").alias("new")))


def tasks(count: int) -> int:
    return max(1, math.ceil(count / DEALT))


def surroundings(links: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """For every node the nodes linked to or from it, each with its columns in ``nodes``.

    The ``count`` nodes are dealt out by ``node``, to ``tasks(count)`` tasks.
    """
    both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other"), "near", "new"))
    others = nodes.withColumnRenamed("node", "other")
    return (best_links(both, MEETING).select("node", "other").join(others, "other")
            .repartition(tasks(count), "node")
            .groupBy("node").agg(F.collect_list(F.struct(*others.columns)).alias("around")))


def with_wishes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the least closeness that each still wants, and the nodes it already links to."""
    return nodes.join(links.groupBy("node").agg(
        F.when(F.count("*") >= NEIGHBOURS, F.min("near")).otherwise(F.lit(FAR)).alias("least"),
        F.collect_list("other").alias("known")), "node")


def meet(around: Column) -> Column:
    """New links between the nodes around one node, closer than what the linked node has."""

    def of_batch(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        names, least = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        codes, offsets = flat.field(1), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        known, known_at = flat.field(3).flatten().to_numpy(), np.r_[0, np.cumsum(flat.field(3).value_lengths())]
        found, counts = [], []
        for start, end in zip(offsets, offsets[1:]):
            near = Vectors(codes.slice(start, end - start)).closeness(slice(None), slice(None))
            np.fill_diagonal(near, FAR)
            order = np.argsort(names[start:end])
            linked = known[known_at[start]:known_at[end]]
            place = order[np.searchsorted(names[start:end], linked, sorter=order).clip(max=end - start - 1)]
            here = names[start + place] == linked
            near[np.repeat(np.arange(end - start), np.diff(known_at[start:end + 1]))[here], place[here]] = FAR
            best = largest(near, HEARD)
            near = np.take_along_axis(near, best, axis=1)
            row, place = np.nonzero(near > least[start:end, None])
            found.append((names[start + row], names[start + best[row, place]], near[row, place]))
            counts.append(len(row))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)),
            pa.StructArray.from_arrays(list(map(pa.array, columns)), names=["node", "other", "near"]))

    of_batch.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<node:long,other:long,near:double>>")(around)


def neighbour_graph(nodes: DataFrame, count: int) -> DataFrame:
    """Links ``node, other, near, new`` from each of the ``count`` nodes to its nearest found."""
    edges = block_edges(nodes, count)
    links = within_blocks(nodes, edges[0], 0)
    for direction in range(1, DIRECTIONS):
        links = links.unionAll(within_blocks(nodes, edges[direction], direction))
    nodes = nodes.select("node", "code")
    links = kept(best_links(links.withColumn("new", F.lit(True)), NEIGHBOURS))
    for _ in range(DESCENTS):
        news = surroundings(links, with_wishes(nodes, links), count).select(F.explode(meet(F.col("around"))).alias("link"))
        links = kept(best_links(links.withColumn("new", F.lit(False))
                                .unionAll(news.select("link.*", F.lit(True).alias("new"))), NEIGHBOURS))
        if links.where("new").count() <= RENEWED * NEIGHBOURS * count:
            break
    return links


def look_around(askers: Column, around: Column) -> Column:
    """For each of ``askers`` the nodes of ``around`` that are closer to its ``code`` than its ``least``."""

    def of_batch(askers: pa.Array, lists: pa.Array) -> pa.Array:
        asking, flat = askers.flatten(), lists.flatten()
        least, names = asking.field(2).to_numpy(), flat.field(0).to_numpy()
        own, others = asking.field(1), flat.field(1)
        own_at, other_at = (x.offsets.to_numpy() - x.offsets[0].as_py() for x in (askers, lists))
        found, counts = [(np.zeros(0, np.int64), np.zeros(0))], [np.zeros(1, np.int64)]
        for start, end, first, last in zip(own_at, own_at[1:], other_at, other_at[1:]):
            near = Vectors(pa.concat_arrays([own.slice(start, end - start), others.slice(first, last - first)])).closeness(
                slice(None, end - start), slice(end - start, None))
            closer = near > least[start:end, None]
            found.append((names[first + np.nonzero(closer)[1]], near[closer]))
            counts.append(np.count_nonzero(closer, axis=1))
        nodes = pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "near"]))
        return pa.ListArray.from_arrays(pa.array(own_at.astype(np.int32)), pa.StructArray.from_arrays(
            [asking.field(0), nodes], names=["query", "found"]))

    of_batch.__annotations__ = {"askers": pa.Array, "lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<query:long,found:array<struct<node:long,near:double>>>>")(askers, around)


def go_on(query: Column, beam: Column, found: Column) -> Column:
    """A search's next state: its best nodes with those newly found, and where to look next."""

    def of_batch(queries: pa.Array, beams: pa.Array, founds: pa.Array) -> pa.Array:
        old, new = beams.flatten(), founds.flatten()
        old_at, new_at = (np.r_[0, np.cumsum(np.diff(x.offsets.to_numpy()))] for x in (beams, founds))
        old_columns = [old.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
        new_columns = [new.field(i).to_numpy(zero_copy_only=False) for i in range(2)]
        out, nexts, least = [], [], []
        for i, query in enumerate(queries.to_pylist()):
            a, b = slice(old_at[i], old_at[i + 1]), slice(new_at[i], new_at[i + 1])
            node = np.r_[old_columns[0][a], new_columns[0][b]]
            near = np.r_[old_columns[1][a], new_columns[1][b]]
            seen = np.r_[old_columns[2][a], np.zeros(b.stop - b.start, bool)].astype(bool)
            _, first = np.unique(node, return_index=True)  # those known before come first
            first = first[node[first] != query]
            first = first[np.lexsort((node[first], -near[first]))][:BEAM]
            node, near, seen = node[first], near[first], seen[first]
            ahead = np.flatnonzero(~seen)[:STEP]
            seen[ahead] = True
            out.append((node, near, seen))
            nexts.append(node[ahead])
            least.append(near[-1] if len(near) == BEAM else FAR)
        offsets = lambda lists: pa.array(np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int32))
        columns = [pa.array(np.concatenate([np.zeros(0, kind), *c]).astype(kind)) for c, kind in
                   zip(list(zip(*out)) or [(), (), ()], (np.int64, np.float64, bool))]
        beam = pa.ListArray.from_arrays(offsets([o[0] for o in out]), pa.StructArray.from_arrays(
            columns, names=["node", "near", "seen"]))
        ahead = pa.ListArray.from_arrays(offsets(nexts), pa.array(np.concatenate([np.zeros(0, np.int64), *nexts])))
        return pa.StructArray.from_arrays([beam, ahead, pa.array(np.array(least, np.float64))],
                                          names=["beam", "ahead", "least"])

    of_batch.__annotations__ = {"queries": pa.Array, "beams": pa.Array, "founds": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "struct<beam:array<struct<node:long,near:double,seen:boolean>>,ahead:array<long>,"
                                 "least:double>")(query, beam, found)


def walk(queries: DataFrame, links: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """``query, other`` for the best nodes that a greedy search from each query node finds."""
    none = F.array().cast("array<struct<node:long,near:double>>")
    step = lambda states, found: states.withColumn("now", go_on(F.col("query"), F.col("beam"), found)).select(
        "query", "code", "now.*")
    own = links.groupBy(F.col("node").alias("query")).agg(
        F.collect_list(F.struct(F.col("other").alias("node"), "near", F.lit(False).alias("seen"))).alias("beam"))
    states = kept(step(nodes.withColumnRenamed("node", "query").select("query", "code")
                       .join(queries, "query").join(own, "query"), none))
    # Kept where it was computed, dealt out by node, so that no step moves it again.
    around = surroundings(links, nodes, count).persist(StorageLevel.DISK_ONLY)
    while states.where(F.size("ahead") > 0).limit(1).count():
        asked = states.select("query", "code", "least", F.explode("ahead").alias("node"))
        asked = asked.repartition(tasks(count), "node")
        turn = F.floor((F.row_number().over(Window.partitionBy("node").orderBy("query")) - 1) / TOGETHER)
        askers = (asked.withColumn("turn", turn).groupBy("node", "turn")
                  .agg(F.collect_list(F.struct("query", "code", "least")).alias("askers")))
        found = (askers.join(around, "node")
                 .select(F.explode(look_around(F.col("askers"), F.col("around"))).alias("asker"))
                 .groupBy("asker.query").agg(F.flatten(F.collect_list("asker.found")).alias("found")))
        states = kept(step(states.join(found, "query", "left"), F.coalesce("found", none)))
    around.unpersist()
    return states.select("query", F.explode("beam.node").alias("other"))


def inner_product(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def nearest(vectors: DataFrame, is_query: Column, most: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest found of every query, among all other rows.

    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller id.
    """
    rows = vectors.select(F.col(f"`{id_column}`").alias("vec_id"), F.col(f"`{vector_column}`").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 1
    rows = rows.where(F.size("vector") == length)

    same = rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    nodes = kept(same.withColumn("packed", packed(F.col("vector"), length)).select("node", "vector", "packed.*"))
    named = kept(rows.join(nodes.select("node", "vector"), "vector").select("node", "vec_id").distinct())
    queries = named.where(is_query)
    asking = queries.select(F.col("node").alias("query")).distinct()
    with small_batches(vectors.sparkSession):
        count = nodes.count()
        links = neighbour_graph(nodes.drop("vector"), count)
        found = walk(asking, links, nodes.select("node", "code"), count)
    found = found.unionAll(asking.select("query", F.col("query").alias("other")))  # rows with the same vector

    vector_of = lambda name, vector: nodes.select(F.col("node").alias(name), F.col("vector").alias(vector))
    scored = (found.join(vector_of("other", "b"), "other").join(vector_of("query", "a"), "query")
              .select("query", "other", inner_product(F.col("a"), F.col("b")).alias("score")))
    # One row more than asked for, as a query is among the rows with its own vector.
    first = Window.partitionBy("node").orderBy("vec_id")
    few = named.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1).drop("place")
    order = (F.desc("score"), "vec_id")
    answers = (scored.join(few.withColumnRenamed("node", "other"), "other")
               .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
               .where(F.col("place") <= most + 1).select("query", "vec_id", "score"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    return (asked.join(answers, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score"))
