import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loglens.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score double"


def brute_force(rows, most):
    """Exact neighbours of every id divisible by 5, best first."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for at in np.flatnonzero(ids % 5 == 0):
        near = x @ x[at]
        others = [i for i in np.lexsort((ids, -near)) if i != at][:most]
        out[int(ids[at])] = [(int(ids[i]), near[i]) for i in others]
    return out


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 128)
    monkeypatch.setattr(neighbours, "BEAM", 120)
    monkeypatch.setattr(neighbours, "STEP", 40)
    pick = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(pick.normal(size=(2000, 16)))]
    found = {}
    frame = spark.createDataFrame([(i, v, 0.0) for i, v in rows], VECTORS)
    for r in neighbours.nearest(frame, F.col("vec_id") % 5 == 0, most=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = brute_force(rows, 10)
    assert found.keys() == exact.keys() and all(sorted(f) == list(range(1, 11)) for f in found.values())
    hits = sum(len({i for i, _ in found[q].values()} & {i for i, _ in exact[q]}) for q in exact)
    assert hits / (10 * len(exact)) > 0.9
    scores = {(q, i): s for q in exact for i, s in exact[q]}
    assert all(abs(s - scores.get((q, i), s)) < 1e-9 for q in found for i, s in found[q].values())


def test_equal_vectors_ties_and_rows_without_a_usable_vector(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 1.0]) for i in range(40)]
    rows = [*same, same[3], (50, [3.0, 0.0]), (55, [0.5, 0.0]), (60, None), (65, [0.0, 0.0]), (70, [nan, 1.0]),
            (75, [inf, 1.0]), (80, [None, 1.0]), (85, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (90, [])]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame([(i, v, 0.0) for i, v in rows], VECTORS),
                                F.col("vec_id") % 5 == 0, most=4).sort("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {*range(0, 40, 5), 50, 55}
    assert found[0] == [(50, 3.0), (1, 2.0), (2, 2.0), (3, 2.0)]
    assert found[35] == [(50, 3.0), (0, 2.0), (1, 2.0), (2, 2.0)]
    assert found[50] == [(0, 3.0), (1, 3.0), (2, 3.0), (3, 3.0)]


def test_few_rows(spark):
    frame = spark.createDataFrame([(5, [1.0, 0.0], 0.0), (6, [0.5, 0.5], 0.0)], VECTORS)
    assert [tuple(r) for r in neighbours.nearest(frame, F.col("vec_id") % 5 == 0).collect()] == [(5, 1, 6, 0.5)]
    assert neighbours.nearest(frame.where("vec_id = 5"), F.col("vec_id") % 5 == 0).count() == 0
    assert neighbours.nearest(frame.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_vectors_that_differ_by_slight_noise_find_each_other(spark):
    pick = np.random.default_rng(7)
    apart = pick.normal(size=(3000, 32))
    alike = pick.normal(size=32) + pick.normal(scale=1e-3, size=(3000, 32))
    both = np.concatenate([apart, alike])
    both /= np.linalg.norm(both, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(both.astype(np.float32))]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame([(*r, 0.0) for r in rows], VECTORS),
                                F.col("vec_id") % 5 == 0, most=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    exact = brute_force(rows, 10)
    for group in (range(0, 3000, 5), range(3000, 6000, 5)):
        assert sum(len(found[q] & {i for i, _ in exact[q]}) for q in group) > 9 * len(group)


def test_python_gets_the_vectors_around_nodes_in_small_batches(spark):
    def size(lists: pa.Array) -> pa.Array:
        return pa.array([lists.nbytes] * len(lists), pa.int64())

    wide = spark.range(0, 2000, 1, 1).select(F.array_repeat(F.col("id"), 1500).alias("around"))
    largest = lambda: wide.select(F.arrow_udf(size, "long")("around").alias("size")).agg(F.max("size")).first()[0]
    before = largest()
    with neighbours.small_batches(spark):
        assert largest() < 10e6 < before
    assert largest() == before


def test_searches_take_turns_at_a_node_that_many_ask(spark, monkeypatch):
    pick = np.random.default_rng(5)
    frame = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(pick.normal(size=(300, 8)))], VECTORS)
    search = lambda: sorted(map(tuple, neighbours.nearest(frame, F.col("vec_id") % 5 == 0, most=5).collect()))
    together = search()
    monkeypatch.setattr(neighbours, "TOGETHER", 3)
    assert len(together) == 300 and search() == together


def test_tasks_hold_few_nodes_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "DEALT", 50)
    nodes = spark.range(1000).select(F.col("id").alias("node"), F.lit(b"").alias("code"))
    links = nodes.select("node", ((F.col("node") + 1) % 1000).alias("other"), F.lit(1.0).alias("near"),
                         F.lit(True).alias("new"))
    held = neighbours.surroundings(links, nodes, 1000).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert held.sum() == 1000 and held.max() < 100


def test_a_link_is_new_only_if_it_was_not_there_before(spark):
    links = spark.createDataFrame([(1, 2, 0.9, False), (1, 2, 0.9, True), (1, 3, 0.8, True), (1, 4, 0.7, False)],
                                  "node long, other long, near double, new boolean")
    assert sorted(map(tuple, neighbours.best_links(links, 2).collect())) == [(1, 2, 0.9, False), (1, 3, 0.8, True)]


def near_copies(count, length=16):
    """Nodes of ``count`` made-up vectors that are one vector plus slight noise."""
    pick = np.random.default_rng(11)
    return [(i, v.tolist()) for i, v in enumerate(pick.normal(size=length) + pick.normal(scale=0.01, size=(count, length)))]


def as_nodes(spark, rows):
    frame = spark.createDataFrame(rows, "node long, vector array<float>")
    return frame.withColumn("packed", neighbours.packed(F.col("vector"), 16)).select("node", "packed.*").localCheckpoint()


def test_neighbours_that_meet_propose_only_links_that_are_new(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    nodes = as_nodes(spark, near_copies(600))
    edges = neighbours.block_edges(nodes, 600)
    both = neighbours.within_blocks(nodes, edges[0], 0).unionAll(neighbours.within_blocks(nodes, edges[1], 1))
    links = neighbours.best_links(both.withColumn("new", F.lit(True)), neighbours.NEIGHBOURS).localCheckpoint()
    around = neighbours.surroundings(links, neighbours.with_wishes(nodes.select("node", "code"), links), 600)
    proposed = around.select(F.explode(neighbours.meet(F.col("around"))).alias("link")).select("link.*").localCheckpoint()
    assert proposed.count() > 0
    assert proposed.join(links, ["node", "other"]).count() == 0


def test_first_links_do_not_depend_on_the_number_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    nodes = as_nodes(spark, near_copies(600))
    edges = neighbours.block_edges(nodes, 600)
    assert [len(e) for e in edges] == [3] * neighbours.DIRECTIONS
    first = lambda: sorted(map(tuple, neighbours.within_blocks(nodes, edges[0], 0).collect()))
    few = first()
    assert len(few) == 600 * neighbours.NEIGHBOURS
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        assert first() == few
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_first_links_hold_most_near_vectors_among_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 250)
    vectors = np.random.default_rng(3).normal(size=(4000, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    nodes = as_nodes(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    edges = neighbours.block_edges(nodes, 4000)
    found = {tuple(r) for i in range(neighbours.DIRECTIONS)
             for r in neighbours.within_blocks(nodes, edges[i], i).select("node", "other").collect()}
    near = vectors @ vectors.T
    np.fill_diagonal(near, -1)
    nearest = np.argsort(-near, axis=1)[:, :10]
    share = np.mean([(i, int(other)) in found for i, others in enumerate(nearest) for other in others])
    assert share > 0.5
