import random
import re

import pytest
from pyspark.sql import functions as F

from loglens.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies int"


def shared(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Targets by sharing the excess again and again, source by source."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, total * sum(sizes.values()), set(names)
    while open_:
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if part[s] > most * sizes[s]}
        if not full:
            return target | part
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def corpus(n=4000):
    pick = random.Random(5)
    rows = [(i, " ".join("w" * pick.randint(1, 5) for _ in range(int(pick.paretovariate(1.2)) + 3)),
             pick.choice(["b", "b", "b", "b", "a", "é", "z", "", None]), 0) for i in range(n)]
    odd = [(5000, None, "a", 0), (5001, "", "b", 0), (5002, " \t\n ", None, 0), (5003, "one word two", "tiny", 0),
           (None, "no id", "b", 0), (None, "no id", "b", 0), rows[3], rows[3]]
    return rows + odd


def test_sources_come_near_their_targets(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(docs).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert (sorted((r.doc_id or -1, r.source or "", r.size) for r in found)
            == sorted((i or -1, s or "", size(t)) for i, t, s, _ in rows))
    sizes = {s: sum(size(t) for _, t, o, _ in rows if o == s) for s in {r[2] for r in rows}}
    expected = shared(sizes)
    assert sum(expected.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(expected[source]) for r in own)
        assert abs(sum(r.taken for r in own) - expected[source]) <= max(r.size for r in own)
    assert all(r.taken == r.size * r.copies and 0 <= r.copies <= 2 for r in found)


def test_the_choice_does_not_depend_on_how_rows_are_stored(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    once = mixing.mix(docs)
    again = mixing.mix(docs.orderBy(F.desc("text")).repartition(7))
    assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))
    other = mixing.mix(docs, seed=8)
    assert sorted(map(str, once.collect())) != sorted(map(str, other.collect()))


def test_one_source_over_many_tasks(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                      F.when(F.col("id") % 10 > 0, F.lit("all")).alias("source"))
    found = mixing.mix(docs, weights=(1.0,), total=0.5).groupBy("source").agg(
        F.sum("copies").alias("n"), F.first("target").alias("target")).collect()
    assert all(abs(3 * r.n - r.target) <= 3 for r in found) and len(found) == 2


def test_empty_table_and_impossible_total(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(spark.createDataFrame([(1, "a", "s", 0)], SCHEMA), total=3.0)
