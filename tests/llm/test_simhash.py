import random
import re

import pytest
from xxhash import xxh64_intdigest

from loglens.llm import simhash
from loglens.llm.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    group = list(range(len(values)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                x, y = top(i), top(j)
                group[max(x, y)] = min(x, y)
    return [top(i) for i in range(len(values))]


def test_fingerprints_equal_the_definition():
    texts = ["", "one", "one two", "Ünï Ö A b c\x85d e", "a b c " * 50, "x y z\x1cq r  s\n t",
             *(" ".join(random.Random(i).choices("abcdefgh", k=i)) for i in range(60))]
    assert simhash.fingerprints(texts, 3).tolist() == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_links_connect_the_same_groups_as_comparing_all_pairs(spark, radius):
    pick = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(pick.choice([1, 2, 40])):
            values.add(value)
            value ^= sum({1 << pick.randrange(64) for _ in range(pick.choice([1, 2, 3, 4]))})
    values = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = simhash.links(spark.createDataFrame(signed, "value long"), radius)
    roots = {r.node: r.root for r in connected_components(found).collect()}
    groups = {}
    for (value,), group in zip(signed, plain_groups(values, radius)):
        groups.setdefault(group, set()).add(roots.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_components_of_chains_stars_and_nulls(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 7) for i in range(1000, 1300)]
    links = chain[::-1] + star + star[:5] + [(5, 5), (None, 3), (3, None), (7, 2)]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 2 for i in (2, 7, *range(1000, 1300))}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    rows = [(9, text), (4, text), (6, text + "!"), (6, text), (1, None), (2, ""),
            (3, " \n"), (None, "other words here entirely"), (None, text)]
    found = simhash.near_duplicates(spark.createDataFrame(
        [(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string"))
    got = sorted(((r.doc_id or -1, r.component_id or -1) for r in found.collect()))
    assert got == [(-1, -1), (-1, 4), (1, 1), (2, 1), (3, 1), (4, 4), (6, 4), (6, 4), (9, 4)]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
