import random
import re

import pytest

from loglens.llm import winnowing


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items, window):
    """Hit words and items, by comparing every window with every place."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(len(own), window)
        wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("window", [10, 3])
def test_overlap_equals_comparing_all_windows(spark, window):
    pick = random.Random(5)
    text = lambda n, letters: " ".join(pick.choices(letters, k=n))
    items = [(i, text(pick.randint(0, 40), "abcdefghijklmnop")) for i in range(30)]
    items += [(30, None), (31, ""), (32, "Ünique"), (33, "two, words"), (34, items[3][1]), (None, items[4][1]),
              (35, "ab " * 12), (36, text(9, "xyz"))]
    docs = [(None, None), (1, ""), (2, "ünique ÜNIQUE unique two-words TWO"), (3, "ab " * 40)]
    for i in range(4, 80):
        parts = [text(pick.randint(0, 30), "abcdefghijklmnopqrst")]
        for _ in range(pick.randint(0, 4)):
            words = words_of(pick.choice(items)[1])
            start = pick.randint(0, len(words))
            parts += [", ".join(words[start:start + pick.randint(1, 30)]).upper(), text(pick.randint(0, 5), "pqr")]
        docs.append((i, " ".join(parts)))
    docs += [docs[10], (11, docs[12][1])]
    found = winnowing.overlaps(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_hit int"),
        spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string"), window)
    got = sorted(((r.doc_id or -1, r.n_words, r.n_hit, r.item_ids) for r in found.collect()))
    assert got == sorted((i or -1, *plain_overlap(t, items, window)) for i, t in docs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert winnowing.overlaps(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in winnowing.overlaps(docs, items.limit(0)).collect()] == [0]
