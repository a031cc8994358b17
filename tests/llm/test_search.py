import math
import random
import re
from collections import Counter

import pytest

from loglens.llm import search

DOCS, ITEMS = "doc_id long, text string, item string", "item_id string, text string, score int"


def terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def every_score(docs, items, k):
    """All documents scored for all items, without any short cut."""
    counts = [(i, Counter(terms(t))) for i, t, _ in docs]
    counts = [(i, c) for i, c in counts if c]
    n_all = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item in {i for i, _, _ in items}:
        wanted = {t for i, text, _ in items if i == item for t in terms(text)}
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * len(counts) // n_all
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        found += [(item, rank, None if gone else doc_id, -score)
                  for rank, (score, gone, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture()
def tables():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdé1", k=pick.randint(1, 4))) for _ in range(400)]
    some = lambda n: " ".join(words[min(int(pick.paretovariate(0.6)) - 1, 399)] for _ in range(n))
    docs = [(i, some(pick.randint(1, 80)), None) for i in range(3000)]
    docs += [(i, docs[7][1], None) for i in range(4000, 4400)]  # copies that tie
    docs += [(None, docs[8][1], None), (5000, None, None), (5001, "", None), (5002, " -- ", None), docs[9], docs[9],
             (5003, "AbC É-é a.b " * 50_000, None)]
    items = [(f"i{i}", some(pick.randint(1, 40)), 0) for i in range(30)]
    items += [("copy", docs[7][1], 0), ("none", None, 0), ("odd", "zzz ??", 0), ("i1", "extra É", 0), items[2]]
    return docs, items


def test_equals_scoring_every_document(spark, tables, monkeypatch):
    docs, items = tables
    frames = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    expected = every_score(docs, items, 10)
    assert sorted((tuple(r) for r in search.search(*frames).collect()), key=str) == expected
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 300)  # several blocks of items
    assert sorted((tuple(r) for r in search.search(*frames).collect()), key=str) == expected


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    text = "AbC É-é a.b x1 " * 40
    for size in (1, 7, 10_000):
        monkeypatch.setattr(search, "PIECE_BYTES", size)
        assert search.count_terms(text.encode()) == Counter(t.encode() for t in terms(text))


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0][:3], DOCS), spark.createDataFrame(tables[1], ITEMS)
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
