import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm import alignment

SCHEMA = "doc_id long, text string, block string, pairs int"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def groups(text, folder):
    """A text's groups as lists of ids, token by token."""
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text:
        return []
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    letters = {c: bytes([i]) for i, c in enumerate(byte_letters())}
    a_bytes = [b"".join(letters[c] for c in token) for token in a.tokens]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, pieces.id_to_piece(b))]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    end = lambda tokens: np.cumsum([len(t) for t in tokens]).tolist()
    a_end, b_end = end(a_bytes), end(b_bytes)
    found, start = [], 0
    for stop in sorted(set(a_end) & set(b_end)):
        found.append([[i for i, e in zip(ids, ends) if start < e <= stop] for ids, ends in ((a.ids, a_end), (b, b_end))])
        start = stop
    return found


def byte_letters():
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(i) if i in plain else chr(next(others)) for i in range(256)]


def expected(docs, folder):
    found = [(i, groups(text, folder)) for i, text, *_ in docs]
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for _, g in found]
    count = Counter(pair for links in linked for pair in links)
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    written = lambda g: ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
    return [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links.total(),
             hashlib.sha256(written(g).encode()).hexdigest() if g else "",
             sum(n for p, n in links.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in links.items()))
            for (i, g), links in zip(found, linked)]


def test_equals_counting_link_by_link(spark, folder, monkeypatch):
    pick = random.Random(2)
    words = ["".join(pick.choices("etaoinshrdlé", k=pick.randint(1, 9))) for _ in range(150)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(1, 60)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, " "), (303, "a▁b"), (304, "<s> </s> <|endoftext|> <unk> <0x41>"),
             (305, "\x00\n\n\t 日本語 ½ é 🙂"), (306, "x" * 3000 + " " * 6000 + "y"), (307, docs[5][1]),
             (307, docs[5][1]), (None, "no id")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(3)
    monkeypatch.setattr(alignment, "GROUP_LINKS", 3)
    found = [tuple(r) for r in alignment.compare(frame, folder).collect()]
    assert sorted(found, key=str) == sorted(expected(docs, folder), key=str)


def test_blocks_and_large_groups_change_nothing(folder, monkeypatch):
    texts = ["the cat sat", None, "　" * 40 + "aé" * 30, "", "one  two"]
    tokenizers = alignment.Tokenizers(folder)
    plain = alignment.align(texts, tokenizers)
    monkeypatch.setattr(alignment, "GROUP_LINKS", 0)
    assert all(np.array_equal(x, y) for x, y in zip(plain, alignment.align(texts, tokenizers)))


def test_records_come_sorted_through_many_runs(monkeypatch):
    pick = np.random.default_rng(1)
    records = pick.integers(0, 50, (5000, 3))
    for name, value in {"RUN_RECORDS": 100, "MOST_RUNS": 4, "FRAME_RECORDS": 7}.items():
        monkeypatch.setattr(alignment, name, value)
    found = list(alignment.sorted_records(np.array_split(records, 300)))
    assert found == sorted(map(tuple, records.tolist()))
    assert list(alignment.sorted_records([])) == []


def test_counts_and_maxima_go_back_to_the_blocks():
    # Pairs 10 and 11 belong to the first id 1, pair 20 to 2.
    records = [(10, 0, 2), (10, 1, 1), (11, 1, 3), (12, 0, 1), (20, 0, 1)]
    assert list(alignment.weigh(iter(records), 10)) == [
        (0, 10, 3, True), (1, 10, 3, True), (1, 11, 3, True), (0, 12, 1, False), (0, 20, 1, True)]


def test_empty_table(spark, folder):
    assert alignment.compare(spark.createDataFrame([], SCHEMA), folder).count() == 0
