import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import bpe, jobs


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.word_vocabulary()


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))


def odd_texts():
    """Made-up texts: white space of all kinds, long runs, special tokens, accents, emoji."""
    letters = " abcdefghijklmnop'SéñΣß12<|>.,!\n\t日"
    pick = random.Random(7)
    return [
        "", " ", "\n\n", "a", "I'LL we've 's", "foo<|endoftext|>bar<|startoftext|>", "<|other|>",
        "aaaaaaaaa " * 3, "x" * 5000, "a\x1cb\x85c d", "ΟΔΟΣ Σ", "İ é ́e", "🎉🎉 ok",
        *("".join(pick.choice(letters) for _ in range(pick.randint(1, 90))) for _ in range(400))]


def test_encoding_and_decoding_equal_the_tokenizers_library(spark, vocabulary, reference):
    texts = odd_texts()
    rows = (spark.createDataFrame(list(enumerate(texts)), "id long, text string")
            .withColumn("ids", bpe.encode(F.col("text"), vocabulary))
            .withColumn("decoded", bpe.decode(F.col("ids"), vocabulary)).collect())
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode(texts[row.id], add_special_tokens=False).ids
        assert row.ids == ids, repr(texts[row.id])
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_forgetting_chunks_changes_nothing(vocabulary, monkeypatch):
    encoder = bpe.Encoder(vocabulary)
    texts = odd_texts()
    before = [encoder.encode([t])[0].tolist() for t in texts]
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 10)
    assert [encoder.encode([t])[0].tolist() for t in texts] == before


def test_digests_of_null_empty_and_repeated_documents(spark, workdir):
    texts = [(1, None), (2, ""), (3, "Hello there"), (3, "Hello there"), (None, "hello")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    frame.write.parquet(f"{workdir}/documents.parquet")
    rows = jobs.token_digests(spark, workdir).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert len(rows) == 5
    assert {tuple(r)[1:] for r in rows if r.doc_id in (1, 2)} == {(0, empty, empty)}
    assert len({tuple(r) for r in rows if r.doc_id == 3}) == 1


def test_empty_table(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert jobs.token_digests(spark, workdir).count() == 0
