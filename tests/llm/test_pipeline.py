import random

from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import bpe, jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, words=300, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(words))


def test_every_stage_acts_and_keeps_clean_documents(spark, workdir):
    passage = " ".join(text(99).split()[:30])
    token = "0123456789abcdef01234567"  # made up for the test
    texts = {i: text(i) for i in range(20)} | {i: text(i, letters="mnopqrstuv") for i in range(20, 40)}
    texts |= {50: None, 51: "", 52: " 123 !!", 53: texts[3], 54: texts[7] + ".",
              55: f"{text(55)} {passage} {text(56)}", 56: f"{text(57)} token={token} {text(58)}"}
    docs = [(i, t, ("a" if i < 20 else "b") if i < 40 else None, f"s{i % 3}", 0) for i, t in texts.items()]
    docs += [docs[5], (None, text(70), "a", "s1", 0)]
    # Columns of the documents' own may have any name.
    clashing = {name: F.lit(1) for name in ("found", "row", "spans", "label", "first_row", "n_hit")}
    spark.createDataFrame(docs, COLUMNS).withColumns(clashing).write.parquet(f"{workdir}/documents.parquet")
    # A single common word is no passage.
    items = [(1, passage), (2, texts[5].split()[0]), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, workdir)
    vocabulary = jobs.word_vocabulary()
    rows = found.withColumn("text", bpe.decode(F.col("tokens"), vocabulary)).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == [*range(40), 56]
    assert len(rows) == 42 and all(r.n_tokens == len(r.tokens) and r.lang for r in rows)
    redacted = next(r.text for r in rows if r.doc_id == 56)
    assert "secret" in redacted and "0 1 2 3" not in redacted.replace("</w>", "")


def test_stages_return_the_columns_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_dir}/sf0.001").schema == docs.schema, name


def test_empty_table(spark, workdir):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
