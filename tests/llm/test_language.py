import numpy as np
from pyspark.sql import functions as F

from loglens.llm import jobs, language


def test_gradients_equal_finite_differences(monkeypatch):
    monkeypatch.setattr(language, "STEPS", 2)
    network = language.train([("ab cd", "a"), ("xy", "b"), ("xyz ab", "c")])
    data, counts = language.segments([b"ab cd ab", b"xyzzy", b"q"])
    known = np.array([0, 1, 2])
    for name in ("read", "carry", "tell", "prior"):
        setattr(network, name, getattr(network, name).astype(np.float64))

    def loss():
        given = network.probabilities(network.states(data))
        chosen = -np.log(given[:, np.arange(3), known])
        return (chosen * (data.T != 0)).sum() / np.count_nonzero(data)
    for weights, gradient in zip(network.weights(), network.gradients(data, known)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weights[place]
        weights[place] = before + 0.01
        more = loss()
        weights[place] = before - 0.01
        less = loss()
        weights[place] = before
        assert abs((more - less) / 0.02 - gradient[place]) < 0.02 * abs(gradient[place]) + 1e-4


def test_held_out_accuracy(spark, data_dir):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and n_chars > 50")
    held_out = found.where("held_out").join(truth, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1 or score is null or lang_pred is null").count() == 0


def test_texts_without_letters_and_labels(spark):
    network = language.train([("the cat and the dog", "en"), ("der hund und die katze", "de")])
    texts = [None, "", " 12 !?", "The dog. " * 5000, "é"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, lang string")
    found = {r.id: r.found for r in frame.select(
        "id", language.identify(F.col("text"), network).alias("found")).collect()}
    assert [tuple(found[i]) for i in range(3)] == [("und", 0.0)] * 3
    assert found[3].lang == "en" and found[4].lang in ("de", "en")
    nothing = language.train(language.sample(frame.where("false"), "text", "lang"))
    assert frame.select(language.identify(F.col("text"), nothing).alias("f")).first().f.lang == "und"


def test_copies_of_one_text_do_not_fill_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PASSAGES", 50)
    rows = spark.range(8000).selectExpr("if(id % 2 = 0, 'same text', concat('text ', id)) text",
                                        "if(id % 4 < 2, 'a', 'b') lang", "1 language", "2 `order`")
    found = language.sample(rows, "text", "lang")
    assert len(set(found)) == len(found) == 100
    assert sorted({lang for _, lang in found}) == ["a", "b"]


def test_a_sample_is_the_lowest_hashes_however_many_rows_there_are(spark):
    labels = spark.range(20_000).selectExpr("id doc_id", "int(id % 2) toxic")
    found = jobs.labelled_ids(labels, "toxic", 5, 0, 100)
    order = F.xxhash64("doc_id")
    for label in (0, 1):
        kept = labels.where((F.col("toxic") == label) & ~jobs.in_fold(F.col("doc_id"), 5, 0))
        expected = {r.doc_id for r in kept.orderBy(order).limit(100).collect()}
        assert {r.doc_id for r in found.where(F.col("label") == label).collect()} == expected
