import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import jobs, rules, toxicity


def accuracy(spark, data_dir, job, label):
    """Held-out accuracy at one size, and a check that every document has a score."""
    base = f"{data_dir}/sf0.1"
    found = job(spark, base)
    documents = spark.read.parquet(f"{base}/documents.parquet")
    assert found.count() == documents.count()
    assert found.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.5)").count() == 0
    truth = spark.read.parquet(f"{base}/labels.parquet")
    return found.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_documents(spark, data_dir):
    assert accuracy(spark, data_dir, jobs.quality_scores, "quality") > 0.97


def test_toxicity_on_held_out_documents(spark, data_dir):
    assert accuracy(spark, data_dir, jobs.toxicity_scores, "toxic") > 0.95


def test_rules_as_expressions_equal_rules_in_numpy(spark):
    pick = np.random.default_rng(1)
    table = pick.random((600, len(rules.STATISTICS)))
    label = (table[:, 2] > 0.4) & (table[:, 5] < 0.7)
    ensemble = rules.fit(table, label)
    assert 0 < len(ensemble.rules) < 200
    total = ensemble.base + sum(w * rules.holds(r, table) for r, w in ensemble.rules)
    expected = 1 / (1 + np.exp(-total))
    assert ((expected > 0.5) == label).mean() > 0.97
    frame = spark.createDataFrame([(i, tuple(map(float, row))) for i, row in enumerate(table)],
                                  "i int, s struct<" + ",".join(f"{n}:double" for n in rules.STATISTICS) + ">")
    found = [r.score for r in frame.select("i", ensemble.score(F.col("s")).alias("score")).sort("i").collect()]
    assert found == pytest.approx(list(expected))


def test_label_model_trusts_voters_by_their_record():
    pick = np.random.default_rng(2)
    toxic = pick.random(3000) < 0.2
    fires = lambda if_toxic, if_clean: pick.random(3000) < np.where(toxic, if_toxic, if_clean)
    good, weak, noise = fires(0.7, 0.01), fires(0.5, 0.03), fires(0.2, 0.2)
    votes = np.stack([good, weak, noise, noise, noise], axis=1)
    known = np.where(pick.random(3000) < 0.3, toxic, np.nan)
    given = toxicity.label_model(votes, known)
    assert given[good].mean() > 0.9 and given[noise & ~good & ~weak].mean() < 0.5 < given[weak & noise].mean()
    assert ((given > 0.5) == toxic)[np.isnan(known)].mean() > 0.9


@pytest.mark.parametrize("labels", [[], [(1, None, None)], [(1, 1, 1), (2, 0, 0), (2, 1, 0), (None, 1, 1)]])
def test_odd_documents_and_few_labels(spark, workdir, labels):
    texts = [(1, "one two three"), (2, None), (2, ""), (None, "some words here"), (3, "word " * 20_000)]
    spark.createDataFrame(texts, "doc_id long, text string").withColumns(
        {name: F.lit("x") for name in ("label", "statistics", "score")}).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    for job in (jobs.quality_scores, jobs.toxicity_scores):
        rows = job(spark, workdir).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)


def test_a_word_of_few_toxic_texts_counts():
    """A word that one in a hundred toxic texts holds, and no other text, makes a text toxic."""
    pick = np.random.default_rng(3)
    plain = ["".join(pick.choice(list("abcdefgh"), 5)) for _ in range(300)]
    some = lambda *words: " ".join(pick.permutation([*pick.choice(plain, 40), *words]))
    labelled = [(some(*["common"] * 3) if i % 100 else some(*["seldom"] * 3), True) for i in range(2500)]
    labelled += [(some(), False) for _ in range(2500)]
    classifier = toxicity.train(labelled, [some() for _ in range(500)])
    lexicon = toxicity.Lexicon(classifier.terms)
    rare, common, clean = classifier.scores(lexicon.shares([some(*[w] * 3) for w in ("seldom", "common", "zebra")]))
    assert min(rare, common) > 0.5 > 10 * clean
