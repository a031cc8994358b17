"""Jobs over stored tables: each takes the folder that holds them and returns a DataFrame."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (alignment, bpe, language, mixing, neighbours, rules, search, secrets, simhash, templates,
                         toxicity, warc, winnowing)
from loglens.llm.components import kept
from loglens.llm.folds import among_lowest, in_fold
from loglens.sources.tables import read_table
from loglens.sources.workspace import fresh_dir

# Labelled rows that a classifier learns from, of each label at most.
QUALITY_SAMPLE = 10_000
TOXICITY_SAMPLE = 2_500
WORD_VOCABULARY = "word_bpe_49k.json"


def word_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The lower-casing word vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return bpe.Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the decoded text.

    Two copies of a corpus were tokenized alike if these columns agree, without
    keeping or comparing the tokens themselves.
    """
    vocabulary = word_vocabulary()
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def language_network(documents: DataFrame) -> language.Network:
    """The language network learned from the documents that aren't held out."""
    learned = documents.where(~in_fold(F.col("doc_id"), 3, 1))
    return language.train(language.sample(learned, "text", "lang"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its language by the text alone, with the network's confidence."""
    documents = read_table(spark, base, "documents")
    network = language_network(documents)
    found = documents.select("doc_id", language.identify(F.col("text"), network).alias("found"))
    return found.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of which."""
    found = winnowing.overlaps(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id in its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, base, "documents")).drop("first_row")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document: counts and places of the secrets in it, and how many of them look live."""
    found = secrets.scan(read_table(spark, base, "documents"))
    plain = F.filter("spans", lambda s: s["kind"] != "random")
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")),
        F.sha2(secrets.written(plain), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def labelled_ids(labels: DataFrame, column: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``doc_id, label`` of up to ``most`` rows of each label outside the held-out fold.

    Ids with several labels have the largest. The choice depends on the ids alone.
    """
    known = (labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull()
                          & ~in_fold(F.col("doc_id"), folds, held_out))
             .groupBy("doc_id").agg(F.max(column).alias("label")))
    counts = {r["label"]: r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    some = [known.where((F.col("label") == label) & among_lowest(order, most, counts.get(label, 0)))
            .orderBy(order, "doc_id").limit(most) for label in (0, 1)]
    return some[0].unionAll(some[1])


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how likely it is of good quality, by rules over its statistics."""
    rows = kept(read_table(spark, base, "documents").select(
        "doc_id", rules.statistics(F.col("text")).alias("statistics")))
    chosen = labelled_ids(read_table(spark, base, "labels"), "quality", 3, 1, QUALITY_SAMPLE)
    learned = (rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "statistics.*", "label")
               .toPandas().sort_values(["doc_id", *rules.STATISTICS]))
    ensemble = rules.fit(learned[list(rules.STATISTICS)].to_numpy(np.float64), learned["label"].to_numpy())
    return (rows.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
                        ensemble.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how likely it is toxic, by a classifier trained under weak supervision.

    It learns from up to ``TOXICITY_SAMPLE`` documents of each label, and as many whose labels it doesn't read.
    """
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    chosen = labelled_ids(read_table(spark, base, "labels"), "toxic", 5, 0, TOXICITY_SAMPLE)
    order = F.xxhash64("doc_id")
    unlabelled = (documents.where(among_lowest(order, TOXICITY_SAMPLE, documents.count())).select("doc_id").distinct()
                  .orderBy(order, "doc_id").limit(TOXICITY_SAMPLE).withColumn("label", F.lit(None).cast("int")))
    sample = sorted((r.text, -1 if r.label is None else r.label) for r in documents.where("text is not null")
                    .join(F.broadcast(chosen.unionAll(unlabelled)), "doc_id").distinct().collect())
    classifier = toxicity.train([(text, label == 1) for text, label in sample if label >= 0],
                                [text for text, label in sample if label < 0])
    return (documents.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                             toxicity.score(F.col("text"), classifier).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Per page: what its record says, after writing all pages to web archives and reading them back."""
    index = warc.write(read_table(spark, base, "pages"), fresh_dir(spark, "archive"))
    return warc.read(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: its main text, without what surrounds it on the site."""
    pages = templates.extract(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth vector, among all vectors."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def item_rankings(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item by the terms they share."""
    return search.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how a byte-level and a word-piece tokenization of it align, and how usual their links are."""
    return alignment.compare(read_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many of its words a training mix takes, repeats counted."""
    return mixing.mix(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
