"""Prepares the documents table for training a language model, stage by stage.

Every stage takes what its predecessor kept, and is stored before the next one starts, so a
stage that fails can be repeated from there. ``run`` applies all of them to the documents under a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, jobs, language, search, secrets, simhash, winnowing
from loglens.llm.rows import row_key
from loglens.sources.tables import read_table
from loglens.sources.workspace import fresh_dir

# Below this mean probability a text is in none of the learned languages.
LEAST_CONFIDENCE = 0.3
# Benchmark items of fewer words are found in texts that have nothing to do with them.
PASSAGE_WORDS = winnowing.WINDOW_WORDS


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of each row, under a name that documents don't use."""
    return docs.withColumn("__row", row_key(F.col("doc_id"), F.col("text")))


def texts(docs: DataFrame) -> DataFrame:
    """What the operators need, so that other columns can have any name."""
    return docs.select("doc_id", "text")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language the corpus has labels for, and fill in missing labels."""
    network = jobs.language_network(docs)
    found = docs.withColumn("__found", language.identify(F.col("text"), network))
    found = found.where((F.col("__found.lang") != language.UNDETERMINED)
                        & (F.col("__found.score") >= LEAST_CONFIDENCE))
    return found.withColumn("lang", F.coalesce("lang", "__found.lang")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    groups = simhash.near_duplicates(texts(docs), shingle_words=3, radius=2)
    firsts = groups.select(F.col("first_row").alias("__row")).distinct()
    return keyed(docs).join(firsts, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, of at least ``PASSAGE_WORDS`` words."""
    items = read_table(spark, sf_dir, "benchmark")
    items = items.where(F.regexp_count("text", F.lit(search.TERM)) >= PASSAGE_WORDS)
    found = winnowing.overlaps(texts(docs), items).where("n_hit > 0").withColumnRenamed("row", "__row")
    return keyed(docs).join(found, "__row", "left_anti").select(docs.columns)


def live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that look live by a mark; published examples stay."""
    found = secrets.scan(docs.select("doc_id", "text", "source")).where(F.exists("spans", lambda s: s["live"]))
    found = found.select(F.col("row").alias("__row"), F.col("spans").alias("__spans")).dropDuplicates(["__row"])
    spans = F.coalesce("__spans", F.array().cast(found.schema["__spans"].dataType))
    return (keyed(docs).join(found, "__row", "left").withColumn("text", secrets.redact(F.col("text"), spans))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids, ready for training."""
    encoded = docs.withColumn("tokens", bpe.encode(F.col("text"), jobs.word_vocabulary()))
    return encoded.select("doc_id", "lang", "source", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("secrets", live_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stored = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
