"""A live feed of attack candidates, numbered for each address in the order they arrive.

Every micro-batch adds its candidates to the feed, and stores how many each address has had so far;
a repeated batch starts again from the counts before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import events as E
from loglens.streaming.batches import store_batch, stored_batches

FEED = ("ip string, nth bigint, ts timestamp, source_file string, line_no bigint, severity int, "
        "description string")
COUNTS = "ip string, seen bigint"


def number_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store one micro-batch of candidates, numbered on from the batches before."""
    spark = rows.sparkSession
    counts = stored_batches(spark, f"{path}/counts", COUNTS, batch, only_last=True)
    arrival = Window.partitionBy("ip").orderBy("ingested_at", "source_file", "line_no")
    numbered = rows.withColumn("place", F.row_number().over(arrival)).join(counts, "ip", "left")
    nth = (F.col("place") + F.coalesce("seen", F.lit(0))).cast("bigint")
    store_batch(numbered.select("ip", nth.alias("nth"), "ts", "source_file", "line_no", "severity", "description"),
                f"{path}/feed", batch)
    stored = stored_batches(spark, f"{path}/feed", FEED, batch + 1, only_last=True)
    now = stored.groupBy("ip").agg(F.max("nth").alias("seen"))
    store_batch(now.unionByName(counts.join(now, "ip", "left_anti")), f"{path}/counts", batch)


def attack_candidate_stream(lines: DataFrame, feed_path: str, checkpoint: str, available_now: bool = True,
                            year: int | None = None) -> StreamingQuery:
    """Full-mode attack candidates as their batch is processed; ``read_candidates`` reads the feed."""
    keep = ["source_file", "line_no", "ingested_at"]
    events = E.barrier(E.classify_lines(lines, year, keep=keep).select(
        *keep, "format", "parsed", "ts", "ip", "auth_ip", "event_types", "severity", "description"))
    rows = E.attack_candidate_rows(E.mode_events(events, ["full"]), keep=["ingested_at", "description"])
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: number_batch(batch, feed_path, number))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_candidates(spark: SparkSession, feed_path: str) -> DataFrame:
    return stored_batches(spark, f"{feed_path}/feed", FEED)
