"""Runs of server errors on a live stream, whatever order a file's lines arrive in.

Three tables lie under the result's path, and each micro-batch adds one version to them:

- ``runs``: for every file its last line so far and the length of its current run of errors;
- ``rows``: the rows that full mode reports, as they arrived;
- ``alerts``: alerts, and for files that were judged again the line from which these replace older ones.

A file whose new lines follow those seen before goes on from its run length. If a line arrives late, the
file is judged again from the last row before it that ended a run. All of this is done by joins and
windows, so no file is held in one piece. A repeated micro-batch starts from the versions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import events as E
from loglens.operators.detect import STREAK_EVERY, error_streak_alerts
from loglens.sources.workspace import stored
from loglens.streaming.batches import store_batch, stored_batches

ROWS = "source_file string, line_no bigint, ts timestamp, event_types int, status int"
RUNS = "source_file string, last_line bigint, run bigint"
ALERTS = "source_file string, line_no bigint, ts timestamp, replaces_from bigint, batch bigint"


def _is_error() -> Column:
    return F.coalesce(F.col("status").between(500, 599), F.lit(False))


def judge_batch(rows: DataFrame, path: str, batch: int, every: int = STREAK_EVERY) -> None:
    """Store the alerts and run lengths that follow from one micro-batch of reported rows."""
    spark = rows.sparkSession
    store_batch(rows, f"{path}/rows", batch)
    rows = stored_batches(spark, f"{path}/rows", ROWS, batch + 1, only_last=True)
    runs = stored_batches(spark, f"{path}/runs", RUNS, batch, only_last=True)
    arrived = rows.groupBy("source_file").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    files = stored(arrived.join(runs, "source_file", "left").withColumn(
        "late", F.coalesce(F.col("first") <= F.col("last_line"), F.lit(False))), "files")

    late = files.where("late").select("source_file", "first")
    earlier = stored_batches(spark, f"{path}/rows", ROWS, batch).join(late, "source_file")
    ended = earlier.where(~_is_error() & (F.col("line_no") < F.col("first"))).groupBy("source_file").agg(
        F.max("line_no").alias("ended"))
    again = (late.select("source_file").join(ended, "source_file", "left")
             .select("source_file", F.coalesce("ended", F.lit(0)).alias("replaces_from")))
    again = stored(again, "again")
    earlier = earlier.join(again, "source_file").where("line_no > replaces_from").select(*rows.columns)

    carried = files.where("not late and run > 0").select("source_file", "run")
    alerts, after = error_streak_alerts(rows.unionByName(earlier), ["full"], every, carried=carried, with_runs=True)
    alerts = alerts.select("source_file", "line_no", "ts", F.lit(None).cast("bigint").alias("replaces_from"))
    marks = again.select("source_file", F.lit(None).cast("bigint").alias("line_no"),
                         F.lit(None).cast("timestamp").alias("ts"), "replaces_from")
    store_batch(alerts.unionByName(marks).withColumn("batch", F.lit(batch).cast("bigint")),
                f"{path}/alerts", batch)

    changed = files.join(after, "source_file").select(
        "source_file", F.greatest("last", F.coalesce("last_line", "last")).alias("last_line"),
        F.col("run_full").alias("run"))
    rest = runs.join(files, "source_file", "left_anti")
    store_batch(changed.unionByName(rest), f"{path}/runs", batch)


def error_streak_stream(lines: DataFrame, alerts_path: str, checkpoint: str, every: int = STREAK_EVERY,
                        available_now: bool = True, year: int | None = None) -> StreamingQuery:
    """Full-mode server-error streak alerts; ``read_streaks`` reads those that hold now."""
    events = E.barrier(E.classify_lines(lines, year).select(
        "source_file", "line_no", "ts", "parsed", "event_types", "status"))
    rows = E.matched_events(events).select("source_file", "line_no", "ts", "event_types", "status")
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: judge_batch(batch, alerts_path, number, every))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_streaks(spark: SparkSession, alerts_path: str) -> DataFrame:
    """``source_file, line_no, ts`` of all alerts that no later batch has replaced."""
    alerts = stored_batches(spark, f"{alerts_path}/alerts", ALERTS)
    marks = alerts.where("line_no is null").select(
        F.col("source_file").alias("file"), F.col("replaces_from").alias("from_line"), F.col("batch").alias("by"))
    alerts = alerts.where("line_no is not null")
    replaced = ((F.col("source_file") == F.col("file")) & (F.col("by") > F.col("batch"))
                & (F.col("line_no") > F.col("from_line")))
    return alerts.join(marks, replaced, "left_anti").select("source_file", "line_no", "ts")
