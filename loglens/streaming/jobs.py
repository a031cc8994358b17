"""Structured Streaming jobs over arriving log lines.

Input is a streaming frame of lines with ``source_file``, ``line_no``, ``line``
and, for arrival order, ``ingested_at`` - as delivered by a log collector into
a landing folder (:func:`line_stream`) or read from plain log files
(:func:`text_file_stream`). Parsing and classification are stateless and run
unchanged on a stream. Every job keeps its progress, and its state, in a
checkpoint folder, so a stopped job resumes where it left off without losing
or repeating rows.

Detectors, which need state for each address or file, have modules of their own. Syslog times take the year
in which a line arrived, unless a job is given another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens import MODES
from loglens.operators import events as E
from loglens.operators import metrics as M
from loglens.sources.versions import write_version

LINE_SCHEMA = "source_file string, line_no bigint, line string, ingested_at timestamp"


def line_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines delivered as Parquet files (``LINE_SCHEMA``) into ``landing_dir``.

    By default a micro-batch takes every file that has arrived, so the part
    files of one delivery are never split across batches (the file source
    orders files by modification time only, and parts of one delivery share
    it). Set ``max_files_per_trigger`` only when each delivery is one file.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def text_file_stream(spark: SparkSession, log_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """``source_file, line, ingested_at`` of the lines of log files as they appear under ``log_dir``.

    ``.log`` and ``.json`` files at any depth are read line by line and split over tasks, so lines
    have no numbers: this feeds counters, not the detectors. ``ingested_at`` is the file's
    modification time. Spark's file index skips names that start with '.' or '_', and lists new files with
    a task for each; ``folders.log_folder_stream`` does neither, and suits folders with many files.
    """
    reader = (spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{log,json}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(log_dir).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("ingested_at"))


def _start(df: DataFrame, checkpoint: str, output_mode: str, sink, available_now: bool,
           query_name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return sink(writer)


def event_table_stream(lines: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True, year: int | None = None) -> StreamingQuery:
    """Appends classified events of arriving lines to a Parquet table (exactly once)."""
    events = E.classify_lines(lines, year).select(*E.EVENT_COLUMNS)
    return _start(events, checkpoint, "append",
                  lambda w: w.format("parquet").option("path", table_path).start(), available_now)


def high_severity_stream(lines: DataFrame, feed_path: str, checkpoint: str, mode: str = "full",
                         available_now: bool = True, year: int | None = None) -> StreamingQuery:
    """Appends the high-severity feed of arriving lines, as each batch is processed."""
    rows = E.mode_events(E.barrier(E.classify_lines(lines, year).select(
        "source_file", "line_no", "format", "parsed", "ts", "ip", "event_types", "severity",
        "description")), [mode])
    feed = E.high_severity_rows(rows)
    return _start(feed, checkpoint, "append",
                  lambda w: w.format("parquet").option("path", feed_path).start(), available_now)


def summary_stream(lines: DataFrame, result_path: str, checkpoint: str,
                   available_now: bool = True, year: int | None = None) -> StreamingQuery:
    """Keeps the ten counters of every mode up to date in ``result_path``.

    The aggregation state is one row of conditional counts. After each batch the complete result
    (four rows) is stored as a new version; ``versions.read_latest`` reads the current one.
    """
    events = E.classify_lines(lines, year).select("format", "parsed", "status_code", "event_types",
                                                  "severity")
    counters = M.summary(events, MODES)
    return _start(counters, checkpoint, "complete", lambda w: w.foreachBatch(
        lambda batch, epoch: write_version(batch, result_path, epoch)).start(), available_now)


def top_ips_stream(lines: DataFrame, result_path: str, checkpoint: str, k: int = 10,
                   available_now: bool = True, year: int | None = None) -> StreamingQuery:
    """Per-address counts kept as streaming state; the current top ``k`` is stored after each batch.

    As with :func:`summary_stream`, ``versions.read_latest`` reads the current result.
    """
    events = E.barrier(E.classify_lines(lines, year).select("format", "parsed", "ip"))
    return _start(M.ip_counts(events), checkpoint, "complete", lambda w: w.foreachBatch(
        lambda batch, epoch: write_version(M.top_ips(batch, k), result_path, epoch)).start(), available_now)
