"""Log directories: discovery, line reading, line counts and shard writing.

Discovery follows the log-directory rules: regular files at any depth whose
name ends in ``.log`` or ``.json`` (case-sensitive); a file is skipped when its
name or any directory on its path below the root starts with ``.``. Names that
start with ``_`` are included. Spark tasks list the folders, each a limited number of entries, and pass on the
folders that are left; the driver holds no list of files.

Files are then cut into byte ranges of a fixed length, kept in a table. The same rows tell one step which lines to
count and the next which lines to read and how to number them, so the number of cores, the
settings of the session and lost executors change neither lines nor numbers (see ``byte_ranges``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.sources import byte_ranges
from loglens.sources.byte_ranges import LOG_SUFFIXES, opened_folder
from loglens.sources.workspace import stored

RANGE_BYTES = 64 << 20
# Entries that a task lists before it passes on the folders left.
LISTED_AT_ONCE = 20_000
FILES = "path string, size long, modified_at timestamp"


def folder_uri(spark: SparkSession, root: str) -> str:
    """The full URI of a folder. Raises ``FileNotFoundError`` if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"no folder {root}")
    return fs.makeQualified(path).toString()


def _visit(uri: str, suffixes: tuple[str, ...], most: int):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = opened_folder(uri)
        for batch in batches:
            folders, listed = batch["path"].to_pylist(), 0
            while folders and listed < most:
                files, below = byte_ranges.list_folder(store, base, folders.pop(), suffixes)
                folders += below
                listed += len(files) + len(below) + 1
                yield _listing(files)
            yield _listing([(folder, None, None) for folder in folders])
    return visit


def _listing(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.timestamp("us", "UTC"))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["path", "size", "modified_at"])


def list_log_files(spark: SparkSession, root: str, suffixes: tuple[str, ...] = LOG_SUFFIXES) -> DataFrame:
    """``path, size, modified_at`` of every log file under ``root``; paths are relative to it.

    Raises ``FileNotFoundError`` when no file qualifies.
    """
    uri, parts, n_files = folder_uri(spark, root), [], 0
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
    while True:
        listed = stored(folders.mapInArrow(_visit(uri, suffixes, LISTED_AT_ONCE), FILES), "listing")
        parts.append(listed.where("size is not null"))
        found, left = listed.agg(F.count("size"), F.count_if(F.col("size").isNull())).first()
        n_files += found
        if not left:
            break
        # One folder a task as far as there are cores, so that few folders don't wait for each other.
        folders = listed.where("size is null").select("path").repartition(
            min(left, 16 * spark.sparkContext.defaultParallelism))
    if not n_files:
        raise FileNotFoundError(f"no .log or .json files under {root}")
    return reduce(DataFrame.unionAll, parts)


def scan_log_dir(spark: SparkSession, root: str) -> DataFrame:
    """One row per discovered log file: ``path`` relative to ``root``, '/'-separated."""
    return list_log_files(spark, root).select("path")


def plan_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path, size, start, end`` of consecutive byte ranges that cover every file. Empty files have none."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    return (files.where("size > 0").select("path", "size", F.explode(starts).alias("start"))
            .withColumn("end", F.least(F.col("start") + range_bytes, "size")))


def _dealt(ranges: DataFrame) -> DataFrame:
    """The ranges dealt out to tasks of about one full range each, and to every core if there are enough."""
    n, size = ranges.agg(F.count("*"), F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0))).first()
    tasks = max(size // RANGE_BYTES, min(n, ranges.sparkSession.sparkContext.defaultParallelism), 1)
    return ranges.repartition(tasks)


def _counted(ranges: DataFrame, uri: str) -> DataFrame:
    """``path, start, begun, ended``: the non-empty lines that begin in each range, and all that end in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = opened_folder(uri)
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                with store.open_input_file(f"{base}/{r['path']}") as file:
                    found.append(byte_ranges.count_lines(file, r["start"], r["end"], r["size"]))
            begun, ended = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["path"], batch["start"], pa.array(begun, pa.int64()), pa.array(ended, pa.int64())],
                ["path", "start", "begun", "ended"])
    return ranges.mapInArrow(count, "path string, start long, begun long, ended long")


def _read(ranges: DataFrame, uri: str) -> DataFrame:
    """``path, line_no, line`` of the ranges' non-empty lines, numbered on from each range's ``earlier``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = opened_folder(uri)
        for batch in batches:
            for r in batch.to_pylist():
                number = r["earlier"] + 1
                with store.open_input_file(f"{base}/{r['path']}") as file:
                    for lines in byte_ranges.read_lines(file, r["start"], r["end"], r["size"]):
                        numbers = pa.array(range(number, number + len(lines)), pa.int64())
                        number += len(lines)
                        yield pa.RecordBatch.from_arrays([pa.repeat(r["path"], len(lines)), numbers, lines],
                                                         ["path", "line_no", "line"])
    return ranges.mapInArrow(read, "path string, line_no long, line string")


def read_lines(spark: SparkSession, root: str, number: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Non-empty lines of every discovered file: ``path``, ``line_no`` and ``line``.

    ``line_no`` is the position among the file's non-empty lines, from 1. With
    ``number=False`` it is left out, which saves reading the files once to count.
    Whitespace-only lines are kept unchanged. Files are read as long as they were when they were listed.
    """
    uri = folder_uri(spark, root)
    ranges = plan_ranges(list_log_files(spark, root), range_bytes)
    if not number:
        return _read(_dealt(ranges.withColumn("earlier", F.lit(0).cast("long"))), uri).drop("line_no")
    ranges = stored(ranges, "ranges")
    counts = stored(_counted(_dealt(ranges), uri), "range-lines")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("path", "start", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("earlier"))
    return _read(_dealt(ranges.join(earlier, ["path", "start"])), uri)


def file_line_counts(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(path, lines)``: line terminators plus a final unterminated line, blank lines included.

    Files with no characters have no row.
    """
    ranges = plan_ranges(list_log_files(spark, root), range_bytes)
    return _counted(_dealt(ranges), folder_uri(spark, root)).groupBy("path").agg(F.sum("ended").alias("lines"))


def write_log_shards(lines: DataFrame, target: str, n: int = 20) -> None:
    """Writes the ``line`` column as exactly ``n`` text files (fewer only with fewer rows).

    A round-robin repartition gives every file its share of the lines; every
    line, repeats and empty ones included, is written once.
    """
    lines.select("line").repartition(n).write.mode("errorifexists").text(target)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in ``folder``, empty lines included."""
    return spark.read.text(folder).select(F.col("value").alias("line"))
