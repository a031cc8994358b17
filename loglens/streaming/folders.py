"""A stream of the lines of plain log files, as the files land in a folder.

Spark's own file source skips names that start with '_', which log folders may have. This source follows the
discovery rules of ``loglens.sources.files`` instead. Files found since the last batch become one delivery, whose list
is written down before it is read. The stream's offset is the number of the last delivery. So a batch
that is repeated reads the same files up to the same byte, and a stopped stream neither skips nor repeats any.

Files should be moved into the folder when they are complete, as for every file stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.timestamps import utc_date
from loglens.operators import events as E
from loglens.operators import metrics as M
from loglens.sources import byte_ranges
from loglens.sources.files import RANGE_BYTES, folder_uri
from loglens.sources.versions import write_version

SCHEMA = "source_file string, line string, ingested_at timestamp"
# Less than this isn't worth a task of its own.
LEAST_BYTES = 1 << 20


class Ranges(InputPartition):
    """Byte ranges for one task: ``(path, modified, start, end, size)``."""


class LogFolder(DataSource):
    """Options: ``path``, the watched folder, and ``deliveries``, where lists of files are kept; both as URIs.

    ``cores`` is the number of tasks over which a batch is spread if it is large enough.
    """

    @classmethod
    def name(cls) -> str:
        return "log_folder"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogFolderReader(self.options["path"], self.options["deliveries"], int(self.options.get("cores", 1)))


class LogFolderReader(DataSourceStreamReader):
    def __init__(self, path: str, deliveries: str, cores: int = 1):
        self.path, self.deliveries, self.cores = path, deliveries, cores
        self.seen, self.last = None, 0

    def initialOffset(self) -> dict:
        return {"delivery": 0}

    def _delivery(self, number: int) -> list[list]:
        """The files of a delivery: path, size, and the microsecond in which each was last changed."""
        store, folder = byte_ranges.opened_folder(self.deliveries)
        with store.open_input_stream(f"{folder}/{number:012d}.json") as file:
            return json.loads(file.read())

    def _write_down(self, number: int, files: list[list]) -> None:
        store, folder = byte_ranges.opened_folder(self.deliveries)
        unfinished = f"{folder}/.{number:012d}.json"
        with store.open_output_stream(unfinished) as file:
            file.write(json.dumps(files).encode())
        store.move(unfinished, f"{folder}/{number:012d}.json")

    def _recall(self) -> None:
        """Take up the deliveries that earlier runs of the stream wrote down."""
        store, folder = byte_ranges.opened_folder(self.deliveries)
        store.create_dir(folder)
        known, _ = byte_ranges.list_folder(store, folder, "", (".json",))
        self.last = max((int(path.removesuffix(".json")) for path, *_ in known), default=0)
        self.seen = {path for number in range(1, self.last + 1) for path, *_ in self._delivery(number)}

    def latestOffset(self) -> dict:
        if self.seen is None:
            self._recall()
        store, root = byte_ranges.opened_folder(self.path)
        folders, landed = [""], []
        while folders:
            files, below = byte_ranges.list_folder(store, root, folders.pop())
            folders += below
            landed += [[path, size, round(modified.timestamp() * 1e6)] for path, size, modified in files
                       if path not in self.seen]
        if landed:
            self._write_down(self.last + 1, sorted(landed))
            self.last += 1
            self.seen.update(path for path, *_ in landed)
        return {"delivery": self.last}

    def partitions(self, start: dict, end: dict) -> list[Ranges]:
        files = [file for number in range(start["delivery"] + 1, end["delivery"] + 1) for file in self._delivery(number)]
        most = min(RANGE_BYTES, max(sum(size for _, size, _ in files) // self.cores, LEAST_BYTES))
        tasks, held = [[]], 0
        for path, size, modified in files:
            for at in range(0, size, most):
                to = min(at + most, size)
                if held and held + to - at > most:
                    tasks.append([])
                    held = 0
                tasks[-1].append((path, modified, at, to, size))
                held += to - at
        return [Ranges(ranges) for ranges in tasks if ranges]

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        store, root = byte_ranges.opened_folder(self.path)
        for path, modified, start, end, size in partition.value:
            arrived = pa.scalar(datetime.fromtimestamp(modified / 1e6, timezone.utc), pa.timestamp("us", "UTC"))
            with store.open_input_file(f"{root}/{path}") as file:
                for lines in byte_ranges.read_lines(file, start, end, size):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(path, len(lines)), lines, pa.repeat(arrived, len(lines))],
                        ["source_file", "line", "ingested_at"])


def log_folder_stream(spark: SparkSession, log_dir: str, deliveries: str) -> DataFrame:
    """``source_file, line, ingested_at`` of non-empty lines as log files land under ``log_dir``.

    ``source_file`` is relative to the folder, ``ingested_at`` the file's modification time. ``deliveries`` is a
    folder of the stream's own, to be kept with its checkpoint. Lines have no numbers.
    """
    spark.dataSource.register(LogFolder)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(deliveries)
    kept = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return (spark.readStream.format("log_folder").option("path", folder_uri(spark, log_dir))
            .option("deliveries", kept).option("cores", spark.sparkContext.defaultParallelism).load())


def daily_counters_stream(lines: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
                          year: int | None = None) -> StreamingQuery:
    """Keeps the full-mode counters of every event day up to date; ``versions.read_latest`` reads them.

    A line counts for the UTC date of its own time, NULL where that is unreadable or the line unparsed. The state
    has one row of counters per day. Syslog times take the year in which their file arrived, unless given one.
    """
    events = E.classify_lines(lines, year).select(
        utc_date(F.col("ts")).alias("day"), "format", "parsed", "status_code", "event_types", "severity")
    counters = M.counters_by_mode(events, ["full"], ["day"]).select(
        "day", F.col("total").alias("lines_total"), F.col("parsed").alias("lines_parsed"),
        *(F.col(name).alias(f"sev_{name}") for name in ("info", "warn", "error", "critical")),
        "http_4xx", "http_5xx", F.col("security").alias("security_events"),
        F.col("performance").alias("performance_events"))
    writer = counters.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: write_version(batch, result_path, number))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
