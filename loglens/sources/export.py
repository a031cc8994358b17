"""Writing rendered log lines as a log directory with a fixed layout.

Spark writes part files with generated names; the layout names the files
(``apache/access.log``, ``json/app_00.json`` ...), so each format is written to
its own staging folder and the part files are then renamed through the
Hadoop FileSystem, a metadata-only operation. A format written as one file is
produced by one writer task; the JSON lines are spread over ``n_files``
writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target file of each single-file format, relative to the dataset root.
SINGLE_FILE_LAYOUT = {"apache": "apache/access.log", "syslog": "syslog/syslog.log",
                      "nginx": "nginx/error.log"}


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _part_files(spark: SparkSession, folder: str) -> list:
    fs, p = _hadoop(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    return sorted(parts, key=lambda x: x.getName())


def _move(spark: SparkSession, source, target: str) -> None:
    fs, t = _hadoop(spark, target)
    fs.mkdirs(t.getParent())
    if not fs.rename(source, t):
        raise OSError(f"could not move {source} to {target}")


def write_log_dataset(spark: SparkSession, rendered: DataFrame, target: str,
                      n_files: int = 20) -> None:
    """Writes ``(format, line)`` rows under ``target`` in the fixed layout.

    JSON lines are spread round-robin over ``n_files`` files ``json/app_NN.json``.
    Records with no time are written like the others.
    """
    staging = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"  # removed again below
    for fmt, rel in SINGLE_FILE_LAYOUT.items():
        rows = rendered.where(F.col("format") == fmt).select("line")
        rows.repartition(1).write.text(f"{staging}/{fmt}")
        parts = _part_files(spark, f"{staging}/{fmt}")
        if parts:
            _move(spark, parts[0], f"{target}/{rel}")
    json_rows = rendered.where(F.col("format") == "json").select("line")
    json_rows.repartition(n_files).write.text(f"{staging}/json")
    for i, part in enumerate(_part_files(spark, f"{staging}/json")):
        _move(spark, part, f"{target}/json/app_{i:02d}.json")
    fs, p = _hadoop(spark, staging)
    fs.delete(p, True)


def read_dataset(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line)`` of every line of every log file under ``root``, as read back."""
    from loglens.sources.files import read_lines
    return read_lines(spark, root, number=False).select("path", "line")
