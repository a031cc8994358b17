"""Reading stored tables.

Tables are plain Parquet, one folder or file per table, read with column
pruning and filter pushdown. Log parsing is CPU-bound, so a table stored in
fewer pieces than the cluster has cores can be dealt out before parsing: the
session setting ``spark.loglens.parsePartitions`` names the number of tasks.
Without it, tables are parsed as they are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARSE_PARTITIONS = "spark.loglens.parsePartitions"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``base/name.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal ``df`` out to ``partitions`` tasks, by default as many as the session setting says, if any."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def read_log_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The ``log_lines`` table (source_file, line_no, line, ingested_at), spread for parsing."""
    df = read_table(spark, base, "log_lines")
    if columns:
        df = df.select(*columns)
    return spread(df)
