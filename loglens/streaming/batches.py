"""Tables to which every micro-batch of a stream adds one folder, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.sources.versions import complete_versions, write_version


def store_batch(df: DataFrame, path: str, batch: int) -> None:
    """Add what a micro-batch made. If the batch is repeated, its newest version counts."""
    write_version(df, f"{path}/batch={batch}")


def stored_batches(spark: SparkSession, path: str, schema: str, before: int | None = None,
                   only_last: bool = False) -> DataFrame:
    """What the micro-batches before ``before`` stored at ``path``: all of them, or only the last one."""
    number = lambda folder: int(folder.rpartition("/batch=")[2].partition("/")[0])
    found = sorted(complete_versions(spark, f"{path}/batch=*"), key=number)
    found = [f for f in found if before is None or number(f) < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(found[-1:] if only_last else found))
