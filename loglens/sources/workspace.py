"""Working folders for jobs that write intermediate or result tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor must see it), one fresh sub-folder per run, so reruns never
collide. Only a local-mode session without that setting gets a temporary folder.
The folders belong to the session's owner, who may remove them once nothing reads their results.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local-mode
    session without one gets a fresh temporary folder, since there the driver
    and the executors share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="loglens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder ``<checkpoint dir>/loglens/<name>-<id>``."""
    return f"{checkpoint_root(spark)}/loglens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back, so that several steps can use it, and Spark knows its size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
