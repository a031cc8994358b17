"""Brute-force alerts on a live stream, in the order in which lines arrive.

The state of an address is the start of its current window and the number of candidates in it. Every micro-batch
puts the stored states before the new candidates, sorts both by address and arrival, and folds them row by row. A task
holds one state at a time, so an address may have any number of rows. States are never dropped, and a
repeated micro-batch starts from the states before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import events as E
from loglens.operators.detect import BRUTE_FORCE_THRESHOLD, BRUTE_FORCE_WINDOW_SEC
from loglens.sources.workspace import stored
from loglens.streaming.batches import store_batch, stored_batches

ALERTS = "ip string, window_start timestamp, alert_ts timestamp"
STATES = "ip string, start long, n long"


def fold(rows: Iterable[tuple], threshold: int, window: int) -> Iterator[tuple]:
    """States and alerts, ``(ip, start, n, alert)``, of rows ``(ip, t, n)`` sorted by address.

    A row with ``n`` is an address's state so far and comes first. Alerts have no ``n``, states no ``alert``.
    """
    address, start, n = None, 0, 0
    for ip, t, known in rows:
        if ip != address:
            if address is not None:
                yield address, start, n, None
            address, n = ip, 0
        if known is not None:
            start, n = t, known
            continue
        start, n = (t, 1) if n == 0 or t - start > window else (start, n + 1)
        if n == threshold:
            yield ip, start, None, t
    if address is not None:
        yield address, start, n, None


def fold_batch(candidates: DataFrame, path: str, batch: int, threshold: int = BRUTE_FORCE_THRESHOLD,
               window: int = BRUTE_FORCE_WINDOW_SEC) -> None:
    """Store the alerts and states that follow from one micro-batch of candidates.

    Candidates have ``ip``, ``ts`` and, for their order, ``ingested_at, source_file, line_no``.
    """
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for row in fold(rows, threshold, window):
            found.append(row)
            if len(found) == 10_000:
                yield written(found)
                found = []
        if found:
            yield written(found)

    def written(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["ip", "start", "n", "alert"])

    order = ["ingested_at", "source_file", "line_no"]
    states = stored_batches(candidates.sparkSession, f"{path}/states", STATES, batch, only_last=True)
    rows = candidates.select("ip", F.unix_seconds("ts").alias("t"), F.lit(None).cast("long").alias("n"), *order)
    rows = rows.unionByName(states.withColumnRenamed("start", "t"), allowMissingColumns=True)
    # States have no time of arrival, and nulls come first.
    rows = rows.repartition("ip").sortWithinPartitions("ip", F.col("n").isNull(), *order).select("ip", "t", "n")
    found = stored(rows.mapInArrow(folded, "ip string, start long, n long, alert long"), "brute-force")
    store_batch(found.where("alert is not null").select(
        "ip", F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds("alert").alias("alert_ts")),
        f"{path}/alerts", batch)
    store_batch(found.where("alert is null").select("ip", "start", "n"), f"{path}/states", batch)


def brute_force_stream(lines: DataFrame, alerts_path: str, checkpoint: str, threshold: int = BRUTE_FORCE_THRESHOLD,
                       window: int = BRUTE_FORCE_WINDOW_SEC, available_now: bool = True,
                       year: int | None = None) -> StreamingQuery:
    """Full-mode brute-force alerts in arrival order; ``read_alerts`` reads them."""
    keep = ["source_file", "line_no", "ingested_at"]
    events = E.barrier(E.classify_lines(lines, year, keep=keep).select(
        *keep, "format", "parsed", "ts", "ip", "auth_ip", "event_types", "severity"))
    rows = E.attack_candidate_rows(E.mode_events(events, ["full"]), keep=["ingested_at"])
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: fold_batch(batch, alerts_path, number, threshold, window))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return stored_batches(spark, f"{alerts_path}/alerts", ALERTS)
