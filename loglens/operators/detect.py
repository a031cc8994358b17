"""Sequence detectors: brute-force bursts and runs of server errors.

Brute force. Per address, candidate events are folded in time order with a
state ``(start, n)``: the first event, or one more than ``window`` seconds after
``start``, resets the state to ``(t, 1)``; any other event adds one, and the
event that makes ``n`` exactly ``threshold`` raises one alert. An event exactly
``window`` seconds after ``start`` is inside. This anchored window is not a
tumbling, sliding or session window, so it is computed as an exact fold:

1. pre-aggregate events to ``(mode, ip, second, count)`` (map-side, so a hot
   address costs one row per second, not one row per event);
2. sort each address's seconds, and point from every second to the first one more than ``window`` later;
3. follow these pointers from an address's first second: they lead from window to window.

A task reads its sorted seconds in pieces and carries on only the rows of the window that is still open, of which
there are no more than ``window`` + 1. So memory doesn't depend on how long or how often an address attacks.

Streaks. Per source file, in line order, over the rows a mode reports: every
``every``-th consecutive server error (effective status 500-599) raises one
alert; any other reported row ends the run. One sort serves all modes: every line
is one row with a running count for each mode, and only alerts are listed by
mode. Files are cut into chunks of
``chunk_lines`` line numbers so one huge file spreads over many tasks; each
chunk's leading run is continued from the run carried out of earlier chunks,
which a small per-chunk summary table provides. After the sort, only rows that may
raise an alert and each chunk's last row, which has the chunk's totals, are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import MODES
from loglens.operators.events import shown_in
from loglens.sources.workspace import stored

BRUTE_FORCE_THRESHOLD = 5
BRUTE_FORCE_WINDOW_SEC = 120
STREAK_EVERY = 10
STREAK_CHUNK_LINES = 1_000_000


def candidates_per_second(candidates: DataFrame) -> DataFrame:
    """``(mode, ip, t, c)``: how many candidates an address had in each second."""
    return (candidates.select("mode", "ip", F.unix_seconds("ts").alias("t"))
            .groupBy("mode", "ip", "t").agg(F.count(F.lit(1)).alias("c")))


def brute_force_alerts(candidates: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD,
                       window: int = BRUTE_FORCE_WINDOW_SEC) -> DataFrame:
    """Alerts ``(mode, ip, window_start, alert_ts)`` from rows with ``mode``, ``ip`` and ``ts``."""
    return alerts_of_seconds(candidates_per_second(candidates), threshold, window)


def _closed_windows(rows: pa.Table, threshold: int, window: int, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
    """The alerts of sorted seconds, and the rows of the last window unless these are the ``last`` rows."""
    t, c = rows["t"].to_numpy(), rows["c"].to_numpy()
    new = np.zeros(len(rows), bool)
    for column in (rows["mode"], rows["ip"]):
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(rows) - 1)).to_numpy()
    # Addresses lie so far apart on this axis that the second after an address's last window is the next one's first.
    place = np.cumsum(new) * (t.max() - t.min() + window + 1) + t - t.min()
    successor = np.searchsorted(place, place + window, "right")
    starts, pointers, at = [], successor.tolist(), 0
    while at < len(rows):
        starts.append(at)
        at = pointers[at]
    still_open = len(rows) if last else starts.pop()
    starts = np.array(starts, np.int64)
    counted = np.cumsum(c)
    fired = np.searchsorted(counted, counted[starts] - c[starts] + threshold)
    alerts = fired < successor[starts]
    starts, fired = starts[alerts], fired[alerts]
    seconds = lambda x: pa.array(x, pa.int64()).cast(pa.timestamp("s", "UTC")).cast(pa.timestamp("us", "UTC"))
    columns = [rows[name].take(pa.array(starts)).combine_chunks() for name in ("mode", "ip")]
    return pa.RecordBatch.from_arrays([*columns, seconds(t[starts]), seconds(t[fired])],
                                      ["mode", "ip", "window_start", "alert_ts"]), rows.slice(still_open)


def alerts_of_seconds(per_second: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD,
                      window: int = BRUTE_FORCE_WINDOW_SEC) -> DataFrame:
    """The same alerts from the rows of :func:`candidates_per_second`."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            if batch.num_rows:
                piece = pa.Table.from_batches([batch])
                rows = piece if rows is None else pa.concat_tables([rows, piece])
                alerts, rows = _closed_windows(rows, threshold, window, last=False)
                yield alerts
        if rows is not None:
            yield _closed_windows(rows, threshold, window, last=True)[0]

    keys = ["mode", "ip"]
    return (per_second.select(*keys, "t", "c").repartition(*keys).sortWithinPartitions(*keys, "t")
            .mapInArrow(follow, "mode string, ip string, window_start timestamp, alert_ts timestamp"))


def error_streak_alerts(matched: DataFrame, modes: list[str] | None = None,
                        every: int = STREAK_EVERY, chunk_lines: int = STREAK_CHUNK_LINES,
                        carried: DataFrame | None = None,
                        with_runs: bool = False) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Alerting rows ``(mode, source_file, line_no, ts)`` of server-error runs.

    ``matched`` are the rows that some mode reports (``events.matched_events``), with
    source_file, line_no, ts, event_types and ``status`` (the effective status). Exact repeats are
    consecutive rows. ``carried`` has the length ``run`` of the run in which a ``source_file`` already is.
    With ``with_runs``, the length of the run in which each ``source_file`` is after its last row is returned
    too, as ``run_<mode>``.
    """
    modes = modes or MODES
    err, types = F.col("err"), F.col("event_types")
    chunk_keys = ["source_file", "chunk"]
    rows = matched.select("source_file", "line_no", "ts", "event_types",
                          F.coalesce(F.col("status").between(500, 599), F.lit(False)).alias("err"),
                          F.floor(F.col("line_no") / chunk_lines).alias("chunk"))
    in_order = Window.partitionBy(*chunk_keys).orderBy("line_no")
    w = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # For each mode the running count of errors, and its value at the last other row so far.
    rows = rows.select("*", *(F.sum((err & shown_in(m, types)).cast("bigint")).over(w).alias(f"errors_{m}")
                              for m in modes))
    rows = rows.select("*", *(F.max(F.when(~err & shown_in(m, types), F.col(f"errors_{m}"))).over(w)
                              .alias(f"ended_{m}") for m in modes),
                       F.lead(F.lit(True), 1, False).over(in_order).alias("followed"))
    # A chunk's leading run may go on from an earlier chunk, so any of its errors may raise an alert.
    may_alert = [shown_in(m, types) & (F.col(f"ended_{m}").isNull()
                                       | ((F.col(f"errors_{m}") - F.col(f"ended_{m}")) % every == 0)) for m in modes]
    rows = stored(rows.where(~F.col("followed") | (err & reduce(or_, may_alert))).drop("followed"), "error-runs")

    chunks = rows.groupBy(*chunk_keys).agg(
        *(F.max(f"{name}_{m}").alias(f"{name}_{m}") for name in ("errors", "ended") for m in modes))
    earlier = Window.partitionBy("source_file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("*", *(F.coalesce(F.sum(f"errors_{m}").over(earlier), F.lit(0)).alias(f"before_{m}")
                                  for m in modes))
    if carried is None:
        chunks = chunks.withColumn("run", F.lit(0))
    else:
        chunks = chunks.join(carried, "source_file", "left")
    last_end = {m: F.max(F.col(f"before_{m}") + F.col(f"ended_{m}")).over(earlier) for m in modes}
    runs = chunks.select(*chunk_keys, *(
        (F.col(f"before_{m}") - F.coalesce(last_end[m], -F.coalesce("run", F.lit(0)))).alias(f"carried_{m}")
        for m in modes))

    def alerting(mode: str):
        errors, ended = F.col(f"errors_{mode}"), F.col(f"ended_{mode}")
        run = F.when(ended.isNull(), F.col(f"carried_{mode}") + errors).otherwise(errors - ended)
        return F.when(shown_in(mode, types) & (run % every == 0), F.lit(mode))

    alerts = (rows.where("err").join(runs, chunk_keys)
              .select(F.explode(F.array(*map(alerting, modes))).alias("mode"), "source_file", "line_no", "ts")
              .where(F.col("mode").isNotNull()))
    if not with_runs:
        return alerts
    return alerts, chunks.groupBy("source_file").agg(*(
        (F.coalesce(F.sum(f"errors_{m}"), F.lit(0)) - F.coalesce(
            F.max(F.col(f"before_{m}") + F.col(f"ended_{m}")), -F.coalesce(F.max("run"), F.lit(0)))).alias(f"run_{m}")
        for m in modes))


def alert_counts(brute: DataFrame, streaks: DataFrame, modes: list[str]) -> DataFrame:
    """``(mode, brute_force_alerts, streak_alerts)`` for every mode, 0 when none."""
    spark = brute.sparkSession
    all_modes = spark.createDataFrame([(m,) for m in modes], "mode string")
    b = brute.groupBy("mode").agg(F.count(F.lit(1)).alias("brute_force_alerts"))
    s = streaks.groupBy("mode").agg(F.count(F.lit(1)).alias("streak_alerts"))
    return (all_modes.join(b, "mode", "left").join(s, "mode", "left")
            .select("mode",
                    F.coalesce("brute_force_alerts", F.lit(0)).cast("bigint").alias("brute_force_alerts"),
                    F.coalesce("streak_alerts", F.lit(0)).cast("bigint").alias("streak_alerts")))


def attack_sources(per_second: DataFrame) -> DataFrame:
    """Per address: candidates, first and last seen, and brute-force alerts (0 when none).

    From rows of :func:`candidates_per_second` of one mode; log times are whole seconds.
    """
    per_ip = per_second.groupBy("ip").agg(F.sum("c").cast("bigint").alias("candidates"),
                                          F.timestamp_seconds(F.min("t")).alias("first_ts"),
                                          F.timestamp_seconds(F.max("t")).alias("last_ts"))
    fired = alerts_of_seconds(per_second).groupBy("ip").agg(F.count(F.lit(1)).cast("bigint").alias("alerts"))
    return (per_ip.join(fired, "ip", "left")
            .select("ip", "candidates", "first_ts", "last_ts",
                    F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")))
