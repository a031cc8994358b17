"""Whole-directory analysis: the counters, the busiest addresses and the report.

``analyze_logs`` is the end-to-end job: discover the log files under a
directory, read their lines, classify them, count, rank and write one nested
JSON report per run. Lines are read without numbering (order does not matter
for counters), so no step moves lines between tasks except the final small
aggregations. With alerts, the address ranking covers matched events, and the two
detectors need line order. Every line is parsed once, whatever is asked for.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens import MODES
from loglens.operators import detect as D
from loglens.operators import events as E
from loglens.operators import metrics as M
from loglens.sources.files import read_lines
from loglens.sources.versions import latest_version, write_version
from loglens.sources.workspace import stored

TOP_IPS_TYPE = "array<struct<ip:string,count:bigint>>"

REPORT_SCHEMA = T.StructType([
    T.StructField("mode", T.StringType()),
    T.StructField("workers", T.IntegerType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("throughput_lines_s", T.LongType()),
    T.StructField("lines", T.StructType([T.StructField("total", T.LongType()),
                                         T.StructField("parsed", T.LongType())])),
    T.StructField("severity", T.StructType([T.StructField(n, T.LongType())
                                            for n in ("info", "warn", "error", "critical")])),
    T.StructField("http", T.StructType([T.StructField("4xx", T.LongType()),
                                        T.StructField("5xx", T.LongType())])),
    T.StructField("events", T.StructType([T.StructField("security", T.LongType()),
                                          T.StructField("performance", T.LongType())])),
    T.StructField("top_ips", T.ArrayType(T.StructType([T.StructField("ip", T.StringType()),
                                                       T.StructField("count", T.LongType())]))),
])


def _modes(mode: str | list[str]) -> list[str]:
    modes = [mode] if isinstance(mode, str) else list(mode)
    unknown = [m for m in modes if m not in MODES]
    if unknown:
        raise ValueError(f"unknown mode(s) {unknown}; expected one of {MODES}")
    return modes


def _per_mode(tops: DataFrame, modes: list[str]) -> DataFrame:
    """A one-row ``top_ips`` frame repeated for each mode, keyed by ``mode``."""
    return tops.select(F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode"), "top_ips")


def analysis(events: DataFrame, modes: list[str] | None = None, k: int = 10) -> DataFrame:
    """Counters per mode plus the ``k`` busiest client addresses (any mode).

    The events are read once, into counts by address and by kind of event; all else follows from those.
    """
    modes = modes or MODES
    counts = stored(M.counts_by_address_and_kind(events), "event-counts")
    addresses = counts.where("of_kind = 0").select(F.col("client").alias("ip"), F.col("n").alias("count"))
    return (M.summary_of_kinds(counts, modes)
            .join(_per_mode(M.top_ips_array(addresses, k), modes), "mode", "left")
            .withColumn("top_ips", F.coalesce("top_ips", F.array().cast(TOP_IPS_TYPE))))


def analysis_with_alerts(events: DataFrame, modes: list[str] | None = None, k: int = 10) -> DataFrame:
    """Counters, the ``k`` busiest addresses among matched events and alert counts, per mode.

    ``events`` are read several times, so they should be stored, not parsed each time.
    """
    modes = modes or MODES
    counters = M.summary(events, modes)
    tops = M.top_ips_array(M.ip_counts_matched(events, modes), k, ["mode"])
    brute = D.brute_force_alerts(E.attack_candidate_rows(E.mode_events(events, modes)))
    alerts = D.alert_counts(brute, D.error_streak_alerts(E.matched_events(events), modes), modes)
    return (counters.join(tops, "mode", "left").join(alerts, "mode", "left")
            .select(*counters.columns,
                    F.coalesce("top_ips", F.array().cast(TOP_IPS_TYPE)).alias("top_ips"),
                    "brute_force_alerts", "streak_alerts"))


def report_rows(result: DataFrame) -> DataFrame:
    """The terminal report as rows ``(mode, section, metric, value)``.

    Every mode shows lines and severity; security and full add the security
    section, performance and full the performance section, traffic and full
    one row per top address.
    """
    m = F.col("mode")

    def row(section: str, metric: str, value: str, when=None):
        s = F.struct(F.lit(section).alias("section"), F.lit(metric).alias("metric"),
                     F.col(value).cast("bigint").alias("value"))
        return F.when(when, s) if when is not None else s

    shows_security = m.isin("security", "full")
    shows_performance = m.isin("performance", "full")
    fixed = F.array(
        row("lines", "total", "total"), row("lines", "parsed", "parsed"),
        row("severity", "info", "info"), row("severity", "warn", "warn"),
        row("severity", "error", "error"), row("severity", "critical", "critical"),
        row("security", "security_events", "security", shows_security),
        row("security", "http_4xx", "http_4xx", shows_security),
        row("performance", "performance_events", "performance", shows_performance),
        row("performance", "http_5xx", "http_5xx", shows_performance))
    ips = F.transform(F.col("top_ips"), lambda e: F.struct(
        F.lit("top_ips").alias("section"), e["ip"].alias("metric"), e["count"].alias("value")))
    shown = F.when(m.isin("traffic", "full"), ips).otherwise(F.array().cast(
        "array<struct<section:string,metric:string,value:bigint>>"))
    return (result.select("mode", F.explode(F.concat(fixed, shown)).alias("r"))
            .where(F.col("r").isNotNull())
            .select("mode", "r.section", "r.metric", "r.value"))


def report_records(rows: list, workers: int, elapsed: float) -> list[dict]:
    """Nested report objects from collected analysis rows (one per mode)."""
    out = []
    for r in rows:
        out.append({
            "mode": r["mode"], "workers": workers, "elapsed_s": round(elapsed, 3),
            "throughput_lines_s": int(r["total"] / elapsed) if elapsed > 0 else 0,
            "lines": {"total": r["total"], "parsed": r["parsed"]},
            "severity": {k: r[k] for k in ("info", "warn", "error", "critical")},
            "http": {"4xx": r["http_4xx"], "5xx": r["http_5xx"]},
            "events": {"security": r["security"], "performance": r["performance"]},
            "top_ips": [{"ip": e["ip"], "count": e["count"]} for e in r["top_ips"]],
        })
    return out


def analyze_logs(spark: SparkSession, log_dir: str, mode: str | list[str] = "full",
                 verbose: bool = False, report_path: str | None = None, k: int = 10,
                 year: int | None = None, with_alerts: bool = False) -> DataFrame:
    """Analyse the logs under ``log_dir`` in one mode (or several) and report.

    Returns one row per mode: mode, the ten counters and ``top_ips`` (plus
    ``brute_force_alerts`` and ``streak_alerts`` with ``with_alerts``). With
    ``report_path`` the job runs at once and writes one JSON object per mode
    there, with worker count, elapsed seconds and throughput. ``verbose`` also
    writes the feed of high-severity events of every mode next to it
    (``<report_path>.feed``, or ``<log_dir>_report.feed``). A new report or feed takes the
    place of the one before (see ``read_report`` and ``read_feed``). ``year`` is that
    of syslog times, by default the current one.
    """
    modes = _modes(mode)
    started = time.time()
    ordered = with_alerts or verbose
    lines = read_lines(spark, log_dir, number=ordered).withColumnRenamed("path", "source_file")
    events = E.classify_lines(lines, year=year)
    if ordered:
        events = stored(events.select(
            "source_file", "line_no", "format", "parsed", "ts", "ip", "auth_ip", "status_code", "status",
            "event_types", "severity", *(["description"] if verbose else [])), "classified")
    result = (analysis_with_alerts(events, modes, k) if with_alerts
              else analysis(events, modes, k))
    if report_path is None and not verbose:
        return result
    rows = result.collect()  # one for each mode
    elapsed = max(time.time() - started, 1e-3)
    if report_path is not None:
        workers = spark.sparkContext.defaultParallelism
        report = spark.createDataFrame(report_records(rows, workers, elapsed), REPORT_SCHEMA)
        write_version(report.coalesce(1), report_path, format="json")
    if verbose:
        feed = E.high_severity_rows(E.mode_events(events, modes), keep=["mode"])
        write_version(feed, f"{report_path or log_dir.rstrip('/') + '_report'}.feed", format="json")
    return spark.createDataFrame(rows, result.schema)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The newest report, one row per mode, in report field order."""
    return spark.read.schema(REPORT_SCHEMA).json(latest_version(spark, report_path))


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The newest feed of high-severity events."""
    return spark.read.json(latest_version(spark, feed_path))
