"""Line-level jobs over the ``log_lines`` table: tagging, parsing, classification.

Every job reads ``log_lines`` (source_file, line_no, line, ingested_at) under
``base`` and returns one row per qualifying line. All of them are projections
and filters over one scan, so they run in a single stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.json_fields import json_raw, json_value
from loglens.functions.levels import category_names, severity_name
from loglens.functions.timestamps import event_epoch
from loglens.operators import events as E
from loglens.operators import parse as P
from loglens.sources.tables import read_log_lines

KEY = ["source_file", "line_no"]
SYSLOG_YEAR = 2024


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_log_lines(spark, base, KEY + ["line"])


def events(spark: SparkSession, base: str, year: int = SYSLOG_YEAR) -> DataFrame:
    """The full classified event frame of ``log_lines`` (see ``classify_lines``)."""
    return E.classify_lines(lines(spark, base), year=year)


def detect_format(spark: SparkSession, base: str) -> DataFrame:
    """(source_file, line_no, format) of every non-empty line."""
    return P.with_format(P.non_empty(lines(spark, base))).select(*KEY, "format")


def parse_apache(spark: SparkSession, base: str) -> DataFrame:
    return P.parse_apache(lines(spark, base), KEY)


def parse_json(spark: SparkSession, base: str) -> DataFrame:
    return P.parse_json(lines(spark, base), KEY)


def parse_syslog(spark: SparkSession, base: str, year: int = SYSLOG_YEAR) -> DataFrame:
    return P.parse_syslog(lines(spark, base), KEY, year)


def parse_nginx(spark: SparkSession, base: str) -> DataFrame:
    return P.parse_nginx(lines(spark, base), KEY)


def parse_mixed(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty line through its format's parser, as one event table."""
    ev = events(spark, base)
    parsed = F.col("parsed")
    cols = [F.col(c) if c in ("source_file", "line_no", "format", "parsed")
            else F.when(parsed, F.col(c)).alias(c) for c in E.PARSED_COLUMNS]
    return ev.select(*cols)


def json_field(spark: SparkSession, base: str) -> DataFrame:
    """(source_file, line_no, key, value) for six keys of every JSON line."""
    keys = [("timestamp", "timestamp", None), ("level", "level", None),
            ("service", "service", None), ("message", "message", None),
            ("metadata_ip", "ip", '"metadata"'), ("metadata_user_id", "user_id", '"metadata"')]
    df = P.with_format(P.non_empty(lines(spark, base))).where(F.col("format") == "json")
    raw = df.select(*KEY, F.array(*[F.struct(F.lit(name).alias("key"),
                                             json_raw(F.col("line"), k, after).alias("raw"))
                                    for name, k, after in keys]).alias("_kv"))
    return (raw.select(*KEY, F.inline("_kv"))
            .select(*KEY, "key", json_value(F.col("raw")).alias("value")))


def _timestamps(spark: SparkSession, base: str, fmt: str) -> DataFrame:
    parsed = P.parse_lines(lines(spark, base), year=SYSLOG_YEAR, keep=KEY, formats=[fmt])
    rows = parsed.where(F.col("format") == fmt)
    if fmt == "apache":
        rows = E.barrier(rows.select(*KEY, "apache_accepted", "apache_ts"))
        rows = rows.where(F.col("apache_accepted"))
    return rows.select(*KEY, F.col(f"{fmt}_ts").alias("ts"))


def ts_apache(spark: SparkSession, base: str) -> DataFrame:
    return _timestamps(spark, base, "apache")


def ts_iso8601(spark: SparkSession, base: str) -> DataFrame:
    return _timestamps(spark, base, "json")


def ts_syslog(spark: SparkSession, base: str) -> DataFrame:
    return _timestamps(spark, base, "syslog")


def ts_nginx(spark: SparkSession, base: str) -> DataFrame:
    return _timestamps(spark, base, "nginx")


def event_epoch_rows(spark: SparkSession, base: str) -> DataFrame:
    """(source_file, line_no, epoch) for every classified row."""
    return events(spark, base).select(*KEY, event_epoch(F.col("ts")).alias("epoch"))


def event_labels(spark: SparkSession, base: str) -> DataFrame:
    """Category names and severity name of every parsed row."""
    ev = E.barrier(events(spark, base).select(*KEY, "parsed", "event_types", "severity"))
    return ev.where("parsed").select(*KEY, category_names(F.col("event_types")).alias("types"),
                                     severity_name(F.col("severity")).alias("severity_name"))


def effective_status(spark: SparkSession, base: str) -> DataFrame:
    """The status that counts for streaks, for every parsed row."""
    ev = E.barrier(events(spark, base).select(*KEY, "parsed", "status"))
    return ev.where("parsed").select(*KEY, "status")


def filter_parsed(spark: SparkSession, base: str) -> DataFrame:
    ev = E.barrier(events(spark, base).select(*KEY, "format", "parsed"))
    return ev.where("parsed").select(*KEY, "format")


def filter_categorized(spark: SparkSession, base: str) -> DataFrame:
    ev = E.barrier(events(spark, base).select(*KEY, "parsed", "event_types", "severity"))
    return ev.where(F.col("parsed") & (F.col("event_types") != 0)).select(
        *KEY, "event_types", "severity")


def mode_rows(spark: SparkSession, base: str, columns: list[str],
              modes: list[str] | None = None) -> DataFrame:
    """Rows each mode reports, with ``mode`` and the requested event columns."""
    needed = list(dict.fromkeys(KEY + ["parsed", "event_types"] + columns))
    ev = E.barrier(events(spark, base).select(*needed))
    return E.mode_events(ev, modes)


def filter_mode(spark: SparkSession, base: str) -> DataFrame:
    return mode_rows(spark, base, []).select("mode", *KEY, "event_types")


def high_severity_feed(spark: SparkSession, base: str, mode: str = "full") -> DataFrame:
    """Feed rows of matched high and critical events in one mode."""
    rows = mode_rows(spark, base, ["format", "ts", "ip", "severity", "description"], [mode])
    return E.high_severity_rows(rows)


# Reference SQL over the CTEs of classified_lines.sql (see loglens.plans.reference).
DETECT_FORMAT_SQL = "SELECT source_file, line_no, format FROM tagged"
PARSE_APACHE_SQL = """SELECT source_file, line_no, accepted, ip, ts, method, url, http_version,
    status_code, response_size, referer, user_agent FROM apache_typed"""
PARSE_JSON_SQL = "SELECT source_file, line_no, ts, level, service, message, ip, user_id FROM json_done"
PARSE_SYSLOG_SQL = """SELECT source_file, line_no, priority, ts, hostname, service, pid, message,
    is_auth_failure, is_sudo_attempt, is_firewall_block FROM syslog_done"""
PARSE_NGINX_SQL = """SELECT source_file, line_no, ts, level, pid, tid, connection_id, message, ip
    FROM nginx_done"""
PARSE_MIXED_SQL = """SELECT source_file, line_no, format, parsed, ts, ip, auth_ip, status_code, level,
    priority, hostname, pid, service, message, method, url FROM events"""
CLASSIFIED_EVENTS_SQL = """SELECT source_file, line_no, format, parsed, ts, ip, auth_ip, status,
    event_types, severity, description FROM events"""
JSON_FIELD_SQL = """SELECT source_file, line_no, 'timestamp' AS key, v_ts AS value FROM json_values
    UNION ALL SELECT source_file, line_no, 'level', v_level FROM json_values
    UNION ALL SELECT source_file, line_no, 'service', v_service FROM json_values
    UNION ALL SELECT source_file, line_no, 'message', v_message FROM json_values
    UNION ALL SELECT source_file, line_no, 'metadata_ip', v_ip FROM json_values
    UNION ALL SELECT source_file, line_no, 'metadata_user_id', v_uid FROM json_values"""
TS_APACHE_SQL = "SELECT source_file, line_no, ts FROM apache_typed WHERE accepted"
TS_ISO8601_SQL = "SELECT source_file, line_no, ts FROM json_done"
TS_SYSLOG_SQL = "SELECT source_file, line_no, ts FROM syslog_done"
TS_NGINX_SQL = "SELECT source_file, line_no, ts FROM nginx_done"
EVENT_EPOCH_SQL = "SELECT source_file, line_no, CAST(epoch(ts) AS BIGINT) AS epoch FROM events"
EVENT_LABELS_SQL = """SELECT source_file, line_no,
    concat_ws(' ', CASE WHEN event_types & 1 <> 0 THEN 'SECURITY' END,
                   CASE WHEN event_types & 2 <> 0 THEN 'PERFORMANCE' END,
                   CASE WHEN event_types & 4 <> 0 THEN 'TRAFFIC' END,
                   CASE WHEN event_types & 8 <> 0 THEN 'ERROR' END,
                   CASE WHEN event_types & 16 <> 0 THEN 'NORMAL' END) AS types,
    CASE severity WHEN 0 THEN 'INFO' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH'
                  WHEN 4 THEN 'CRITICAL' ELSE 'UNKNOWN' END AS severity_name
    FROM events WHERE parsed"""
EFFECTIVE_STATUS_SQL = "SELECT source_file, line_no, status FROM events WHERE parsed"
FILTER_PARSED_SQL = "SELECT source_file, line_no, format FROM events WHERE parsed"
FILTER_CATEGORIZED_SQL = """SELECT source_file, line_no, event_types, severity FROM events
    WHERE parsed AND event_types <> 0"""
FILTER_MODE_SQL = "SELECT mode, source_file, line_no, event_types FROM mode_rows"
HIGH_SEVERITY_FEED_SQL = """SELECT source_file, line_no,
    coalesce(strftime(ts, '%Y-%m-%dT%H:%M:%S'), '') AS ts,
    concat_ws(' ', CASE WHEN event_types & 1 <> 0 THEN 'SECURITY' END,
                   CASE WHEN event_types & 2 <> 0 THEN 'PERFORMANCE' END,
                   CASE WHEN event_types & 4 <> 0 THEN 'TRAFFIC' END,
                   CASE WHEN event_types & 8 <> 0 THEN 'ERROR' END) AS types,
    CASE severity WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS severity,
    description,
    CASE WHEN format = 'syslog' THEN 'N/A' ELSE coalesce(ip, '') END AS ip
    FROM mode_rows WHERE mode = 'full' AND severity >= 3"""
QUARANTINE_SQL = """SELECT source_file, line_no, line, 'unknown_format' AS reason FROM tagged
    WHERE format = 'unknown'
    UNION ALL SELECT source_file, line_no, line, 'apache_rejected' FROM apache_typed WHERE NOT accepted"""
