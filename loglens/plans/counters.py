"""Counter and ranking jobs over ``log_lines`` and the stored daily summaries.

Counters come from one aggregation per job; rankings keep only the best k rows
per task before any exchange. See ``loglens.operators.metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.timestamps import utc_date
from loglens.operators import metrics as M
from loglens.operators.events import barrier
from loglens.plans.lines import events
from loglens.sources.tables import read_table

COUNTER_COLUMNS = ["total", "parsed", "info", "warn", "error", "critical", "http_4xx", "http_5xx",
                   "security", "performance"]

# Stored summary counters, in report order.
STORED_COUNTERS = ["lines_total", "lines_parsed", "sev_info", "sev_warn", "sev_error",
                   "sev_critical", "http_4xx", "http_5xx", "security_events", "performance_events"]


_COUNTER_COLUMNS = ["format", "parsed", "status_code", "event_types", "severity"]


def _needed(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Event columns for counting. Only the named columns are computed (column pruning)."""
    return events(spark, base).select(*(columns or _COUNTER_COLUMNS))


def _addressed(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    """Event columns for address counts, behind a barrier.

    Address jobs drop the rows with no address after grouping; without the
    barrier Catalyst would push that filter below the parse and run the
    parse twice, in the scan's stage.
    """
    cols = ["format", "parsed", "ip", "auth_ip", "event_types"] + (extra or [])
    return barrier(events(spark, base).select(*cols))


def summary(spark: SparkSession, base: str) -> DataFrame:
    """The ten counters, one row per mode."""
    return M.summary(_needed(spark, base))


def line_totals(spark: SparkSession, base: str) -> DataFrame:
    return M.line_totals(_needed(spark, base))


def severity_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.severity_counts(_needed(spark, base))


def http_error_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.http_error_counts(_needed(spark, base))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.category_counts(_needed(spark, base))


def summary_by_source(spark: SparkSession, base: str) -> DataFrame:
    """The ten full-mode counters per source file."""
    ev = _needed(spark, base, ["source_file"] + _COUNTER_COLUMNS)
    return M.counters_by_mode(ev, ["full"], ["source_file"]).drop("mode")


def summary_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Full-mode counters per event day and source host (path up to its first '/')."""
    ev = _needed(spark, base, ["source_file", "ts"] + _COUNTER_COLUMNS).select(
        utc_date(F.col("ts")).alias("day"),
        F.substring_index(F.col("source_file"), "/", 1).alias("source"),
        "format", "parsed", "status_code", "event_types", "severity")
    counted = M.counters_by_mode(ev, ["full"], ["day", "source"])
    return counted.select("day", "source", *[F.col(a).alias(b) for a, b in
                                             zip(COUNTER_COLUMNS, STORED_COUNTERS)])


def ip_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.ip_counts(_addressed(spark, base))


def ip_counts_matched(spark: SparkSession, base: str) -> DataFrame:
    return M.ip_counts_matched(_addressed(spark, base))


def top_ips(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return M.top_ips(M.ip_counts(_addressed(spark, base)), k)


def top_ips_by_source(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return M.top_ips_by(M.ip_counts(_addressed(spark, base, ["source_file"]), ["source_file"]),
                        ["source_file"], k)


def top_ips_matched(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return M.top_ips_by(M.ip_counts_matched(_addressed(spark, base)), ["mode"], k)


def approx_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    return M.approx_distinct_ips(_addressed(spark, base, ["source_file"]))


def approx_top_ips(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Heavy hitters ``(ip, count)``, at most ``k`` rows, by a sketch of bounded size."""
    return M.approx_top_ips(_addressed(spark, base), k)


def access_log_summary(spark: SparkSession, base: str) -> DataFrame:
    """The ten counters per mode over access-log lines only."""
    from loglens.operators.events import classify_lines
    from loglens.operators.parse import with_format
    from loglens.plans.lines import SYSLOG_YEAR, lines
    access = with_format(lines(spark, base)).where(F.col("format") == "apache").drop("format")
    ev = classify_lines(access, SYSLOG_YEAR)
    return M.summary(barrier(ev.select("format", "parsed", "status_code", "event_types",
                                       "severity")))


def merge_summaries(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Stored daily summaries rolled up per mode: counters added, addresses re-ranked."""
    daily = read_table(spark, base, "daily_summaries")
    ip_rows = read_table(spark, base, "daily_ip_counts")
    return roll_up_summaries(daily, ip_rows, k)


def roll_up_summaries(daily: DataFrame, ip_rows: DataFrame, k: int = 10) -> DataFrame:
    """One row per mode: sums of the stored counters (NULL as 0) and the top ``k`` addresses.

    Re-submitted runs are added like any other. Address rows with NULL, empty or
    'N/A' addresses or counts of 0 and below are ignored. The join of address
    rows to their summary's mode is on ``summary_id``; the summary side holds
    one small row per stored run, so the optimizer may broadcast it.
    """
    sums = daily.groupBy("mode").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                                       for c in STORED_COUNTERS])
    valid = ip_rows.where(F.col("ip").isNotNull() & (F.col("ip") != "") & (F.col("ip") != "N/A")
                          & (F.col("count") > 0))
    per_ip = (valid.join(daily.select("summary_id", "mode"), "summary_id")
              .groupBy("mode", "ip").agg(F.sum("count").cast("bigint").alias("count")))
    tops = M.top_ips_array(per_ip, k, ["mode"])
    return (sums.join(tops, "mode", "left")
            .select("mode", *STORED_COUNTERS,
                    F.coalesce(F.col("top_ips"), F.array().cast(
                        "array<struct<ip:string,count:bigint>>")).alias("top_ips")))


# Reference SQL over the CTEs of classified_lines.sql (see loglens.plans.reference).
_MODE_COUNTS = """, modes AS (SELECT * FROM (VALUES ('full'), ('security'), ('performance'), ('traffic')) v(mode)),
totals AS (
    SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(parsed) AS BIGINT) AS parsed,
        CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
        CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 500 AND 599) AS BIGINT) AS http_5xx
    FROM events),
per_mode AS (
    SELECT mode, count_if(severity IN (0, 1)) AS info, count_if(severity = 2) AS warn,
        count_if(severity = 3) AS error, count_if(severity = 4) AS critical,
        count_if(event_types & 1 <> 0) AS security, count_if(event_types & 2 <> 0) AS performance
    FROM mode_rows GROUP BY mode),
counted AS (
    SELECT modes.mode, total, parsed,
        CAST(coalesce(info, 0) AS BIGINT) AS info, CAST(coalesce(warn, 0) AS BIGINT) AS warn,
        CAST(coalesce(error, 0) AS BIGINT) AS error, CAST(coalesce(critical, 0) AS BIGINT) AS critical,
        http_4xx, http_5xx,
        CAST(coalesce(security, 0) AS BIGINT) AS security,
        CAST(coalesce(performance, 0) AS BIGINT) AS performance
    FROM modes CROSS JOIN totals LEFT JOIN per_mode ON per_mode.mode = modes.mode)
"""
SUMMARY_SQL = _MODE_COUNTS + "SELECT * FROM counted"
LINE_TOTALS_SQL = """SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(parsed) AS BIGINT) AS parsed,
    coalesce(100.0 * count_if(parsed) / nullif(count(*), 0), 0.0) AS parse_rate FROM events"""
SEVERITY_COUNTS_SQL = _MODE_COUNTS + """SELECT mode, info, warn, error, critical,
    error + critical AS errors_total FROM counted"""
HTTP_ERROR_COUNTS_SQL = """SELECT
    CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
    CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 500 AND 599) AS BIGINT) AS http_5xx
    FROM events"""
CATEGORY_COUNTS_SQL = _MODE_COUNTS + "SELECT mode, security, performance FROM counted"
_IP_COUNTS = """, ip_counts AS (
    SELECT source_file, ip FROM events
    WHERE parsed AND format IN ('apache', 'json', 'nginx') AND ip IS NOT NULL AND ip <> '')
"""
IP_COUNTS_SQL = _IP_COUNTS + "SELECT ip, CAST(count(*) AS BIGINT) AS count FROM ip_counts GROUP BY ip"
IP_COUNTS_MATCHED_SQL = """, addressed AS (
    SELECT mode, CASE WHEN format = 'syslog' THEN auth_ip ELSE ip END AS ip FROM mode_rows)
SELECT mode, ip, CAST(count(*) AS BIGINT) AS count FROM addressed
WHERE ip IS NOT NULL AND ip <> '' GROUP BY mode, ip"""
SUMMARY_BY_SOURCE_SQL = """, files AS (
    SELECT source_file, CAST(count(*) AS BIGINT) AS total, CAST(count_if(parsed) AS BIGINT) AS parsed,
        CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
        CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 500 AND 599) AS BIGINT) AS http_5xx
    FROM events GROUP BY source_file),
matched AS (
    SELECT source_file, count_if(severity IN (0, 1)) AS info, count_if(severity = 2) AS warn,
        count_if(severity = 3) AS error, count_if(severity = 4) AS critical,
        count_if(event_types & 1 <> 0) AS security, count_if(event_types & 2 <> 0) AS performance
    FROM mode_rows WHERE mode = 'full' GROUP BY source_file)
SELECT f.source_file, total, parsed, CAST(coalesce(info, 0) AS BIGINT) AS info,
    CAST(coalesce(warn, 0) AS BIGINT) AS warn, CAST(coalesce(error, 0) AS BIGINT) AS error,
    CAST(coalesce(critical, 0) AS BIGINT) AS critical, http_4xx, http_5xx,
    CAST(coalesce(security, 0) AS BIGINT) AS security, CAST(coalesce(performance, 0) AS BIGINT) AS performance
FROM files f LEFT JOIN matched m ON m.source_file = f.source_file"""
TOP_IPS_SQL = _IP_COUNTS + """, counts AS (SELECT ip, CAST(count(*) AS BIGINT) AS count FROM ip_counts GROUP BY ip)
SELECT CAST(rank AS INTEGER) AS rank, ip, count FROM (
    SELECT ip, count, row_number() OVER (ORDER BY count DESC, ip) AS rank FROM counts) WHERE rank <= 10"""
TOP_IPS_BY_SOURCE_SQL = _IP_COUNTS + """, counts AS (
    SELECT source_file, ip, CAST(count(*) AS BIGINT) AS count FROM ip_counts GROUP BY source_file, ip)
SELECT source_file, CAST(rank AS INTEGER) AS rank, ip, count FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY count DESC, ip) AS rank FROM counts)
WHERE rank <= 10"""
TOP_IPS_MATCHED_SQL = """, addressed AS (
    SELECT mode, CASE WHEN format = 'syslog' THEN auth_ip ELSE ip END AS ip FROM mode_rows),
counts AS (SELECT mode, ip, CAST(count(*) AS BIGINT) AS count FROM addressed
    WHERE ip IS NOT NULL AND ip <> '' GROUP BY mode, ip)
SELECT mode, CAST(rank AS INTEGER) AS rank, ip, count FROM (
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY count DESC, ip) AS rank FROM counts)
WHERE rank <= 10"""
ACCESS_LOG_SUMMARY_SQL = """, modes AS (SELECT * FROM (VALUES ('full', 15), ('security', 1), ('performance', 2), ('traffic', 4)) v(mode, mask)),
access AS (SELECT * FROM events WHERE format = 'apache'),
totals AS (
    SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(parsed) AS BIGINT) AS parsed,
        CAST(count_if(parsed AND status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
        CAST(count_if(parsed AND status_code BETWEEN 500 AND 599) AS BIGINT) AS http_5xx FROM access),
per_mode AS (
    SELECT m.mode, count_if(severity IN (0, 1)) AS info, count_if(severity = 2) AS warn,
        count_if(severity = 3) AS error, count_if(severity = 4) AS critical,
        count_if(event_types & 1 <> 0) AS security, count_if(event_types & 2 <> 0) AS performance
    FROM modes m JOIN access a ON a.parsed AND a.event_types & m.mask <> 0 GROUP BY m.mode)
SELECT modes.mode, total, parsed, CAST(coalesce(info, 0) AS BIGINT) AS info,
    CAST(coalesce(warn, 0) AS BIGINT) AS warn, CAST(coalesce(error, 0) AS BIGINT) AS error,
    CAST(coalesce(critical, 0) AS BIGINT) AS critical, http_4xx, http_5xx,
    CAST(coalesce(security, 0) AS BIGINT) AS security, CAST(coalesce(performance, 0) AS BIGINT) AS performance
FROM modes CROSS JOIN totals LEFT JOIN per_mode ON per_mode.mode = modes.mode"""
SUMMARY_BY_DAY_SQL = """, dayed AS (
    SELECT *, CAST(ts AS DATE) AS day, split_part(source_file, '/', 1) AS source FROM events),
matched AS (SELECT * FROM dayed WHERE parsed AND event_types <> 0)
SELECT d.day, d.source, d.lines_total, d.lines_parsed,
    CAST(coalesce(m.sev_info, 0) AS BIGINT) AS sev_info, CAST(coalesce(m.sev_warn, 0) AS BIGINT) AS sev_warn,
    CAST(coalesce(m.sev_error, 0) AS BIGINT) AS sev_error,
    CAST(coalesce(m.sev_critical, 0) AS BIGINT) AS sev_critical, d.http_4xx, d.http_5xx,
    CAST(coalesce(m.security_events, 0) AS BIGINT) AS security_events,
    CAST(coalesce(m.performance_events, 0) AS BIGINT) AS performance_events
FROM (SELECT day, source, CAST(count(*) AS BIGINT) AS lines_total, CAST(count_if(parsed) AS BIGINT) AS lines_parsed,
        CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 400 AND 499) AS BIGINT) AS http_4xx,
        CAST(count_if(format = 'apache' AND parsed AND status_code BETWEEN 500 AND 599) AS BIGINT) AS http_5xx
      FROM dayed GROUP BY day, source) d
LEFT JOIN (SELECT day, source, count_if(severity IN (0, 1)) AS sev_info, count_if(severity = 2) AS sev_warn,
        count_if(severity = 3) AS sev_error, count_if(severity = 4) AS sev_critical,
        count_if(event_types & 1 <> 0) AS security_events, count_if(event_types & 2 <> 0) AS performance_events
      FROM matched GROUP BY day, source) m
  ON m.day IS NOT DISTINCT FROM d.day AND m.source = d.source"""

# Reference SQL over the stored summary tables alone.
MERGE_SUMMARIES_SQL = """WITH sums AS (
    SELECT mode,
        CAST(sum(coalesce(lines_total, 0)) AS BIGINT) AS lines_total,
        CAST(sum(coalesce(lines_parsed, 0)) AS BIGINT) AS lines_parsed,
        CAST(sum(coalesce(sev_info, 0)) AS BIGINT) AS sev_info,
        CAST(sum(coalesce(sev_warn, 0)) AS BIGINT) AS sev_warn,
        CAST(sum(coalesce(sev_error, 0)) AS BIGINT) AS sev_error,
        CAST(sum(coalesce(sev_critical, 0)) AS BIGINT) AS sev_critical,
        CAST(sum(coalesce(http_4xx, 0)) AS BIGINT) AS http_4xx,
        CAST(sum(coalesce(http_5xx, 0)) AS BIGINT) AS http_5xx,
        CAST(sum(coalesce(security_events, 0)) AS BIGINT) AS security_events,
        CAST(sum(coalesce(performance_events, 0)) AS BIGINT) AS performance_events
    FROM daily_summaries GROUP BY mode),
per_ip AS (
    SELECT s.mode, c.ip, CAST(sum(c.count) AS BIGINT) AS count
    FROM daily_ip_counts c JOIN daily_summaries s ON s.summary_id = c.summary_id
    WHERE c.ip IS NOT NULL AND c.ip <> '' AND c.ip <> 'N/A' AND c.count > 0
    GROUP BY s.mode, c.ip),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mode ORDER BY count DESC, ip) AS rn FROM per_ip),
tops AS (SELECT mode, list({'ip': ip, 'count': count} ORDER BY rn) AS top_ips FROM ranked WHERE rn <= 10 GROUP BY mode)
SELECT sums.*, coalesce(tops.top_ips, []) AS top_ips FROM sums LEFT JOIN tops ON tops.mode = sums.mode"""
