"""Analysis jobs straight from the stored ``log_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans.analysis import analysis, report_rows
from loglens.plans.lines import events


def analysis_from_table(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Counters and top addresses per mode, as ``analyze_logs`` computes them."""
    return analysis(events(spark, base), k=k)


def report_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """The terminal report of every mode as ``(mode, section, metric, value)`` rows."""
    return report_rows(analysis_from_table(spark, base))


# Reference SQL over the CTEs of classified_lines.sql (see loglens.plans.reference).
REPORT_BY_MODE_SQL = """, modes AS (SELECT * FROM (VALUES ('full'), ('security'), ('performance'), ('traffic')) v(mode)),
totals AS (
    SELECT count(*) AS total, count_if(parsed) AS parsed,
        count_if(format = 'apache' AND parsed AND status_code BETWEEN 400 AND 499) AS http_4xx,
        count_if(format = 'apache' AND parsed AND status_code BETWEEN 500 AND 599) AS http_5xx FROM events),
per_mode AS (
    SELECT m.mode, count_if(severity IN (0, 1)) AS info, count_if(severity = 2) AS warn,
        count_if(severity = 3) AS error, count_if(severity = 4) AS critical,
        count_if(event_types & 1 <> 0) AS security_events, count_if(event_types & 2 <> 0) AS performance_events
    FROM modes m LEFT JOIN mode_rows r ON r.mode = m.mode GROUP BY m.mode),
ips AS (SELECT ip, count(*) AS count FROM events
        WHERE parsed AND format IN ('apache', 'json', 'nginx') AND ip IS NOT NULL AND ip <> '' GROUP BY ip),
top AS (SELECT ip, count FROM ips ORDER BY count DESC, ip LIMIT 10),
rows AS (
    SELECT mode, 'lines' AS section, 'total' AS metric, total AS value FROM modes, totals
    UNION ALL SELECT mode, 'lines', 'parsed', parsed FROM modes, totals
    UNION ALL SELECT mode, 'severity', 'info', info FROM per_mode
    UNION ALL SELECT mode, 'severity', 'warn', warn FROM per_mode
    UNION ALL SELECT mode, 'severity', 'error', error FROM per_mode
    UNION ALL SELECT mode, 'severity', 'critical', critical FROM per_mode
    UNION ALL SELECT mode, 'security', 'security_events', security_events FROM per_mode WHERE mode IN ('security', 'full')
    UNION ALL SELECT mode, 'security', 'http_4xx', http_4xx FROM modes, totals WHERE mode IN ('security', 'full')
    UNION ALL SELECT mode, 'performance', 'performance_events', performance_events FROM per_mode WHERE mode IN ('performance', 'full')
    UNION ALL SELECT mode, 'performance', 'http_5xx', http_5xx FROM modes, totals WHERE mode IN ('performance', 'full')
    UNION ALL SELECT mode, 'top_ips', ip, count FROM modes, top WHERE mode IN ('traffic', 'full'))
SELECT mode, section, metric, CAST(value AS BIGINT) AS value FROM rows"""
