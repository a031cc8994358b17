"""Attack and outage jobs over ``log_lines``: candidates, alerts and their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens import MODES
from loglens.operators import detect as D
from loglens.operators import events as E
from loglens.plans.lines import KEY, events, mode_rows
from loglens.sources.workspace import stored

CANDIDATE_COLUMNS = ["format", "ts", "ip", "auth_ip", "severity"]


def attack_candidates(spark: SparkSession, base: str, modes: list[str] | None = None) -> DataFrame:
    """Matched security events of severity 3-4 with an address and a time, per mode."""
    return E.attack_candidate_rows(mode_rows(spark, base, CANDIDATE_COLUMNS, modes))


def brute_force_alerts(spark: SparkSession, base: str, modes: list[str] | None = None) -> DataFrame:
    """(mode, ip, window_start, alert_ts): five candidates within 120 s of a window's start."""
    return D.brute_force_alerts(attack_candidates(spark, base, modes))


def _alert_events(spark: SparkSession, base: str) -> DataFrame:
    """The columns both detectors need, of the rows that some mode reports."""
    columns = E.barrier(events(spark, base).select(*KEY, "parsed", "event_types", "status", *CANDIDATE_COLUMNS))
    return E.matched_events(columns)


def error_streak_alerts(spark: SparkSession, base: str, modes: list[str] | None = None) -> DataFrame:
    """(mode, source_file, line_no, ts) at every tenth consecutive server error of a file."""
    return D.error_streak_alerts(_alert_events(spark, base), modes)


def alert_totals(spark: SparkSession, base: str) -> DataFrame:
    """(mode, brute_force_alerts, streak_alerts) for all four modes, 0 when none."""
    matched = stored(_alert_events(spark, base), "alert-events")
    brute = D.brute_force_alerts(E.attack_candidate_rows(E.mode_events(matched)))
    return D.alert_counts(brute, D.error_streak_alerts(matched), MODES)


def attack_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per attacking address in full mode: candidates, first and last seen, alerts."""
    per_second = D.candidates_per_second(attack_candidates(spark, base, ["full"]))
    return D.attack_sources(stored(per_second, "candidate-seconds"))


# Reference SQL over the CTEs of classified_lines.sql (see loglens.plans.reference).
_CANDIDATES = """, candidates AS (
    SELECT mode, source_file, line_no, CASE WHEN format = 'syslog' THEN auth_ip ELSE ip END AS ip, ts, severity
    FROM mode_rows
    WHERE event_types & 1 <> 0 AND severity >= 3 AND ts IS NOT NULL AND epoch(ts) > 0
      AND coalesce(CASE WHEN format = 'syslog' THEN auth_ip ELSE ip END, '') <> '')
"""
BRUTE_FORCE_CTES = _CANDIDATES + """, seq AS (
    SELECT mode, ip, CAST(epoch(ts) AS BIGINT) AS t,
        row_number() OVER (PARTITION BY mode, ip ORDER BY ts, source_file, line_no) AS rn
    FROM candidates),
fold AS (
    SELECT mode, ip, rn, t, t AS start, 1 AS n FROM seq WHERE rn = 1
    UNION ALL
    SELECT s.mode, s.ip, s.rn, s.t,
        CASE WHEN s.t - f.start > 120 THEN s.t ELSE f.start END,
        CASE WHEN s.t - f.start > 120 THEN 1 ELSE f.n + 1 END
    FROM fold f JOIN seq s ON s.mode = f.mode AND s.ip = f.ip AND s.rn = f.rn + 1),
brute AS (SELECT mode, ip, make_timestamp(start * 1000000) AS window_start,
                 make_timestamp(t * 1000000) AS alert_ts FROM fold WHERE n = 5)
"""
_STREAKS = """, runs AS (
    SELECT mode, source_file, line_no, ts, coalesce(status BETWEEN 500 AND 599, false) AS err,
        sum(CASE WHEN coalesce(status BETWEEN 500 AND 599, false) THEN 0 ELSE 1 END) OVER (
            PARTITION BY mode, source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM mode_rows),
positioned AS (
    SELECT *, sum(CASE WHEN err THEN 1 ELSE 0 END) OVER (
        PARTITION BY mode, source_file, grp ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos
    FROM runs),
streaks AS (SELECT mode, source_file, line_no, ts FROM positioned WHERE err AND pos % 10 = 0)
"""
ATTACK_CANDIDATES_SQL = _CANDIDATES + "SELECT * FROM candidates"
BRUTE_FORCE_ALERTS_SQL = BRUTE_FORCE_CTES + "SELECT * FROM brute"
ERROR_STREAK_ALERTS_SQL = _STREAKS + "SELECT * FROM streaks"
ALERT_TOTALS_SQL = BRUTE_FORCE_CTES + _STREAKS + """, modes AS (SELECT * FROM (VALUES ('full'), ('security'), ('performance'), ('traffic')) v(mode))
SELECT modes.mode,
    CAST((SELECT count(*) FROM brute b WHERE b.mode = modes.mode) AS BIGINT) AS brute_force_alerts,
    CAST((SELECT count(*) FROM streaks s WHERE s.mode = modes.mode) AS BIGINT) AS streak_alerts
FROM modes"""
ATTACK_SOURCES_SQL = BRUTE_FORCE_CTES + """SELECT c.ip, CAST(count(*) AS BIGINT) AS candidates, min(c.ts) AS first_ts,
    max(c.ts) AS last_ts,
    CAST(coalesce((SELECT count(*) FROM brute b WHERE b.mode = 'full' AND b.ip = c.ip), 0) AS BIGINT) AS alerts
FROM candidates c WHERE c.mode = 'full' GROUP BY c.ip"""
