"""The classified event table and the row filters built on it.

``classify_lines`` turns a frame of raw lines into one row per non-empty line:
its format, whether a parser accepted it, the typed fields every later step
needs, and the classification. Other formats' columns are NULL. The plan is a
chain of projections in the scan's stage: no shuffle, no Python.

A row is *matched* in a mode when it is parsed, carries at least one category
bit, and (outside ``full``) carries the mode's bit. Counters use different row
sets on purpose: line totals, HTTP error counts and address counts ignore the
mode; severity and category counts use matched rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import MODE_BITS, MODES
from loglens.functions.cache import expression_cache
from loglens.functions.levels import category_names, severity_name
from loglens.functions.text import fold_case
from loglens.functions.timestamps import utc_text
from loglens.operators import classify as C
from loglens.operators import parse as P

# Columns of the stored event table, in order.
EVENT_COLUMNS = ["source_file", "line_no", "format", "parsed", "ts", "ip", "auth_ip", "status",
                 "event_types", "severity", "description"]

# Columns of the mixed parse, in order.
PARSED_COLUMNS = ["source_file", "line_no", "format", "parsed", "ts", "ip", "auth_ip",
                  "status_code", "level", "priority", "hostname", "pid", "service", "message",
                  "method", "url"]


METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
JIT_LIMIT_BYTES = 8000  # HotSpot only interprets longer methods


def keep_methods_compilable(spark: SparkSession) -> None:
    """Has Spark run a stage operator by operator if its fused code would be too long for the JVM to compile.

    Code for single operators is split into short methods. A limit that the session already has is kept.
    """
    if spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, str(JIT_LIMIT_BYTES))


def _pick(fmt: Column, per_format: dict[str, Column]) -> Column:
    """The value of the row's own format; NULL for other formats."""
    expr = None
    for name, value in per_format.items():
        expr = F.when(fmt == name, value) if expr is None else expr.when(fmt == name, value)
    return expr


def classify_lines(lines: DataFrame, year: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """One classified event per non-empty line of ``lines`` (which has a ``line`` column).

    Columns kept from the input: ``keep`` (default: source_file and line_no when
    present). Added: format, parsed, ts, ip, auth_ip, status_code, status, level,
    priority, hostname, pid, service, message, method, url, event_types,
    severity, description. ``year`` is that of syslog times (see ``parse_lines``).
    ``status`` is the effective status that feeds streak
    detection: the Apache status, or 502 for Nginx errors and worse.
    """
    if keep is None:
        keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    keep_methods_compilable(lines.sparkSession)
    parsed, folded, rules, outputs = classify_layers()
    df = P.parse_lines(lines, year=year, keep=keep)
    df = df.select("*", parsed.alias("parsed"), *folded)
    df = df.select("*", *rules)
    return df.select(*keep, *outputs)


@expression_cache
def classify_layers() -> tuple[Column, list[Column], list[Column], list[Column]]:
    """``parsed``, case-folded texts, rule conditions and outputs of :func:`classify_lines`."""
    c = F.col
    fmt = c("format")
    parsed = F.when(fmt == "apache", c("apache_accepted")).otherwise(fmt != "unknown")
    texts = {"apache": ["url", "user_agent"], "json": ["service", "message"],
             "syslog": ["service", "message"], "nginx": ["message"]}
    folded = [F.when(fmt == f, fold_case(c(f"{f}_{t}"))).alias(f"_f_{f}_{t}")
              for f, names in texts.items() for t in names]

    def on(f: str, rules: dict[str, Column]) -> dict[str, Column]:
        return {k: F.when((fmt == f) & c("parsed"), v) for k, v in rules.items()}

    # Rule conditions, one column each, evaluated once per row on their own format.
    per_format = {
        "_ra_": on("apache", C.apache_rules(
            c("apache_url"), c("apache_status_code"), c("apache_response_size"),
            c("_f_apache_url"), c("_f_apache_user_agent"))),
        "_rj_": on("json", C.json_rules(c("_f_json_service"), c("_f_json_message"))),
        "_rs_": on("syslog", C.syslog_rules(
            c("_f_syslog_service"), c("_f_syslog_message"), c("syslog_is_sudo_attempt"))),
        "_rn_": on("nginx", C.nginx_rules(c("_f_nginx_message"))),
    }
    rules = [col.alias(prefix + k) for prefix, group in per_format.items() for k, col in group.items()]
    ra, rj, rs, rn = ({k: c(prefix + k) for k in group} for prefix, group in per_format.items())

    outcomes = {
        "apache": C.apache_outcome(ra, c("apache_method"), c("apache_url"),
                                   c("apache_status_code"), c("apache_response_size"),
                                   F.coalesce(c("apache_user_agent"), F.lit("")), c("apache_ip")),
        "json": C.json_outcome(rj, c("json_level"), c("json_service"), c("json_message")),
        "syslog": C.syslog_outcome(rs, c("syslog_priority"), c("syslog_service"), c("syslog_pid"),
                                   c("syslog_message"), c("syslog_is_auth_failure"),
                                   c("syslog_is_sudo_attempt"), c("syslog_is_firewall_block")),
        "nginx": C.nginx_outcome(rn, c("nginx_level"), c("nginx_message"), c("nginx_ip")),
    }

    def outcome(i: int) -> Column:
        return F.when(c("parsed"), _pick(fmt, {f: o[i] for f, o in outcomes.items()}))

    def field(**per_format: Column) -> Column:
        return F.when(c("parsed"), _pick(fmt, per_format))

    outputs = [
        c("format"), c("parsed"),
        field(apache=c("apache_ts"), json=c("json_ts"), syslog=c("syslog_ts"),
              nginx=c("nginx_ts")).alias("ts"),
        field(apache=P.empty_to_null(c("apache_ip")), json=c("json_ip"),
              nginx=c("nginx_ip")).alias("ip"),
        P.syslog_auth_ip(c("syslog_message"), c("syslog_is_auth_failure")).alias("auth_ip"),
        c("apache_status_code").alias("status_code"),
        field(apache=c("apache_status_code"), json=F.lit(0), syslog=F.lit(0),
              nginx=F.when(c("nginx_level") >= 4, F.lit(502)).otherwise(F.lit(0))
              ).cast("int").alias("status"),
        field(json=c("json_level"), nginx=c("nginx_level")).cast("int").alias("level"),
        c("syslog_priority").alias("priority"),
        c("syslog_hostname").alias("hostname"),
        c("syslog_pid").alias("pid"),
        field(json=c("json_service"), syslog=c("syslog_service")).alias("service"),
        field(json=c("json_message"), syslog=c("syslog_message"),
              nginx=c("nginx_message")).alias("message"),
        c("apache_method").alias("method"),
        c("apache_url").alias("url"),
        outcome(0).cast("int").alias("event_types"),
        outcome(1).cast("int").alias("severity"),
        outcome(2).alias("description"),
    ]
    return parsed, folded, rules, outputs


def barrier(df: DataFrame) -> DataFrame:
    """Stops filters from being pushed below the expensive parse.

    Catalyst would otherwise copy every regular expression that a later filter
    references into the filter itself, and evaluate it twice per line. Passing
    the columns through a generator keeps one evaluation; select only the
    columns needed before calling this, since a generator also stops column
    pruning.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def shown_in(mode: str, event_types: Column) -> Column:
    """Whether a mode reports an event with these category bits."""
    return event_types != 0 if mode == "full" else event_types.bitwiseAND(MODE_BITS[mode]) != 0


def matched_events(events: DataFrame) -> DataFrame:
    """Parsed rows with a category bit: those that some mode reports."""
    return events.where(F.col("parsed") & (F.col("event_types") != 0))


def mode_events(events: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Matched rows for each mode, as ``mode`` plus the event columns.

    A row appears once per mode that reports it, so ``full`` is a superset of
    the other modes. Rows with only the error bit appear under ``full`` alone.
    """
    modes = modes or MODES
    tags = F.array(*[F.when(shown_in(m, F.col("event_types")), F.lit(m)) for m in modes])
    return (matched_events(events).withColumn("mode", F.explode(tags)).where(F.col("mode").isNotNull()))


def event_address(fmt: Column, ip: Column, auth_ip: Column) -> Column:
    """The address a matched event is counted under: its ip, or for syslog its auth ip."""
    return P.empty_to_null(F.when(fmt == "syslog", auth_ip).otherwise(ip))


def high_severity_rows(mode_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed rows: time text, type names, severity name, description and address, after ``keep``."""
    return mode_rows.where(F.col("severity") >= 3).select(
        *(keep or []), "source_file", "line_no",
        F.coalesce(utc_text(F.col("ts")), F.lit("")).alias("ts"),
        category_names(F.col("event_types")).alias("types"),
        severity_name(F.col("severity")).alias("severity"),
        F.col("description"),
        F.when(F.col("format") == "syslog", F.lit("N/A"))
        .otherwise(F.coalesce(F.col("ip"), F.lit(""))).alias("ip"))


def attack_candidate_rows(mode_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Matched security events of severity 3-4 with an address and a time after the epoch.

    ``keep`` names more columns to return.
    """
    addr = event_address(F.col("format"), F.col("ip"), F.col("auth_ip"))
    return (mode_rows
            .where((F.col("event_types").bitwiseAND(1) != 0) & (F.col("severity") >= 3)
                   & F.col("ts").isNotNull() & (F.unix_seconds(F.col("ts")) > 0))
            .withColumn("ip", addr)
            .where(F.col("ip").isNotNull())
            .select("mode", "source_file", "line_no", "ip", "ts", "severity", *(keep or [])))
