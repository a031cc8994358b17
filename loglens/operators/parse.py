"""From raw lines to typed records.

Each log line is first tagged with its format from its first characters, then
sent to that format's grammar. Every parser is a set of Spark column
expressions, so tagging, parsing and classification run fused in the scan's
stage on the executors, with no shuffle and no Python.

Parsing is built in layers of projections: the first runs each line's grammar
once and keeps the captured groups as an array column, the next reads typed
fields out of those arrays. Catalyst does not merge a projection into the next
one when that would copy an expensive expression, so every regular expression
runs once per line.

Grammars (Java regular expressions):

apache   client, optional ident and user ('-' only), [time], "METHOD URL HTTP/ver",
         status, size, optional "referer" and "agent"
syslog   optional <PRI>, Mon d HH:mm:ss, host, service, optional [pid], ': message'
nginx    yyyy/MM/dd HH:mm:ss [level] pid#tid: *conn message, client: ip, ...
json     first "key": anywhere in the line, tolerant of cut-off records

Only Apache lines can be rejected. JSON, syslog and Nginx lines always parse;
missing texts are '' and missing numbers 0, except addresses and times, which
are NULL when absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.cache import expression_cache
from loglens.functions.json_fields import json_raw, json_value
from loglens.functions.levels import json_level_code, nginx_level_code
from loglens.functions.text import (contains_any, digits_to_int, empty_to_null, leading_int, part,
                                    parts_matched, regex_parts)
from loglens.functions.timestamps import (MONTH_ABBREVIATIONS, apache_time_parts, default_year, iso_time_parts,
                                          nginx_time_parts, syslog_clock_parts,
                                          ts_from_apache_parts, ts_from_syslog, ts_from_ymd_parts)

FORMATS = ["apache", "json", "syslog", "nginx"]

# Access-log grammar. Groups: client, time, method, URL, version, status, size,
# referer, agent. Ident and user must be '-' or absent, so authenticated
# requests do not match.
APACHE_PATTERN = (r'^([^ ]{1,45}) +-? *-? *\[([^\]]{0,63})\] *"([^ ]*) *([^ "]*) *'
                  r'(?:HTTP/([^"]*))?[^"]*"? *(\d*) *([^ ]*) *(?:"([^"]*)"?)? *(?:"([^"]*))?')

# RFC 3164 grammar. Groups: priority, month, day, clock, host, service, pid,
# message. The service runs to the first '[' or ':' and may hold spaces. A
# leading '<' always opens the priority, even when no '>' closes it.
SYSLOG_PATTERN = (r'^(?:<([^>]*)>?)?+([A-Za-z]{0,3}) *(\d*) *([^:]*:[^:]*:\d*)\s*([^ ]*)\s*'
                  r'([^\[:]*)(?:\[([^\]]*)\]?)?:?\s*(.*)')

# Nginx message: after the first ']', one character, the text up to the next
# ':', one more character; then up to ', client:' or the end of the line.
NGINX_MESSAGE_PATTERN = r'(?s)^[^\]]*\].[^:]*:.(.*?)(?:, client:|$)'
# Nginx pid#tid: digits one character after the first ']'.
NGINX_PID_PATTERN = r'^[^\]]*\].(?:(\d+)(?:#(\d+))?)?'
# Nginx connection: digits after the first '*'.
NGINX_CONN_PATTERN = r'(?s)^[^*]*\*(\d*)'
# Nginx client: text after 'client: ' up to a comma or a space.
NGINX_CLIENT_PATTERN = r'client: ([^, ]*)'

# Syslog auth failures (case-sensitive) and firewall blocks.
AUTH_FAILURE_MARKERS = ["authentication failure", "Failed password", "invalid user"]
FIREWALL_MARKERS = ["REJECT", "DROP"]

APACHE_COLUMNS = ["ip", "ts", "method", "url", "http_version", "status_code", "response_size",
                  "referer", "user_agent"]
JSON_COLUMNS = ["ts", "level", "service", "message", "ip", "user_id"]
SYSLOG_COLUMNS = ["priority", "ts", "hostname", "service", "pid", "message", "is_auth_failure",
                  "is_sudo_attempt", "is_firewall_block"]
NGINX_COLUMNS = ["ts", "level", "pid", "tid", "connection_id", "message", "ip"]


def detect_format(line: Column) -> Column:
    """'json', 'nginx', 'syslog', 'apache' or 'unknown' from the first characters."""
    starts_month = F.substring(line, 1, 3).isin(MONTH_ABBREVIATIONS)
    return (F.when(line.startswith("{"), F.lit("json"))
            .when(line.rlike(r"^[0-9]{4}/"), F.lit("nginx"))
            .when(line.startswith("<") | starts_month, F.lit("syslog"))
            .when(line.rlike(r"^[0-9]"), F.lit("apache"))
            .otherwise(F.lit("unknown")))


def syslog_flags(service: Column, message: Column) -> dict[str, Column]:
    """Case-sensitive auth-failure, sudo and firewall-block flags; never NULL."""
    service = F.coalesce(service, F.lit(""))
    message = F.coalesce(message, F.lit(""))
    return {
        "is_auth_failure": contains_any(message, AUTH_FAILURE_MARKERS),
        "is_sudo_attempt": service.contains("sudo"),
        "is_firewall_block": contains_any(message, FIREWALL_MARKERS),
    }


def syslog_auth_ip(message: Column, is_auth_failure: Column) -> Column:
    """For auth failures, the text after the first 'from ' up to a space; else NULL."""
    addr = F.regexp_extract(message, r"(?s)from ([^ ]*)", 1)
    return F.when(is_auth_failure, empty_to_null(addr))


def non_empty(lines: DataFrame) -> DataFrame:
    """Drops empty lines; whitespace-only lines are kept."""
    return lines.where(F.length("line") > 0)


def with_format(lines: DataFrame) -> DataFrame:
    return lines.withColumn("format", detect_format(F.col("line")))


def parse_lines(lines: DataFrame, year: int | None = None, keep: list[str] | None = None,
                formats: list[str] | None = None) -> DataFrame:
    """Tags every non-empty line and parses it with its format's grammar.

    Returns ``keep`` columns, ``format``, ``line``, ``apache_accepted`` and the
    typed fields of each format prefixed ``apache_``, ``json_``, ``syslog_``
    and ``nginx_`` (NULL on rows of other formats). ``formats`` limits the
    parsers that run, for frames that only need some of them. ``year`` is that of
    syslog times, which carry none; by default the year in which a line arrived
    (column ``ingested_at``), or else the current one.
    """
    if keep is None:
        keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    l1, l2, l3 = parse_layers(tuple(formats or FORMATS))
    assumed = (default_year(lines.columns) if year is None else F.lit(year)).alias("_year")
    df = with_format(non_empty(lines))
    df = df.select(*keep, "format", "line", assumed, *l1)
    df = df.select(*keep, "format", "line", "_year", *l2)
    return df.select(*keep, "format", "line", *l3)


@expression_cache
def parse_layers(formats: tuple[str, ...]) -> tuple[list[Column], ...]:
    """The three projection layers of :func:`parse_lines`, built once per Spark context."""
    line, fmt = F.col("line"), F.col("format")

    def on(f: str, value: Column) -> Column:
        return F.when(fmt == f, value)

    # Layer 1: one pass of each grammar over the line.
    l1 = []
    if "apache" in formats:
        l1 += [on("apache", regex_parts(line, APACHE_PATTERN, 9)).alias("_ap")]
    if "json" in formats:
        l1 += [on("json", json_raw(line, "timestamp")).alias("_jts"),
               on("json", json_raw(line, "level")).alias("_jlv"),
               on("json", json_raw(line, "service")).alias("_jsv"),
               on("json", json_raw(line, "message")).alias("_jmsg"),
               on("json", json_raw(line, "ip", after='"metadata"')).alias("_jip"),
               on("json", json_raw(line, "user_id", after='"metadata"')).alias("_juid")]
    if "syslog" in formats:
        l1 += [on("syslog", regex_parts(line, SYSLOG_PATTERN, 8)).alias("_sp"),
               on("syslog", F.when(line.startswith("<"),
                                   leading_int(F.substring(line, 2, 1 << 30), "int"))
                  .otherwise(F.lit(0))).alias("syslog_priority")]
    if "nginx" in formats:
        bracket = F.instr(line, "[")
        l1 += [on("nginx", nginx_time_parts(line)).alias("_nt"),
               on("nginx", nginx_level_code(F.when(bracket > 0, F.substring(line, bracket + 1, 8))
                                            .otherwise(F.lit("")))).alias("nginx_level"),
               on("nginx", regex_parts(line, NGINX_PID_PATTERN, 2)).alias("_npt"),
               on("nginx", digits_to_int(F.regexp_extract(line, NGINX_CONN_PATTERN, 1), "bigint")
                  ).alias("nginx_connection_id"),
               on("nginx", F.regexp_extract(line, NGINX_MESSAGE_PATTERN, 1)).alias("nginx_message"),
               on("nginx", F.regexp_extract(line, NGINX_CLIENT_PATTERN, 1)).alias("_nip")]

    # Layer 2: typed fields read out of the captured groups.
    l2 = []
    if "apache" in formats:
        ap = F.col("_ap")
        ok = parts_matched(ap)
        l2 += [on("apache", ok).alias("apache_accepted"),
               part(ap, 1).alias("apache_ip"),
               apache_time_parts(part(ap, 2)).alias("_at"),
               part(ap, 3).alias("apache_method"),
               part(ap, 4).alias("apache_url"),
               part(ap, 5).alias("apache_http_version"),
               F.when(ok, digits_to_int(part(ap, 6), "int")).alias("apache_status_code"),
               F.when(ok, leading_int(part(ap, 7), "bigint")).alias("apache_response_size"),
               part(ap, 8).alias("apache_referer"),
               part(ap, 9).alias("apache_user_agent")]
    if "json" in formats:
        l2 += [iso_time_parts(json_value(F.col("_jts"))).alias("_jt"),
               on("json", json_level_code(json_value(F.col("_jlv")))).alias("json_level"),
               on("json", F.coalesce(json_value(F.col("_jsv")), F.lit(""))).alias("json_service"),
               on("json", F.coalesce(json_value(F.col("_jmsg")), F.lit(""))).alias("json_message"),
               empty_to_null(json_value(F.col("_jip"))).alias("json_ip"),
               on("json", leading_int(json_value(F.col("_juid")), "int")).alias("json_user_id")]
    if "syslog" in formats:
        sp = F.col("_sp")
        ok = parts_matched(sp)
        text = {name: on("syslog", F.coalesce(part(sp, i), F.lit("")))
                for name, i in (("hostname", 5), ("service", 6), ("message", 8))}
        l2 += [F.col("syslog_priority"),
               ok.alias("_sok"),
               part(sp, 2).alias("_smon"),
               part(sp, 3).alias("_sday"),
               syslog_clock_parts(part(sp, 4)).alias("_sc"),
               text["hostname"].alias("syslog_hostname"),
               text["service"].alias("syslog_service"),
               on("syslog", F.when(ok, leading_int(part(sp, 7), "int")).otherwise(F.lit(0))
                  ).alias("syslog_pid"),
               text["message"].alias("syslog_message")]
    if "nginx" in formats:
        npt = F.col("_npt")
        l2 += [F.col("_nt"), F.col("nginx_level"),
               on("nginx", digits_to_int(part(npt, 1), "int")).alias("nginx_pid"),
               on("nginx", digits_to_int(part(npt, 2), "int")).alias("nginx_tid"),
               F.col("nginx_connection_id"), F.col("nginx_message"),
               empty_to_null(F.col("_nip")).alias("nginx_ip")]

    # Layer 3: timestamps and syslog flags.
    l3 = []
    if "apache" in formats:
        l3 += [F.col("apache_accepted")]
        l3 += [(ts_from_apache_parts(F.col("_at")) if c == "ts" else F.col(f"apache_{c}"))
               .alias(f"apache_{c}") for c in APACHE_COLUMNS]
    if "json" in formats:
        l3 += [(ts_from_ymd_parts(F.col("_jt")) if c == "ts" else F.col(f"json_{c}"))
               .alias(f"json_{c}") for c in JSON_COLUMNS]
    if "syslog" in formats:
        flags = syslog_flags(F.col("syslog_service"), F.col("syslog_message"))
        ts = F.when(F.col("_sok"), ts_from_syslog(F.col("_smon"), F.col("_sday"), F.col("_sc"),
                                                  F.col("_year")))
        for c in SYSLOG_COLUMNS:
            if c == "ts":
                l3.append(ts.alias("syslog_ts"))
            elif c.startswith("is_"):
                l3.append(on("syslog", flags[c]).alias(f"syslog_{c}"))
            else:
                l3.append(F.col(f"syslog_{c}"))
    if "nginx" in formats:
        l3 += [(ts_from_ymd_parts(F.col("_nt")) if c == "ts" else F.col(f"nginx_{c}"))
               .alias(f"nginx_{c}") for c in NGINX_COLUMNS]
    return l1, l2, l3


def _format_rows(lines: DataFrame, fmt: str, columns: list[str], keep: list[str],
                 year: int | None = None) -> DataFrame:
    parsed = parse_lines(lines, year=year, keep=keep, formats=[fmt]).where(F.col("format") == fmt)
    return parsed.select(*keep, *[F.col(f"{fmt}_{c}").alias(c) for c in columns])


def parse_apache(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Rows tagged apache: ``accepted`` plus the nine request fields (NULL when rejected)."""
    return _format_rows(lines, "apache", ["accepted"] + APACHE_COLUMNS, keep)


def parse_json(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Rows tagged json with their six fields; no line is rejected."""
    return _format_rows(lines, "json", JSON_COLUMNS, keep)


def parse_syslog(lines: DataFrame, keep: list[str], year: int | None = None) -> DataFrame:
    """Rows tagged syslog with their fields and the three flags; no line is rejected."""
    return _format_rows(lines, "syslog", SYSLOG_COLUMNS, keep, year)


def parse_nginx(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Rows tagged nginx with their seven fields; no line is rejected."""
    return _format_rows(lines, "nginx", NGINX_COLUMNS, keep)
