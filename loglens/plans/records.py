"""Jobs over typed records exported by other systems, and rendering them as log lines.

The four record tables (``access_records``, ``app_records``, ``syslog_records``,
``nginx_records``) carry the same fields the parsers produce, with NULLs where
the exporting system had no value. Classification runs the same rules as on
parsed lines. Rendering writes each record in its native text layout, the
inverse of parsing for well-formed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.levels import (json_level_code, nginx_base_severity, nginx_level_code,
                                      syslog_base_severity, syslog_level_code)
from loglens.functions.timestamps import utc_text
from loglens.operators import classify as C
from loglens.operators.parse import syslog_auth_ip as auth_ip_of
from loglens.operators.parse import syslog_flags as flags_of
from loglens.sources.tables import read_table


def classify_apache(spark: SparkSession, base: str) -> DataFrame:
    return C.classify_access_records(read_table(spark, base, "access_records"))


def classify_json(spark: SparkSession, base: str) -> DataFrame:
    return C.classify_app_records(read_table(spark, base, "app_records"))


def classify_syslog(spark: SparkSession, base: str) -> DataFrame:
    return C.classify_syslog_records(read_table(spark, base, "syslog_records"))


def classify_nginx(spark: SparkSession, base: str) -> DataFrame:
    return C.classify_nginx_records(read_table(spark, base, "nginx_records"))


def syslog_flags(spark: SparkSession, base: str) -> DataFrame:
    """Auth-failure, sudo and firewall flags of every syslog record."""
    rec = read_table(spark, base, "syslog_records")
    flags = flags_of(F.col("service"), F.col("message"))
    return rec.select("record_id", *[v.alias(k) for k, v in flags.items()])


def syslog_auth_ip(spark: SparkSession, base: str) -> DataFrame:
    """The attacking address of every syslog auth failure (NULL otherwise)."""
    rec = read_table(spark, base, "syslog_records")
    flags = flags_of(F.col("service"), F.col("message"))
    return rec.select("record_id", auth_ip_of(F.col("message"), flags["is_auth_failure"])
                      .alias("auth_ip"))


def normalize_level(spark: SparkSession, base: str) -> DataFrame:
    """(source, record_id, level_code, base_severity) for the three leveled tables."""
    app = read_table(spark, base, "app_records").select(
        F.lit("app_records").alias("source"), "record_id",
        json_level_code(F.col("level")).alias("level_code"))
    app = app.withColumn("base_severity", F.col("level_code"))
    nginx = read_table(spark, base, "nginx_records").select(
        F.lit("nginx_records").alias("source"), "record_id",
        nginx_level_code(F.coalesce(F.col("level"), F.lit(""))).alias("level_code"))
    nginx = nginx.withColumn("base_severity", nginx_base_severity(F.col("level_code")))
    syslog = read_table(spark, base, "syslog_records").select(
        F.lit("syslog_records").alias("source"), "record_id",
        syslog_level_code(F.col("priority")).alias("level_code"),
        syslog_base_severity(F.col("priority")).alias("base_severity"))
    return (app.unionByName(nginx).unionByName(syslog)
            .select("source", "record_id", F.col("level_code").cast("int"),
                    F.col("base_severity").cast("int")))


# ---------------------------------------------------------------------------
# Rendering records as log lines
# ---------------------------------------------------------------------------


def _or_dash(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("-"))


def _json_string(c: Column) -> Column:
    """A JSON string literal of ``c`` with standard escaping; NULL stays NULL."""
    return F.when(c.isNotNull(), F.regexp_replace(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", "$1"))


def apache_lines(records: DataFrame) -> DataFrame:
    """``IP - - [dd/Mon/yyyy:HH:mm:ss +0000] "METHOD URL VERSION" STATUS SIZE "REFERER" "AGENT"``."""
    ts = F.coalesce(utc_text(F.col("ts"), "dd/MMM/yyyy:HH:mm:ss"), F.lit("-"))
    bracket = F.when(F.col("ts").isNull(), F.lit("[-]")).otherwise(
        F.concat(F.lit("["), ts, F.lit(" +0000]")))
    line = F.concat(_or_dash(F.col("ip")), F.lit(" - - "), bracket, F.lit(' "'),
                    F.col("method"), F.lit(" "), F.col("url"), F.lit(" "), F.col("http_version"),
                    F.lit('" '), F.col("status_code").cast("string"), F.lit(" "),
                    _or_dash(F.col("response_size")), F.lit(' "'), _or_dash(F.col("referer")),
                    F.lit('" "'), _or_dash(F.col("user_agent")), F.lit('"'))
    return records.select(F.lit("apache").alias("format"),
                          F.col("request_id").alias("record_id"), line.alias("line"))


def json_lines(records: DataFrame) -> DataFrame:
    """``{"timestamp":..,"level":..,"service":..,"message":..,"metadata":{"ip":..,"user_id":..}}``.

    NULL keys are left out, and ``metadata`` too when both its values are NULL.
    """
    def member(key: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f'"{key}":'), value))

    ts = utc_text(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    meta_members = F.concat_ws(",", member("ip", _json_string(F.col("ip"))),
                               member("user_id", F.col("user_id").cast("string")))
    meta = F.when(F.col("ip").isNotNull() | F.col("user_id").isNotNull(),
                  F.concat(F.lit('"metadata":{'), meta_members, F.lit("}")))
    body = F.concat_ws(",", member("timestamp", _json_string(ts)),
                       member("level", _json_string(F.col("level"))),
                       member("service", _json_string(F.col("service"))),
                       member("message", _json_string(F.col("message"))), meta)
    return records.select(F.lit("json").alias("format"), "record_id",
                          F.concat(F.lit("{"), body, F.lit("}")).alias("line"))


def syslog_lines(records: DataFrame) -> DataFrame:
    """``<PRI>Mon dd HH:mm:ss HOST SERVICE[PID]: MESSAGE``; ``<PRI>`` and ``[PID]`` when present."""
    ts = F.coalesce(utc_text(F.col("ts"), "MMM dd HH:mm:ss"), F.lit("-"))
    pri = F.when(F.col("priority").isNotNull(),
                 F.concat(F.lit("<"), F.col("priority").cast("string"), F.lit(">")))
    pid = F.when(F.col("pid").isNotNull(), F.concat(F.lit("["), F.col("pid").cast("string"),
                                                      F.lit("]")))
    line = F.concat(F.coalesce(pri, F.lit("")), ts, F.lit(" "), F.col("hostname"), F.lit(" "),
                    F.col("service"), F.coalesce(pid, F.lit("")), F.lit(": "), F.col("message"))
    return records.select(F.lit("syslog").alias("format"), "record_id", line.alias("line"))


def nginx_lines(records: DataFrame) -> DataFrame:
    """``yyyy/MM/dd HH:mm:ss [LEVEL] PID#TID: *CONN MESSAGE, client: IP, server: S, request: "R"``."""
    ts = F.coalesce(utc_text(F.col("ts"), "yyyy/MM/dd HH:mm:ss"), F.lit("-"))
    conn = F.when(F.col("connection_id").isNotNull(),
                  F.concat(F.lit("*"), F.col("connection_id").cast("string"), F.lit(" ")))
    tail = F.when(F.col("client_ip").isNotNull(), F.concat(
        F.lit(", client: "), F.col("client_ip"), F.lit(", server: "), F.col("server"),
        F.lit(', request: "'), F.col("request"), F.lit('"')))
    line = F.concat(ts, F.lit(" ["), F.col("level"), F.lit("] "), F.col("pid").cast("string"),
                    F.lit("#"), F.col("tid").cast("string"), F.lit(": "),
                    F.coalesce(conn, F.lit("")), F.col("message"), F.coalesce(tail, F.lit("")))
    return records.select(F.lit("nginx").alias("format"), "record_id", line.alias("line"))


def export_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """(format, record_id, line) for every record of the four typed tables."""
    return (apache_lines(read_table(spark, base, "access_records"))
            .unionByName(json_lines(read_table(spark, base, "app_records")))
            .unionByName(syslog_lines(read_table(spark, base, "syslog_records")))
            .unionByName(nginx_lines(read_table(spark, base, "nginx_records"))))


def generate_log_dataset(spark: SparkSession, base: str, n_files: int = 20,
                         target: str | None = None) -> DataFrame:
    """Writes the four record tables as a log directory and returns ``(path, line)`` read back.

    Layout: ``apache/access.log``, ``json/app_NN.json`` (``n_files`` files),
    ``syslog/syslog.log`` and ``nginx/error.log``. See ``write_log_dataset``.
    """
    from loglens.sources.export import read_dataset, write_log_dataset
    from loglens.sources.workspace import fresh_dir
    target = target or fresh_dir(spark, "dataset")
    write_log_dataset(spark, export_log_lines(spark, base), target, n_files)
    return read_dataset(spark, target)


def write_log_shards(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Writes every ``log_lines`` line into exactly ``n`` text files; returns the lines read back."""
    from loglens.sources.files import read_text_lines
    from loglens.sources.files import write_log_shards as write
    from loglens.sources.workspace import fresh_dir
    target = fresh_dir(spark, "shards")
    write(read_table(spark, base, "log_lines"), target, n)
    return read_text_lines(spark, target)


# Reference SQL over the typed record tables.
CLASSIFY_APACHE_SQL = """WITH r AS (
    SELECT *, lower(translate(coalesce(url, ''), 'İK', '��')) AS f_url,
        lower(translate(coalesce(user_agent, ''), 'İK', '��')) AS f_agent,
        coalesce(response_size, 0) AS size
    FROM access_records),
rules AS (
    SELECT *,
        status_code IN (401, 403) AS r1,
        (contains(f_url, ''' or ''') OR contains(f_url, 'union select') OR contains(f_url, 'drop table')
         OR contains(f_url, '1=1') OR contains(f_url, 'admin''--')) AS r2,
        (contains(f_url, '<script') OR contains(f_url, 'javascript:') OR contains(f_url, 'onerror=')
         OR contains(f_url, 'onload=')) AS r3,
        (contains(url, '../') OR contains(url, '..\\')) AS r4,
        (contains(f_agent, 'nikto') OR contains(f_agent, 'sqlmap') OR contains(f_agent, 'nmap')
         OR contains(f_agent, 'masscan')) AS r5,
        size > 10485760 AS r6, status_code BETWEEN 500 AND 599 AS r7, status_code = 503 AS r8,
        status_code = 404 AS r9
    FROM r)
SELECT request_id,
    (CASE WHEN r1 OR r2 OR r3 OR r4 OR r5 THEN 1 ELSE 0 END) | (CASE WHEN r6 OR r7 OR r8 THEN 2 ELSE 0 END)
      | 4 | (CASE WHEN r7 THEN 8 ELSE 0 END) AS event_types,
    CASE WHEN r9 THEN 1 WHEN r8 THEN 4 WHEN r7 THEN 3 WHEN r6 THEN 2 WHEN r5 THEN 3 WHEN r4 THEN 3
         WHEN r3 THEN 3 WHEN r2 THEN 4 WHEN r1 THEN 2 ELSE 0 END AS severity,
    substr(CASE
        WHEN r8 THEN 'Service unavailable: possible overload'
        WHEN r7 THEN 'Server error ' || CAST(status_code AS VARCHAR) || ': ' || substr(url, 1, 230)
        WHEN r6 THEN 'Large response: ' || CAST(size AS VARCHAR) || ' bytes for ' || substr(url, 1, 180)
        WHEN r5 THEN 'Scanner detected: ' || substr(coalesce(user_agent, ''), 1, 230)
        WHEN r4 THEN 'Path traversal: ' || substr(url, 1, 228)
        WHEN r3 THEN 'XSS attempt: ' || substr(url, 1, 230)
        WHEN r2 THEN 'SQL Injection attempt: ' || substr(url, 1, 220)
        WHEN r1 THEN 'Unauthorized access: ' || substr(url, 1, 100) || ' from ' || substr(coalesce(ip, ''), 1, 40)
        WHEN r9 THEN 'Not found: ' || substr(url, 1, 240)
        ELSE substr(method, 1, 15) || ' ' || substr(url, 1, 220) || ' - Status ' || CAST(status_code AS VARCHAR)
    END, 1, 255) AS description
FROM rules"""
CLASSIFY_JSON_SQL = """WITH r AS (
    SELECT record_id, coalesce(service, '') AS service, coalesce(message, '') AS message,
        CASE level WHEN 'DEBUG' THEN 0 WHEN 'INFO' THEN 1 WHEN 'WARN' THEN 2 WHEN 'WARNING' THEN 2
                   WHEN 'ERROR' THEN 3 WHEN 'CRITICAL' THEN 4 WHEN 'FATAL' THEN 4 ELSE 0 END AS lvl,
        lower(translate(coalesce(service, ''), 'İK', '��')) AS f_svc,
        lower(translate(coalesce(message, ''), 'İK', '��')) AS f_msg
    FROM app_records),
rules AS (
    SELECT *,
        (contains(f_msg, 'authentication failed') OR contains(f_msg, 'invalid credentials')
         OR contains(f_msg, 'unauthorized') OR contains(f_msg, 'access denied')
         OR contains(f_msg, 'permission denied')) AS r1,
        (contains(f_svc, 'auth') OR contains(f_svc, 'security') OR contains(f_svc, 'firewall')) AS r2,
        (contains(f_msg, 'timeout') OR contains(f_msg, 'slow query') OR contains(f_msg, 'high latency')
         OR contains(f_msg, 'connection pool exhausted') OR contains(f_msg, 'out of memory')
         OR contains(f_msg, 'cpu') OR (contains(f_msg, 'took') AND contains(f_msg, 'ms'))) AS r3,
        (contains(f_svc, 'database') OR contains(f_svc, 'cache') OR contains(f_svc, 'redis')
         OR contains(f_svc, 'postgres') OR contains(f_svc, 'mysql')) AS r4,
        (contains(f_svc, 'api') OR contains(f_svc, 'gateway') OR contains(f_svc, 'proxy')) AS r5,
        (contains(f_msg, 'rate limit') OR contains(f_msg, 'throttled')) AS r6
    FROM r)
SELECT record_id,
    (CASE WHEN r1 OR r2 OR r6 THEN 1 ELSE 0 END) | (CASE WHEN r3 OR r4 THEN 2 ELSE 0 END)
      | (CASE WHEN r5 OR r6 THEN 4 ELSE 0 END) | (CASE WHEN lvl >= 3 THEN 8 ELSE 0 END) AS event_types,
    CASE WHEN r1 THEN 3 ELSE lvl END AS severity,
    substr('[' || substr(service, 1, 60) || '] '
           || CASE lvl WHEN 0 THEN 'INFO' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH'
                       ELSE 'CRITICAL' END
           || ': ' || substr(message, 1, 160), 1, 255) AS description
FROM rules"""
CLASSIFY_SYSLOG_SQL = """WITH r AS (
    SELECT record_id, coalesce(priority, 0) AS pri, coalesce(service, '') AS service,
        coalesce(pid, 0) AS pid, coalesce(message, '') AS message,
        lower(translate(coalesce(service, ''), 'İK', '��')) AS f_svc,
        lower(translate(coalesce(message, ''), 'İK', '��')) AS f_msg
    FROM syslog_records),
flags AS (
    SELECT *,
        (contains(message, 'authentication failure') OR contains(message, 'Failed password')
         OR contains(message, 'invalid user')) AS auth,
        contains(service, 'sudo') AS sudo,
        (contains(message, 'REJECT') OR contains(message, 'DROP')) AS fw
    FROM r),
rules AS (
    SELECT *,
        (sudo AND (contains(f_msg, 'authentication failure') OR contains(f_msg, 'incorrect password'))) AS r2b,
        (f_svc IN ('sshd', 'sudo', 'pam') OR contains(f_svc, 'firewall') OR contains(f_svc, 'iptables')) AS r4,
        (contains(f_msg, 'failed password') OR contains(f_msg, 'invalid user')) AS r5,
        (contains(f_msg, 'kernel panic') OR contains(f_msg, 'out of memory') OR contains(f_msg, 'oom')) AS r6,
        (contains(f_msg, 'segmentation fault') OR contains(f_msg, 'core dumped') OR contains(f_msg, 'died')
         OR contains(f_msg, 'crashed')) AS r7,
        (contains(f_svc, 'nginx') OR contains(f_svc, 'apache') OR contains(f_svc, 'http')) AS r8,
        (contains(f_msg, 'connection') OR contains(f_msg, 'connect')) AS r9
    FROM flags)
SELECT record_id,
    (CASE WHEN auth OR sudo OR fw OR r4 OR r5 THEN 1 ELSE 0 END) | (CASE WHEN r6 OR r7 THEN 10 ELSE 0 END)
      | (CASE WHEN r8 OR r9 THEN 4 ELSE 0 END) AS event_types,
    CASE WHEN r7 OR r6 OR r5 THEN 4 WHEN fw THEN 2 WHEN r2b THEN 4 WHEN auth THEN 3
         ELSE [4, 4, 3, 3, 2, 1, 1, 0][(pri & 7) + 1] END AS severity,
    substr(CASE WHEN auth THEN 'Auth failure: ' || substr(message, 1, 228)
                ELSE substr(service, 1, 60) || '[' || CAST(pid AS VARCHAR) || ']: ' || substr(message, 1, 180)
           END, 1, 255) AS description
FROM rules"""
CLASSIFY_NGINX_SQL = """WITH r AS (
    SELECT record_id, coalesce(message, '') AS message, client_ip,
        CASE WHEN starts_with(level, 'debug') THEN 0 WHEN starts_with(level, 'info') THEN 1
             WHEN starts_with(level, 'notice') THEN 2 WHEN starts_with(level, 'warn') THEN 3
             WHEN starts_with(level, 'error') THEN 4 WHEN starts_with(level, 'crit') THEN 5
             WHEN starts_with(level, 'alert') THEN 6 WHEN starts_with(level, 'emerg') THEN 7 ELSE 0 END AS lvl,
        lower(translate(coalesce(message, ''), 'İK', '��')) AS f_msg
    FROM nginx_records),
rules AS (
    SELECT *,
        (contains(f_msg, 'access forbidden') OR contains(f_msg, 'denied') OR contains(f_msg, 'not allowed')) AS r1,
        (contains(f_msg, 'ssl') OR contains(f_msg, 'certificate')) AS r2,
        (contains(f_msg, 'upstream timed out') OR contains(f_msg, 'connection refused')
         OR contains(f_msg, 'connection reset') OR contains(f_msg, 'no live upstreams')) AS r3,
        contains(f_msg, 'limiting requests') AS r4, contains(f_msg, 'too large') AS r5
    FROM r),
sev AS (
    SELECT *, CASE WHEN r4 THEN 2 WHEN r3 THEN 3 WHEN r1 THEN 2 ELSE [0, 1, 1, 2, 3, 3, 4, 4][lvl + 1] END AS severity
    FROM rules)
SELECT record_id,
    (CASE WHEN r1 OR r2 THEN 1 ELSE 0 END) | (CASE WHEN r3 OR r4 OR r5 THEN 2 ELSE 0 END) | 4 AS event_types,
    severity,
    substr('Nginx [' || CASE severity WHEN 0 THEN 'INFO' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM'
                                      WHEN 3 THEN 'HIGH' ELSE 'CRITICAL' END
           || ']: ' || substr(message, 1, 180) || ' (' || substr(coalesce(client_ip, ''), 1, 40) || ')', 1, 255)
        AS description
FROM sev"""
SYSLOG_FLAGS_SQL = """SELECT record_id,
    coalesce(contains(message, 'authentication failure') OR contains(message, 'Failed password')
             OR contains(message, 'invalid user'), false) AS is_auth_failure,
    coalesce(contains(service, 'sudo'), false) AS is_sudo_attempt,
    coalesce(contains(message, 'REJECT') OR contains(message, 'DROP'), false) AS is_firewall_block
FROM syslog_records"""
SYSLOG_AUTH_IP_SQL = """SELECT record_id,
    CASE WHEN (contains(message, 'authentication failure') OR contains(message, 'Failed password')
               OR contains(message, 'invalid user')) AND strpos(message, 'from ') > 0
         THEN nullif(regexp_extract(message, '(?s)from ([^ ]*)', 1), '') END AS auth_ip
FROM syslog_records"""
NORMALIZE_LEVEL_SQL = """SELECT 'app_records' AS source, record_id,
    CASE level WHEN 'DEBUG' THEN 0 WHEN 'INFO' THEN 1 WHEN 'WARN' THEN 2 WHEN 'WARNING' THEN 2
               WHEN 'ERROR' THEN 3 WHEN 'CRITICAL' THEN 4 WHEN 'FATAL' THEN 4 ELSE 0 END AS level_code,
    CASE level WHEN 'DEBUG' THEN 0 WHEN 'INFO' THEN 1 WHEN 'WARN' THEN 2 WHEN 'WARNING' THEN 2
               WHEN 'ERROR' THEN 3 WHEN 'CRITICAL' THEN 4 WHEN 'FATAL' THEN 4 ELSE 0 END AS base_severity
FROM app_records
UNION ALL
SELECT 'nginx_records', record_id, code, [0, 1, 1, 2, 3, 3, 4, 4][code + 1] FROM (
    SELECT record_id,
        CASE WHEN starts_with(level, 'debug') THEN 0 WHEN starts_with(level, 'info') THEN 1
             WHEN starts_with(level, 'notice') THEN 2 WHEN starts_with(level, 'warn') THEN 3
             WHEN starts_with(level, 'error') THEN 4 WHEN starts_with(level, 'crit') THEN 5
             WHEN starts_with(level, 'alert') THEN 6 WHEN starts_with(level, 'emerg') THEN 7 ELSE 0 END AS code
    FROM nginx_records)
UNION ALL
SELECT 'syslog_records', record_id, coalesce(priority, 0) & 7,
    [4, 4, 3, 3, 2, 1, 1, 0][(coalesce(priority, 0) & 7) + 1] FROM syslog_records"""
EXPORT_LOG_LINES_SQL = """SELECT 'apache' AS format, request_id AS record_id,
    coalesce(ip, '-') || ' - - '
    || CASE WHEN ts IS NULL THEN '[-]'
            ELSE '[' || strftime(ts AT TIME ZONE 'UTC', '%d/%b/%Y:%H:%M:%S') || ' +0000]' END
    || ' "' || method || ' ' || url || ' ' || http_version || '" ' || CAST(status_code AS VARCHAR)
    || ' ' || coalesce(CAST(response_size AS VARCHAR), '-') || ' "' || coalesce(referer, '-')
    || '" "' || coalesce(user_agent, '-') || '"' AS line
FROM access_records
UNION ALL
SELECT 'json', record_id, '{' || concat_ws(',',
    '"timestamp":' || CAST(to_json(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')) AS VARCHAR),
    '"level":' || CAST(to_json(level) AS VARCHAR),
    '"service":' || CAST(to_json(service) AS VARCHAR),
    '"message":' || CAST(to_json(message) AS VARCHAR),
    CASE WHEN ip IS NOT NULL OR user_id IS NOT NULL THEN '"metadata":{' || concat_ws(',',
        '"ip":' || CAST(to_json(ip) AS VARCHAR), '"user_id":' || CAST(user_id AS VARCHAR)) || '}' END)
    || '}'
FROM app_records
UNION ALL
SELECT 'syslog', record_id,
    coalesce('<' || CAST(priority AS VARCHAR) || '>', '')
    || coalesce(strftime(ts AT TIME ZONE 'UTC', '%b %d %H:%M:%S'), '-') || ' ' || hostname || ' '
    || service || coalesce('[' || CAST(pid AS VARCHAR) || ']', '') || ': ' || message
FROM syslog_records
UNION ALL
SELECT 'nginx', record_id,
    coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y/%m/%d %H:%M:%S'), '-') || ' [' || level || '] '
    || CAST(pid AS VARCHAR) || '#' || CAST(tid AS VARCHAR) || ': '
    || coalesce('*' || CAST(connection_id AS VARCHAR) || ' ', '') || message
    || CASE WHEN client_ip IS NOT NULL THEN ', client: ' || client_ip || ', server: ' || server
            || ', request: "' || request || '"' ELSE '' END
FROM nginx_records"""
