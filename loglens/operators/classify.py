"""Event classification: category bits, a severity and a description per record.

Rules run top to bottom. Category bits accumulate (SECURITY 1, PERFORMANCE 2,
TRAFFIC 4, ERROR 8); for severity and description the *last* matching rule
wins, not the most severe one. Keyword tests ignore ASCII case and have no word
boundaries, so 'room' matches 'oom'. ``{x:n}`` in a template means the first n
characters of x. Descriptions are cut at 255 characters.

Each classifier takes the record's fields as Columns and returns
``(event_types, severity, description)`` Columns, so it can run on freshly
parsed lines or on typed tables exported by other systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.levels import (ERROR, PERFORMANCE, SECURITY, TRAFFIC, json_level_code,
                                      nginx_base_severity, nginx_level_code, severity_name,
                                      syslog_base_severity)
from loglens.functions.text import contains_any, fold_case, head, icontains_any
from loglens.operators.parse import syslog_flags

DESCRIPTION_WIDTH = 255

# Access-log keyword lists (rules A2, A3, A5).
SQL_INJECTION = ["' OR '", "UNION SELECT", "DROP TABLE", "1=1", "admin'--"]
XSS = ["<script", "javascript:", "onerror=", "onload="]
PATH_TRAVERSAL = ["../", "..\\"]
SCANNER_AGENTS = ["nikto", "sqlmap", "nmap", "masscan"]
LARGE_RESPONSE_BYTES = 10 * 1024 * 1024

# Application-log keyword lists (rules J1-J6).
JSON_AUTH_MESSAGES = ["authentication failed", "invalid credentials", "unauthorized",
                      "access denied", "permission denied"]
JSON_SECURITY_SERVICES = ["auth", "security", "firewall"]
JSON_PERF_MESSAGES = ["timeout", "slow query", "high latency", "connection pool exhausted",
                      "out of memory", "cpu"]
JSON_DATA_SERVICES = ["database", "cache", "redis", "postgres", "mysql"]
JSON_TRAFFIC_SERVICES = ["api", "gateway", "proxy"]
JSON_RATE_MESSAGES = ["rate limit", "throttled"]

# Syslog keyword lists (rules Y2-Y9).
SUDO_FAILURES = ["authentication failure", "incorrect password"]
SECURITY_SERVICE_NAMES = ["sshd", "sudo", "pam"]
SECURITY_SERVICE_PARTS = ["firewall", "iptables"]
BRUTE_FORCE_MESSAGES = ["Failed password", "invalid user"]
SYSTEM_FAILURES = ["kernel panic", "out of memory", "OOM"]
CRASHES = ["segmentation fault", "core dumped", "died", "crashed"]
WEB_SERVICES = ["nginx", "apache", "http"]
CONNECTION_WORDS = ["connection", "connect"]

# Nginx keyword lists (rules N1-N5).
NGINX_DENIALS = ["access forbidden", "denied", "not allowed"]
NGINX_TLS = ["SSL", "certificate"]
NGINX_UPSTREAM = ["upstream timed out", "connection refused", "connection reset",
                  "no live upstreams"]
NGINX_RATE_LIMIT = ["limiting requests"]
NGINX_TOO_LARGE = ["too large"]


def _bits(*pairs: tuple[Column, int]) -> Column:
    """OR of ``bit`` for every ``(condition, bit)`` pair whose condition holds."""
    out = F.lit(0)
    for cond, bit in pairs:
        out = out.bitwiseOR(F.when(cond, F.lit(bit)).otherwise(F.lit(0)))
    return out


def _last_wins(rules: list[tuple[Column, Column]], default: Column) -> Column:
    """Value of the last rule whose condition holds (rules given in rule order)."""
    expr = None
    for cond, value in reversed(rules):
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if expr is not None else default


def _cut(description: Column) -> Column:
    return F.substring(description, 1, DESCRIPTION_WIDTH)


def _num(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("string")


def apache_rules(url: Column, status: Column, size: Column, url_folded: Column,
                 agent_folded: Column) -> dict[str, Column]:
    """Conditions of rules A1-A9 over one access request.

    ``url_folded`` and ``agent_folded`` are the :func:`fold_case` texts.
    """
    url = F.coalesce(url, F.lit(""))
    status = F.coalesce(status, F.lit(0))
    size = F.coalesce(size, F.lit(0).cast("bigint"))
    return {
        "unauthorized": status.isin(401, 403),
        "injection": icontains_any(url_folded, SQL_INJECTION),
        "xss": icontains_any(url_folded, XSS),
        "traversal": contains_any(url, PATH_TRAVERSAL),
        "scanner": icontains_any(agent_folded, SCANNER_AGENTS),
        "large": size > LARGE_RESPONSE_BYTES,
        "server_error": (status >= 500) & (status < 600),
        "unavailable": status == 503,
        "not_found": status == 404,
    }


def apache_outcome(r: dict[str, Column], method: Column, url: Column, status: Column,
                   size: Column, user_agent: Column, ip: Column) -> tuple[Column, Column, Column]:
    """Bits, severity and description from the rule conditions of :func:`apache_rules`."""
    url = F.coalesce(url, F.lit(""))
    status = F.coalesce(status, F.lit(0))
    size = F.coalesce(size, F.lit(0).cast("bigint"))
    security = r["unauthorized"] | r["injection"] | r["xss"] | r["traversal"] | r["scanner"]
    types = _bits((security, SECURITY),
                  (r["large"] | r["server_error"] | r["unavailable"], PERFORMANCE),
                  (F.lit(True), TRAFFIC),
                  (r["server_error"], ERROR))
    severity = _last_wins([(r["unauthorized"], F.lit(2)), (r["injection"], F.lit(4)),
                           (r["xss"], F.lit(3)), (r["traversal"], F.lit(3)),
                           (r["scanner"], F.lit(3)), (r["large"], F.lit(2)),
                           (r["server_error"], F.lit(3)), (r["unavailable"], F.lit(4)),
                           (r["not_found"], F.lit(1))], F.lit(0))
    described = security | r["large"] | r["server_error"] | r["unavailable"]
    description = _last_wins([
        (r["unauthorized"], F.concat(F.lit("Unauthorized access: "), head(url, 100),
                                     F.lit(" from "), head(ip, 40))),
        (r["injection"], F.concat(F.lit("SQL Injection attempt: "), head(url, 220))),
        (r["xss"], F.concat(F.lit("XSS attempt: "), head(url, 230))),
        (r["traversal"], F.concat(F.lit("Path traversal: "), head(url, 228))),
        (r["scanner"], F.concat(F.lit("Scanner detected: "), head(user_agent, 230))),
        (r["large"], F.concat(F.lit("Large response: "), _num(size), F.lit(" bytes for "),
                              head(url, 180))),
        (r["server_error"], F.concat(F.lit("Server error "), _num(status), F.lit(": "),
                                     head(url, 230))),
        (r["unavailable"], F.lit("Service unavailable: possible overload")),
        # A 404 names the URL only when no earlier rule wrote a description.
        (r["not_found"] & ~described, F.concat(F.lit("Not found: "), head(url, 240))),
    ], F.concat(head(method, 15), F.lit(" "), head(url, 220), F.lit(" - Status "), _num(status)))
    return types, severity, _cut(description)


def json_rules(service: Column, message: Column) -> dict[str, Column]:
    """Conditions of rules J1-J6 over the :func:`fold_case` service and message."""
    return {
        "auth": icontains_any(message, JSON_AUTH_MESSAGES),
        "security_service": icontains_any(service, JSON_SECURITY_SERVICES),
        "slow": (icontains_any(message, JSON_PERF_MESSAGES)
                 | (icontains_any(message, ["took"]) & icontains_any(message, ["ms"]))),
        "data_service": icontains_any(service, JSON_DATA_SERVICES),
        "traffic_service": icontains_any(service, JSON_TRAFFIC_SERVICES),
        "rate": icontains_any(message, JSON_RATE_MESSAGES),
    }


def json_outcome(r: dict[str, Column], level: Column, service: Column,
                 message: Column) -> tuple[Column, Column, Column]:
    level = F.coalesce(level, F.lit(0))
    types = _bits((r["auth"] | r["security_service"] | r["rate"], SECURITY),
                  (r["slow"] | r["data_service"], PERFORMANCE),
                  (r["traffic_service"] | r["rate"], TRAFFIC),
                  (level >= 3, ERROR))
    severity = F.when(r["auth"], F.lit(3)).otherwise(level)
    # The description names the level's own severity, not the final one.
    description = F.concat(F.lit("["), head(service, 60), F.lit("] "), severity_name(level),
                           F.lit(": "), head(message, 160))
    return types, severity, _cut(description)


def syslog_rules(service: Column, message: Column, is_sudo_attempt: Column) -> dict[str, Column]:
    """Conditions of rules Y2b and Y4-Y9 over the :func:`fold_case` service and message."""
    return {
        "sudo_failure": is_sudo_attempt & icontains_any(message, SUDO_FAILURES),
        "security_service": (service.isin(SECURITY_SERVICE_NAMES)
                             | icontains_any(service, SECURITY_SERVICE_PARTS)),
        "brute": icontains_any(message, BRUTE_FORCE_MESSAGES),
        "system_failure": icontains_any(message, SYSTEM_FAILURES),
        "crash": icontains_any(message, CRASHES),
        "web": icontains_any(service, WEB_SERVICES),
        "connection": icontains_any(message, CONNECTION_WORDS),
    }


def syslog_outcome(r: dict[str, Column], priority: Column, service: Column, pid: Column,
                   message: Column, is_auth_failure: Column, is_sudo_attempt: Column,
                   is_firewall_block: Column) -> tuple[Column, Column, Column]:
    service = F.coalesce(service, F.lit(""))
    message = F.coalesce(message, F.lit(""))
    security = (is_auth_failure | is_sudo_attempt | is_firewall_block | r["security_service"]
                | r["brute"])
    types = _bits((security, SECURITY),
                  (r["system_failure"] | r["crash"], PERFORMANCE | ERROR),
                  (r["web"] | r["connection"], TRAFFIC))
    severity = _last_wins([(is_auth_failure, F.lit(3)), (r["sudo_failure"], F.lit(4)),
                           (is_firewall_block, F.lit(2)), (r["brute"], F.lit(4)),
                           (r["system_failure"], F.lit(4)), (r["crash"], F.lit(4))],
                          syslog_base_severity(priority))
    description = F.when(is_auth_failure,
                         F.concat(F.lit("Auth failure: "), head(message, 228))).otherwise(
        F.concat(head(service, 60), F.lit("["), _num(pid), F.lit("]: "), head(message, 180)))
    return types, severity, _cut(description)


def nginx_rules(message: Column) -> dict[str, Column]:
    """Conditions of rules N1-N5 over the :func:`fold_case` message."""
    return {
        "denied": icontains_any(message, NGINX_DENIALS),
        "tls": icontains_any(message, NGINX_TLS),
        "upstream": icontains_any(message, NGINX_UPSTREAM),
        "rate": icontains_any(message, NGINX_RATE_LIMIT),
        "too_large": icontains_any(message, NGINX_TOO_LARGE),
    }


def nginx_outcome(r: dict[str, Column], level: Column, message: Column,
                  client_ip: Column) -> tuple[Column, Column, Column]:
    """``level`` is the 0-7 level code; the description names the final severity."""
    level = F.coalesce(level, F.lit(0))
    types = _bits((r["denied"] | r["tls"], SECURITY),
                  (r["upstream"] | r["rate"] | r["too_large"], PERFORMANCE),
                  (F.lit(True), TRAFFIC))
    severity = _last_wins([(r["denied"], F.lit(2)), (r["upstream"], F.lit(3)),
                           (r["rate"], F.lit(2))], nginx_base_severity(level))
    description = F.concat(F.lit("Nginx ["), severity_name(severity), F.lit("]: "),
                           head(message, 180), F.lit(" ("), head(client_ip, 40), F.lit(")"))
    return types, severity, _cut(description)


def with_rules(df: DataFrame, rules: dict[str, Column], prefix: str) -> tuple[DataFrame, dict[str, Column]]:
    """Materialises rule conditions as columns so each runs once per row.

    Every condition feeds the bits, the severity and the description; as
    columns of their own they are evaluated once instead of in each branch.
    """
    names = {k: f"{prefix}{k}" for k in rules}
    out = df.select("*", *[c.alias(names[k]) for k, c in rules.items()])
    return out, {k: F.col(n) for k, n in names.items()}


# ---------------------------------------------------------------------------
# Typed tables exported by other systems.
# ---------------------------------------------------------------------------


def _classified(df: DataFrame, key: str, result: tuple[Column, Column, Column]) -> DataFrame:
    types, severity, description = result
    return df.select(F.col(key), types.cast("int").alias("event_types"),
                     severity.cast("int").alias("severity"), description.alias("description"))


def classify_access_records(records: DataFrame) -> DataFrame:
    """(request_id, event_types, severity, description) for typed access records.

    NULL user agent or referer reads as '', NULL size as 0 and NULL ip prints ''.
    """
    c = F.col
    agent = F.coalesce(c("user_agent"), F.lit(""))
    folded = records.select("*", fold_case(c("url")).alias("_url_f"),
                            fold_case(c("user_agent")).alias("_agent_f"))
    df, r = with_rules(folded, apache_rules(c("url"), c("status_code"), c("response_size"),
                                            c("_url_f"), c("_agent_f")), "_r_")
    return _classified(df, "request_id", apache_outcome(
        r, c("method"), c("url"), c("status_code"), c("response_size"), agent, c("ip")))


def classify_app_records(records: DataFrame) -> DataFrame:
    """(record_id, event_types, severity, description) for typed application records."""
    c = F.col
    df = records.select("record_id", json_level_code(c("level")).alias("_level"),
                        F.coalesce(c("service"), F.lit("")).alias("_service"),
                        F.coalesce(c("message"), F.lit("")).alias("_message"),
                        fold_case(c("service")).alias("_service_f"),
                        fold_case(c("message")).alias("_message_f"))
    level, service, message = c("_level"), c("_service"), c("_message")
    df, r = with_rules(df, json_rules(c("_service_f"), c("_message_f")), "_r_")
    return _classified(df, "record_id", json_outcome(r, level, service, message))


def classify_syslog_records(records: DataFrame) -> DataFrame:
    """(record_id, event_types, severity, description) for typed syslog records."""
    c = F.col
    flags = syslog_flags(c("service"), c("message"))
    df = records.select("record_id", F.coalesce(c("priority"), F.lit(0)).alias("_priority"),
                        F.coalesce(c("service"), F.lit("")).alias("_service"),
                        F.coalesce(c("pid"), F.lit(0)).alias("_pid"),
                        F.coalesce(c("message"), F.lit("")).alias("_message"),
                        fold_case(c("service")).alias("_service_f"),
                        fold_case(c("message")).alias("_message_f"),
                        *[v.alias("_" + k) for k, v in flags.items()])
    df, r = with_rules(df, syslog_rules(c("_service_f"), c("_message_f"), c("_is_sudo_attempt")),
                       "_r_")
    return _classified(df, "record_id", syslog_outcome(
        r, c("_priority"), c("_service"), c("_pid"), c("_message"), c("_is_auth_failure"),
        c("_is_sudo_attempt"), c("_is_firewall_block")))


def classify_nginx_records(records: DataFrame) -> DataFrame:
    """(record_id, event_types, severity, description) for typed Nginx records."""
    c = F.col
    df = records.select("record_id", nginx_level_code(F.coalesce(c("level"), F.lit(""))).alias("_level"),
                        F.coalesce(c("message"), F.lit("")).alias("_message"),
                        fold_case(c("message")).alias("_message_f"), c("client_ip"))
    df, r = with_rules(df, nginx_rules(c("_message_f")), "_r_")
    return _classified(df, "record_id", nginx_outcome(r, c("_level"), c("_message"), c("client_ip")))
