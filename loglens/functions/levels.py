"""Level codes, severities and readable labels.

Severity is one scale for all formats: 0 INFO, 1 LOW, 2 MEDIUM, 3 HIGH,
4 CRITICAL. Category bits: SECURITY 1, PERFORMANCE 2, TRAFFIC 4, ERROR 8,
NORMAL 16.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECURITY, PERFORMANCE, TRAFFIC, ERROR, NORMAL = 1, 2, 4, 8, 16

# Category bit names in bit order.
CATEGORY_NAMES = [(SECURITY, "SECURITY"), (PERFORMANCE, "PERFORMANCE"),
                  (TRAFFIC, "TRAFFIC"), (ERROR, "ERROR"), (NORMAL, "NORMAL")]

# Severity names for codes 0-4.
SEVERITY_NAMES = ["INFO", "LOW", "MEDIUM", "HIGH", "CRITICAL"]

# JSON application levels (case-sensitive) and their codes; others are 0.
JSON_LEVELS = {"DEBUG": 0, "INFO": 1, "WARN": 2, "WARNING": 2,
               "ERROR": 3, "CRITICAL": 4, "FATAL": 4}

# Nginx level prefixes in code order 0-7; an unknown level is 0.
NGINX_LEVELS = ["debug", "info", "notice", "warn", "error", "crit", "alert", "emerg"]

# Base severity for Nginx level codes 0-7.
NGINX_SEVERITY = [0, 1, 1, 2, 3, 3, 4, 4]

# Base severity for syslog priority AND 7 (0 emerg .. 7 debug).
SYSLOG_SEVERITY = [4, 4, 3, 3, 2, 1, 1, 0]


def first_match(pairs: list[tuple[Column, Column]], default: Column) -> Column:
    """CASE WHEN over ``(condition, value)`` pairs, first true condition wins."""
    (cond, value), *rest = pairs
    expr = F.when(cond, value)
    for cond, value in rest:
        expr = expr.when(cond, value)
    return expr.otherwise(default)


def _lookup(values: list[int], index: Column) -> Column:
    """``values[index]`` for a 0-based index known to lie in range."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def json_level_code(level_text: Column) -> Column:
    """Code of a JSON level text; NULL, unknown or lower-case text gives 0."""
    codes = F.create_map(*[x for name, code in JSON_LEVELS.items() for x in (F.lit(name), F.lit(code))])
    return F.coalesce(F.try_element_at(codes, level_text), F.lit(0))


def nginx_level_code(level_prefix: Column) -> Column:
    """Code of the text after an Nginx line's first '[' (matched as a prefix)."""
    return first_match([(level_prefix.startswith(name), F.lit(code))
                        for code, name in enumerate(NGINX_LEVELS)], F.lit(0))


def nginx_base_severity(code: Column) -> Column:
    return _lookup(NGINX_SEVERITY, code)


def syslog_level_code(priority: Column) -> Column:
    """Syslog severity field: priority AND 7, NULL priority giving 0."""
    return F.coalesce(priority, F.lit(0)).bitwiseAND(7)


def syslog_base_severity(priority: Column) -> Column:
    return _lookup(SYSLOG_SEVERITY, syslog_level_code(priority))


def severity_name(severity: Column) -> Column:
    """INFO, LOW, MEDIUM, HIGH or CRITICAL for 0-4; UNKNOWN otherwise."""
    return first_match([(severity == code, F.lit(name)) for code, name in enumerate(SEVERITY_NAMES)],
                       F.lit("UNKNOWN"))


def category_names(bits: Column) -> Column:
    """Names of the set category bits in bit order, space-separated; '' for none."""
    return F.concat_ws(" ", *[F.when(bits.bitwiseAND(b) != 0, F.lit(n)) for b, n in CATEGORY_NAMES])
