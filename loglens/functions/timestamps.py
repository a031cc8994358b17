"""Timestamps of the four log formats, read as UTC.

Zone offsets and fractions are ignored on purpose: the logs are compared on one
wall-clock axis, and a time that names no real moment (30 February, hour 24,
second 60) becomes NULL instead of rolling over into the next day.

Each layout is matched once with :func:`regex_parts`; the ``*_parts`` helpers
return that array (materialise it as a column) and the ``ts_from_*`` helpers
build the timestamp from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import digits_to_int, part, regex_parts

# English month abbreviations, in calendar order, as written in Apache and
# syslog time stamps (case-sensitive).
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# dd/Mon/yyyy:HH:mm:ss at the start of an access-log bracket.
APACHE_TIME = r"^(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})"
# yyyy-MM-ddTHH:mm:ss at the start of a JSON timestamp value; the T is required.
ISO_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})"
# yyyy/MM/dd HH:mm:ss at the start of an Nginx error line.
NGINX_TIME = r"^(\d{4})/(\d{1,2})/(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})"
# HH:mm:ss, the whole syslog clock field.
SYSLOG_CLOCK = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def month_number(abbrev: Column) -> Column:
    """1-12 for a case-sensitive English month abbreviation, NULL otherwise."""
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(months, abbrev)


def utc_timestamp(year: Column, month: Column, day: Column,
                  hour: Column, minute: Column, second: Column) -> Column:
    """Timestamp of the given UTC wall-clock fields; NULL unless they name a real moment.

    ``make_timestamp`` reads second 60 as the next minute, so it is refused here.
    """
    sec = F.when(second < 60, second)
    return F.try_make_timestamp(year, month, day, hour, minute, sec, F.lit("UTC"))


def _n(parts: Column, i: int) -> Column:
    return digits_to_int(part(parts, i), "int")


def apache_time_parts(bracket_text: Column) -> Column:
    return regex_parts(bracket_text, APACHE_TIME, 6)


def ts_from_apache_parts(parts: Column) -> Column:
    """Timestamp from :func:`apache_time_parts`; the zone offset is ignored."""
    return F.when(F.size(parts) > 1, utc_timestamp(
        _n(parts, 3), month_number(part(parts, 2)), _n(parts, 1),
        _n(parts, 4), _n(parts, 5), _n(parts, 6)))


def iso_time_parts(text: Column) -> Column:
    return regex_parts(text, ISO_TIME, 6)


def nginx_time_parts(line: Column) -> Column:
    return regex_parts(line, NGINX_TIME, 6)


def ts_from_ymd_parts(parts: Column) -> Column:
    """Timestamp from :func:`iso_time_parts` or :func:`nginx_time_parts`."""
    return F.when(F.size(parts) > 1, utc_timestamp(
        _n(parts, 1), _n(parts, 2), _n(parts, 3), _n(parts, 4), _n(parts, 5), _n(parts, 6)))


def syslog_clock_parts(clock_text: Column) -> Column:
    return regex_parts(clock_text, SYSLOG_CLOCK, 3)


def ts_from_syslog(month_text: Column, day_text: Column, clock_parts: Column,
                   year: Column) -> Column:
    """Syslog ``Mon d HH:mm:ss`` placed in ``year`` (syslog carries no year)."""
    day_ok = day_text.rlike(r"^\d{1,2}$")
    return F.when(day_ok & (F.size(clock_parts) > 1), utc_timestamp(
        year, month_number(month_text), digits_to_int(day_text, "int"),
        _n(clock_parts, 1), _n(clock_parts, 2), _n(clock_parts, 3)))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC date and time of ``ts`` without a zone, counted from the epoch.

    No step passes through the session's time zone, whose local times may repeat or be missing.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """``ts`` as UTC text. ``pattern`` has date letters, and ``HH:mm:ss`` once at most."""
    wall_clock = utc_wall_clock(ts)
    clock = F.substring(wall_clock.cast("string"), 12, 8)
    dates = [F.date_format(wall_clock.cast("date"), part) if part else F.lit("")
             for part in pattern.split("HH:mm:ss")]
    return F.when(ts.isNotNull(), F.concat(dates[0], clock, dates[1]) if len(dates) > 1 else dates[0])


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return utc_wall_clock(ts).cast("date")


def event_epoch(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC; NULL for a NULL time."""
    return F.unix_seconds(ts)


def default_year(columns: list[str]) -> Column:
    """The year for times that carry none: that of the row's arrival if known, else of the clock."""
    arrival = F.col("ingested_at") if "ingested_at" in columns else F.lit(None).cast("timestamp")
    return F.year(utc_date(F.coalesce(arrival, F.current_timestamp())))
