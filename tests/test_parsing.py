"""Edge cases of format detection, the four grammars and their timestamps."""

import datetime

import pytest
from pyspark.sql import functions as F

from loglens.operators import parse as P
from loglens.plans.lines import KEY
from tests.helpers import lines_frame

T = datetime.datetime(2024, 2, 13, 10, 23, 45)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("line, fmt", [
    ("{x", "json"), ("2024/01/01", "nginx"), ("202/01", "apache"), ("<1>x", "syslog"),
    ("Jan 1", "syslog"), ("jan 1", "unknown"), ("Ja", "unknown"), ("9 x", "apache"),
    (" 10.0.0.1 - -", "unknown"), ("   ", "unknown"), (":1", "unknown"), ("::1 - -", "unknown"),
])
def test_detect_format(spark, line, fmt):
    df = P.with_format(lines_frame(spark, [line]))
    assert _one(df.select("format")).format == fmt


@pytest.mark.parametrize("bracket, expected", [
    ("13/Feb/2024:10:23:45 +0200", T), ("13/Feb/2024:10:23:45 -0500", T),
    ("13/feb/2024:10:23:45 +0000", None), ("30/Feb/2024:10:23:45 +0000", None),
    ("13/Feb/2024:24:00:00 +0000", None), ("13/Feb/2024:10:23:60 +0000", None),
    ("2024-02-13T10:23:45", None), ("bad", None),
])
def test_access_times(spark, bracket, expected):
    line = f'10.0.0.1 - - [{bracket}] "GET / HTTP/1.1" 200 1'
    r = _one(P.parse_apache(lines_frame(spark, [line]), KEY))
    assert r.accepted and r.ts == expected


@pytest.mark.parametrize("line, accepted", [
    ('10.0.0.1 - - [x] "GET / HTTP/1.1" 200 1', True),
    ('10.0.0.1 [x] "GET / HTTP/1.1" 200 1', True),
    ('10.0.0.1 - deploy [x] "GET / HTTP/1.1" 200 1', False),
    ('10.0.0.1 - - x] "GET / HTTP/1.1" 200 1', False),
    ('10.0.0.1 - - [x "GET / HTTP/1.1" 200 1', False),
    ('10.0.0.1 - - [x] GET / HTTP/1.1 200 1', False),
    ('10.0.0.1', False),
    ("1" * 46 + ' - - [x] "GET / HTTP/1.1" 200 1', False),
    ("1" * 45 + ' - - [x] "GET / HTTP/1.1" 200 1', True),
])
def test_access_acceptance(spark, line, accepted):
    assert _one(P.parse_apache(lines_frame(spark, [line]), KEY)).accepted is accepted


def test_access_fields(spark):
    line = '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /a b HTTP/2.0" 201x - "ref "x" "ag'
    r = _one(P.parse_apache(lines_frame(spark, [line]), KEY))
    assert (r.method, r.url, r.http_version, r.status_code, r.response_size) == ("GET", "/a", "", 201, 0)


def test_json_fields(spark):
    # Made-up application lines.
    lines = [
        '{"timestamp": "2024-02-13T10:23:45.123+01:00", "level": "WARN", "service": "a\\"b",'
        ' "message":"m", "ip":"1.1.1.1", "metadata": {"user_id": 42 , "ip":"2.2.2.2"}}',
        '{"timestamp":"2024-02-13 10:23:45","level":"warn","message":"cut',
        '{"metadata":{"ip":""},"service":,"level":INFO}',
    ]
    rows = P.parse_json(lines_frame(spark, lines), KEY).orderBy("line_no").collect()
    assert (rows[0].ts, rows[0].level, rows[0].service, rows[0].ip, rows[0].user_id) == \
        (T, 2, "a\\", "2.2.2.2", 42)
    assert (rows[1].ts, rows[1].level, rows[1].message, rows[1].ip) == (None, 0, "", None)
    assert (rows[2].level, rows[2].service, rows[2].ip, rows[2].user_id) == (1, "", None, 0)


def test_syslog_fields(spark):
    lines = [
        "<13>Feb  3 10:23:45 host app name[77]: hello: world",
        "Feb 13 25:61:00 h1 cron: tick",
        "<86>Mar 31 23:59:59 h1 sudo: pam_unix(sudo:auth): authentication failure",
        "<7",
        "<34>Feb 13",
    ]
    rows = P.parse_syslog(lines_frame(spark, lines), KEY, 2024).orderBy("line_no").collect()
    assert (rows[0].priority, rows[0].ts, rows[0].hostname, rows[0].service, rows[0].pid,
            rows[0].message) == (13, datetime.datetime(2024, 2, 3, 10, 23, 45), "host", "app name",
                                 77, "hello: world")
    assert (rows[1].priority, rows[1].ts, rows[1].service, rows[1].message) == (0, None, "cron", "tick")
    assert rows[2].is_auth_failure and rows[2].is_sudo_attempt and rows[2].ts is not None
    assert (rows[3].priority, rows[3].hostname, rows[3].message) == (7, "", "")
    assert (rows[4].priority, rows[4].ts, rows[4].message) == (34, None, "")


def test_nginx_fields(spark):
    lines = [
        "2024/02/13 10:23:45 [crit] 12#34: *56 boom, client: 10.0.0.1, server: s",
        "2024/02/30 10:23:45 [notice] 12: no connection here",
        "2024/02/13 10:23:45 [warning] x#y: *7a thing client: 10.0.0.2 tail",
    ]
    rows = P.parse_nginx(lines_frame(spark, lines), KEY).orderBy("line_no").collect()
    assert (rows[0].ts, rows[0].level, rows[0].pid, rows[0].tid, rows[0].connection_id,
            rows[0].message, rows[0].ip) == (T, 5, 12, 34, 56, "*56 boom", "10.0.0.1")
    assert (rows[1].ts, rows[1].level, rows[1].pid, rows[1].tid, rows[1].connection_id,
            rows[1].ip) == (None, 2, 12, 0, 0, None)
    assert (rows[2].level, rows[2].pid, rows[2].connection_id, rows[2].ip) == (3, 0, 7, "10.0.0.2")


def test_utc_text_and_dates_in_any_session_zone(spark):
    """Times that New York's clocks skip, or show twice, keep their UTC text and date."""
    from loglens.functions.timestamps import utc_date, utc_text
    frame = spark.createDataFrame([(1710037800,), (1730611800,), (1730615400,), (None,)], "t long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_seconds("t")
        rows = frame.select(utc_text(ts), utc_text(ts, "dd/MMM/yyyy:HH:mm:ss"), utc_date(ts)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(map(str, r)) for r in rows] == [
        ("2024-03-10T02:30:00", "10/Mar/2024:02:30:00", "2024-03-10"),
        ("2024-11-03T05:30:00", "03/Nov/2024:05:30:00", "2024-11-03"),
        ("2024-11-03T06:30:00", "03/Nov/2024:06:30:00", "2024-11-03"), ("None", "None", "None")]


def test_year_of_syslog_times(spark):
    """Without a year, syslog times take that of the line's arrival, or else the current one."""
    lines = lines_frame(spark, ["<38>Feb 13 10:23:45 h1 sshd[5]: hello"])
    arrived = lines.withColumn("ingested_at", F.timestamp_seconds(F.lit(1_600_000_000)))
    years = [P.parse_syslog(frame, KEY, year).first().ts.year for frame, year in
             ((lines, 2019), (arrived, None), (lines, None))]
    assert years[:2] == [2019, 2020] and years[2] >= 2024
