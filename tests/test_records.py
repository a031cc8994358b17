"""Rendering typed records as log lines, parsing them back, and rolling up stored summaries."""

import datetime

from pyspark.sql import functions as F

from loglens.operators import parse as P
from loglens.plans import records
from loglens.plans.counters import roll_up_summaries

TS = datetime.datetime(2024, 2, 13, 10, 23, 45)


def test_access_record_round_trip(spark):
    # Made-up request for the test.
    rec = spark.createDataFrame(
        [(1, "10.0.0.9", TS, "GET", "/a?b=c", "HTTP/1.1", 404, 123, "https://x.test/", "curl/8")],
        "request_id long, ip string, ts timestamp, method string, url string, http_version string,"
        " status_code int, response_size long, referer string, user_agent string")
    lines = records.apache_lines(rec).withColumnRenamed("record_id", "line_no")
    back = P.parse_apache(lines, ["line_no"]).collect()[0]
    assert back.accepted and (back.ip, back.ts, back.method, back.url, back.http_version) == \
        ("10.0.0.9", TS, "GET", "/a?b=c", "1.1")
    assert (back.status_code, back.response_size, back.referer, back.user_agent) == \
        (404, 123, "https://x.test/", "curl/8")


def test_app_record_round_trip_and_missing_keys(spark):
    rec = spark.createDataFrame(
        [(1, TS, "ERROR", "billing", 'said "hi"', "10.0.0.9", 7),
         (2, None, None, "svc", "m", None, None)],
        "record_id long, ts timestamp, level string, service string, message string, ip string,"
        " user_id int")
    rendered = {r.record_id: r.line for r in records.json_lines(rec).collect()}
    assert rendered[2] == '{"service":"svc","message":"m"}'
    parsed = P.parse_json(records.json_lines(rec).withColumnRenamed("record_id", "line_no"),
                          ["line_no"]).where("line_no = 1").collect()[0]
    assert (parsed.ts, parsed.level, parsed.service, parsed.ip, parsed.user_id) == \
        (TS, 3, "billing", "10.0.0.9", 7)


def test_syslog_and_nginx_round_trip(spark):
    sys_rec = spark.createDataFrame(
        [(1, 38, TS, "h1", "sshd", 5, "Failed password for root from 10.0.0.9 port 22")],
        "record_id long, priority int, ts timestamp, hostname string, service string, pid int,"
        " message string")
    back = P.parse_syslog(records.syslog_lines(sys_rec).withColumnRenamed("record_id", "line_no"),
                          ["line_no"], 2024).collect()[0]
    assert (back.priority, back.ts, back.hostname, back.service, back.pid, back.is_auth_failure) == \
        (38, TS, "h1", "sshd", 5, True)
    ngx = spark.createDataFrame(
        [(1, TS, "error", 7, 1, 55, "upstream timed out", "10.0.0.9", "s.test", "GET / HTTP/1.1")],
        "record_id long, ts timestamp, level string, pid int, tid int, connection_id long,"
        " message string, client_ip string, server string, request string")
    back = P.parse_nginx(records.nginx_lines(ngx).withColumnRenamed("record_id", "line_no"),
                         ["line_no"]).collect()[0]
    assert (back.ts, back.level, back.pid, back.tid, back.connection_id, back.ip) == \
        (TS, 4, 7, 1, 55, "10.0.0.9")
    assert back.message == "*55 upstream timed out"


def test_roll_up_ignores_dirty_address_rows(spark):
    daily = spark.createDataFrame(
        [(1, "full", 10, None), (2, "full", 5, 3), (3, "security", 1, 1)],
        "summary_id long, mode string, lines_total long, lines_parsed long")
    for c in ["sev_info", "sev_warn", "sev_error", "sev_critical", "http_4xx", "http_5xx",
              "security_events", "performance_events"]:
        daily = daily.withColumn(c, F.lit(1).cast("long"))
    ips = spark.createDataFrame(
        [(1, "10.0.0.1", 4), (2, "10.0.0.1", 3), (2, "10.0.0.2", 9), (1, None, 50), (1, "", 50),
         (1, "N/A", 50), (2, "10.0.0.3", 0), (2, "10.0.0.4", -5), (3, "10.0.0.5", 1)],
        "summary_id long, ip string, count long")
    out = {r.mode: r for r in roll_up_summaries(daily, ips).collect()}
    assert (out["full"].lines_total, out["full"].lines_parsed, out["full"].sev_info) == (15, 3, 2)
    assert [(e.ip, e["count"]) for e in out["full"].top_ips] == [("10.0.0.2", 9), ("10.0.0.1", 7)]
    assert [(e.ip, e["count"]) for e in out["security"].top_ips] == [("10.0.0.5", 1)]


def test_generated_dataset_layout(spark, data_dir):
    import os
    base = os.path.join(data_dir, "sf0.001")
    out = records.generate_log_dataset(spark, base, n_files=4)
    paths = {r.path for r in out.select("path").distinct().collect()}
    assert {"apache/access.log", "syslog/syslog.log", "nginx/error.log"} <= paths
    assert {p for p in paths if p.startswith("json/")} <= {f"json/app_{i:02d}.json" for i in range(4)}
    total = sum(spark.read.parquet(f"{base}/{t}.parquet").count()
                for t in ("access_records", "app_records", "syslog_records", "nginx_records"))
    assert out.count() == total
