"""Lost lines, slow pages, scanners and address blocks, on rows written by hand for the tests."""

import datetime

from loglens.plans import operations

AGENT = '"-" "curl/8.0"'


def request(ip, path, status, time="01/Mar/2024:10:00:00"):
    return f'{ip} - - [{time} +0000] "GET {path} HTTP/1.1" {status} 10 {AGENT}'


def store(spark, workdir, rows, name="log_lines"):
    rows = [(f, n, line, at) for f, n, line, at in rows]
    spark.createDataFrame(rows, "source_file string, line_no long, line string, ingested_at timestamp").write.parquet(
        f"{workdir}/{name}.parquet")


def test_delivery_audit(spark, workdir, monkeypatch):
    monkeypatch.setattr(operations, "AUDIT_CHUNK_LINES", 4)
    on_time = datetime.datetime(2024, 3, 1, 11, 0, 0)
    late = on_time + datetime.timedelta(microseconds=1)
    line = request("10.0.0.1", "/", 200)
    rows = [("a", n, line, on_time) for n in (3, 4, 7, 7, 12, 13)]  # 1-2, 5-6 and 8-11 are lost
    rows += [("b", 1, line, late), ("b", 1, line, on_time), ("b", 2, line, late), ("b", 3, "", late), ("b", 4, "?", late)]
    rows += [("c", 0, line, on_time)]
    store(spark, workdir, rows)
    assert sorted(tuple(r) for r in operations.delivery_audit(spark, workdir).collect()) == [
        ("a", 5, 1, 8, 3, 1, 0), ("b", 4, 1, 0, 0, None, 1), ("c", 1, 0, 0, 0, None, 0)]


def test_slow_requests_by_url(spark, workdir):
    lines = [request("10.0.0.1", f"/a?{i}", 200) + f" {i * 1000}" for i in range(1, 201)]
    lines += [request("10.0.0.1", "/b", 500) + " 1500", request("10.0.0.1", "/b", 200), "no request 12", "",
              request("10.0.0.1", "/b", 200) + " 12x", '10.0.0.1 - - [x] "GET /b HTTP/1.1" 200 "1" 7']
    spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)],
                          "line_id long, source_file string, line string").write.parquet(f"{workdir}/timed_lines.parquet")
    found = {r.path: tuple(r)[1:] for r in operations.slow_requests_by_url(spark, workdir).collect()}
    assert found.keys() == {"/a", "/b"} and found["/b"] == (1, 1.5, 1.5, 1.5, 1.5)
    count, *percentiles, largest = found["/a"]
    assert count == 200 and largest == 200.0
    for share, value in zip((0.5, 0.95, 0.99), percentiles):
        assert (value - 1) / 200 <= share + 0.01 and value / 200 >= share - 0.01


def test_scanner_sources(spark, workdir):
    lines = [request("10.0.0.1", f"/x{i}", 404) for i in range(5)] * 2 + [request("10.0.0.1", "/", 200)]
    lines += [request("10.0.0.2", f"/x{i}?q", 404) for i in range(4)] + [request("10.0.0.2", "/page", 404)]
    lines += [request("10.0.0.3", "/page", 304)]
    store(spark, workdir, [("f", i, line, None) for i, line in enumerate(lines)])
    assert [tuple(r) for r in operations.scanner_sources(spark, workdir).collect()] == [("10.0.0.1", 11, 10, 5, 10 / 11)]


def test_deny_list(spark, workdir):
    failed = "<38>Mar  1 10:00:0{} web sshd[7]: Failed password for root from {} port 22 ssh2"
    attackers = ["10.0.0.1", "10.0.0.2", "10.0.1.200", "010.0.0.9", "10.0.2.7"]
    lines = [failed.format(i, ip) for ip in attackers for i in range(5)]
    lines += [request("10.0.0.130", "/", 200), request("10.0.2.6", "/", 200), request("10.0.0.1", "/", 200),
              "<38>Mar  1 09:00:00 web sshd[7]: Accepted password for ann from 10.0.1.1 port 22 ssh2"]
    store(spark, workdir, [("f", i, line, None) for i, line in enumerate(lines)])
    assert sorted(tuple(r) for r in operations.deny_list(spark, workdir).collect()) == [
        ("010.0.0.9", 1, 1), ("10.0.0.0/25", 2, 2), ("10.0.1.128/25", 1, 1), ("10.0.2.7/32", 1, 1)]


def test_traffic_anomalies(spark, workdir):
    start, hour = datetime.datetime(2024, 3, 1), datetime.timedelta(hours=1)
    count = lambda i: 0 if 190 <= i < 200 else 40 if i in (100, 180) else 10 + i % 3  # silent for ten hours
    rows = [("web/a", 1, request("10.0.0.1", "/", 503 if i == 170 else 200, f"{start + i * hour:%d/%b/%Y:%H}:30:00"), start)
            for i in range(205) for _ in range(count(i))]
    rows += [("db/a", 1, request("10.0.0.1", "/", 200, "01/Mar/2023:10:00:00"), start)] * 50  # a single hour, long ago
    rows += [("web/a", 2, "", start + 202 * hour)]
    store(spark, workdir, rows)
    found = sorted(tuple(r) for r in operations.traffic_anomalies(spark, workdir).collect())
    at = lambda i: start + i * hour
    assert found == sorted(
        [("web", "lines_total", at(180), 40, 11.0, 1.0), ("web", "http_5xx", at(170), count(170), 0.0, 0.0)]
        + [("web", "lines_total", at(i), 0, 11.0, 1.0) for i in range(190, 200)])
