"""Approximate address statistics stay within their error bounds against exact counts."""

import os

from loglens.operators import metrics as M
from loglens.plans import counters


def test_distinct_addresses_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    exact = counters.ip_counts(spark, base)
    total = exact.count()
    est = {r.source_file: r.distinct_ips for r in counters.approx_distinct_ips(spark, base).collect()}
    assert abs(est[None] - total) <= 0.05 * total
    lines = spark.read.parquet(f"{base}/log_lines.parquet")
    assert set(est) - {None} <= {r.source_file for r in lines.select("source_file").distinct().collect()}


def test_heavy_hitters_cover_the_busiest_addresses(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    exact = {r.ip: r["count"] for r in counters.ip_counts(spark, base).collect()}
    got = {r.ip: r["count"] for r in counters.approx_top_ips(spark, base, 10).collect()}
    assert len(got) <= 10
    for ip, c in got.items():
        assert abs(c - exact[ip]) <= 0.01 * exact[ip]
    kth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert {ip for ip, c in exact.items() if c > 1.02 * kth} <= set(got)


def test_heavy_hitters_among_more_addresses_than_are_tracked(spark):
    frame = spark.range(200_000).selectExpr(
        "'apache' format", "true parsed",
        "if(id % 10 < 4, concat('10.0.0.', cast(sqrt(id % 100) as int)), concat('10.1.', id)) ip")
    exact = {r.ip: r["count"] for r in M.top_ips(M.ip_counts(frame), 10).collect()}
    found = {r.ip: r["count"] for r in M.approx_top_ips(frame, 5, tracked=2_000).collect()}
    assert len(found) == 5
    assert all(abs(count - exact[ip]) <= 0.05 * exact[ip] for ip, count in found.items())
