"""The whole-directory analysis: nested report, feeds, alerts, and one parse of every line."""

import os

import pytest

from loglens.operators import events as E
from loglens.plans import alerts, analysis, analysis_jobs
from tests.helpers import golden_line, lines_frame

FAILED = "<38>Feb 13 10:00:{:02d} h1 sshd[5]: Failed password for root from 10.0.0.9 port 22"
LINES = [golden_line("a1"), golden_line("j1"), "junk", *[golden_line("a10")] * 10, *map(FAILED.format, range(5))]


@pytest.fixture()
def log_dir(workdir):
    os.makedirs(f"{workdir}/logs/web-1")
    with open(f"{workdir}/logs/web-1/_a b.log", "w") as file:
        file.write("\n".join(LINES[:3]))
    with open(f"{workdir}/logs/web-1/b.log", "w") as file:
        file.write("\n".join(LINES[3:]))
    return f"{workdir}/logs"


def test_nested_report(spark, workdir, log_dir):
    for _ in range(2):  # the second report takes the place of the first
        analysis.analyze_logs(spark, log_dir, "full", report_path=f"{workdir}/report", year=2024)
    report = analysis.read_report(spark, f"{workdir}/report").first()
    assert (report.mode, report.lines.total, report.lines.parsed) == ("full", 18, 17)
    assert (report.http["4xx"], report.http["5xx"]) == (0, 10)
    assert report.events.security == 5 and report.top_ips[0]["count"] == 12
    assert report.severity.error + report.severity.critical >= 5 and report.elapsed_s > 0
    assert report.throughput_lines_s >= 0 and report.workers >= 1


@pytest.mark.parametrize("with_alerts", [False, True])
def test_verbose_feed_covers_every_mode(spark, workdir, log_dir, with_alerts):
    result = analysis.analyze_logs(spark, log_dir, ["full", "security"], verbose=True, with_alerts=with_alerts,
                                   report_path=f"{workdir}/report", year=2024).collect()
    feed = analysis.read_feed(spark, f"{workdir}/report.feed").collect()
    assert {r.mode for r in feed} == {"full", "security"}
    assert sum(r.mode == "security" for r in feed) == 5
    if with_alerts:
        found = {r.mode: (r.brute_force_alerts, r.streak_alerts) for r in result}
        assert found == {"full": (1, 1), "security": (1, 0)}


def test_every_line_is_parsed_once(spark, workdir, monkeypatch):
    """The parse runs in no more than one scan of the lines, whatever is asked for."""
    lines_frame(spark, LINES).selectExpr("*", "current_timestamp() ingested_at").write.parquet(
        f"{workdir}/log_lines.parquet")
    read = spark.sparkContext.accumulator(0)
    original = E.P.non_empty

    def counted(lines):
        def count(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch
        return original(lines).mapInPandas(count, lines.schema)
    monkeypatch.setattr(E.P, "non_empty", counted)
    for job in (alerts.error_streak_alerts, alerts.alert_totals, alerts.attack_sources, analysis_jobs.report_by_mode):
        before = read.value
        job(spark, workdir).collect()
        assert read.value - before == len(LINES), job.__name__
