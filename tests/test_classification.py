"""Golden lines: format, bits, severity and description of every classification rule."""

import pytest
from pyspark.sql import functions as F

from loglens.functions.text import fold_case
from loglens.operators import events as E
from loglens.operators import metrics as M
from loglens.operators.events import classify_lines
from tests.golden import GOLDEN, GOLDEN_SUMMARY
from tests.helpers import golden_line, lines_frame


@pytest.fixture(scope="module")
def golden_events(spark):
    rows = [(g[0], i + 1, g[1]) for i, g in enumerate(GOLDEN)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    return classify_lines(lines, year=2024).cache()


def test_every_golden_line(golden_events):
    got = {r.source_file: (r.format, r.event_types, r.severity, r.description)
           for r in golden_events.collect()}
    for gid, _, fmt, bits, sev, desc in GOLDEN:
        assert got[gid] == (fmt, bits, sev, desc), gid


def test_readable_times_are_the_golden_moment(golden_events):
    times = {r.source_file: r.ts for r in golden_events.where("ts is not null").collect()}
    assert set(times) >= {"a1", "a2", "j1", "j3", "y1", "y4", "n1"}
    assert {t.strftime("%Y-%m-%d %H:%M:%S") for t in times.values()} == {"2024-02-13 10:23:45"}


@pytest.mark.parametrize("mode", list(GOLDEN_SUMMARY))
def test_summary_per_mode(golden_events, mode):
    row = M.summary(golden_events).where(F.col("mode") == mode).collect()[0]
    assert tuple(row)[1:] == GOLDEN_SUMMARY[mode]


def test_severity_buckets_add_up_to_matched_rows(golden_events):
    counts = {r.mode: r for r in M.summary(golden_events).collect()}
    for mode, r in counts.items():
        matched = golden_events.where("parsed and event_types != 0")
        if mode != "full":
            bit = {"security": 1, "performance": 2, "traffic": 4}[mode]
            matched = matched.where(F.col("event_types").bitwiseAND(bit) != 0)
        assert r.info + r.warn + r.error + r.critical == matched.count()


def test_address_counts(golden_events):
    counts = {r.ip: r["count"] for r in M.ip_counts(golden_events).collect()}
    assert counts == {"10.0.0.1": 20}
    matched = M.ip_counts_matched(golden_events).where("mode = 'security'").collect()
    assert [(r.ip, r["count"]) for r in matched] == [("10.0.0.1", 10)]


def test_injection_with_404_keeps_its_description(golden_events):
    r = golden_events.where("source_file = 'a4'").collect()[0]
    assert (r.severity, r.description) == (1, "SQL Injection attempt: /q?1=1")


def test_unparsed_rows_have_no_classification(golden_events):
    rows = golden_events.where("not parsed").collect()
    assert {r.source_file for r in rows} == {"a14", "u1", "u2"}
    assert all(r.event_types is None and r.description is None for r in rows)


def test_long_generated_code_is_run_in_compilable_parts(spark):
    for own, expected in ((None, E.JIT_LIMIT_BYTES), ("20000", 20000)):
        session = spark.newSession()
        if own:
            session.conf.set(E.METHOD_LIMIT, own)
        E.classify_lines(lines_frame(session, [golden_line("a1"), ""]), year=2024)
        assert int(session.conf.get(E.METHOD_LIMIT)) == expected


def test_folding_case_matches_ascii_letters_only(spark):
    texts = [("SQLMap \u0130\u212aIK \u0130\u00c9",), ("",), (None,)]
    folded = spark.createDataFrame(texts, "text string").select(fold_case(F.col("text")).alias("folded"))
    assert [r.folded for r in folded.collect()] == ["sqlmap \ufffd\ufffdik \ufffd\u00e9", "", ""]
