"""Sequence cases of the brute-force and streak detectors, under any partitioning."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loglens.operators import detect as D
from loglens.operators import events as E
from loglens.operators.events import classify_lines
from tests.helpers import golden_line, lines_frame

BASE = datetime(2024, 2, 13, 10, 0, 0)
EPOCH = datetime(1970, 1, 1)


def _syslog_at(offset: int, ip: str = "10.0.0.1") -> str:
    t = BASE + timedelta(seconds=offset)
    return (f"<38>{t.strftime('%b %d %H:%M:%S')} h1 sshd[5]: Failed password for root from {ip}"
            f" port 22")


def _alerts(spark, lines, partitions=3):
    ev = classify_lines(lines_frame(spark, lines).repartition(partitions), year=2024)
    rows = E.mode_events(E.barrier(ev), ["full"])
    alerts = D.brute_force_alerts(E.attack_candidate_rows(rows)).collect()
    return sorted(int((r.alert_ts - BASE).total_seconds()) for r in alerts)


@pytest.mark.parametrize("offsets, expected", [
    ([0, 1, 2, 3], []),
    ([0, 30, 60, 90, 120], [120]),
    ([0, 30, 60, 90, 121], []),
    (list(range(10)), [4]),
    ([0, 1, 2, 3, 4, 121, 122, 123, 124, 125], [4, 125]),
    ([0, 118, 119, 120, 121, 122], []),
    ([118, 119, 120, 121, 122], [122]),
])
def test_brute_force_windows(spark, offsets, expected):
    assert _alerts(spark, [_syslog_at(o) for o in offsets]) == expected


def test_brute_force_ignores_medium_severity(spark):
    assert _alerts(spark, [golden_line("a2")] * 5) == []


def test_brute_force_counts_injection(spark):
    ev = classify_lines(lines_frame(spark, [golden_line("a3")] * 5), year=2024)
    rows = E.mode_events(E.barrier(ev), ["full"])
    alerts = D.brute_force_alerts(E.attack_candidate_rows(rows)).collect()
    assert len(alerts) == 1 and alerts[0].ip == "10.0.0.1"


def test_brute_force_keeps_addresses_apart(spark):
    lines = [_syslog_at(i, "10.9.9.1") for i in range(4)] + [_syslog_at(i, "10.9.9.2")
                                                            for i in range(4)]
    assert _alerts(spark, lines) == []


def test_brute_force_of_an_address_that_never_pauses(spark):
    """Equal to the fold event by event, though a task sees the address in many pieces."""
    pick = random.Random(6)
    rows = [(mode, ip, t, pick.randint(1, 3)) for mode in ("full", "security") for ip, gap in (("a", 20), ("b", 90))
            for t in sorted(pick.sample(range(1, 2000 * gap), 2000))]
    expected = []
    for key in sorted({r[:2] for r in rows}):
        start, n = None, 0
        for t in (t for mode, ip, t, c in rows if (mode, ip) == key for _ in range(c)):
            start, n = (t, 1) if start is None or t - start > 120 else (start, n + 1)
            if n == 5:
                expected.append((*key, start, t))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = D.alerts_of_seconds(spark.createDataFrame(rows, "mode string, ip string, t long, c long")).select(
            "mode", "ip", F.unix_seconds("window_start"), F.unix_seconds("alert_ts")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)


def _streaks(spark, lines, mode, partitions=3, chunk_lines=1_000_000):
    ev = classify_lines(lines_frame(spark, lines).repartition(partitions), year=2024)
    rows = E.matched_events(E.barrier(ev))
    return D.error_streak_alerts(rows, [mode], chunk_lines=chunk_lines).count()


def _g(gid, n=1):
    return [golden_line(gid)] * n


@pytest.mark.parametrize("lines, mode, expected", [
    (_g("a10", 9), "full", 0),
    (_g("a10", 25), "full", 2),
    (_g("a10", 5) + _g("a1") + _g("a10", 5), "full", 0),
    (_g("a10", 5) + _g("a1") + _g("a10", 5), "performance", 1),
    (_g("a10", 5) + _g("u2") + _g("j1") + _g("a10", 5), "full", 1),
    (_g("a10", 5) + _g("j6") + _g("a10", 5), "full", 0),
    (_g("a10", 5) + _g("n4", 5), "full", 1),
    (_g("a10", 10), "security", 0),
])
def test_streak_cases(spark, lines, mode, expected):
    assert _streaks(spark, lines, mode) == expected


@pytest.mark.parametrize("chunk_lines", [1, 3, 7, 10, 1000])
def test_streaks_carry_across_chunks(spark, chunk_lines):
    lines = _g("a10", 13) + _g("a1") + _g("a10", 27) + _g("j1") + _g("a10", 9)
    ev = classify_lines(lines_frame(spark, lines), year=2024)
    rows = E.matched_events(E.barrier(ev))
    got = sorted(r.line_no for r in D.error_streak_alerts(rows, ["full"], chunk_lines=chunk_lines).collect())
    # Runs of 13 and 36 errors: the j1 line is unmatched, so it neither ends nor extends a run.
    assert got == [10, 24, 34, 45]


def test_streak_runs_stay_in_their_file(spark):
    a = lines_frame(spark, _g("a10", 6), "a.log")
    b = lines_frame(spark, _g("a10", 6), "b.log")
    ev = classify_lines(a.unionByName(b), year=2024)
    assert D.error_streak_alerts(E.matched_events(E.barrier(ev))).count() == 0


@pytest.mark.parametrize("chunk_lines", [4, 1000])
def test_streaks_store_few_rows_and_give_the_runs_left_open(spark, monkeypatch, chunk_lines):
    import random
    pick = random.Random(5)
    rows = [(f, n, None, pick.choice([1, 2, 4]), pick.choice([500, 503, 503, 200, None]))
            for f in ("a.log", "b.log", "c.log") for n in range(1, 200)]
    rows += [("c.log", n, None, 2, 500) for n in range(200, 213)] + [("d.log", n, None, 2, 500) for n in range(1, 9)]
    rows += [rows[-1], rows[210]]  # delivered twice
    matched = spark.createDataFrame(rows, "source_file string, line_no long, ts timestamp, event_types int, status int")
    runs, expected = {"b.log": 4, "d.log": 7}, []
    carried = spark.createDataFrame(list(runs.items()), "source_file string, run long")
    for file, line, _, _, status in sorted(rows, key=lambda r: r[:2]):
        runs[file] = runs.get(file, 0) + 1 if (status or 0) >= 500 else 0
        if runs[file] and runs[file] % 10 == 0:
            expected.append((file, line))
    kept, store = [], D.stored

    def stored(df, name):
        kept.append(store(df, name))
        return kept[-1]

    monkeypatch.setattr(D, "stored", stored)
    alerts, after = D.error_streak_alerts(matched, ["full"], chunk_lines=chunk_lines, carried=carried, with_runs=True)
    assert sorted((r.source_file, r.line_no) for r in alerts.collect()) == expected and expected
    assert {r.source_file: r.run_full for r in after.collect()} == runs
    if chunk_lines == 1000:
        assert sum(df.count() for df in kept) < len(rows) / 5


def test_brute_force_matches_sequential_fold(spark):
    import random
    rng = random.Random(7)
    events, t = [], 0
    for _ in range(400):
        t += rng.choice([0, 1, 5, 20, 60, 130, 400])
        events.append((rng.choice(["10.1.0.1", "10.1.0.2", "10.1.0.3"]), t))
    expected = []
    state = {}
    for ip, t in sorted(events, key=lambda e: e[1]):
        start, n = state.get(ip, (None, 0))
        if start is None or t - start > 120:
            start, n = t, 1
        else:
            n += 1
        if n == 5:
            expected.append((ip, start, t))
        state[ip] = (start, n)
    df = spark.createDataFrame([(ip, t) for ip, t in events], "ip string, t long")
    df = df.select(F.lit("full").alias("mode"), "ip", F.timestamp_seconds("t").alias("ts")).repartition(5)
    got = [(r.ip, int((r.window_start - EPOCH).total_seconds()), int((r.alert_ts - EPOCH).total_seconds()))
           for r in D.brute_force_alerts(df).collect()]
    assert sorted(got) == sorted(expected)
