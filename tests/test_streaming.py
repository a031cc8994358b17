"""Streams fed in batches, with a restart at every batch, equal the batch jobs."""

import os
import random

from pyspark.sql import functions as F

from loglens.operators import detect as D
from loglens.operators import events as E
from loglens.streaming import brute_force, candidates, jobs, streaks
from tests.golden import GOLDEN
from tests.helpers import golden_line


START = 1_680_000_000  # in March 2023


def _batches(spark):
    """Three deliveries of lines in arrival order (made-up files a.log and b.log)."""
    rows, t = [], 0
    errors = [golden_line("a10")] * 23 + [golden_line("a1")] + [golden_line("a10")] * 12
    for i, line in enumerate(errors):
        rows.append(("a.log", i + 1, line, t))
        t += 1
    for i, g in enumerate(GOLDEN):
        rows.append(("b.log", i + 1, g[1], t))
        t += 1
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string, t long")
    df = df.withColumn("ingested_at", F.timestamp_seconds(F.col("t") + START)).drop("t")
    return [df.where((F.col("ingested_at") >= F.timestamp_seconds(F.lit(START + lo)))
                     & (F.col("ingested_at") < F.timestamp_seconds(F.lit(START + hi))))
            for lo, hi in [(0, 20), (20, 50), (50, 10 ** 6)]], df


def _run(spark, workdir, start, read=lambda spark, out: spark.read.parquet(out)):
    landing, checkpoint, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    batches, whole = _batches(spark)
    for batch in batches:
        batch.write.mode("append").parquet(landing)
        start(jobs.line_stream(spark, landing), out, checkpoint).awaitTermination()
    return read(spark, out), whole


def test_stream_streaks_carry_across_batches(spark, workdir):
    got, whole = _run(spark, workdir, streaks.error_streak_stream, streaks.read_streaks)
    expected = D.error_streak_alerts(E.matched_events(E.barrier(E.classify_lines(whole))), ["full"]).drop("mode")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(r.line_no for r in got.collect()) == [10, 20, 34]


def test_streaks_of_lines_in_any_order(spark, workdir):
    pick = random.Random(3)
    for case in range(2):
        lines = [("a.log", i, pick.random() < 0.93) for i in range(1, 70)] + [("b.log", i, True) for i in range(1, 25)]
        lines += [lines[8]]  # delivered twice
        batches = [lines[5:10] + lines[69:80], lines[:5], lines[10:69], lines[80:]]
        if case:
            pick.shuffle(lines)
            batches = [lines[i::4] for i in range(4)]
        frames = [spark.createDataFrame(
            [(f, n, None, 2, 500 if err else 200) for f, n, err in batch], streaks.ROWS) for batch in batches]
        for number, frame in enumerate(frames):
            streaks.judge_batch(frame, f"{workdir}/{case}", number)
            if number == 2:  # repeated after a failure
                streaks.judge_batch(frame, f"{workdir}/{case}", number)
        whole = frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])
        expected = D.error_streak_alerts(whole, ["full"]).drop("mode").collect()
        got = streaks.read_streaks(spark, f"{workdir}/{case}").collect()
        assert sorted(r[:2] for r in got) == sorted(r[:2] for r in expected)


def test_stream_event_table_has_each_row_once(spark, workdir):
    got, whole = _run(spark, workdir, jobs.event_table_stream)
    expected = E.classify_lines(whole, year=2023).select(*E.EVENT_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_feed_and_brute_force_equal_batch(spark, workdir):
    got, whole = _run(spark, f"{workdir}/feed", jobs.high_severity_stream)
    rows = E.mode_events(E.barrier(E.classify_lines(whole, year=2023)), ["full"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, E.high_severity_rows(rows).collect()))
    got, _ = _run(spark, f"{workdir}/alerts", brute_force.brute_force_stream, brute_force.read_alerts)
    # The made-up lines come in order of time for each address, or never reach five.
    expected = D.brute_force_alerts(E.attack_candidate_rows(rows)).drop("mode")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_candidates_are_numbered_in_order_of_arrival(spark, workdir):
    rows = [(f"10.0.0.{i % 3}", i, "f.log", 100 - i) for i in range(30)]
    frame = spark.createDataFrame(rows, "ip string, t long, source_file string, line_no long").select(
        "ip", F.timestamp_seconds("t").alias("ingested_at"), F.timestamp_seconds(F.lit(0)).alias("ts"), "source_file",
        "line_no", F.lit(3).alias("severity"), F.lit("d").alias("description"))
    for batch, number in ((frame.where("line_no > 80"), 0), (frame.where("line_no <= 80"), 1),
                          (frame.where("line_no <= 80"), 1)):  # the last one repeated after a failure
        candidates.number_batch(batch, f"{workdir}/feed", number)
    found = sorted((r.ip, r.nth, r.line_no) for r in candidates.read_candidates(spark, f"{workdir}/feed").collect())
    assert found == sorted((ip, i // 3 + 1, line) for ip, i, _, line in rows)


def test_brute_force_with_one_address_in_a_third_of_all_rows(spark, workdir):
    pick = random.Random(4)
    rows = [("10.0.0.1" if i % 3 == 0 else f"10.1.{pick.randrange(40)}.1", 10_000 + i * 7 + pick.randint(-200, 200),
             i // 4, "f.log", i) for i in range(3000)]
    expected, states = [], {}
    for ip, t, *_ in rows:  # in order of arrival
        start, n = states.get(ip, (t, 0))
        start, n = (t, 1) if n == 0 or t - start > 120 else (start, n + 1)
        states[ip] = start, n
        if n == 5:
            expected.append((ip, start, t))
    frame = spark.createDataFrame(rows, "ip string, t long, arrival long, source_file string, line_no long").select(
        "ip", F.timestamp_seconds("t").alias("ts"), F.timestamp_seconds("arrival").alias("ingested_at"),
        "source_file", "line_no")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)  # a task sees an address in many pieces
    try:
        for number, part in ((0, "line_no < 1001"), (1, "line_no >= 1001"), (1, "line_no >= 1001")):
            brute_force.fold_batch(frame.where(part), workdir, number)  # the last one repeated after a failure
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    found = brute_force.read_alerts(spark, workdir).select(
        "ip", F.unix_seconds("window_start"), F.unix_seconds("alert_ts")).collect()
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)
