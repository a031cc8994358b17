"""Log directories: discovery rules, line splitting, numbering across splits, line counts, shards."""

import os
import re

import pyarrow as pa
import pytest

from loglens.sources import byte_ranges, files


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_discovery_rules(spark, workdir):
    for rel in ["a.log", "sub/b.json", ".h.log", ".d/x.log", "c.LOG", "d.log.1", "e.txt",
                "f.json.gz", "_staging/g.log", "_u.log", "deep/er/h.log", "empty.log"]:
        _write(workdir, rel, b"" if rel == "empty.log" else b"1 line\n")
    got = sorted(r.path for r in files.scan_log_dir(spark, workdir).collect())
    assert got == ["_staging/g.log", "_u.log", "a.log", "deep/er/h.log", "empty.log", "sub/b.json"]


def test_no_log_files_is_an_error(spark, workdir):
    _write(workdir, "notes.txt", b"x\n")
    with pytest.raises(FileNotFoundError):
        files.scan_log_dir(spark, workdir)


def test_line_endings(spark, workdir):
    _write(workdir, "a.log", b"a\r\nb\rc\n\n \nd")
    rows = files.read_lines(spark, workdir).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a"), (2, "b"), (3, "c"), (4, " "), (5, "d")]
    counts = {r.path: r.lines for r in files.file_line_counts(spark, workdir).collect()}
    assert counts == {"a.log": 6}


def test_hidden_prefix_files_read_like_others(spark, workdir):
    body = "x\r\n\ny\rz"
    _write(workdir, "_u.log", body.encode())
    _write(workdir, "u.log", body.encode())
    rows = files.read_lines(spark, workdir).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.path, []).append((r.line_no, r.line))
    assert sorted(by_file["_u.log"]) == sorted(by_file["u.log"]) == [(1, "x"), (2, "y"), (3, "z")]
    counts = {r.path: r.lines for r in files.file_line_counts(spark, workdir).collect()}
    assert counts == {"_u.log": 4, "u.log": 4}


@pytest.fixture()
def long_file(workdir):
    # Made-up lines; blank lines in between are not counted.
    lines = [f"line {i} " + "x" * (i % 37) for i in range(20000)]
    body = "\n".join(line if i % 7 else line + "\n" for i, line in enumerate(lines)) + "\n"
    _write(workdir, "big.log", body.encode())
    _write(workdir, "small.json", b"{}\n{\"a\":1}\n")
    return [(i + 1, line) for i, line in enumerate(lines)]


def test_numbering_across_many_ranges(spark, workdir, long_file):
    rows = files.read_lines(spark, workdir, range_bytes=16384).where("path = 'big.log'").collect()
    assert sorted((r.line_no, r.line) for r in rows) == long_file
    counts = {r.path: r.lines for r in files.file_line_counts(spark, workdir, range_bytes=16384).collect()}
    assert counts == {"big.log": 20000 + 2858, "small.json": 2}


def test_settings_changed_before_the_action_change_no_line(spark, workdir, long_file):
    settings = {"spark.sql.files.minPartitionNum": "7", "spark.sql.files.maxPartitionBytes": "9000",
                "spark.sql.files.openCostInBytes": "1", "spark.sql.shuffle.partitions": "3"}
    before = {name: spark.conf.get(name, None) for name in settings}
    lines = files.read_lines(spark, workdir, range_bytes=50_000).where("path = 'big.log'")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert sorted((r.line_no, r.line) for r in lines.collect()) == long_file
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_every_way_to_cut_a_file(monkeypatch):
    """Whatever the ranges and reads, each line comes once and in order, and the counts agree."""
    monkeypatch.setattr(byte_ranges, "READ_BYTES", 3)
    for body in (b"a\r\nb\rc\n\n \nd", b"\n\r\r\nxyz\n", b"abcdefgh", b"\r\n", b"a\n", "é\r\n日本".encode()):
        lines = [x for x in re.split(b"[\r\n]", body) if x]
        all_lines = len(re.findall(b"\r\n|\r|\n", body)) + (body[-1:] not in (b"\r", b"\n"))
        for step in range(1, len(body) + 1):
            ranges = [(i, min(i + step, len(body)), len(body)) for i in range(0, len(body), step)]
            read = [[x for part in byte_ranges.read_lines(pa.BufferReader(body), *r)
                     for x in part.cast(pa.binary()).to_pylist()] for r in ranges]
            counts = [byte_ranges.count_lines(pa.BufferReader(body), *r) for r in ranges]
            assert sum(read, []) == lines and [len(x) for x in read] == [n for n, _ in counts], (body, step)
            assert sum(n for _, n in counts) == all_lines, (body, step)


def test_non_ascii_text_is_kept(spark, workdir):
    _write(workdir, "u.log", "héllo wörld\n日本語\n".encode())
    assert [r.line for r in files.read_lines(spark, workdir).orderBy("line_no").collect()] == \
        ["héllo wörld", "日本語"]


def test_names_with_spaces_and_signs(spark, workdir):
    for rel in ("_a b.log", "_d%20/ü+x.log", "_d%20/_é#.json"):
        _write(workdir, rel, b"1\n\n2")
    assert {r.path: r.lines for r in files.file_line_counts(spark, workdir).collect()} == {
        "_a b.log": 3, "_d%20/ü+x.log": 3, "_d%20/_é#.json": 3}
    assert files.read_lines(spark, workdir).count() == 6


def test_large_folders_are_listed_by_many_tasks(spark, workdir, monkeypatch):
    paths = [f"h{i % 5}/d{i % 3}/_f{i}.log" for i in range(40)] + ["top.json"]
    for rel in [*paths, "h1/.cache/x.log", "h2/n.txt"]:
        _write(workdir, rel, b"1")
    monkeypatch.setattr(files, "LISTED_AT_ONCE", 2)
    found = files.list_log_files(spark, workdir).collect()
    assert sorted(r.path for r in found) == sorted(paths) and {r.size for r in found} == {1}


def test_missing_folder_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        files.read_lines(spark, f"{workdir}/none")


def test_shards_hold_every_line(spark, workdir):
    lines = [f"l{i}" for i in range(50)] + ["", "l1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    target = os.path.join(workdir, "shards")
    files.write_log_shards(df, target, 7)
    parts = [p for p in os.listdir(target) if p.startswith("part-")]
    assert len(parts) == 7
    back = sorted(r.line for r in files.read_text_lines(spark, target).collect())
    assert back == sorted(lines)
