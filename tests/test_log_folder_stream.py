"""A stream of plain log files: discovery rules, restarts, repeated batches and counters by day."""

import os
from collections import Counter
from loglens.streaming import folders

ACCESS = '10.0.0.1 - - [{}/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" {} 5'.format
SYSLOG = "<38>Feb 29 10:00:00 h1 sshd[5]: Failed password for root from 10.0.0.9 port 22"


def land(root, files, modified=1_740_000_000):  # February 2025
    for path, body in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as file:
            file.write(body)
        os.utime(f"{root}/{path}", (modified, modified))


def test_offsets_name_files_once(workdir, monkeypatch):
    monkeypatch.setattr(folders, "RANGE_BYTES", 5)
    root, kept = f"{workdir}/logs", f"file://{workdir}/deliveries"
    read = lambda reader, start, end: Counter(
        line for part in reader.partitions(start, end) for batch in reader.read(part)
        for line in batch["line"].to_pylist())
    land(root, {"_a.log": "one\ntwo\nthree", "b.log": "four\n"})
    reader = folders.LogFolderReader(f"file://{root}", kept)
    start, first = reader.initialOffset(), reader.latestOffset()
    assert reader.latestOffset() == first  # nothing new
    assert read(reader, start, first) == Counter(["one", "two", "three", "four"])
    land(root, {"c.log": "five"}, modified=1)  # older than what came before
    second = reader.latestOffset()
    # After a stop, another reader repeats the same batches and finds no file twice.
    again = folders.LogFolderReader(f"file://{root}", kept)
    assert again.latestOffset() == second
    assert read(again, first, second) == Counter(["five"])
    assert read(again, start, first) == Counter(["one", "two", "three", "four"])
    assert again.partitions(second, second) == []
