import base64
import hashlib

from pyspark.sql import functions as F

from loglens.llm import jobs, warc


def test_pages_come_back_whole(spark, workdir):
    big = "<p>é日</p>" * 60_000
    pages = [(1, "http://a.test/", "same"), (2, "http://b.test/\r\nX: y", "same"), (9, "http://c.test/ü", "same"),
             (4, None, None), (5, "http://e.test/", ""), (6, "http://f.test/", big), (6, "http://f.test/", big),
             (None, "http://g.test/", "alone"), (None, "http://h.test/", "same"), (7, "u", "a\r\n\r\nb\r\n\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write(frame.withColumn("digest", F.lit("x")), f"{workdir}/archive")
    assert index.count() == len(pages)
    found = warc.read(index).collect()
    assert len(found) == len(pages)
    expected = {(i, (h or "").encode()) for i, _, h in pages}
    for row in found:
        refers = {"same": 9, "": 5}.get(next(h or "" for i, u, h in pages if i == row.page_id and (
            i is not None or u == row.url)))
        revisit = refers is not None and row.page_id != refers
        assert (row.record_type, row.refers_to) == (("revisit", refers) if revisit else ("response", None))
        if not revisit:
            assert (row.page_id, bytes(row.payload)) in expected
            assert row.payload_bytes == len(row.payload)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
    assert {r.payload_bytes for r in found if r.refers_to == 9} == {4}
    assert {r.url for r in found if r.page_id == 2} == {"http://b.test/%0D%0AX: y"}
    some = warc.read(index.where("page_id in (6, 7)")).collect()
    assert sorted(r.page_id for r in some) == [6, 6, 7]


def test_small_payloads_are_all_responses(spark, workdir):
    frame = spark.createDataFrame([(i, "u", t) for i, t in enumerate(["ab", "ab", "abc", "abc"])],
                                  "page_id long, url string, html string")
    index = warc.write(frame, f"{workdir}/archive", least_bytes=3)
    assert [r.record_type for r in index.sort("page_id").collect()] == ["response"] * 2 + ["revisit", "response"]


def test_ranges_close_together_are_read_at_once(monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    places = [("a", 0, 20), ("a", 25, 20), ("a", 80, 30), ("a", 110, 60), ("a", 170, 40), ("b", 210, 5)]
    assert [(f, s, e, len(p)) for f, s, e, p in warc.runs(places)] == [
        ("a", 0, 45, 2), ("a", 80, 170, 2), ("a", 170, 210, 1), ("b", 210, 215, 1)]


def test_empty_table(spark, workdir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    assert jobs.archived_pages(spark, workdir).count() == 0
