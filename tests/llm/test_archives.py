"""Web archives: round trip, references between equal pages, merged order."""

import gzip
import hashlib
import random

from starmart.llm import warc

PAGES = "page_id long, url string, html string, run string"


def test_archives_round_trip(spark, scratch_dir):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 90, "<i>" + "z" * 1200
    rows = [(1, "http://www.b.org/x?q=1", long, ""), (2, "http://a.org", long, ""), (3, None, "short", ""),
            (4, "http://a.org/\r\nHost: x", "short", ""), (5, "http://[bad", None, ""), (6, "http://a.org", other, ""),
            (9, "http://a.org", long, ""), (9, "http://a.org", long, "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch_dir}/a", "2024-05-06T07:08:09Z")
    history = warc.capture_history(warc.read_archives(spark, f"{scratch_dir}/a"), rows_per_range=3).collect()
    assert [(x.url_key, x.page_id) for x in history] == sorted((x.url_key, x.page_id) for x in history)
    found = sorted((x.page_id, x.payload_bytes, x.payload_digest, x.record_type, x.refers_to) for x in history)
    expected = []
    for page_id, _, html, _ in rows:
        body = (html or "").encode()
        refers = 9 if html == long and page_id != 9 else None
        expected.append((page_id, len(body), hashlib.sha1(body).hexdigest(), "revisit" if refers else "response", refers))
    assert found == expected


def test_single_records_are_fetched_by_place(spark, scratch_dir, monkeypatch):
    draw = random.Random(5)
    # The second page is longer than a gzip member.
    pages = [(1, "http://a.org", "<p>é</p>", ""), (2, "http://b.org", draw.randbytes(9 << 20).hex(), ""), (3, None, None, "")]
    warc.write_archives(spark.createDataFrame(pages, PAGES), f"{scratch_dir}/c", "2024-05-06T07:08:09Z")
    found = warc.read_archives(spark, f"{scratch_dir}/c").collect()
    assert sorted(x.page_id for x in found) == [1, 2, 3]
    for x in found:
        with open(x.run.removeprefix("file:"), "rb") as archive:
            archive.seek(x.offset)
            record = gzip.decompress(archive.read(x.length))
        head, http, payload = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 2)
        assert f"WARC-Record-ID: <urn:page:{x.page_id}>".encode() in head
        assert payload == (pages[x.page_id - 1][2] or "").encode()


def test_archives_are_cut_by_bytes_and_records(monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 4)
    long = random.Random(6).randbytes(400).hex()
    batch = warc.pa.RecordBatch.from_pydict({"url": ["u"] * 9, "page_id": list(range(9)), "record": ["short"] * 6 + [long] * 3})
    files = [file for part in warc._pack(iter([batch])) for file in part["file"].to_pylist()]
    assert files == [0, 0, 0, 0, 1, 1, 1, 1, 2]


def test_no_pages(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/b", "2024-05-06T07:08:09Z")
    assert warc.capture_history(warc.read_archives(spark, f"{scratch_dir}/b")).count() == 0


def test_merge_equals_sorting():
    draw = random.Random(3)
    for runs in range(12):
        rows = [sorted(draw.choices(range(30), k=draw.randrange(9))) for _ in range(runs)]
        assert list(warc.merge_runs(rows)) == sorted(x for run in rows for x in run)


def test_url_keys():
    assert warc.url_key("https://www.shop.example.org:80/a?b=c#d") == "org,example,shop)/a?b=c"
    assert warc.url_key(None) == ")/"


def test_long_ranges_are_merged_whole():
    rows = [(f"k{i % 5000:05}", "t", i, "response", None, 1, "d", f"run{i // 5000}", i, 1) for i in range(25_000)]
    batches = [warc._batch(rows[at:at + 5000], warc.CAPTURES) for at in range(0, 25_000, 5000)]
    found = [page_id for batch in warc._merge_range(iter(batches)) for page_id in batch["page_id"].to_pylist()]
    assert found == [row[2] for row in sorted(rows, key=lambda row: (row[0], row[2]))]
