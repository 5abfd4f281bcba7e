"""Web archives: writing pages as WARC files, reading them back, and merging
their indexes into one capture history ordered by URL.

Every record is a gzip member of its own, so a reader that knows a record's place
fetches and unpacks only that record.  Spark writes the files, so any store it
reaches will do.  Its text writer puts a separator after each value; a gzip member
ends with its size, whose last byte is zero below 16 MiB, and that zero is the separator.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import new_folder, read_table, stored

# Smaller payloads are always stored; a reference would save little.
SMALLEST_SHARED = 1000
# An archive is read by one task, so both its packed size and its records are bounded.
FILE_BYTES = 64 << 20
RECORDS_PER_FILE = 20_000
# Longer records take several gzip members, which unpack to one record.
MEMBER_BYTES = 8 << 20
READ_BYTES = 64 << 10
# Captures that one task merges.
ROWS_PER_RANGE = 200_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("run", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
CAPTURES_SQL = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
                "payload_bytes long, payload_digest string, run string, offset long, length long")
PACKED = pa.schema([("file", pa.int32()), ("url", pa.string()), ("page_id", pa.int64()), ("packed", pa.binary())])


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that pages of one domain sort together:
    ``http://www.a.org/x?y`` gives ``org,a)/x?y``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; none for a null value."""
    clean = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def with_roles(pages: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its size and digest, and ``refers_to``:
    the page that stores an equal payload, null where the page stores its own."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("payload_bytes"),
                         F.sha1(payload.cast("binary")).alias("payload_digest"))
    digests = (pages.select("page_id", F.sha1(payload.cast("binary")).alias("payload_digest"),
                            F.octet_length(payload).alias("size")).where(F.col("size") >= smallest))
    kept = digests.groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
    repeated = kept.where("copies > 1").select("payload_digest", "kept")
    other = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))
    return sized.join(repeated, "payload_digest", "left").withColumn("refers_to", other).drop("kept")


def pack_record(record: bytes) -> bytes:
    """A record as gzip members of at most ``MEMBER_BYTES`` each."""
    return b"".join(gzip.compress(record[at:at + MEMBER_BYTES], 6, mtime=0) for at in range(0, len(record), MEMBER_BYTES))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed records with the number of their file within the task."""
    file = size = count = 0
    for batch in batches:
        rows, held = [], 0
        for url, page_id, record in zip(batch["url"].to_pylist(), batch["page_id"].to_pylist(), batch["record"]):
            packed = pack_record(record.as_py().encode())
            if count and (size + len(packed) > FILE_BYTES or count == RECORDS_PER_FILE):
                file, size, count = file + 1, 0, 0
            size, count, held = size + len(packed), count + 1, held + len(packed)
            rows.append((file, url, page_id, packed))
            if held > FILE_BYTES:
                yield _batch(rows, PACKED)
                rows, held = [], 0
        if rows:
            yield _batch(rows, PACKED)


def write_archives(pages: DataFrame, path: str, captured_at: str, smallest: int = SMALLEST_SHARED) -> None:
    """Write one record per page to gzipped WARC files below the new folder ``path``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the
    largest ``page_id`` stores it; the others become revisit records.  Each file
    is sorted by URL.  ``captured_at`` is the crawl's time, as in
    ``2024-01-31T00:00:00Z``.  A null page is empty, a null URL has no header,
    rows that share the kept id all store the payload, other columns are ignored.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_uri(F.col("page_id"))), _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Refers-To", F.when(revisit, _page_uri(F.col("refers_to")))),
        _field("WARC-Profile", F.when(revisit, REVISIT)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), _field("Content-Length", block_bytes),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r\n"))
    packed = with_roles(pages, smallest).select("url", F.col("page_id").cast("long"), record.alias("record")).mapInArrow(
        _pack, "file int, url string, page_id long, packed binary")
    but_last = F.substring("packed", F.lit(1), F.length("packed") - 1).cast("string")
    (packed.sortWithinPartitions("file", "url", "page_id").select("file", but_last.alias("value"))
     .write.partitionBy("file").option("lineSep", "\0").option("compression", "none").text(path))


def _unpack(content: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member that begins at ``at``, unpacked, and where the next begins."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        chunk = content[at:at + READ_BYTES]
        if not chunk:
            raise ValueError("the archive ends within a record")
        parts.append(member.decompress(chunk))
        at += len(chunk) - len(member.unused_data)
    return b"".join(parts), at


def records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Place and packed length, headers and block of each record of an archive."""
    at, view = 0, memoryview(content)
    while at < len(view):
        offset = at
        record, at = _unpack(view, at)
        head, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at offset {offset}")
        headers = dict(line.split(": ", 1) for line in lines)
        size, parts = int(headers["Content-Length"]), [rest]
        missing = size + 4 - len(rest)
        while missing > 0:
            more, at = _unpack(view, at)
            parts.append(more)
            missing -= len(more)
        block = b"".join(parts)
        if missing or not block.endswith(b"\r\n\r\n"):
            raise ValueError(f"the record at offset {offset} has another length than it states")
        yield offset, at - offset, headers, block[:size]


def _page_id(uri: str | None) -> int | None:
    found = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found else None


def _capture(run: str, offset: int, length: int, headers: dict[str, str], block: bytes) -> tuple:
    """An index entry; a stored payload must have the digest that its header states."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload in {run} at offset {offset}")
    return (url_key(headers.get("WARC-Target-URI")), headers["WARC-Date"], _page_id(headers["WARC-Record-ID"]),
            headers["WARC-Type"], _page_id(headers.get("WARC-Refers-To")), size, digest, run, offset, length)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _order(row: tuple) -> tuple:
    """URL key, time, and then page and place, which tell captures at one time apart."""
    return row[0], row[1], -1 if row[2] is None else row[2], row[7], row[8]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = [_capture(run, *record) for record in records(content.as_py())]
            if rows:
                yield _batch(sorted(rows, key=_order), CAPTURES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of every archive in a folder, each sorted: a capture run.

    ``run``, ``offset`` and ``length`` tell which bytes of which file hold the record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_index, CAPTURES_SQL)


def merge_runs(runs: list[list], key: Callable = lambda row: row) -> Iterator:
    """Merge sorted runs through a tree of losers.

    Inner node n has the children 2n and 2n + 1; run i enters at leaf k + i.
    Every inner node keeps the run that lost there, so after a row is taken only
    the path from its run to the root is played again.
    """
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    keys = [None if row is None else key(row) for row in rows]

    def before(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] <= keys[b]

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    first = winners[1] if k else 0
    while k and rows[first] is not None:
        yield rows[first]
        rows[first] = next(heads[first], None)
        keys[first] = None if rows[first] is None else key(rows[first])
        node = (k + first) // 2
        while node:
            if before(losers[node], first):
                losers[node], first = first, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
    merged = merge_runs([list(run) for _, run in groupby(rows, key=lambda row: row[7])], _order)
    while part := list(islice(merged, 10_000)):
        yield _batch(part, CAPTURES)


def capture_history(index: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """All captures in one order by URL key, time and page.

    The runs are divided into ranges of that order, of about ``rows_per_range``
    captures; a task merges what all runs have in its range.  A URL captured
    very often spans several ranges.
    """
    ranges = -(-index.count() // rows_per_range) or 1
    by = [F.col(c) for c in ("url_key", "captured_at", "page_id")]
    return (index.repartitionByRange(ranges, *by).sortWithinPartitions("run", *by, "offset")
            .mapInArrow(_merge_range, CAPTURES_SQL))


def archived_pages(spark: SparkSession, source_dir: str, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archives back and list their captures by URL."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path, captured_at)
    history = capture_history(stored(read_archives(spark, path), "capture-runs"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "run", "offset", "length")
