"""Token ids in files that give any token without decoding the ones before it.

Ids are stored as directly addressable codes.  Level 0 holds the low 8 bits of
every id; a bitmap marks the ids that continue; the next 8 bits of only those
stand in level 1, and so on.  A directory counts the marks before every block of
the bitmap, so the place of an id in the next level is one addition away.

A file row is a segment: consecutive documents with their ids.  Segments are in
ascending order of ``doc_id``, by ``part`` and then by ``before``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder, tokenizer_model
from starmart.llm.tables import new_folder, read_table, texts

END_ID = 0
BLOCK = 512
SEGMENT_TOKENS = 1_000_000

LEVEL = pa.struct([("codes", pa.binary()), ("continues", pa.binary()), ("marks_before", pa.binary())])
SEGMENTS = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                      ("levels", pa.list_(LEVEL))])
SEGMENTS_SQL = ("part int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "levels array<struct<codes: binary, continues: binary, marks_before: binary>>")
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()),
                       ("n_tokens", pa.int64()), ("ids", pa.binary())])
DOCUMENTS_SQL = "doc_id long, part int, start_in_part long, n_tokens long, ids binary"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels = []
    while ids.size:
        rest = ids >> 8
        continues = rest > 0
        padded = np.zeros(-(-ids.size // BLOCK) * BLOCK, bool)
        padded[:ids.size] = continues
        marks = padded.reshape(-1, BLOCK).sum(axis=1)
        levels.append({"codes": (ids & 0xFF).astype(np.uint8).tobytes(),
                       "continues": np.packbits(padded, bitorder="little").tobytes(),
                       "marks_before": (np.cumsum(marks) - marks).astype("<u4").tobytes()})
        ids = rest[continues]
    return levels


class Levels:
    """Reads ids from the levels of one segment."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.codes = [np.frombuffer(x["codes"], np.uint8) for x in levels]
        self.words = [np.frombuffer(x["continues"], "<u8") for x in levels]
        self.marks = [np.frombuffer(x["marks_before"], "<u4") for x in levels]

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Continuing ids before each position of a level."""
        words, per_block = self.words[level], BLOCK // 64
        block, word, bit = at // BLOCK, at // 64, (at % 64).astype(np.uint64)
        rank = self.marks[level][block].astype(np.int64)
        for k in range(per_block - 1):
            whole = block * per_block + k
            rank += np.where(whole < word, np.bitwise_count(words[whole]), 0)
        return rank + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions, in the order asked for."""
        ids = np.zeros(len(positions), np.uint32)
        which, at = np.arange(len(positions)), np.asarray(positions, np.int64)
        for level, codes in enumerate(self.codes):
            ids[which] |= codes[at].astype(np.uint32) << np.uint32(8 * level)
            on = (self.words[level][at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
            which, at = which[on], self._rank(level, at[on])
            if not which.size:
                break
        return ids

    def span(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        parts, places = [], []
        for level, codes in enumerate(self.codes):
            parts.append(codes[start:stop].astype(np.uint32))
            bits = np.unpackbits(self.words[level][start // 64:(stop + 63) // 64].view(np.uint8), bitorder="little")
            places.append(np.flatnonzero(bits[start % 64:start % 64 + stop - start]))
            if not places[-1].size:
                break
            start = int(self._rank(level, np.array([start]))[0])
            stop = start + places[-1].size
        ids = parts.pop()
        for part, place in zip(reversed(parts), reversed(places[:len(parts)])):
            part[place] |= ids << np.uint32(8)
            ids = part
        return ids


def _segments(model: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(model).encode_all, TaskContext.get().partitionId(), 0
        doc_ids, streams, size = [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "before": before, "n_tokens": size, "doc_ids": doc_ids,
                   "doc_tokens": [len(x) // 4 for x in streams],
                   "levels": encode_levels(np.frombuffer(b"".join(streams), "<u4"))}
            return pa.RecordBatch.from_pylist([row], SEGMENTS)

        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                streams.append(ids + end)
                size += len(streams[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    before += size
                    doc_ids, streams, size = [], [], 0
        if doc_ids:
            yield segment()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of every document, each closed by ``end_id``, to the new
    folder ``path`` in ascending order of ``doc_id``.

    The texts are shuffled once, by ranges of ``doc_id``.  Rows without an id
    come first; null and empty texts consist of the end id; rows that share an
    id are all written; further columns are ignored.
    """
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(_segments(tokenizer_model(tokenizer), end_id), SEGMENTS_SQL)
    segments.write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            levels, at, rows = Levels(row["levels"]), 0, []
            for doc_id, n in zip(row["doc_ids"], row["doc_tokens"]):
                ids = levels.span(at, at + n).astype("<u4").tobytes()
                rows.append((doc_id, row["part"], row["before"] + at, n, ids))
                at += n
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DOCUMENTS)],
                                             schema=DOCUMENTS)


def part_starts(segments: DataFrame) -> DataFrame:
    """The ids written before each part: one row per writing task."""
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    running = F.sum("size").over(Window.orderBy("part"))
    return sizes.select("part", (running - F.col("size")).alias("part_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    segments = spark.read.schema(SEGMENTS_SQL).parquet(path)
    found = segments.mapInArrow(_documents, DOCUMENTS_SQL)
    # One row of two numbers for each task that wrote, so that the ids stay in place.
    return found.join(F.broadcast(part_starts(segments)), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files and list each document as read from them."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
