"""Packing documents into training sequences of one length.

Each document is cut into whole windows and a remainder.  Remainders are packed
by minimum bin slack: a window takes the longest remaining one, and a
subset-sum table, kept as the bits of an integer, finds the multiset of other
remaining lengths that comes closest to filling it.  A window that no multiset
fills exactly is topped up by cutting one more remainder.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder, tokenizer_model
from starmart.llm.tables import read_table, texts

WINDOW = 2048
END_ID = 1
ID_BYTES = 4
OUTPUT_BYTES = 16_000_000

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("token_ids", pa.binary())])
PIECES_SQL = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "token_ids binary")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes


def closest_fill(waiting: dict[int, list], lengths: list[int], room: int) -> dict[int, int]:
    """How many waiting pieces of each length together come closest to ``room``,
    never above it.  ``lengths`` are the keys of ``waiting`` in ascending order.

    Bit n of ``reach[i]`` says that the i longest fitting lengths can add up to
    n.  Walking back through these tables gives the count of each length.
    """
    reach, used = [1], []
    within = (1 << (room + 1)) - 1
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        sums, copies, step = reach[-1], min(len(waiting[length]), room // length), 1
        while copies > 0:
            taken = min(step, copies)
            sums |= sums << taken * length
            copies, step = copies - taken, step * 2
        reach.append(sums & within)
        used.append(length)
        if reach[-1] >> room & 1:
            break
    total, fill = reach.pop().bit_length() - 1, {}
    while used:
        length, before = used.pop(), reach.pop()
        while not before >> total & 1:
            total -= length
            fill[length] = fill.get(length, 0) + 1
    return fill


class Packer:
    """Packs pieces that arrive over time into windows of ``window`` ids."""

    def __init__(self, window: int):
        self.window = window
        self.waiting: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []
        self.total = 0

    def add(self, piece: Piece) -> None:
        length = len(piece.ids) // ID_BYTES
        if length not in self.waiting:
            self.waiting[length] = []
            insort(self.lengths, length)
        self.waiting[length].append(piece)
        self.total += length

    def _take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
            self.lengths.remove(length)
        self.total -= length
        return piece

    def windows(self, last: bool = False) -> Iterator[list[Piece]]:
        """Full windows, and at the end one that holds what is left over."""
        while self.total >= self.window:
            longest = self.lengths[-1]
            packed = [self._take(longest)]
            room = self.window - longest
            for length, times in closest_fill(self.waiting, self.lengths, room).items():
                packed += [self._take(length) for _ in range(times)]
                room -= length * times
            if room:
                cut = self._take(self.lengths[-1])
                packed.append(cut._replace(ids=cut.ids[:room * ID_BYTES]))
                self.add(cut._replace(start=cut.start + room, ids=cut.ids[room * ID_BYTES:]))
            yield packed
        if last and self.total:
            yield [self._take(self.lengths[-1]) for _ in range(sum(map(len, self.waiting.values())))]


def _pack_partition(model: str, window: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(model).encode_all, Packer(window)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        size = 0

        def place(pieces: list[Piece]) -> None:
            nonlocal sequence, size
            offset = 0
            for piece in pieces:
                length = len(piece.ids) // ID_BYTES
                rows.append((piece.doc_id, piece.start, length, piece.doc_tokens, sequence, offset, piece.ids))
                offset += length
            size += offset * ID_BYTES
            sequence += 1

        def written() -> pa.RecordBatch:
            nonlocal size
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)]
            rows.clear()
            size = 0
            return pa.RecordBatch.from_arrays(columns, schema=PIECES)

        end = end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                tokens = len(ids) // ID_BYTES
                whole = tokens - tokens % window
                for start in range(0, whole, window):
                    place([Piece(doc_id, start, tokens, ids[start * ID_BYTES:(start + window) * ID_BYTES])])
                if whole < tokens:
                    packer.add(Piece(doc_id, whole, tokens, ids[whole * ID_BYTES:]))
                if size >= OUTPUT_BYTES:
                    yield written()
            for pieces in packer.windows():
                place(pieces)
                if size >= OUTPUT_BYTES:
                    yield written()
        for pieces in packer.windows(last=True):
            place(pieces)
        if rows:
            yield written()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """Sequences of at most ``window`` ids that together hold every document once.

    One row per piece of a document: which of its ids (``start``, ``length``,
    ``token_ids`` as little-endian unsigned 32-bit numbers), and where they
    stand (``sequence_id``, ``offset``).  ``end_id`` closes each document.

    Every task packs the documents it reads, so texts are never shuffled, and
    only its last sequence can have room left.  Null and empty texts consist of
    the end id; repeated rows are packed each; a null ``doc_id`` stays null;
    further columns are ignored; no documents give no rows.
    """
    return texts(docs).mapInArrow(_pack_partition(tokenizer_model(tokenizer), window, end_id), PIECES_SQL)


def piece_table(docs: DataFrame) -> DataFrame:
    """The packed pieces, with a checksum in place of the ids."""
    return pack_documents(docs).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                                       "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and list where each piece went."""
    return piece_table(read_table(spark, source_dir, "documents"))
