"""Byte-level BPE from the last token of every prefix.

Two tokens may stand side by side if encoding their joined bytes gives these two
again.  Of the tokens that a string of bytes can end with, exactly one may follow
the last token of what is before it.  So the last token of a prefix follows from
those of shorter prefixes, which are stored, and walking back from the end reads
the encoding off.  What follows never changes a stored prefix, which makes
appending exact; an edit renews only the words around it.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import Remembered
from starmart.llm.tables import read_table, texts

# Texts are encoded piece by piece.  No piece goes on from other characters to white
# space (of which U+001C to U+001F are no part), so words with the white space before
# them can be split one by one.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Words, and pairs of tokens, remembered by one worker process; beyond that it starts afresh.
REMEMBERED = 500_000
# Pieces that begin with the same bytes share what is known of these.
STEM_BYTES = 5
# Prefixes of a long piece are looked at in steps of this length, from the shortest on.
STEP_BYTES = 100
# Characters split at a time and returned together, which bounds the memory of a step.
STEP_CHARS = 1_000_000

ENCODED = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("decoded", pa.binary())])
ENCODED_SQL = "doc_id long, token_ids array<int>, decoded binary"

_vocabularies: dict[int, "Vocabulary"] = {}


def vocabulary_ranks(path: str | None = None) -> bytes:
    """The content of a file of ranks: a token in Base64 and its rank on each line.
    Without a path: ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def vocabulary(ranks: bytes) -> "Vocabulary":
    """This process's vocabulary of a file of ranks; made once, then reused by later tasks."""
    key = hash(ranks)
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary(ranks)
    return _vocabularies[key]


class Vocabulary:
    """Tokens, their ranks, and which of them may follow each other."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.endings = {token[i:] for token in self.ranks for i in range(len(token))}
        # The first token of a text follows the empty string.
        self.neighbours = Remembered(lambda pair: self.joined(b"".join(pair)) == [*filter(None, pair)])
        self.stems = Remembered(self._stem)
        self.pieces = Remembered(self._piece)
        self.words = Remembered(lambda word: b"".join([self.pieces[piece] for piece in PIECE.findall(word)]))

    def joined(self, data: bytes) -> list[bytes]:
        """The encoding by its definition: join the neighbours whose token has the
        lowest rank, the leftmost first, until no two of them form a token."""
        parts, none = [data[i:i + 1] for i in range(len(data))], len(self.ranks) + 1
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, none) for a, b in pairwise(parts)]
            lowest = min(ranks)
            if lowest == none:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_token(self, data: bytes, end: int, known: dict[int, bytes]) -> bytes:
        """The token that the first ``end`` bytes of ``data`` end with.  ``known`` keeps
        those of all prefixes looked at, by length, and holds when ``data`` grows."""
        found = known.get(end)
        if found is None:
            start = end - 1
            while start and data[start - 1:end] in self.endings:
                start -= 1
            while found is None:
                token = data[start:end]
                if token in self.ranks and self.neighbours[self.last_token(data, start, known), token]:
                    found = known[end] = token
                start += 1
        return found

    def _stem(self, stem: bytes) -> dict[int, bytes]:
        known = {0: b""}
        for end in range(1, len(stem) + 1):
            self.last_token(stem, end, known)
        return known

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        known, end, ids = self.stems[data[:STEM_BYTES]].copy(), len(data), []
        for prefix in range(STEP_BYTES, end, STEP_BYTES):
            self.last_token(data, prefix, known)
        while end:
            token = self.last_token(data, end, known)
            ids.append(self.ranks[token])
            end -= len(token)
        return struct.pack(f"<{len(ids)}i", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        for known in (self.neighbours, self.stems, self.pieces, self.words):
            if len(known) > REMEMBERED:
                known.clear()
        encoded = EncodedText(self)
        for start in range(0, len(text), STEP_CHARS):
            encoded.append(text[start:start + STEP_CHARS])
        return encoded.ids()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text in words, of which an edit renews only those around it."""

    def __init__(self, tokens: Vocabulary):
        self.tokens = tokens
        self.words: list[str] = []
        self.length = 0

    def ids(self) -> bytes:
        """The ids of the text as little-endian 32-bit numbers."""
        return b"".join(map(self.tokens.words.__getitem__, self.words))

    def append(self, text: str) -> None:
        """Add ``text`` at the end."""
        self.replace(self.length, self.length, text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to before ``stop``.
        Only the words that touch these are split anew."""
        self.length += len(text) - (stop - start)
        if not self.words:
            self.words = WORD.findall(text)
            return
        ends = [*accumulate(map(len, self.words))]
        first, last = bisect_left(ends, start), bisect_right(ends, stop) + 1
        begin = ends[first - 1] if first else 0
        old = "".join(self.words[first:last])
        self.words[first:last] = WORD.findall(old[:start - begin] + text + old[stop - begin:])


def _encode(ranks: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                doc_ids, found, size = [], [], 0
                while at < batch.num_rows and size < STEP_CHARS:
                    text = batch["text"][at].as_py()
                    doc_ids.append(batch["doc_id"][at])
                    found.append(np.frombuffer(tokens.encode(text), "<i4"))
                    size, at = size + len(text), at + 1
                ends = np.cumsum([0, *map(len, found)], dtype="i4")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                decoded = pa.array([tokens.decode(own.tolist()) for own in found], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids, decoded], schema=ENCODED)

    return encode


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` (the bytes the ids give back) of every document.
    ``ranks`` is the path of a file of ranks.

    Null and empty texts have no ids; repeated rows and rows without an id are each
    encoded; further columns are ignored; no documents give no rows.
    """
    return texts(docs).mapInArrow(_encode(vocabulary_ranks(ranks)), ENCODED_SQL)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the corpus and decode it again, with digests of the ids and of the bytes."""
    return encode_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
