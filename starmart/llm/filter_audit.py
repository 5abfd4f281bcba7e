"""How quality filters act together, in every order in which they can be applied.

Four filters look at a text alone.  The fifth removes copies: texts that a document
with a lower id has too.  For it, texts are dealt out by ranges of their openings,
which adapt to how texts begin, and every range is put into compressed tries.  The
end of a text in a trie keeps the lowest id, so all higher ones are copies.

What each document fails is a set of filters, and the audit needs only how many
documents fail each set.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

# Too short, repetitive, too many capitals, unusual signs, copy of another text.
FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SIGNS, COPY = (1 << i for i in range(len(FILTERS)))
LEAST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 2
UNUSUAL_SIGNS = b"#$%&*|"
CAPITAL_LETTERS = bytes(range(0x41, 0x5B))
# UTF-8 bytes that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))

# Bytes by which texts are dealt out; texts that share them are split by digest.
OPENING_BYTES = 64
# Texts put into one trie, which bounds the memory of a task.
TRIE_BYTES = 50_000_000
STEP_BYTES = 16_000_000

CHECKED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.int32()),
                     ("opening", pa.binary()), ("digest", pa.binary()), ("text", pa.binary())])
CHECKED_SQL = "doc_id long, part string, failed int, opening binary, digest binary, text binary"
FAILED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.int32())])
FAILED_SQL = "doc_id long, part string, failed int"


def failed_alone(text: bytes) -> int:
    """The filters that a UTF-8 text fails whatever the other texts are, as bits."""
    words, capitals = text.split(), len(text) - len(text.translate(None, CAPITAL_LETTERS))
    failed = SHORT if len(words) < LEAST_WORDS else 0
    if 100 * len(set(words)) < DISTINCT_PERCENT * len(words):
        failed |= REPETITIVE
    if capitals and 100 * capitals > CAPITAL_PERCENT * len(text.translate(None, CONTINUING)):
        failed |= CAPITALS
    if len(text.translate(None, UNUSUAL_SIGNS)) < len(text):
        failed |= SIGNS
    return failed


def _rank(doc_id: int | None) -> float:
    """Documents without an id come after all others."""
    return float("inf") if doc_id is None else doc_id


def _check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the first four filters.  Of equal texts in a task, a copy of one with a
    lower id is marked at once and needs no trie, so however often a text is
    repeated, few rows with it leave the task."""
    lowest: dict[bytes, float] = {}
    for batch in batches:
        rows, size = [], 0
        for doc_id, part, text in zip(*(column.to_pylist() for column in batch.columns)):
            failed, digest, rank = failed_alone(text), blake2b(text, digest_size=16).digest(), _rank(doc_id)
            if lowest.setdefault(digest, rank) < rank:
                rows.append((doc_id, part, failed | COPY, None, None, None))
                continue
            lowest[digest] = rank
            rows.append((doc_id, part, failed, text[:OPENING_BYTES], digest, text))
            size += len(text)
            if size > STEP_BYTES:
                yield _batch(rows, CHECKED)
                rows, size = [], 0
        if rows:
            yield _batch(rows, CHECKED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def common_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A place in a trie: the bytes that lead to it from the one before, and the
    lowest rank of the texts that end here."""

    __slots__ = "label", "next", "lowest"

    def __init__(self, label: bytes = b""):
        self.label, self.next, self.lowest = label, {}, None

    def insert(self, text: bytes, rank: float) -> "Node":
        """Add a text below this node and return the node where it ends."""
        node, at = self, 0
        while at < len(text):
            following = node.next.get(text[at])
            if following is None:
                following = node.next[text[at]] = Node(text[at:])
            elif not text.startswith(following.label, at):
                shared = common_length(following.label, text[at:at + len(following.label)])
                between = node.next[text[at]] = Node(following.label[:shared])
                following.label = following.label[shared:]
                between.next[following.label[0]] = following
                following = between
            node, at = following, at + len(following.label)
        node.lowest = rank if node.lowest is None else min(node.lowest, rank)
        return node


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find copies among texts sorted by opening and digest, so that equal ones are
    neighbours and a trie can end between any two others."""
    trie, ends, size, before = Node(), [], 0, None

    def marked() -> pa.RecordBatch:
        return _batch([(doc_id, part, failed | COPY if node.lowest < _rank(doc_id) else failed)
                       for doc_id, part, failed, node in ends], FAILED)

    for batch in batches:
        for doc_id, part, failed, _, digest, text in zip(*(column.to_pylist() for column in batch.columns)):
            if size > TRIE_BYTES and digest != before:
                yield marked()
                trie, ends, size = Node(), [], 0
            ends.append((doc_id, part, failed, trie.insert(text, _rank(doc_id))))
            size, before = size + len(text), digest
    if ends:
        yield marked()


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed`` of every document: one bit for each
    filter that it fails, the first filter's the lowest.

    Null texts count as empty, null sources as the empty string; rows without an id
    come after all others, and rows that share an id are no copies of each other;
    further columns are ignored; no documents give no rows.
    """
    columns = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                          F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    checked = stored(columns.mapInArrow(_check_texts, CHECKED_SQL), "checked-texts")
    ranges = checked.where("text IS NOT NULL").repartitionByRange("opening", "digest")
    found = ranges.sortWithinPartitions("opening", "digest").mapInArrow(_mark_copies, FAILED_SQL)
    return found.union(checked.where("text IS NULL").select("doc_id", "part", "failed"))


def filter_steps(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """What happens to a document that fails a set of filters, at each step of each order.
    The size depends on the number of filters alone."""
    rows = []
    for order in permutations(range(len(filters))):
        name, earlier = "".join(filters[i] for i in order), 0
        for step, this in enumerate(order, 1):
            for failed in range(1 << len(filters)):
                fails, gone = failed >> this & 1, bool(failed & earlier)
                share = factorial(len(filters)) // failed.bit_count() if fails else 0
                rows.append((failed, name, step, int(not fails and not gone), int(fails and not gone),
                             int(fails and gone), int(failed == 1 << this), share))
            earlier |= 1 << this
    return spark.createDataFrame(rows, "failed int, filter_order string, step int, kept long, removed long, "
                                       "redundant long, unique_fails long, shapley long")


def interaction_audit(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For every part, order of the filters and step, how many documents are kept after it,
    removed by it, or would be if they were still there (``redundant``); how many fail
    this filter only; how many good and toxic ones it removes; and how many it removes
    in all orders together (``shapley``).

    ``failures`` has ``doc_id``, ``part`` and ``failed`` (see ``failed_filters``); ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.  Documents without a label are neither good nor
    toxic; of several labels of one document, any that says so counts.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    sets = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    steps = sets.join(F.broadcast(filter_steps(failures.sparkSession, filters)), "failed")
    counted = ("kept", "removed", "redundant", "unique_fails")
    return steps.groupBy("part", "filter_order", "step").agg(
        *(F.sum(F.col(c) * F.col("documents")).alias(c) for c in counted),
        F.sum(F.col("removed") * F.col("good")).alias("good_lost"),
        F.sum(F.col("removed") * F.col("toxic")).alias("toxic_lost"),
        F.sum(F.col("shapley") * F.col("documents")).alias("shapley"))


def audited_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the five filters over the corpus, for each source."""
    return interaction_audit(failed_filters(read_table(spark, source_dir, "documents")),
                             read_table(spark, source_dir, "labels"))
