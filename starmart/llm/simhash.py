"""Near-duplicate documents by similarity hash.

Fingerprints that differ in few bits are found with vantage points: elements
near a point go to one side, the others to the other, and those so close to the
border that a partner may lie across it go to both.  A small tree of such points
deals the fingerprints out to tasks; each task divides its share further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import read_table, stored, texts

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# The tree that deals fingerprints out is grown on so many of them at most.
SAMPLE_FINGERPRINTS = 50_000
SHARD_FINGERPRINTS = 8_192
LEAF_FINGERPRINTS = 256
# A side must lose at least this share of the elements for a division to pay.
LEAST_PROGRESS = 0.05

LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Bit n is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    shingles = zip(starts, ends[words_per_shingle - 1:] or ends[-1:])
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(line[a:b], seed) for a, b in shingles], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    set_in = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big")


def _fingerprints(words_per_shingle: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.encode(), words_per_shingle) for text in batch["text"].to_pylist()],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])
    return hashed


def distances(fingerprints: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ point)


def divide(fingerprints: np.ndarray, max_bits: int) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """A vantage point, its radius, and the places of the elements for the inner and
    the outer side.  None if the elements lie too close together to be divided.

    If a partner of an outer element lies inside, the triangle inequality puts
    that element within ``max_bits`` of the border, so it is on both sides.
    """
    point = fingerprints[0]
    away = distances(fingerprints, point)
    radius = int(np.median(away)) - 1
    inner, outer = np.flatnonzero(away <= radius + max_bits), np.flatnonzero(away > radius)
    if max(len(inner), len(outer)) > (1 - LEAST_PROGRESS) * len(fingerprints):
        return None
    return point, radius, inner, outer


def lowest_linked(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each element, the first place in its component of close fingerprints."""
    n = len(fingerprints)
    labels = np.arange(n)
    rows = max(1, 4_000_000 // max(n, 1))
    while True:
        before, linked = labels.copy(), False
        for at in range(0, n, rows):
            near = distances(fingerprints[at:at + rows, None], fingerprints[None, :]) <= max_bits
            if np.count_nonzero(near) > len(near):
                linked = True
                labels[at:at + rows] = np.where(near, labels[None, :], n).min(axis=1)
        if not linked or (labels == before).all():
            return labels


def close_links(fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all elements within ``max_bits``, though not every pair."""
    pending = [np.arange(len(fingerprints))]
    while pending:
        places = pending.pop()
        divided = divide(fingerprints[places], max_bits) if len(places) > LEAF_FINGERPRINTS else None
        if divided:
            pending += [places[divided[2]], places[divided[3]]]
        else:
            labels = lowest_linked(fingerprints[places], max_bits)
            linked = labels != np.arange(len(labels))
            yield places[linked], places[labels[linked]]


def grow_tree(sample: np.ndarray, leaf: int, max_bits: int) -> list[tuple[int, int, int, int]]:
    """The top of the tree: (point, radius, inner node, outer node); leaf n is -n."""
    nodes: list = []
    leaves = 0

    def grow(part: np.ndarray) -> int:
        nonlocal leaves
        divided = divide(part, max_bits) if len(part) > leaf else None
        if not divided:
            leaves += 1
            return -leaves
        nodes.append(None)
        at = len(nodes) - 1
        point, radius, inner, outer = divided
        nodes[at] = (int(point), radius, grow(part[inner]), grow(part[outer]))
        return at

    grow(sample)
    return nodes


def _deal(nodes: list[tuple[int, int, int, int]], max_bits: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, ids = (batch[c].to_numpy() for c in ("bits", "doc_id"))
            pending = [(0 if nodes else -1, np.arange(len(bits)))]
            while pending:
                node, places = pending.pop()
                if node < 0:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(places), -node - 1, np.int32)), pa.array(bits[places]),
                         pa.array(ids[places])], ["shard", "bits", "doc_id"])
                    continue
                point, radius, inner, outer = nodes[node]
                away = distances(bits[places].view(np.uint64), np.uint64(point))
                pending += [(inner, places[away <= radius + max_bits]), (outer, places[away > radius])]
    return deal


def _shard_links(max_bits: int):
    def search(shard: pa.Table) -> pa.Table:
        ids = shard["doc_id"].to_numpy()
        order = np.argsort(ids)
        ids, bits = ids[order], shard["bits"].to_numpy()[order].view(np.uint64)
        found = list(close_links(bits, max_bits))
        a, b = (np.concatenate(side) if found else np.zeros(0, int) for side in zip(*found))
        return pa.Table.from_arrays([pa.array(ids[a]), pa.array(ids[b])], schema=LINKS)
    return search


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``doc_id`` of fingerprints (``bits``) that
    differ in at most ``max_bits``; enough of them to connect every component."""
    sample = distinct.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE_FINGERPRINTS).select("bits").toArrow()
    shards = max(1, distinct.count() // SHARD_FINGERPRINTS)
    nodes = grow_tree(sample["bits"].to_numpy().view(np.uint64), max(16, len(sample) // shards), max_bits)
    dealt = distinct.mapInArrow(_deal(nodes, max_bits), "shard int, bits long, doc_id long")
    return dealt.groupBy("shard").applyInArrow(_shard_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest ``doc_id``
    that chains of fingerprints at most ``max_bits`` apart lead to.

    Null and empty texts have the fingerprint zero.  Equal fingerprints count
    once in the search, however many documents share them.  A row without
    ``doc_id`` gets the component of its fingerprint, or null if no other row
    has one.  Repeated rows stay; further columns are ignored.
    """
    hashed = stored(texts(docs).mapInArrow(_fingerprints(words_per_shingle), "doc_id long, bits long"), "fingerprints")
    distinct = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL"),
                      "distinct-fingerprints")
    groups = connected_components(stored(fingerprint_links(distinct, max_bits), "fingerprint-links"))
    named = distinct.withColumnRenamed("doc_id", "node").join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(named, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document in the corpus."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
