"""How far the sources of a corpus differ in the words they use.

Every task counts terms in memory until a block is full, and writes the block as a
run: each term with its postings, in order of the terms, dealt out to shards by a
digest of the term.  Merging the runs of a shard gives the frequencies of its terms.

Two sources are compared over all terms.  Most terms occur in few sources, so the
comparison starts from a term that neither of the two has, and adds a correction for
each term that one of them has.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are in billionths, with so many occurrences added to every term.
WHOLE, ADDED = 1_000_000_000, 2

# Terms times sources counted in memory before a run is written.
BLOCK_ENTRIES = 500_000
# Terms that a merge holds of every run, and runs merged at a time.
PART_TERMS = 500
FAN_IN = 500
# Occurring pairs of term and source compared together, and cells of their table at a time.
SLICE_POSTINGS = 50_000
CELLS = 2_000_000

# Terms are runs of letters and non-ASCII characters; only A-Z become lower case.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

RUNS = pa.schema([("run", pa.int32()), ("shard", pa.int32()), ("first", pa.binary()), ("entries", pa.binary())])
RUNS_SQL = "run int, shard int, first binary, entries binary"
FREQUENCIES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("total", pa.int64()),
                         ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
FREQUENCIES_SQL = "lang string, term string, total long, sources array<string>, counts array<long>"
PARTIAL = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
PARTIAL_SQL = "lang string, source string, item string, value long"

# A term of a language, and per source its occurrences and documents.
Entry = tuple[bytes, dict[str, tuple[int, int]]]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _parts(run: int, shard: int, entries: list[Entry]) -> Iterator[tuple]:
    """A run's entries in one shard, cut into rows that can be read one after the other."""
    for at in range(0, len(entries), PART_TERMS):
        part = entries[at:at + PART_TERMS]
        yield run, shard, part[0][0], pickle.dumps(part)


def _sorted_run(counts: dict[tuple[str, str], tuple[Counter, Counter]], shards: int) -> Iterator[pa.RecordBatch]:
    postings: dict[bytes, dict] = {}
    for (lang, source), (occurrences, documents) in counts.items():
        begin = lang.encode() + b"\0"
        for term, count in occurrences.items():
            postings.setdefault(begin + term, {})[source] = count, documents[term]
    dealt: dict[int, list[Entry]] = {}
    for key in sorted(postings):
        dealt.setdefault(crc32(key) % shards, []).append((key, postings[key]))
    run = TaskContext.get().partitionId()
    rows = [row for shard, entries in dealt.items() for row in _parts(run, shard, entries)]
    if rows:
        yield _batch(rows, RUNS)


def _count_blocks(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, entries = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.translate(TERM_BYTES).split()
                occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                entries -= len(occurrences)
                occurrences.update(words)
                documents.update(set(words))
                entries += len(occurrences)
                if entries >= BLOCK_ENTRIES:
                    yield from _sorted_run(counts, shards)
                    counts, entries = {}, 0
        yield from _sorted_run(counts, shards)

    return count


def merged(parts: Iterable[tuple[bytes, bytes]]) -> Iterator[Entry]:
    """The entries of sorted runs in order, those of one term added up.  ``parts`` are
    pieces of runs with their first term, in order of that; a piece is opened only
    when the merge has come to it."""
    heap: list[tuple] = []

    def before(limit: bytes | None) -> Iterator[Entry]:
        while heap and (limit is None or heap[0][0] < limit):
            key, total = heap[0][0], {}
            while heap and heap[0][0] == key:
                _, number, postings, rest = heap[0]
                for source, (count, documents) in postings.items():
                    known = total.get(source, (0, 0))
                    total[source] = known[0] + count, known[1] + documents
                following = next(rest, None)
                if following:
                    heapreplace(heap, (following[0], number, following[1], rest))
                else:
                    heappop(heap)
            yield key, total

    for number, (first, entries) in enumerate(parts):
        yield from before(first)
        rest = iter(pickle.loads(entries))
        key, postings = next(rest)
        heappush(heap, (key, number, postings, rest))
    yield from before(None)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (run, shard), own in groupby(rows, key=lambda row: row[:2]):
        part = []
        for entry in merged(row[2:] for row in own):
            part.append(entry)
            if len(part) == PART_TERMS:
                yield _batch([*_parts(run, shard, part)], RUNS)
                part = []
        if part:
            yield _batch([*_parts(run, shard, part)], RUNS)


def _frequencies(least_documents: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in batch["entries"].to_pylist():
                rows = []
                for key, postings in pickle.loads(entries):
                    if sum(documents for _, documents in postings.values()) >= least_documents:
                        lang, term = key.decode().rsplit("\0", 1)
                        counts = [count for count, _ in postings.values()]
                        rows.append((lang, term, sum(counts), [*postings], counts))
                if rows:
                    yield _batch(rows, FREQUENCIES)

    return keep


def term_frequencies(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Every term that stands in at least ``least_documents`` documents of its language:
    ``lang``, ``term``, ``total`` occurrences, and per source (``sources``) its ``counts``.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.  There are as many shards
    as the session has shuffle partitions.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_blocks(shards), RUNS_SQL)
    n_runs = docs.rdd.getNumPartitions()
    while n_runs:
        runs, n_runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")), n_runs // FAN_IN
        runs = runs.repartition(shards, "run", "shard").sortWithinPartitions("run", "shard", "first").mapInArrow(
            _merge_shards, RUNS_SQL)
    return runs.mapInArrow(_frequencies(least_documents), FREQUENCIES_SQL)


def group_sizes(docs: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Every language and source in ``docs``, with the number of terms of the language
    (``terms``) and the occurrences of these in the source (``size``) and in all of the
    language (``lang_size``)."""
    langs = frequencies.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    sizes = postings(frequencies).groupBy("lang", "source").agg(F.sum("count").alias("size"))
    found = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    return found.na.fill(0, ["terms", "lang_size", "size"])


def postings(frequencies: DataFrame) -> DataFrame:
    """One row per term and source that has it."""
    pairs = F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("count"))
    return frequencies.select("lang", "term", "total", F.inline(pairs).alias("source", "count"))


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smoothed share of each count in a size that includes what was added, in
    billionths and at least 1.  Dividing in steps keeps the numbers within 64 bits."""
    rest, found = counts + ADDED, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // sizes, rest % sizes
    return found + 1


def share(count: str, size: str) -> Column:
    """``shares`` of a count column in the occurrences ``size`` of all ``terms``."""
    return F.expr(f"1 + CAST({count} + {ADDED} AS DECIMAL(20, 0)) * {WHOLE} DIV ({size} + {ADDED} * terms)")


def distance(p, q):
    """The divergence of two shares."""
    return (p - q) * (p - q) // (p + q)


def _compare_sources(frequencies: pa.Table, groups: pa.Table) -> pa.Table:
    """For some terms of one language, the divergence of every two sources."""
    if not frequencies.num_rows or not groups.num_rows:
        return PARTIAL.empty_table()
    names = groups["source"].combine_chunks()
    sizes = groups["size"].to_numpy() + ADDED * groups["terms"].to_numpy()
    neither = shares(np.zeros(len(names), np.int64), sizes)
    start = distance(neither[:, None], neither)
    corrections, order = np.zeros_like(start), np.arange(len(names))
    step = max(1, CELLS // len(names))
    for at in range(0, frequencies.num_rows, step):
        some = frequencies.slice(at, step).combine_chunks()
        which = np.repeat(np.arange(some.num_rows), pc.list_value_length(some["sources"]).to_numpy())
        counts = np.zeros((some.num_rows, len(names)), np.int64)
        counts[which, pc.index_in(pc.list_flatten(some["sources"]), names).to_numpy()] = pc.list_flatten(some["counts"]).to_numpy()
        found = shares(counts, sizes)
        for source in order:
            having = counts[:, source] > 0
            change = distance(found[having, source][:, None], found[having]) - start[source]
            # A term that both have counts once, for the first of them.
            change[(counts[having] > 0) & (order < source)] = 0
            corrections[source] += change.sum(axis=0)
    values = frequencies.num_rows * start + corrections + corrections.T
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(frequencies["lang"][0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(values[a, b])], schema=PARTIAL)


def source_pairs(frequencies: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source of a language (``source``) beside every other one (``item``), with the
    divergence of their terms.  A language without terms has 0 throughout."""
    n_postings = frequencies.agg(F.sum(F.size("sources"))).first()[0] or 0
    # Every slice returns all pairs, so it should not hold less than that.
    slices = 1 + n_postings // max(SLICE_POSTINGS, groups.count() ** 2)
    terms = frequencies.select("lang", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "sources", "counts")
    sides = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")).alias("slice"),
                          "source", "size", "terms")
    partial = terms.groupBy("lang", "slice").cogroup(sides.groupBy("lang", "slice")).applyInArrow(
        _compare_sources, PARTIAL_SQL)
    values = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    return pairs.where("source <> item").join(values, ["lang", "source", "item"], "left").na.fill(0, ["value"])


def typical_terms(frequencies: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms (``item``) that a source uses more than its language does, with the divergence."""
    found = postings(frequencies).join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("count", "size").alias("p"),
        share("total", "lang_size").alias("q"))
    return found.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which other sources each source differs from most (``part`` is ``pair``), and the terms
    most typical of it (``term``, the first ``top_terms``), with their ``rank``.

    A null text, language or source counts as the empty string; repeated rows count
    each; further columns are ignored; no documents give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    frequencies = stored(term_frequencies(docs, least_documents), "term-frequencies")
    groups = stored(group_sizes(docs, frequencies), "group-sizes")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = "lang", "source", "part", "item", "value", "rank"
    pairs = source_pairs(frequencies, groups).select("*", F.lit("pair").alias("part"), rank)
    terms = typical_terms(frequencies, groups).select("*", F.lit("term").alias("part"), rank)
    return pairs.select(*columns).union(terms.where(F.col("rank") <= top_terms).select(*columns))


def compared_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the sources of the corpus within each language."""
    return source_divergence(read_table(spark, source_dir, "documents"))
