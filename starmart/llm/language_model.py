"""Scoring documents by prediction with partial matching.

A trie of byte contexts, counted over the training documents, predicts every
byte of a text from the bytes before it.  If the longest known context has not
seen the byte, the model pays for an escape and asks the next shorter one, which
leaves out the bytes that the longer one would have predicted.

The whole trie is used, however large.  A prediction depends only on a string of
``order`` + 1 bytes, and needs only counts of strings with the same few bytes
before their last.  So the distinct strings of each chunk of texts are dealt out by
those bytes, each group gets the part of the trie that it needs, and the
logarithms return to the chunk.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored, texts

ORDER = 5
# Marks both ends of a text; UTF-8 has no such byte.
BORDER = b"\xff"
SYMBOLS = 256
# The most frequent words are sent to every worker; the others are looked up by a join.
FREQUENT_WORDS = 300_000
# Texts whose distinct strings are listed together.
CHUNK_BYTES = 8_000_000
# Counts of strings of up to this many bytes are sent to every worker. Longer ones
# are dealt out by as many bytes before their last, to this many slices.
SHORT = 3
SLICE_BITS = 10
# Slices share a trie until they hold this many strings.
TRIE_STRINGS = 1_000_000
STEP_BYTES = 1_000_000
HELD_OUT_FOLD, FOLDS = 2, 7
END_WORD = b""
# 2^64 divided by the golden ratio spreads codes over the slots of a table.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gram_codes(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's bytes and its end, every one with the ``order`` bytes before it
    as one number, and where each text starts in them."""
    data = np.frombuffer(b"".join(BORDER * order + text + BORDER for text in texts), np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    codes = np.zeros(len(data) - order, np.uint64)
    for back in range(order, -1, -1):
        codes <<= np.uint64(8)
        codes |= data[order - back:len(data) - back]
    starts = np.cumsum(sizes) - sizes
    wanted = np.ones(len(codes), bool)
    borders = (starts + np.arange(len(texts)) * order)[1:, None] - np.arange(1, order + 1)
    wanted[borders.ravel()] = False
    return codes[wanted], starts


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, in order, and the sum of each one's counts."""
    codes, group = np.unique(codes, return_inverse=True)
    return codes, np.bincount(group, n, len(codes)).astype(np.int64)


class Table:
    """Columns of numbers by a 64-bit key other than zero, with open addressing."""

    def __init__(self, keys: np.ndarray, **columns: np.ndarray):
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        slots, pending = self._home(keys), np.arange(len(keys))
        while pending.size:
            at = slots[pending]
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[pending[free]]
            pending = pending[self.keys[at] != keys[pending]]
            slots[pending] = (slots[pending] + 1) & self.mask
        self.columns = {}
        for name, values in columns.items():
            self.columns[name] = np.zeros(1 << bits, values.dtype)
            self.columns[name][slots] = values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        at = self._home(keys)
        there = self.keys[at]
        found = np.where(there == keys, at, -1)
        pending = np.flatnonzero((there != keys) & (there != 0))
        while pending.size:
            at[pending] = (at[pending] + 1) & self.mask
            there = self.keys[at[pending]]
            hit = there == keys[pending]
            found[pending[hit]] = at[pending[hit]]
            pending = pending[~hit & (there != 0)]
        return found


def _key(codes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A string of up to 6 bytes as a table key."""
    return codes | np.asarray(length + 1).astype(np.uint64) << np.uint64(56)


def _low_bytes(codes: np.ndarray, count: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * count) - 1)


class ContextTrie:
    """A trained model.  ``length``, ``code`` and ``n`` list how often each string of
    1 to ``order`` + 1 bytes occurred; with a string, all its ends must be listed."""

    def __init__(self, order: int, length: np.ndarray, code: np.ndarray, n: np.ndarray):
        self.order = order
        code, n = code.astype(np.uint64), n.astype(np.float64)
        counts = Table(_key(code, length), n=n)
        grams, contexts = [], []
        previous: Table | None = None
        for size in range(1, order + 2):
            own = np.flatnonzero(length == size)
            context, group = np.unique(code[own] >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(group, n[own], len(context)), np.bincount(group, minlength=len(context))
            norm = np.log10(total + kinds)
            escape = np.log10(kinds) - norm
            left_norm, left_escape = np.zeros(len(context)), np.zeros(len(context))
            if previous is not None and len(context):
                shorter = counts.columns["n"][counts.find(_key(_low_bytes(code[own], size - 1), size - 1))]
                at = previous.find(_key(_low_bytes(context, size - 2), size - 2))
                left = previous.columns["total"][at] - np.bincount(group, shorter, len(context))
                left_kinds = previous.columns["kinds"][at] - kinds
                left_norm = np.log10(np.maximum(left + left_kinds, 1))
                left_escape = np.where(left_kinds > 0, np.log10(np.maximum(left_kinds, 1)) - left_norm, 0)
            grams.append((_key(code[own], size), np.log10(n[own]) - norm[group], np.log10(n[own])))
            contexts.append((_key(context, size - 1), escape, left_norm, left_escape))
            previous = Table(_key(context, size - 1), total=total, kinds=kinds)
            if size == 1:
                self.unseen = -math.log10(max(1, SYMBOLS - (kinds[0] if len(kinds) else 0)))
        key, first, log_n = (np.concatenate(x) for x in zip(*grams))
        self.grams = Table(key, first=first.astype(np.float32), log_n=log_n.astype(np.float32))
        key, escape, left_norm, left_escape = (np.concatenate(x) for x in zip(*contexts))
        self.contexts = Table(key, escape=escape.astype(np.float32), left_norm=left_norm.astype(np.float32),
                              left_escape=left_escape.astype(np.float32))

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each code's last byte after its others."""
        gram, context = self.grams.columns, self.contexts.columns
        at = self.grams.find(_key(codes, self.order + 1))
        result = np.where(at >= 0, gram["first"][at], 0).astype(np.float64)
        open_ = np.flatnonzero(at < 0)
        longer = np.full(len(open_), -1)
        for size in range(self.order, -1, -1):
            ends = _low_bytes(codes[open_], size + 1)
            at, here = self.grams.find(_key(ends, size + 1)), self.contexts.find(_key(ends >> np.uint64(8), size))
            hit, escaped = at >= 0, longer >= 0
            seen = np.where(escaped, gram["log_n"][at] - context["left_norm"][longer], gram["first"][at])
            missed = np.where(escaped, context["left_escape"][longer], np.where(here >= 0, context["escape"][here], 0))
            result[open_] += np.where(hit, seen, missed)
            open_, longer = open_[~hit], here[~hit]
        result[open_] += self.unseen
        return result

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 of the probability of each text, its end included."""
        codes, starts = gram_codes(texts, self.order)
        return np.add.reduceat(self.log_probabilities(codes), starts)


def _endings(codes: np.ndarray, n: np.ndarray, lengths: Iterator[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """Length, code and count of the strings' distinct ends, for falling lengths."""
    for length in lengths:
        codes, n = _summed(_low_bytes(codes, length), n)
        yield np.full(len(codes), length), codes, n


def _steps(texts: list[str]) -> Iterator[list[bytes]]:
    """The lower-case UTF-8 of texts, a bounded number of bytes at a time."""
    step, size = [], 0
    for text in texts:
        step.append(text.encode().lower())
        size += len(step[-1])
        if size >= STEP_BYTES:
            yield step
            step, size = [], 0
    if step:
        yield step


PARTS_SQL = ("chunk long, row long, doc_id long, held_out boolean, text string, slice int, strings binary, "
             "times binary, word binary, ending long, n long")
PARTS = pa.schema([("chunk", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                   ("text", pa.string()), ("slice", pa.int32()), ("strings", pa.binary()), ("times", pa.binary()),
                   ("word", pa.binary()), ("ending", pa.int64()), ("n", pa.int64())])


def _part(size: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in PARTS],
        schema=PARTS)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, the first bytes of all before the second ones and so on: much
    smaller once compressed."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(
        np.frombuffer(part, np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for part in parts)])


def _split(order: int, chunk_bytes: int):
    """Texts with their chunk; each chunk's distinct strings by slice, with how often
    training texts have them; and the counts of words and of short endings."""
    def chunk_strings(chunk: int, found: list) -> Iterator[pa.RecordBatch]:
        codes, n = _summed(*(np.concatenate(x) for x in zip(*found)))
        _, endings, times = next(_endings(codes[n > 0], n[n > 0], [min(SHORT, order + 1)]))
        yield _part(len(endings), ending=endings.view(np.int64), n=times)
        slices = (_low_bytes(codes >> np.uint64(8), SHORT) * SPREAD >> np.uint64(64 - SLICE_BITS)).astype(np.int32)
        by_slice = np.argsort(slices, kind="stable")
        codes, n, slices = codes[by_slice], n[by_slice], slices[by_slice]
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        cuts = list(pairwise([*starts.tolist(), len(codes)]))
        yield _part(len(cuts), chunk=[chunk] * len(cuts), slice=slices[starts],
                    strings=[_packed(codes[a:b]) for a, b in cuts], times=[_packed(n[a:b]) for a, b in cuts])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        found, size = [], 0
        chunk = row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for step in _steps(batch["text"].to_pylist()):
                part = batch.slice(at, len(step))
                at += len(step)
                held_out = part["held_out"].to_pylist()
                yield _part(len(step), chunk=[chunk] * len(step), row=range(row, row + len(step)),
                            doc_id=part["doc_id"], held_out=part["held_out"], text=part["text"])
                row += len(step)
                training = [text for text, held in zip(step, held_out) if not held]
                others = [text for text, held in zip(step, held_out) if held]
                for text in training:
                    words.update(text.split())
                if training:
                    words[END_WORD] += len(training)
                    found.append(np.unique(gram_codes(training, order)[0], return_counts=True))
                if others:
                    codes = np.unique(gram_codes(others, order)[0])
                    found.append((codes, np.zeros(len(codes), np.int64)))
                size += sum(map(len, step))
                if size >= chunk_bytes:
                    yield from chunk_strings(chunk, found)
                    found, size, chunk = [], 0, chunk + 1
                if len(words) > 1_000_000:
                    yield _part(len(words), word=list(words), n=list(words.values()))
                    words.clear()
        if found:
            yield from chunk_strings(chunk, found)
        yield _part(len(words), word=list(words), n=list(words.values()))
    return split


def _predict(order: int, short, trie_strings: int):
    """The logarithms of the strings of all chunks, which come in order of their slices."""
    def predicted(rows: list[tuple]) -> pa.RecordBatch:
        chunks, _, strings, times = zip(*rows)
        codes, n = _unpacked(strings, np.uint64), _unpacked(times, np.int64)
        distinct, total = _summed(codes, n)
        seen = total > 0
        nodes = [*_endings(distinct[seen], total[seen], range(order + 1, SHORT, -1)), *_endings(
            *short.value, range(min(SHORT, order + 1), 0, -1))]
        trie = ContextTrie(order, *(np.concatenate(x) for x in zip(*nodes)))
        logs = trie.log_probabilities(distinct)[np.searchsorted(distinct, codes)]
        cuts = pairwise(np.cumsum([0, *(len(x) // 8 for x in strings)]).tolist())
        return pa.RecordBatch.from_arrays(
            [pa.array(chunks, pa.int64()), pa.array(strings, pa.binary()),
             pa.array([logs[a:b].astype(np.float32).tobytes() for a, b in cuts], pa.binary())],
            ["chunk", "strings", "logs"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("chunk", "slice", "strings", "times"))):
                if size >= trie_strings and row[1] != rows[-1][1]:
                    yield predicted(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2]) // 8
        if rows:
            yield predicted(rows)
    return predict


def least_count(table: DataFrame, budget: int) -> int:
    """The lowest count ``n`` such that at most ``budget`` rows have it or more."""
    sizes = table.groupBy(F.least("n", F.lit(50_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    total, least = 0, 50_001
    for row in sizes:
        total += row["count"]
        if total > budget:
            break
        least = row["n"]
    return least


def _score(order: int, frequent):
    def score(chunk: pa.Table, predictions: pa.Table) -> pa.Table:
        logs = frequent.value
        end = logs.get(END_WORD)
        strings = _unpacked(predictions["strings"].to_pylist(), np.uint64)
        known = Table(_key(strings, order + 1), log=np.frombuffer(b"".join(predictions["logs"].to_pylist()), np.float32))
        scores: list[float] = []
        n_tokens, n_known, base, rare, times = [], [], [], [], []
        for step in _steps(chunk["text"].to_pylist()):
            codes, starts = gram_codes(step, order)
            found_logs = known.columns["log"][known.find(_key(codes, order + 1))]
            scores += np.add.reduceat(found_logs.astype(np.float64), starts).tolist()
            for text in step:
                words = text.split()
                found = [x for x in map(logs.get, words) if x is not None]
                others = Counter(w for w in words if w not in logs) if len(found) < len(words) else {}
                n_tokens.append(len(words) + 1)
                n_known.append(len(found) + (end is not None))
                base.append(math.fsum(found) + (end or 0.0))
                rare.append(list(others))
                times.append(list(others.values()))
        return pa.table(
            [chunk["row"], chunk["doc_id"], chunk["held_out"],
             pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
             pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64())),
             pa.array(scores, pa.float64())],
            ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "rare", "times", "score"])
    return score


SCORED_SQL = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
              "rare array<binary>, times array<long>, score double")


def score_documents(docs: DataFrame, order: int = ORDER, held_out_fold: int = HELD_OUT_FOLD,
                    folds: int = FOLDS) -> DataFrame:
    """Score every document with a model of those outside the held-out fold.

    A document's fold is crc32 of its id, written as text, modulo ``folds``; rows
    without an id are held out.  Texts are read with A to Z in lower case.

    ``score`` is log10 of the probability that the byte model gives the text and
    its end.  For comparison, ``base_score`` is that of a word model with one
    added to every count; its tokens are words and one end per text.
    ``n_known`` counts tokens seen in training, ``train_tokens`` all training
    tokens.  A null text counts as empty; repeated rows count and are scored
    each; without training rows all bytes are equally likely.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    marked = texts(docs).withColumn("held_out", F.coalesce(fold == held_out_fold, F.lit(True)))
    parts = stored(marked.mapInArrow(_split(order, CHUNK_BYTES), PARTS_SQL), "text-parts")
    words = stored(parts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.select(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    context = docs.sparkSession.sparkContext
    endings = parts.where("ending IS NOT NULL").groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    short = context.broadcast((endings["ending"].to_numpy().astype(np.uint64), endings["n"].to_numpy()))
    strings = parts.where("strings IS NOT NULL").select("chunk", "slice", "strings", "times")
    predictions = strings.repartition("slice").sortWithinPartitions("slice").mapInArrow(
        _predict(order, short, TRIE_STRINGS), "chunk long, strings binary, logs binary")
    top = words.where((F.col("n") >= least_count(words, FREQUENT_WORDS)) | (F.length("word") == 0)).toArrow()
    logs = context.broadcast({word: math.log10(n + 1) for word, n in zip(top["word"].to_pylist(), top["n"].to_pylist())})
    chunks = parts.where("text IS NOT NULL").select("chunk", "row", "doc_id", "held_out", "text")
    scored = stored(chunks.groupBy("chunk").cogroup(predictions.groupBy("chunk")).applyInArrow(
        _score(order, logs), SCORED_SQL), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select(
        "row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    looked_up = rare.join(words, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"))
    known, base = F.coalesce("more_known", F.lit(0)), F.coalesce("more_base", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + base - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), "score")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the corpus with a byte model trained on six sevenths of it."""
    return score_documents(read_table(spark, source_dir, "documents"))
