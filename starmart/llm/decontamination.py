"""Finding benchmark texts in training documents by winnowing.

Texts become sequences of words.  Of the hashes of 5 words in a row, the lowest in
every window of 10 words is kept, so any 10 words that a document shares with a
benchmark item leave a common fingerprint.  Where fingerprints meet, the windows
around them are compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

WINDOW = 10
GRAM = 5
# Benchmark windows compared in one pass over the documents; they are sent to
# every executor. A larger benchmark takes several passes.
WINDOWS_PER_PASS = 500_000
# Window starts in one stretch of a text; stretches are searched one by one, so
# that the work grows with a text's length and not with its square.
STRETCH = 250
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# All of ASCII but digits and letters.  Listed one by one, they are looked up at once; as
# ranges, each range would be tried for every character of a text.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
BETWEEN_WORDS, WORD = f"[{SEPARATORS}]+", f"[^{SEPARATORS}]+"


def words(text: str = "text") -> Column:
    """Runs of digits, letters and all characters beyond ASCII, A to Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def word_count(text: str = "text") -> Column:
    """How many words there are, without cutting the text; null if it is."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _grams(size: int) -> Column:
    """The hash of every ``size`` words in a row."""
    starts = F.sequence(F.lit(1), F.size("words") - (size - 1))
    return F.when(F.size("words") >= size, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, size))))


def _lowest(grams: str, span: int) -> Column:
    """The lowest hash among each ``span`` in a row; null if there are fewer."""
    starts = F.sequence(F.lit(1), F.size(grams) - (span - 1))
    return F.when(F.size(grams) >= span, F.transform(starts, lambda i: F.array_min(F.slice(grams, i, span))))


def _digest(start: Column, size: Column | int) -> Column:
    """128 bits that stand for the words of a window."""
    window = F.slice("words", start, size)
    return F.struct(F.xxhash64(window).alias("a"), F.xxhash64(F.lit(1), window).alias("b"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of the items: its ``size`` in words, its ``digest``, its
    lowest hash (``print``, null in items shorter than a window) and its ``items``."""
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words().alias("words")).where(
        F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))).withColumn("grams", _grams(GRAM))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start")
    lowest = F.when(F.col("size") == window, F.array_min(F.slice("grams", F.col("start"), window - GRAM + 1)))
    placed = sized.select("item_id", "words", "grams", "size", starts)
    return placed.select("item_id", "size", _digest(F.col("start"), F.col("size")).alias("digest"),
                         lowest.alias("print")).groupBy("size", "digest", "print").agg(
                             F.sort_array(F.collect_set("item_id")).alias("items"))


def stretches(texts: DataFrame, window: int) -> DataFrame:
    """The words of texts in stretches of at most ``STRETCH`` windows: ``key``, ``words``
    and ``before``, the words of the text that precede them.

    Neighbours overlap by one word less than a window, so every window lies whole
    in a stretch.
    """
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(STRETCH))
    cut = F.transform(begins, lambda i: F.struct(
        i.alias("before"), F.slice("words", i + 1, STRETCH + window - 1).alias("words")))
    return texts.select("key", F.inline(cut)).select("key", "before", "words")


def _hits(split: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Windows of documents that items contain: ``key``, ``start``, ``size``, ``items``."""
    reach = window - GRAM
    prints = F.broadcast(windows.where("print IS NOT NULL").select("print").distinct())
    met = (split.withColumn("grams", _grams(GRAM)).select(
        "key", "before", "words", "grams", F.explode(F.array_distinct(_lowest("grams", reach + 1))).alias("print"))
        .join(prints, "print"))
    # The windows whose hashes include the fingerprint, wherever it occurs.
    places = F.filter(F.transform("grams", lambda gram, i: F.when(gram == F.col("print"), i + 1)),
                      lambda i: i.isNotNull())
    around = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
        F.greatest(i - reach, F.lit(1)), F.least(i, F.size("words") - (window - 1))))))
    starts = met.select("key", "before", "words", F.explode(around).alias("start"), F.lit(window).alias("size"))
    known = F.broadcast(windows.select("size", "digest", "items"))
    place = (F.col("before") + F.col("start")).alias("start")
    return starts.select("key", place, "size", _digest(F.col("start"), window).alias("digest")).join(
        known, ["size", "digest"])


def _short_hits(split: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """The same for items of only ``size`` words."""
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - (size - 1)))
    placed = split.select("key", "before", "words", F.explode(starts).alias("start"))
    known = F.broadcast(windows.where(F.col("size") == size).select("size", "digest", "items"))
    place = (F.col("before") + F.col("start")).alias("start")
    return placed.select("key", place, F.lit(size).alias("size"), _digest(F.col("start"), size).alias("digest")).join(
        known, ["size", "digest"])


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in ``benchmark`` (``item_id``, ``text``).

    ``n_words``; ``n_hit``, the words inside any ``window`` words in a row that an
    item contains too (all words of a shorter item); ``n_items`` and ``items``,
    the sorted ids of these items as text; ``contaminated``, if there is a hit.

    Texts never leave their task: only hits are shuffled.  Null and empty texts
    have no words; items without words or id match nothing or are not listed;
    repeated rows are reported each; further columns are ignored.
    """
    windows = stored(item_windows(benchmark, window), "benchmark-windows")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("doc_id", F.lit(-1)), text).alias("key"))
    split = stretches(keyed.select("key", words().alias("words")), window)
    passes = -(-windows.count() // WINDOWS_PER_PASS) or 1
    hits = []
    for n in range(passes):
        part = windows.where(F.pmod(F.xxhash64("digest"), F.lit(passes)) == n) if passes > 1 else windows
        hits.append(_hits(split, part, window))
        short = part.where(F.col("size") < window).select("size").distinct().collect()
        hits += [_short_hits(split, part, row["size"]) for row in short]
    spans = F.collect_set(F.struct("start", "size"))
    covered = F.flatten(F.transform(spans, lambda x: F.sequence(x["start"], x["start"] + x["size"] - 1)))
    found = reduce(DataFrame.union, [x.select("key", "start", "size", "items") for x in hits]).groupBy("key").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return keyed.select("doc_id", "key", F.coalesce(word_count(), F.lit(0)).alias("n_words")).join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the whole corpus with the benchmark."""
    found = find_benchmark_words(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
