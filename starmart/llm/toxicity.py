"""Toxicity of texts by a weighted lexicon.

Texts are folded first: accents, look-alike letters of other scripts and digits
that stand for letters become plain letters.  An Aho-Corasick automaton then
finds words and word beginnings whose weights were learned from labelled texts.
At each word the longest entry counts, so a harmless phrase that contains a
listed word overrides it.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored, texts

HELD_OUT_FOLD, FOLDS = 0, 5
# The lexicon is learned from at most this many labelled texts.
LABELLED_TEXTS = 20_000
MAX_ENTRIES = 20_000
# An entry needs this many toxic texts, and odds this many times the usual.
LEAST_TOXIC_TEXTS = 4
LEAST_ODDS = 8
STEMS = range(4, 9)

# Letters of other scripts that look like Latin ones, above the letters they look like.
LOOK_ALIKES = str.maketrans("авеікмнорстухѕјԁɡαβεικνορτυχ",
                            "abeikmhopctyxsjdgabeikvoptux")
DIGITS = str.maketrans("0134578", "oieastb")
SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "l"}
SYMBOL_IN_WORD = re.compile(r"(?<=[a-z])[@$!|](?=[a-z])")
NOT_LETTERS = re.compile(r"[^a-z]+")
HARMLESS_PHRASES = ("clown fish", "trash can", "trash bin", "trash collection", "pond scum", "sore loser", "loser bracket")

ACCENTS = {code: plain[0] for code in range(0xC0, 0x250)
           if (plain := unicodedata.normalize("NFKD", chr(code)).lower())[0].isascii()}
LETTERS = ACCENTS | LOOK_ALIKES | DIGITS


def fold(text: str) -> str:
    """The words of a text in plain letters, as ``" word. word."``."""
    plain = text.lower().translate(LETTERS)
    if any(symbol in plain for symbol in SYMBOLS):
        plain = SYMBOL_IN_WORD.sub(lambda found: SYMBOLS[found[0]], plain)
    words = NOT_LETTERS.sub(". ", plain).removeprefix(". ").removesuffix(". ")
    return f" {words}." if words else ""


class Lexicon(NamedTuple):
    """Entries with weights, and how a text's total becomes a score."""

    weights: dict[str, float]
    length_power: float = 0.5
    slope: float = 1.0
    intercept: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found


def entries(word: str) -> list[str]:
    """What the lexicon may hold of a word: itself, and its beginnings."""
    return [f" {word}.", *(f" {word[:n]}" for n in STEMS if n < len(word))]


def totals(texts: Iterable[str], lexicon: Lexicon) -> Iterator[tuple[float, int]]:
    """The weight found in each text, and its number of words."""
    automaton = lexicon.automaton()
    for text in texts:
        folded = fold(text)
        found = sum(weight for _, weight in automaton.iter_long(folded)) if lexicon.weights else 0.0
        yield found, folded.count(" ")


def _scores(lexicon: Lexicon, found: np.ndarray) -> np.ndarray:
    weight, words = found.reshape(-1, 2).T
    return 1 / (1 + np.exp(-(lexicon.slope * weight / np.maximum(words, 1) ** lexicon.length_power
                             + lexicon.intercept)))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, others = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = {word.strip(".") for word in fold(text).split()}
            (toxic if label else others).update({entry for word in words for entry in entries(word)})
    names = list(toxic | others)
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[x] for x in names], pa.int64()),
                                      pa.array([others[x] for x in names], pa.int64())], ["entry", "toxic", "others"])


def _weigh(lexicon: Lexicon):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, words = zip(*totals(batch["text"].to_pylist(), lexicon)) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(weight, pa.float64()),
                                              pa.array(words, pa.int64())], ["toxic", "weight", "words"])
    return weigh


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope, intercept and mean loss of a logistic curve, by Newton's method with
    a slight pull towards zero that keeps separable data finite."""
    design, at = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    pull = np.array([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag(pull)
        step = np.linalg.solve(hessian, design.T @ (y - p) - pull * at)
        at += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    p = np.clip(1 / (1 + np.exp(-np.clip(design @ at, -30, 30))), 1e-12, 1 - 1e-12)
    return at[0], at[1], -float(np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def learn_lexicon(docs: DataFrame, labels: DataFrame, harmless: Iterable[str] = HARMLESS_PHRASES,
                  labelled_texts: int = LABELLED_TEXTS) -> Lexicon:
    """Learn entries and the score's curve from labelled texts (``doc_id``,
    ``toxic``); at most ``labelled_texts`` of them, taken in an order that does
    not depend on their content.  Without toxic or without other examples the
    lexicon is empty and every score is the share of toxic labels (0 if none)."""
    marked = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_texts))
    taught = stored(texts(docs).join(F.broadcast(marked), "doc_id").select("text", "toxic"), "labelled-texts")
    n = {bool(row["toxic"]): row["count"] for row in taught.groupBy("toxic").count().collect()}
    toxic, others = n.get(True, 0), n.get(False, 0)
    if not toxic or not others:
        return Lexicon({}, intercept=20.0 if toxic else -20.0)
    counts = (taught.mapInArrow(_count_entries, "entry string, toxic long, others long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")))
    odds = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("others") + 0.5) / (others + 1))
    chosen = (counts.where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (odds >= LEAST_ODDS))
              .select("entry", F.log(odds).alias("weight"), "toxic").orderBy(F.desc("toxic"), "entry")
              .limit(MAX_ENTRIES).collect())
    weights = {row["entry"]: row["weight"] for row in chosen}
    weights |= {fold(phrase): 0.0 for phrase in harmless}
    lexicon = Lexicon(weights)
    found = taught.mapInArrow(_weigh(lexicon), "toxic int, weight double, words long").toPandas()
    label = (found["toxic"] != 0).to_numpy(float)
    _, power, slope, intercept = min(
        (loss, power, slope, intercept) for power in (0.0, 0.25, 0.5, 0.75, 1.0)
        for slope, intercept, loss in [fit_logistic(
            found["weight"].to_numpy() / np.maximum(found["words"].to_numpy(), 1) ** power, label)])
    return Lexicon(weights, power, slope, intercept)


def _score(lexicon: Lexicon):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(list(totals(batch["text"].to_pylist(), lexicon)), float)
            yield pa.RecordBatch.from_arrays([*(c for c, f in zip(batch.columns, batch.schema) if f.name != "text"),
                                              pa.array(_scores(lexicon, found))],
                                             [*(f.name for f in batch.schema if f.name != "text"), "score"])
    return score


def held_out() -> Column:
    """Whether a document's labels are kept for testing: crc32 of its id, written
    as text, falls into the held-out fold."""
    fold_of = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold_of == HELD_OUT_FOLD, F.lit(True))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)
    of every row.  Null and empty texts contain nothing listed, and score so."""
    scored = texts(docs).withColumn("held_out", held_out()).mapInArrow(
        _score(lexicon), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows whose score is below 0.5, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            yield batch.filter(pa.array(_scores(lexicon, np.array(list(totals(texts, lexicon)), float)) < 0.5))
    return docs.mapInArrow(kept, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(~held_out())


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the toxicity of the corpus with a lexicon learned from its labels."""
    docs = read_table(spark, source_dir, "documents")
    return score_toxicity(docs, learn_lexicon(docs, training_labels(read_table(spark, source_dir, "labels"))))
