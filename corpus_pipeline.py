"""From raw documents to packed training sequences.

Each stage works on the documents that the stage before it kept, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, packing, simhash, surrogates, toxicity
from starmart.llm.tables import read_table, stored

# Whoever has this key can test guesses of replaced personal data.
SURROGATE_KEY = "corpus"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a lexicon learned from ``labels`` finds toxic."""
    labels = toxicity.training_labels(read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn_lexicon(docs, labels))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of each row's own, as ids may be missing or shared."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.
    Rows without an id come last; of rows that share one, any may stay."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    kept = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first)
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that share ten words in a row with a benchmark item."""
    rows = numbered(docs)
    found = decontamination.find_benchmark_words(rows.select(F.col("row_key").alias("doc_id"), "text"),
                                                 read_table(spark, sf_dir, "benchmark"))
    contaminated = found.where("contaminated").select(F.col("doc_id").alias("row_key"))
    return rows.join(contaminated, "row_key", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates and count the characters anew."""
    replaced = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences, and list where each piece went."""
    return packing.piece_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
