"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.workspace import new_run_id, shared_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``labels``, ``benchmark``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder that every executor reaches, for one run's output."""
    return f"{shared_root(spark)}/starmart-llm/{name}-{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Later steps then read the files, so a lost executor costs only the tasks
    it was running, and nothing before the write is computed twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of documents; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
