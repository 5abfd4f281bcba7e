"""A minimal commit log for multi-table outputs.

A run writes each table into new folders (segments) of its own.  Only when
every write has succeeded does it add one small Parquet file listing the
segments of every table.  Readers take the newest committed run, so a run
that fails half way is never seen, and earlier output stays readable.  An append (an incremental load) commits a run whose
list re-uses the earlier segments and adds new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("segment", StringType(), False),
    StructField("row_count", LongType(), True),
])


@dataclass(frozen=True)
class Segment:
    table_name: str
    path: str
    row_count: int | None


def _nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist yet; any other
    failure, such as a damaged file, must not pass for an empty table."""
    return error.getCondition() == "PATH_NOT_FOUND"


def commit(spark: SparkSession, base: str, run_id: str, segments: list[Segment]) -> None:
    """Publish a run: one commit file naming every segment of every table."""
    rows = [(run_id, s.table_name, s.path, s.row_count) for s in segments]
    (spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
     .write.mode("errorifexists").parquet(f"{base}/_commits/{run_id}"))


def is_committed(spark: SparkSession, base: str, run_id: str) -> bool:
    """Whether ``run_id`` was committed under ``base`` (reads only its entry)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{base}/_commits/{run_id}").limit(1).count() > 0
    except AnalysisException as err:
        if not _nothing_there(err):
            raise
        return False


def commit_log(spark: SparkSession, base: str) -> DataFrame:
    """Every commit entry under ``base`` (fails when nothing was committed)."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{base}/_commits/*")


def latest_segments(spark: SparkSession, base: str) -> tuple[str, list[Segment]]:
    """The newest committed run and its segments (a few metadata rows).

    Raises ``FileNotFoundError`` when nothing was committed under ``base``.
    """
    try:
        log = commit_log(spark, base)
        latest = log.agg(F.max("run_id")).first()[0]
    except AnalysisException as err:
        if not _nothing_there(err):
            raise
        raise FileNotFoundError(f"no committed run under {base}") from err
    if latest is None:
        raise FileNotFoundError(f"no committed run under {base}")
    rows = log.filter(F.col("run_id") == latest).collect()
    return latest, [Segment(r.table_name, r.segment, r.row_count) for r in rows]


def segments_of(spark: SparkSession, base: str, table: str) -> list[str]:
    """The folders of one table over all commits; none if nothing was committed."""
    try:
        log = commit_log(spark, base)
    except AnalysisException as err:
        if not _nothing_there(err):
            raise
        return []
    return [r.segment for r in log.filter(F.col("table_name") == table).select("segment").collect()]
