"""Write the star as CSV folders and read it back with declared schemas.

CSV cannot tell an empty string from a null on its own.  Spark writes null as
an empty field and the empty string as a quoted ``""``; on reading, quoted
empty fields are mapped to a marker first and then back to ``""``, so both
survive.  Values with commas, quotes, line breaks or outer white space are
quoted and escaped by doubling quotes.  Text may hold line breaks, so a file with text
columns is read by one task; facts have none, and several tasks share a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.sources.schemas import STAR_TABLES

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EMPTY_MARKER = "\u0000"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one table as a CSV folder with a header row (the folder must be new)."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv_table(spark: SparkSession, paths: list[str] | str, schema) -> DataFrame:
    """Read CSV folders written by ``write_csv_table`` with a declared schema.

    The header must name the declared columns; a missing folder fails.
    """
    if isinstance(paths, str):
        paths = [paths]
    has_text = any(isinstance(f.dataType, StringType) for f in schema.fields)
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("multiLine", has_text).option("enforceSchema", False)
          .option("mode", "FAILFAST").option("emptyValue", _EMPTY_MARKER)
          .csv(paths))
    fixes = {f.name: F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(fixes) if fixes else df


def read_star_tables(spark: SparkSession, segments: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Each of the seven tables read from its list of CSV folders."""
    missing = [name for name in STAR_TABLES if not segments.get(name)]
    if missing:
        raise FileNotFoundError(f"star tables missing: {', '.join(missing)}")
    return {name: read_csv_table(spark, segments[name], schema)
            for name, schema in STAR_TABLES.items()}
