"""The clean sales lines of all exports in one table, loaded month by month.

Loading by the month of extraction gives every load its own files; compaction merges
them (see ``starmart.sources.compaction``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.calendar import utc_date
from starmart.operators.dedup import gather_equal_rows
from starmart.plans import cleaning
from starmart.sources.compaction import ROWS_PER_FILE, StoredTable
from starmart.sources.raw import read_sales_export, table_path
from starmart.sources.schemas import BUSINESS_COLUMNS, SALES_CLEAN
from starmart.sources.workspace import input_version, job_folder, new_run_id, remove_folder


def first_extractions(exports: DataFrame) -> DataFrame:
    """One row per distinct business line, with ``line_no`` and ``extracted_at`` of its first row."""
    return gather_equal_rows(exports, BUSINESS_COLUMNS).groupBy(*BUSINESS_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.min_by("extracted_at", "line_no").alias("extracted_at"))


def lines_with_extraction(exports: DataFrame) -> DataFrame:
    """The clean lines of all exports together, with ``extracted_at`` of the row that was kept."""
    return cleaning.finish_clean(cleaning.assess_lines(first_extractions(exports)), "extracted_at")


def load_by_month(table: StoredTable, lines: DataFrame) -> None:
    """Append ``lines`` in one load per calendar month (UTC) of ``extracted_at``, the earliest first.

    The lines are first written to a folder per month, so each load reads its own month only.
    """
    staged = f"{table.base}/staged/{new_run_id()}"
    month = F.date_format(utc_date("extracted_at"), "yyyy-MM").alias("month")
    try:
        lines.select(*SALES_CLEAN.fieldNames(), month).write.partitionBy("month").parquet(staged)
        dated = table.spark.read.schema(StructType([*SALES_CLEAN.fields, StructField("month", StringType())])).parquet(staged)
        for row in dated.select("month").distinct().orderBy("month").collect():
            table.append(dated.where(F.col("month").eqNullSafe(row["month"])).drop("month"))
    finally:
        remove_folder(table.spark, staged)


def sales_history_compaction(spark: SparkSession, source_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Load the lines of both exports in monthly instalments, merge the files of all
    loads, and return the table as read back."""
    paths = [table_path(source_dir, name) for name in ("sales_export", "sales_delta")]
    base = f"{job_folder(spark, 'sales_history', source_dir, input_version(spark, *paths))}/{new_run_id()}"
    table = StoredTable(spark, base, "sales_lines", SALES_CLEAN, rows_per_file)
    export, delta = (read_sales_export(spark, path) for path in paths)
    load_by_month(table, lines_with_extraction(export.unionByName(delta)))
    table.compact()
    table.remove_replaced()
    return table.read()
