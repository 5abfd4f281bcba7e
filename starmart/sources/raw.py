"""Readers for the raw sales export and the sales plan.

Both inputs are read with declared schemas.  A missing or unreadable input is
an error at plan time (Parquet) or at the first action (JSON, FAILFAST).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starmart.sources import schemas

# Field names of the original JSON exports, with the column each one fills.
SALES_JSON_FIELDS = {
    "ProductKey": "product_key", "Product Name": "product_name", "Brand": "brand", "Color": "color",
    "Subcategory": "subcategory", "Category": "category", "CustomerKey": "customer_key",
    "Customer Code": "customer_code", "Name": "name", "Education": "education", "Occupation": "occupation",
    "Continent": "continent", "City": "city", "State": "state", "CountryRegion": "country_region",
    "OrderDate": "order_date", "Quantity": "quantity", "Net Price": "net_price",
}
PLAN_JSON_FIELDS = {"CountryRegion": "country_region", "Brand": "brand", "Forecast": "forecast", "Year": "year"}


def table_path(source_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of input tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet with a declared schema (columns are pruned at the scan)."""
    return spark.read.schema(schema).parquet(path)


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """A sales export (or a later delta export) with its declared schema."""
    return read_parquet(spark, path, schemas.SALES_EXPORT)


def read_forecast_plan(spark: SparkSession, path: str) -> DataFrame:
    """The yearly sales plan with its declared schema."""
    return read_parquet(spark, path, schemas.FORECAST_PLAN)


def read_json_records(spark: SparkSession, path: str, schema, json_array: bool = True) -> DataFrame:
    """Read JSON exports with a declared schema; malformed input fails the job.

    ``json_array=True`` reads files holding one JSON array of flat objects
    (one task per file).  For large exports prefer JSON Lines
    (``json_array=False``), which Spark splits across tasks.
    """
    return (spark.read.schema(schema)
            .option("multiLine", json_array)
            .option("mode", "FAILFAST")
            .json(path))


def places_in_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For the file names of consecutive rows: 1, 2, 3, ... within each file."""
    name, place = None, 0
    for names in batches:
        runs, start, places = pc.run_end_encode(names), 0, [np.empty(0, np.int64)]
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if value != name:
                name, place = value, 0
            places.append(np.arange(place + 1, place + 1 + end - start))
            place, start = place + end - start, end
        yield pa.array(np.concatenate(places), pa.int64())


def load_json_arrays(spark: SparkSession, path: str, fields: dict[str, str], schema: StructType) -> DataFrame:
    """Load JSON arrays that have no line numbers: ``line_no`` counts their elements
    by file name, then by place in the file, so rules that keep the first line hold.

    A file with an array is read by one task from start to end, so its elements are counted
    as they are read and only the rows of each file are added up over all files.  The rows
    are neither sorted nor shuffled.  Numbers that are not finite become null.
    """
    types = {f.name: f.dataType for f in schema.fields}
    declared = StructType([StructField(field, types[column]) for field, column in fields.items()])
    records, file = read_json_records(spark, path, declared), F.col("_metadata.file_path").alias("_file")
    counts = records.select(file, F.col("_metadata.file_name").alias("_name")).groupBy("_name", "_file").agg(
        F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_name", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rows = records.select(
        file, *[F.when(F.abs(field) < float("inf"), F.col(field)).alias(column) if types[column] == DoubleType()
                else F.col(field).alias(column) for field, column in fields.items()])
    place = F.arrow_udf(places_in_files, "long").asNondeterministic()
    placed = rows.withColumn("_place", place("_file")).join(F.broadcast(offsets), "_file")
    return placed.select((F.col("_before") + F.col("_place")).alias("line_no"), *fields.values())


def load_sales_json(spark: SparkSession, path: str) -> DataFrame:
    """The sales lines of JSON exports, numbered in file order."""
    return load_json_arrays(spark, path, SALES_JSON_FIELDS, schemas.SALES_EXPORT)


def load_plan_json(spark: SparkSession, path: str) -> DataFrame:
    """The plan rows of JSON exports, numbered in file order."""
    return load_json_arrays(spark, path, PLAN_JSON_FIELDS, schemas.FORECAST_PLAN)


def sales_sources(spark: SparkSession, source_dir: str):
    """(sales_export, forecast_plan) read from a folder of Parquet tables."""
    return (read_sales_export(spark, table_path(source_dir, "sales_export")),
            read_forecast_plan(spark, table_path(source_dir, "forecast_plan")))
