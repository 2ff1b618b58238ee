"""Readers for the input tables, each a ``<table>.parquet`` file or folder in one data directory."""

import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockflow import filesystem
from stockflow.schemas import TABLE_SCHEMAS

RunDates = Sequence[date | str] | None


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, uris: Sequence[str]
) -> DataFrame:
    """Read table files by their ``_metadata.file_path`` URIs, without listing any others."""
    if not uris:
        return empty(spark, TABLE_SCHEMAS[name])
    path = table_path(data_dir, name)
    is_folder = filesystem.exists(spark, path) and not filesystem.is_file(spark, path)
    base_path_option = {"basePath": path} if is_folder else {}
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .options(**base_path_option)
        .parquet(*escaped_paths)
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or glob, so wrap a single file in a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table, picking up new files as they arrive."""
    return stream_files(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files
    )


def empty(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame with no rows that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def parse_date(value: date | str) -> date:
    """Parse a date parameter, raising ``ValueError`` unless it is a valid ``yyyy-MM-dd`` date."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date like 2024-03-06, got {value!r}")
    return date.fromisoformat(text)


def distinct_dates(df: DataFrame, date_column: Column | str) -> list[date]:
    """Return the sorted distinct dates in ``df``. Low cardinality makes them safe to collect."""
    return sorted(
        row[0] for row in df.select(date_column).dropna().distinct().collect()
    )


def filter_by_run_dates(df: DataFrame, run_dates: RunDates) -> DataFrame:
    """Keep the rows whose ``run_date`` is in ``run_dates``, or all rows if it is ``None``."""
    if run_dates is None:
        return df
    return df.filter(col("run_date").isin([parse_date(day) for day in run_dates]))
