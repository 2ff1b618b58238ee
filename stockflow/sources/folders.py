"""Readers for date-partitioned folders laid out as ``<date column>=<date>/...``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from stockflow import filesystem
from stockflow.formats import check_format, read_options
from stockflow.session import default_settings
from stockflow.sources.tables import RunDates, empty, parse_date

Options = Mapping[str, str] | None

# A partition value too long for one folder name continues in a subfolder prefixed with a tilde.
NAME_CONTINUATION_MARKER = "/~"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(
    spark: SparkSession, path: str, fmt: str, schema: str, options: Options = None
) -> DataFrame:
    """Read the files written to ``path`` with ``options``. A missing path yields no rows."""
    return read_date_partitions(spark, path, check_format(fmt), schema, options=options)


def read_date_partitions(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: str,
    dates: RunDates = None,
    *,
    date_column: str = "run_date",
    options: Options = None,
) -> DataFrame:
    """Read the partitions for ``dates`` (all if ``None``) without listing any others.

    Missing partitions are skipped. ``schema`` must include the partition columns.
    """
    return read_folders(
        spark,
        path,
        _get_partition_paths(path, date_column, dates),
        fmt,
        schema,
        options,
    )


def read_folders(
    spark: SparkSession,
    path: str,
    folders: Iterable[str],
    fmt: str,
    schema: str,
    options: Options = None,
) -> DataFrame:
    """Read only the given ``folders`` under ``path``, skipping any that are missing."""
    existing = sorted(folder for folder in folders if filesystem.exists(spark, folder))
    if not existing:
        return empty(spark, schema)
    base_path_option = {} if existing == [path] else {"basePath": path}
    df = _load_paths(
        spark, existing, fmt, schema, {**(options or {}), **base_path_option}
    )
    return df.select(*StructType.fromDDL(schema).names)


def read_small_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    partition_schema: str,
    data_schema: str,
    dates: RunDates = None,
    options: Options = None,
) -> DataFrame:
    """Like :func:`read_date_partitions`, for datasets with one partition per run or ticker.

    Spark's partition discovery slows down sharply beyond roughly ten thousand folders, so the
    tasks parse the ``partition_schema`` columns from each file's path instead.
    """
    folders = sorted(
        f
        for f in _get_partition_paths(path, "run_date", dates)
        if filesystem.exists(spark, f)
    )
    if not folders:
        return empty(spark, f"{partition_schema}, {data_schema}")
    df = _load_paths(
        spark,
        folders,
        fmt,
        data_schema,
        {**(options or {}), "recursiveFileLookup": True},
    )
    return df.select(
        *map(_extract_partition_value, StructType.fromDDL(partition_schema)), "*"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    partition_schema: str,
    dates: RunDates = None,
    options: Options = None,
) -> DataFrame:
    """Read each non-empty file as one row, with its partition columns and its text as ``body``."""
    # The binaryFile source opens small files about twice as fast as the text source.
    files = read_small_files(
        spark, path, "binaryFile", partition_schema, _BINARY_FILE_SCHEMA, dates, options
    )
    body = col("content").cast("string").alias("body")
    return files.select(*StructType.fromDDL(partition_schema).names, body)


def _get_partition_paths(path: str, column: str, dates: RunDates) -> set[str]:
    return (
        {path}
        if dates is None
        else {f"{path}/{column}={parse_date(day)}" for day in dates}
    )


def _load_paths(
    spark: SparkSession, folders: list[str], fmt: str, schema: str, options: Options
) -> DataFrame:
    reader = spark.read.format(fmt).schema(schema).options(**read_options(fmt, options))
    # By default Spark launches one listing task per folder, which costs more than the listing.
    with default_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return reader.load(folders)


def _extract_partition_value(field: StructField) -> Column:
    path_suffix = substring_index("_metadata.file_path", f"/{field.name}=", -1)
    if field.dataType != StringType():
        return (
            substring_index(path_suffix, "/", 1)
            .try_cast(field.dataType)
            .alias(field.name)
        )
    value = substring_index(replace(path_suffix, lit(NAME_CONTINUATION_MARKER)), "/", 1)
    # String values are percent-encoded twice: in the folder name, and again in the file URI.
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return value.alias(field.name)
