"""Batch writers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stockflow.formats import check_format, write_options


def write_batch(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    mode: str = "append",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as files without losing a value. An unknown format writes nothing and raises."""
    df.write.format(check_format(fmt)).mode(mode).options(
        **write_options(fmt, options)
    ).save(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` with dynamic partition overwrite, replacing only the partitions it contains.

    Spark stages the files and commits them once all tasks have finished, so repeating a write
    never duplicates data.
    """
    (
        df.write.format(fmt)
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **write_options(fmt, options))
        .partitionBy(*partition_columns)
        .save(path)
    )
