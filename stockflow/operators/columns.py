"""Column and schema helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse a
    payload several times. Wrapping the columns in a single-row generator blocks that optimization.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(fields)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``, raising ValueError if names or types differ."""
    expected = sorted((field.name, field.dataType.simpleString()) for field in schema)
    if sorted(df.dtypes) != expected:
        raise ValueError(
            f"columns {sorted(df.dtypes)} differ from the expected {expected}"
        )
    return df.select(*schema.names)
