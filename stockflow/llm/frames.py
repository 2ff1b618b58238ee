"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    lit,
    make_valid_utf8,
    when,
)

from stockflow.session import default_settings
from stockflow.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix temporary column names with underscores until none collides with a ``df`` column."""
    existing_names = {column.lower() for column in df.columns}
    while existing_names.intersection(names):
        names = tuple(f"_{name}" for name in names)
    return list(names)


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences in ``text`` and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


class SortedBounds:
    """A small sorted list of records, embedded in the query plan as a literal for per-row lookups."""

    def __init__(self, records: Sequence[dict], fields: str):
        self._array = from_json(
            lit(json.dumps(list(records))), f"array<struct<{fields}>>"
        )
        self._steps = [1 << bit for bit in range(len(records).bit_length(), -1, -1)]

    def __getitem__(self, index: Column) -> Column:
        """Return the record at ``index``, or null if it is out of bounds."""
        return get(self._array, index)

    def count_leading(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading records that satisfy ``predicate``, using binary search."""

        def advance(count: Column, step: Column) -> Column:
            return when(predicate(self[count + step - 1]), count + step).otherwise(
                count
            )

        return aggregate(lit(self._steps), lit(0), advance)
