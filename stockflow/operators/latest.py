"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Partial aggregation keeps one row per key in each input task, so even a heavily skewed key
    shuffles only one row per task.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, with a 1-based ``position``.

    Spark applies the limit in every input task before the shuffle, for ``n`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row to arrive.

    Streaming deduplication shuffles all duplicates of a key to one task, so exact duplicates are
    first dropped within each Arrow batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
