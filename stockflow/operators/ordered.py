"""Order-dependent operators that avoid sorting all rows of a skewed key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockflow.functions.clock import duration, epoch_micros
from stockflow.operators.columns import with_columns_computed_once

ROWS_PER_BLOCK = 10_000

# Caps the number of broadcast block boundaries. Beyond this limit, block size grows instead.
_MAX_BLOCK_BOUNDARIES = 50_000


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add a ``block`` column that range-partitions each large key on ``order_by``.

    Boundaries are sampled by hash, so they adapt to bursts in the data and are deterministic
    across task retries. ``block`` is null for keys too small to have a sampled boundary. Rows that
    tie on ``order_by`` share a block. Eagerly scans ``df`` once.
    """
    sample_hash = xxhash64(*keys, *order_by)
    key_hash = xxhash64(*keys).alias("_key")
    sort_key = struct(*order_by)
    sampled = (
        df.select(*keys, *order_by).filter(sample_hash % rows_per_block == 0).distinct()
    )
    sorted_boundaries = sort_array(collect_list(sort_key)).alias("_cuts")
    boundaries = (
        sampled.orderBy(sample_hash)
        .limit(_MAX_BLOCK_BOUNDARIES)
        .groupBy(key_hash)
        .agg(sorted_boundaries)
    )
    boundary_table = boundaries.toArrow()
    if boundary_table.num_rows == 0:
        return df.withColumn("block", lit(None).cast("int"))

    boundaries = broadcast(
        df.sparkSession.createDataFrame(boundary_table, boundaries.schema)
    )
    joined = df.select("*", key_hash).join(boundaries, "_key", "left")
    has_boundaries = col("_cuts").isNotNull()
    joined = joined.withColumns(
        {
            "_is_cut": has_boundaries,
            "_sought": when(has_boundaries, sort_key),
            "_passed": lit(0),
        }
    )
    # Unroll the binary search so that it supports codegen and never copies the boundary array.
    offset = col("_passed")
    for bit in reversed(range(max(map(len, boundary_table["_cuts"])).bit_length())):
        should_advance = get("_cuts", offset + (2**bit - 1)) <= col("_sought")
        joined = joined.withColumn(
            "_passed", offset + when(should_advance, 2**bit).otherwise(0)
        )
    # Prevent predicate pushdown on the block: the expression would double at each search step.
    block = when(col("_is_cut"), coalesce("_block", lit(0)))
    return with_columns_computed_once(joined, _block=offset).select(
        *df.columns, block.alias("block")
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum of each named expression over the preceding rows of the same key.

    ``df`` must come from :func:`with_block`. Each block is sorted independently, prefixed with a
    carry-over row holding the maximum of the key's earlier blocks.
    """

    def max_over(window: WindowSpec) -> dict[str, Column]:
        return {name: F.max(name).over(window) for name in values}

    input_rows = df.withColumns({**values, "_is_input": lit(True)})
    carry_rows = (
        input_rows.filter(col("block").isNotNull())
        .groupBy(*keys, "block")
        .agg(*(F.max(name).alias(name) for name in values))
        .withColumns(
            {
                **max_over(_preceding_rows_window(keys, ["block"])),
                "_is_input": lit(False),
            }
        )
    )
    return (
        input_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            max_over(_preceding_rows_window([*keys, "block"], ["_is_input", *order_by]))
        )
        .filter("_is_input")
        .drop("block", "_is_input")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    tie_break: str | None = None,
    tolerance: int | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    With ``forward``, match the earliest right row at or after it instead. The integer column
    ``tie_break`` orders right rows with equal timestamps. Right columns are null if there is no
    match within ``tolerance`` microseconds. Both sides are unioned and sorted in blocks, so no
    candidate pairs are generated. Inputs are scanned several times and should be materialized;
    keys and timestamps must not be null.
    """
    sign = -1 if forward else 1
    value_cols = [name for name in right.columns if name not in keys]
    right_sort_time = (sign * epoch_micros(col(right_time))).alias("_place")
    rank = (sign * col(tie_break) if tie_break else lit(0)).alias("_rank")
    right_rows = right.select(
        *keys,
        right_sort_time,
        lit(False).alias("_is_left"),
        rank,
        struct(right_sort_time, rank, *value_cols).alias("_match"),
    )
    left_rows = left.withColumns(
        {
            "_place": sign * epoch_micros(col(left_time)),
            "_is_left": lit(True),
            # An arbitrary tiebreaker lets left rows with equal timestamps be split across blocks.
            "_rank": F.hash(*left.columns),
        }
    )
    order_by = ["_place", "_is_left", "_rank"]
    sort_time, match = col("_place"), col("_match")
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    blocks = with_block(combined, keys, order_by, rows_per_block)
    matched = with_preceding_max(blocks, keys, order_by, _match=match)
    if tolerance is not None:
        match = when(sort_time - match["_place"] <= tolerance, match)
    matched_cols = [match[name].alias(name) for name in value_cols]
    return matched.filter("_is_left").select(*left.columns, *matched_cols)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, size_col: str
) -> DataFrame:
    """Merge each key's intervals (``first_time``, ``last_time``) at most ``max_gap`` apart.

    ``max_gap`` is in microseconds and ``size_col`` is summed. Intervals starting in the same time
    bucket of width ``max_gap`` always merge, so they are pre-aggregated. The window functions
    then process at most one row per bucket, regardless of key skew.
    """
    first_time = col("first_time")
    aggregates = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum(size_col).alias(size_col),
    ]
    buckets = spans.groupBy(*keys, floor(epoch_micros(first_time) / max_gap)).agg(
        *aggregates
    )
    merge_cutoff = F.max("last_time").over(
        _preceding_rows_window(keys, ["first_time"])
    ) + duration(max_gap)
    running_window = Window.partitionBy(*keys).orderBy("first_time")
    return (
        buckets.withColumn("_opens", first_time > merge_cutoff)
        .withColumn("_span", count_if("_opens").over(running_window))
        .groupBy(*keys, "_span")
        .agg(*aggregates)
        .drop("_span")
    )


def with_streak(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Add a ``streak`` ID per key for consecutive ``sequence_col`` values (gaps and islands)."""
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(sequence_col))
    return df.withColumn("streak", col(sequence_col) - rank)
