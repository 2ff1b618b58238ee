"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993) in pure Spark SQL."""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from stockflow.llm.frames import (
    SortedBounds,
    store,
    get_shuffle_partitions,
    unique_column_names,
)

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_PROBES_PER_PASS = 1 << 13
_MIN_PROBES_PER_RANGE = 8

# Splitters within a shard only balance tasks, so they may be off by this fraction of a task's bytes.
_TASK_TOLERANCE = 0.2


class _KeyRange(NamedTuple):
    """A contiguous ``(key, tie)`` range, with exact byte and row counts within and below it."""

    min_key: int
    min_tie: int
    max_key: int
    max_tie: int
    bytes: int = 0
    rows: int = 0
    bytes_below: int = 0
    rows_below: int = 0


class _Splitter(NamedTuple):
    """A partition boundary just below or above ``(key, tie)``, with the row count below it."""

    key: int
    tie: int
    above: bool
    rows_below: int


def _is_at_or_after(
    key: Column, tie: Column, other_key: Column, other_tie: Column
) -> Column:
    return (key > other_key) | ((key == other_key) & (tie >= other_tie))


def _refine_ranges(
    entries: DataFrame, key_ranges: Sequence[_KeyRange]
) -> list[_KeyRange]:
    """Split each range at evenly spaced probes and count the bytes per subrange in one pass."""
    n_probes = max(_PROBES_PER_PASS // len(key_ranges), _MIN_PROBES_PER_RANGE)

    def to_record(key_range: _KeyRange) -> dict:
        width = (
            key_range.max_key - key_range.min_key
            or key_range.max_tie - key_range.min_tie
        )
        return {**key_range._asdict(), "shift": (width // n_probes).bit_length()}

    schema = "min_key long, min_tie long, max_key long, max_tie long, shift int"
    bounds = SortedBounds([to_record(key_range) for key_range in key_ranges], schema)
    key = col("key")
    tie = col("tie")
    row_range = bounds[col("span")]
    range_number = bounds.count_leading(
        lambda r: _is_at_or_after(key, tie, r.min_key, r.min_tie)
    )
    probe_col = when(row_range.min_key < row_range.max_key, key).otherwise(tie)
    histogram = (
        entries.withColumn("span", range_number - 1)
        .filter(_is_at_or_after(row_range.max_key, row_range.max_tie, key, tie))
        .groupBy("span", call_function("shiftright", probe_col, row_range.shift))
        .agg(F.min(key), F.min(tie), F.max(key), F.max(tie), F.sum("size"), count("*"))
    )
    subranges = []
    offsets = {i: (r.bytes_below, r.rows_below) for i, r in enumerate(key_ranges)}
    for index, _, *stats in sorted(histogram.collect()):
        subrange = _KeyRange(*stats, *offsets[index])
        offsets[index] = (
            subrange.bytes_below + subrange.bytes,
            subrange.rows_below + subrange.rows,
        )
        subranges.append(subrange)
    return subranges


def _find_splitters(
    entries: DataFrame,
    n_shards: int,
    partitions_per_shard: int,
    tolerance: float,
    group_tolerance: float,
) -> list[_Splitter]:
    """Find the lower boundary of every partition in every shard; none for empty input."""
    total_bytes, max_row_bytes = entries.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return []
    n_partitions = n_shards * partitions_per_shard
    key_ranges = _refine_ranges(
        entries, [_KeyRange(_LOWEST, _LOWEST, _HIGHEST, _HIGHEST)]
    )
    splitters = {0: _Splitter(_LOWEST, _LOWEST, False, 0)}
    while True:
        offsets = [key_range.bytes_below for key_range in key_ranges]
        to_refine = set()
        for partition_id in set(range(n_partitions)) - splitters.keys():
            target = total_bytes * partition_id // n_partitions
            key_range = key_ranges[bisect_right(offsets, target) - 1]
            undershoot = target - key_range.bytes_below
            overshoot = key_range.bytes_below + key_range.bytes - target
            if partition_id % partitions_per_shard:
                max_error = _TASK_TOLERANCE * total_bytes / n_partitions
            elif key_range.min_key == key_range.max_key:
                max_error = max(group_tolerance * total_bytes / n_shards, max_row_bytes)
            else:
                max_error = tolerance * total_bytes / n_shards
            is_splittable = (key_range.min_key, key_range.min_tie) != (
                key_range.max_key,
                key_range.max_tie,
            )
            if is_splittable and min(undershoot, overshoot) > max_error:
                to_refine.add(key_range)
            elif undershoot <= overshoot:
                splitters[partition_id] = _Splitter(
                    key_range.min_key, key_range.min_tie, False, key_range.rows_below
                )
            else:
                rows_below = key_range.rows_below + key_range.rows
                splitters[partition_id] = _Splitter(
                    key_range.max_key, key_range.max_tie, True, rows_below
                )
        if not to_refine:
            break
        key_ranges = _refine_ranges(entries, sorted(to_refine))

    def clamp_to_shard(partition_id: int) -> _Splitter:
        shard_start = partition_id - partition_id % partitions_per_shard
        clamped = max(splitters[shard_start], splitters[partition_id])
        return min(clamped, splitters.get(shard_start + partitions_per_shard, clamped))

    return sorted(map(clamp_to_shard, range(n_partitions)))


def histogram_sort(
    df: DataFrame,
    n_shards: int,
    key: Column,
    tie: Column,
    size: Column,
    tolerance: float = 0.0005,
    group_tolerance: float = 0.01,
) -> DataFrame:
    """Sort ``df`` by integer ``key`` and tiebreaker ``tie``, adding ``shard`` and ``slot`` columns.

    Each pass scans a narrow projection to count the exact bytes below candidate boundaries, and the
    next refines only the ranges that contain a target. The search stops when each boundary is within
    ``tolerance`` (a fraction of shard size) of its target, or as close as whole rows allow. The rows
    are then shuffled once. Shards are subdivided into partitions whose starting slots are known from
    the counts, so no task has to sort a whole shard.

    Rows with the same key share a shard, unless that would move a boundary by more than both the
    largest row and ``group_tolerance`` of a shard; such a group is split by ``tie``. Rows with the
    same key and tie stay together in consecutive slots. A null key or tie sorts first, and a null or
    negative size counts as 0. With too few rows, some shards are empty. Existing ``shard`` and
    ``slot`` columns are replaced and other columns are preserved. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError(f"shards must be at least 1, got {n_shards}")
    key, tie = (coalesce(value.cast("long"), lit(_LOWEST)) for value in (key, tie))
    size = greatest(size.cast("long"), lit(0))
    entries = store(df.select(key.alias("key"), tie.alias("tie"), size.alias("size")))
    partitions_per_shard = -(-get_shuffle_partitions(df) // n_shards)
    splitters = _find_splitters(
        entries, n_shards, partitions_per_shard, tolerance, group_tolerance
    )
    schema = "key long, tie long, above boolean, rows_below long"
    bounds = SortedBounds([splitter._asdict() for splitter in splitters], schema)

    temp_cols = unique_column_names(df, "sort_key", "sort_tie", "sort_range")
    row_key, row_tie, partition_id = map(col, temp_cols)

    def precedes_row(splitter: Column) -> Column:
        strictly_precedes = ~_is_at_or_after(
            splitter.key, splitter.tie, row_key, row_tie
        )
        return when(splitter.above, strictly_precedes).otherwise(
            _is_at_or_after(row_key, row_tie, splitter.key, splitter.tie)
        )

    shard = floor(partition_id / partitions_per_shard).cast("int")
    first_slot = (
        bounds[partition_id].rows_below
        - bounds[shard * partitions_per_shard].rows_below
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_id).orderBy(row_key, row_tie)
    )
    return (
        df.withColumns(dict(zip(temp_cols, (key, tie))))
        .withColumn(temp_cols[-1], bounds.count_leading(precedes_row) - 1)
        .repartitionById(n_shards * partitions_per_shard, partition_id)
        .withColumns({"shard": shard, "slot": first_slot + row_number - 1})
        .drop(*temp_cols)
    )


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    doc_id: str = "doc_id",
    text: str = "text",
    **tolerances: float,
) -> DataFrame:
    """Split ``docs`` into shards of similar total ``size``, in deterministic pseudo-random order.

    A document's size is its UTF-8 byte length plus one for a separator, so a null or empty text has
    size 1. Identical texts are grouped and ordered by a hash of their ids, which may be null or
    duplicated. A text is never split, even if it is larger than a shard. An existing ``size``
    column is replaced. See :func:`histogram_sort` for details.
    """
    size = coalesce(octet_length(text).cast("long"), lit(0)) + 1
    docs_with_size = docs.withColumn("size", size)
    return histogram_sort(
        docs_with_size,
        n_shards,
        xxhash64(text),
        xxhash64(doc_id),
        col("size"),
        **tolerances,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new Parquet directory, where file name order matches slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
