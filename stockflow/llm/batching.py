"""Size-based batching to bound a task's memory usage when row sizes vary."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total of ``max_size``. Oversized items are batched alone."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def slice_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split an Arrow batch into zero-copy slices using :func:`batch_by_size`."""
    for row_indices in batch_by_size(
        range(len(batch)), sizes.to_pylist().__getitem__, max_size
    ):
        yield batch.slice(row_indices[0], len(row_indices))
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def concatenate_runs(values: pa.BinaryArray, run_lengths) -> pa.BinaryArray:
    """Concatenate each run of consecutive ``values`` into one binary value."""
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(run_lengths), values), b""
    )
