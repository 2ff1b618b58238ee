"""Near-duplicate detection by exact cosine similarity, tiled along the principal components.

Rotating onto the principal components concentrates each dot product in the leading dimensions.
By Cauchy-Schwarz, the remaining dimensions add at most the product of their norms, so nearly all
pairs are pruned after the first few dimensions, with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stockflow.llm.batching import batch_by_size, lengths_to_offsets
from stockflow.llm.components import skew_join_groups, with_component_representatives
from stockflow.llm.frames import SortedBounds, store, get_shuffle_partitions
from stockflow.operators.skew import repartition_by_hash
from stockflow.sources.tables import empty

_BLOCK_ROWS = 512
_CELLS_PER_UNIT = 1024
_LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"

# Relaxes the bounds by far more than the rounding error. Matches are verified on unrotated vectors.
_EPSILON = 1e-9


class _PrincipalAxes(NamedTuple):
    """Principal components (as columns), the highest-variance axis and the pruning checkpoints."""

    rotation: np.ndarray
    widest: np.ndarray
    stops: list[int]


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(
    nodes_df: DataFrame, dim: int, threshold: float
) -> _PrincipalAxes:
    """Compute the principal axes of the normalized vectors from per-partition moment sums."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            matrix = np.pad(
                _l2_normalize(_to_scaled_matrix(batch["vector"])),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            total += matrix.T @ matrix
        if total.any():
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums_df = nodes_df.select("vector").mapInArrow(
        sum_moments, "cell long, value double"
    )
    moment_sums = partial_sums_df.groupBy("cell").sum("value").toArrow().sort_by("cell")
    moments = (
        moment_sums[1].to_numpy().reshape(dim + 1, -1) / moment_sums[1][-1].as_py()
    )
    eigenvalues, rotation = (
        part[..., ::-1] for part in np.linalg.eigh(moments[:dim, :dim])
    )
    max_variance_axis = rotation[
        :, np.argmax(eigenvalues - (moments[dim, :dim] @ rotation) ** 2)
    ]
    # Unrelated vectors can be pruned once the leading eigenvalues sum to several times 1 - threshold.
    checkpoints = [
        min(int(np.searchsorted(np.cumsum(eigenvalues), 4 * (1 - threshold))) + 1, dim)
    ]
    while checkpoints[-1] < dim:
        checkpoints.append(min(checkpoints[-1] * 3 // 2 + 1, dim))
    return _PrincipalAxes(rotation, max_variance_axis, checkpoints)


class _Block:
    """A block of rotated vectors with their suffix norms at each pruning checkpoint."""

    def __init__(self, matrix: np.ndarray, offset: int, axes: _PrincipalAxes):
        self.rows = matrix
        self.first = offset
        self.norms = np.linalg.norm(matrix, axis=1)
        rotated = _l2_normalize(matrix) @ axes.rotation
        self.stretches = np.split(rotated, axes.stops[:-1], axis=1)
        self.suffix_norms = [
            np.linalg.norm(rotated[:, checkpoint:], axis=1) for checkpoint in axes.stops
        ]
        self.head = np.column_stack([self.stretches[0], self.suffix_norms[0]])

    def links(self, other: "_Block", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching pairs, pruning candidates at each checkpoint."""
        a = np.arange(len(self.rows))
        b = np.arange(len(other.rows))
        upper_bound = self.head @ other.head.T
        for stage in range(len(self.stretches)):
            if stage:
                upper_bound -= np.outer(
                    self.suffix_norms[stage - 1][a], other.suffix_norms[stage - 1][b]
                )
                upper_bound += self.stretches[stage][a] @ other.stretches[stage][b].T
                upper_bound += np.outer(
                    self.suffix_norms[stage][a], other.suffix_norms[stage][b]
                )
            is_candidate = upper_bound >= threshold - _EPSILON
            if other is self:
                is_candidate &= a[:, None] < b
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            a = a[rows]
            b = b[columns]
            upper_bound = upper_bound[np.ix_(rows, columns)]
            if not len(a):
                return a, b
        similarities = (
            self.rows[a] @ other.rows[b].T / np.outer(self.norms[a], other.norms[b])
        )
        a, b = a + self.first, b + other.first
        rows, columns = np.nonzero((similarities >= threshold) & (a[:, None] < b))
        return a[rows], b[columns]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each index pair in place, with full path compression."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _compare_tiles(tiles: pa.Table, axes: _PrincipalAxes, threshold: float) -> pa.Table:
    """Compare two tiles, or one with itself. Return match counts and union-find roots, not pairs."""
    member_lists = tiles["members"].combine_chunks()
    members = member_lists.flatten()
    tile_offsets = lengths_to_offsets(member_lists.value_lengths())
    matrix = _to_scaled_matrix(members.field("vector"))
    copies = members.field("copies").to_numpy()
    blocks_by_tile = [
        [
            _Block(matrix[offset:end][:_BLOCK_ROWS], offset, axes)
            for offset in range(start, end, _BLOCK_ROWS)
        ]
        for start, end in zip(tile_offsets, tile_offsets[1:])
    ]
    n_links = np.zeros(len(matrix), np.int64)
    roots = np.arange(len(matrix))
    for left_block in blocks_by_tile[0]:
        for right_block in blocks_by_tile[-1]:
            if left_block.first <= right_block.first:
                a, b = left_block.links(right_block, threshold)
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                _union_roots(roots, a, b)
    nodes = members.field("node").to_numpy()
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _build_cell_ranges(
    cell_counts: list[tuple[int, int]], tile_rows: int, radius: int
) -> SortedBounds:
    """Group adjacent cells into ranges, each with its tiles and those within ``radius`` cells."""
    runs = list(batch_by_size(sorted(cell_counts), lambda cell: cell[1], tile_rows))
    lows, highs = (np.array([run[end][0] for run in runs]) for end in (0, -1))
    tile_offsets = lengths_to_offsets(
        [-(-sum(count for _, count in run) // tile_rows) for run in runs]
    )
    columns = {
        "low": lows,
        "first_tile": tile_offsets[:-1],
        "tiles": np.diff(tile_offsets),
        "first_met": tile_offsets[np.searchsorted(highs, lows - radius)],
        "last_met": tile_offsets[np.searchsorted(lows, highs + radius, side="right")]
        - 1,
    }
    return SortedBounds(
        pa.table(columns).to_pylist(), ", ".join(f"{c} long" for c in columns)
    )


def _compute_link_summaries(
    nodes_df: DataFrame, dim: int, threshold: float, tile_bytes: int
) -> DataFrame:
    """Compute match counts and union-find roots per tile pair for vectors of dimension ``dim``.

    Vectors are tiled along the highest-variance axis. Matching vectors have nearby projections on
    that axis, so distant tiles are never compared.
    """
    nodes_df = nodes_df.filter(size("vector") == dim)
    axes = _compute_principal_axes(nodes_df, dim, threshold)

    @arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        projections = _l2_normalize(_to_scaled_matrix(vectors)) @ axes.widest
        return pa.array(np.floor(projections * _CELLS_PER_UNIT).astype(np.int64))

    binned_df = store(
        nodes_df.select("node", "copies", "vector", assign_cell("vector").alias("cell"))
    )
    cell_counts = binned_df.groupBy("cell").count().collect()
    rows_for_one_pair_per_task = sum(count for _, count in cell_counts) / math.sqrt(
        2 * get_shuffle_partitions(nodes_df)
    )
    tile_rows = math.ceil(min(rows_for_one_pair_per_task, tile_bytes / (8 * dim)))
    radius = math.ceil(math.sqrt(2 - 2 * threshold + _EPSILON) * _CELLS_PER_UNIT)
    cell_ranges = _build_cell_ranges(cell_counts, tile_rows, radius)

    cell_range = col("slab")
    tile = cell_range.first_tile + pmod(xxhash64("node"), cell_range.tiles)
    tile_pairs_df = (
        binned_df.withColumn(
            "slab",
            cell_ranges[cell_ranges.count_leading(lambda r: r.low <= col("cell")) - 1],
        )
        .groupBy(tile.alias("tile"), "slab.first_met", "slab.last_met")
        .agg(collect_list(struct("node", "copies", "vector")).alias("members"))
        .withColumn("met", explode(sequence("first_met", "last_met")))
        .select(sort_array(array("tile", "met")).alias("pair"), "members")
    )
    grouped_pairs = repartition_by_hash(tile_pairs_df, "pair").groupBy("pair")
    return grouped_pairs.applyInArrow(
        lambda tiles: _compare_tiles(tiles, axes, threshold), _LINK_SUMMARY_SCHEMA
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector: str = "embedding",
    tile_bytes: int = 32 << 20,
) -> DataFrame:
    """Find near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows match if their double-precision cosine similarity is at least ``threshold``. Each connected
    component is identified by its minimum id, and rows with that id are marked as kept. Identical
    vectors are deduplicated before comparison, and tiles are limited to about ``tile_bytes``. The
    result is exact, so the cost is quadratic in the number of distinct vectors that are close along
    the highest-variance axis.

    Null, empty or zero vectors, and those with null or non-finite elements, never match; nor do
    vectors of different dimensions. Duplicate rows count as separate vectors and match each other.
    Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    vectors_df = embeddings_df.select(id_col, vector).toDF("id", "vector")
    is_valid = _is_finite_nonzero(col("vector"))
    copies = F.count("*").alias("copies")
    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), copies)
    )
    nodes_df = store(distinct_df.withColumn("node", monotonically_increasing_id()))
    dim_counts = nodes_df.groupBy(size("vector")).count().filter("count > 1").collect()
    summaries_per_dim = [
        _compute_link_summaries(nodes_df, dim, threshold, tile_bytes)
        for dim, _ in dim_counts
    ]
    summaries_df = store(
        reduce(
            DataFrame.union,
            summaries_per_dim,
            empty(vectors_df.sparkSession, _LINK_SUMMARY_SCHEMA),
        )
    )

    degrees_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    n_links = coalesce("to_others", lit(0)) + col("copies") - 1
    labeled_df = with_component_representatives(
        nodes_df, summaries_df.select("node", "root").toDF("a", "b")
    )
    node_results_df = labeled_df.join(degrees_df, "node", "left").select(
        "vector",
        "copies",
        n_links.alias("n_links"),
        col("leader.id").alias("component_id"),
    )
    valid_df = skew_join_groups(
        vectors_df.filter(is_valid), store(node_results_df), "vector", "copies"
    )
    invalid_df = vectors_df.filter(~is_valid).select("id", lit(0), "id")
    is_representative = col("id").eqNullSafe(col("component_id"))
    result_df = valid_df.select("id", "n_links", "component_id").union(invalid_df)
    return result_df.withColumn("kept", is_representative).withColumnRenamed(
        "id", id_col
    )
