"""Approximate search for strongly correlated series using locality-sensitive hashing (LSH)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from stockflow.operators.skew import repartition_by_hash, salted_join
from stockflow.workspace import materialize

# Approximate bucket size at which comparing the vectors costs as much as shuffling them.
BLOCK_SIZE = 2_000

_MIN_BITS = 4
_BUCKET_KEYS = ["band", "bucket"]


def choose_lsh_params(
    num_series: int, threshold: float, miss_rate: float, block_size: int
) -> tuple[int, int]:
    """Return the bits per band and band count that keep buckets small and meet ``miss_rate``."""
    bits = max(_MIN_BITS, math.ceil(math.log2(max(num_series, 1) / block_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def find_correlated_pairs(
    series: DataFrame,
    axis: list[int],
    threshold: float,
    miss_rate: float = 0.002,
    block_size: int = BLOCK_SIZE,
    seed: int = 7,
) -> DataFrame:
    """Find pairs ``a < b`` whose Pearson ``correlation`` is at least ``threshold``.

    ``series`` holds sparse vectors: a string ``id`` and the arrays ``positions`` and ``values``,
    with zeros at all other positions of the sorted ``axis``. After centring and normalization,
    correlation equals cosine similarity, so random hyperplane LSH (Charikar, 2002) hashes similar
    series to the same bucket, where their exact correlation is computed. The false negative rate
    is ``miss_rate`` at the threshold and lower above it. There are no false positives.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    bits, bands = choose_lsh_params(series.count(), threshold, miss_rate, block_size)
    vectors = materialize(_hash_vectors(series, axis, bits, bands, seed))
    block_pair_keys = [*_BUCKET_KEYS, "low", "high"]

    def find_matches(table: pa.Table) -> pa.Table:
        matrix = np.stack(
            [np.frombuffer(vector) for vector in table["vector"].to_pylist()]
        )
        blocks = table["block"].to_numpy()
        low, high = (
            np.flatnonzero(blocks == table[side][0].as_py()) for side in ("low", "high")
        )
        cosines = matrix[low] @ matrix[high].T
        i, j = np.nonzero(cosines >= threshold)
        is_unique_pair = (low[i] < high[j]) | (blocks[low[i]] != blocks[high[j]])
        i, j = i[is_unique_pair], j[is_unique_pair]
        ids = table["id"]
        return pa.table(
            {"x": ids.take(low[i]), "y": ids.take(high[j]), "cosine": cosines[i, j]}
        )

    return (
        repartition_by_hash(
            _assign_block_pairs(vectors, block_size).join(
                vectors.select("id", "vector"), "id"
            ),
            *block_pair_keys,
        )
        .groupBy(*block_pair_keys)
        .applyInArrow(find_matches, "x string, y string, cosine double")
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(least(F.max("cosine"), lit(1.0)).alias("correlation"))
    )


def _hash_vectors(
    series: DataFrame, axis: list[int], bits: int, bands: int, seed: int
) -> DataFrame:
    """Compute the unit ``vector`` and per-band LSH ``buckets`` of each non-constant series."""

    def hash_batches(batches):
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (len(axis), bands * bits)
        )
        for batch in batches:
            positions = batch["positions"]
            row_indices = np.repeat(
                np.arange(batch.num_rows), positions.value_lengths().to_numpy()
            )
            col_indices = np.searchsorted(axis, positions.flatten().to_numpy())
            dense = np.zeros((batch.num_rows, len(axis)))
            dense[row_indices, col_indices] = batch["values"].flatten().to_numpy()
            has_variance = np.ptp(dense, axis=1) > 0
            centred = dense[has_variance] - dense[has_variance].mean(
                axis=1, keepdims=True
            )
            unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            buckets = (unit_vectors @ hyperplanes > 0).reshape(-1, bands, bits) @ (
                1 << np.arange(bits)
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"].filter(has_variance),
                    "vector": pa.array(
                        [vector.tobytes() for vector in unit_vectors], pa.binary()
                    ),
                    "buckets": pa.array(buckets.tolist(), pa.list_(pa.int64())),
                }
            )

    return series.mapInArrow(
        hash_batches, "id string, vector binary, buckets array<bigint>"
    )


def _assign_block_pairs(vectors: DataFrame, block_size: int) -> DataFrame:
    """Split buckets into blocks and replicate each series to every block pair involving its block.

    This spreads the all-pairs comparison of a large bucket over many tasks of bounded size.
    """
    members = vectors.select("id", posexplode("buckets").alias(*_BUCKET_KEYS))
    block_counts = members.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        salted_join(members, block_counts, _BUCKET_KEYS)
        .withColumn("block", pmod(xxhash64("id"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )
