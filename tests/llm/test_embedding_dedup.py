"""Test embedding deduplication against a full cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest

from stockflow.llm.embedding_dedup import find_near_duplicate_vectors
from stockflow.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    make_dataframe,
    label_connected_components,
    read_sample_rows,
)


def run_deduplication(spark, rows, **kwargs):
    embeddings = make_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return Counter(
        map(tuple, find_near_duplicate_vectors(embeddings, **kwargs).collect())
    )


def brute_force_deduplicate(vectors, threshold):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = label_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    return Counter(
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    )


@pytest.mark.parametrize("threshold, tile_bytes", [(0.9, 1 << 25), (0.995, 1 << 14)])
def test_matches_brute_force_on_clusters_chains_and_skewed_duplicates(
    spark, threshold, tile_bytes
):
    rng = np.random.default_rng(13)
    base_vectors = rng.normal(size=(900, 24)) * 0.85 ** np.arange(24)
    random_walk = np.cumsum(rng.normal(size=(150, 24)), axis=0)
    cluster = base_vectors[0] + rng.normal(0, 1e-5, (400, 24))
    vectors = np.vstack(
        [
            base_vectors,
            random_walk,
            cluster,
            [base_vectors[1]] * 300,
            1e100 * base_vectors[:50],
        ]
    )
    vectors = rng.permutation(vectors) @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    rows = enumerate(vectors.tolist())
    actual = run_deduplication(spark, rows, threshold=threshold, tile_bytes=tile_bytes)
    assert actual == brute_force_deduplicate(vectors, threshold)


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        *(
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, start=20)
        ),
        (1, [1.0, 0.0], 1, 1),
        (2, [4.0, 3.0], 1, 1),
        (3, [4.0, -3.0000001], 0, 3),
        (4, [-1e300, 0.0], 2, 4),
        (5, [-1e-300, -0.0], 2, 4),
        (None, [-1.0, 0.0], 2, 4),
        (6, [1.0, 0.0, 0.0], 1, 6),
        (6, [1.0, 0.0, 0.0], 1, 6),
        (None, [2.0], 0, None),
        (7, [-2.0], 0, 7),
    ]
    actual = run_deduplication(spark, [case[:2] for case in cases], threshold=0.8)
    assert actual == Counter(
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, _, degree, component_id in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_deduplication(spark, [])


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir(0.01), "embeddings", "vec_id", "embedding")
    )
    actual = Counter(
        map(tuple, embedding_duplicates(spark, sample_dir(0.01)).collect())
    )
    assert actual == brute_force_deduplicate(
        np.array([vector for _, vector in rows]), 0.9
    )
