"""Test MinHash deduplication against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stockflow.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from stockflow.llm.odd_sketch import Sketcher
from stockflow.llm.queries import document_duplicates
from tests.llm.corpus import (
    split_on_ascii_whitespace,
    make_dataframe,
    label_connected_components,
    generate_words,
    make_edge_case_rows,
    read_sample_rows,
)

WORDS = generate_words(5000, 10)


def brute_force_deduplicate(rows, shingle_size):
    def get_shingles(text):
        words = split_on_ascii_whitespace((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        return {tuple(words[i : i + shingle_size]) for i in starts}

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [get_shingles(text) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = [
        rows[root][0] for root in label_connected_components(len(rows), edges)
    ]
    return Counter(
        (doc_id, len(s), component_id, doc_id == component_id)
        for (doc_id, _), s, component_id in zip(rows, shingle_sets, component_ids)
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return words


@pytest.mark.parametrize("tile_weight", [8, 256])
def test_matches_brute_force_on_skewed_groups_chains_and_near_misses(
    spark, tile_weight
):
    rng = random.Random(11)
    base_words, chain_words, prefix = (rng.sample(WORDS, 60) for _ in range(3))
    texts = [base_words] * 150 + [
        apply_random_edits(rng, base_words, rng.randint(1, 5)) for _ in range(200)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 3) for _ in range(60)]
    texts += [prefix + rng.sample(WORDS, rng.randint(4, 14)) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    actual_df = find_near_duplicates(
        make_dataframe(spark, rows), Sketcher(2), tile_weight=tile_weight
    )
    assert Counter(map(tuple, actual_df.collect())) == brute_force_deduplicate(rows, 2)


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    rng = random.Random(12)
    long_text = rng.choices(WORDS, k=100_000)
    at_threshold = rng.sample(WORDS, 104)
    below_threshold = rng.sample(WORDS, 104)
    texts = [long_text, apply_random_edits(rng, long_text, 500), long_text[:50_000]]
    texts += [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]]
    rows = make_edge_case_rows(
        *map(" ".join, texts), "", " A\n", "É", "é", "two words", "TWO\twords"
    )
    actual_df = find_near_duplicates(make_dataframe(spark, rows))
    assert Counter(map(tuple, actual_df.collect())) == brute_force_deduplicate(rows, 5)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = " ".join(WORDS[:100])
    other_text = " ".join(WORDS[100:200])
    rows = [
        (2, text),
        (1, text + " x"),
        (1, text + " y"),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    docs = make_dataframe(
        spark, [*rows, (None, "alone"), (6, None), (7, None), (7, None), (8, "")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 5, None, 6, 7, 8]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_dataframe(spark, [])).collect() == []


@pytest.mark.parametrize("shared, deviation", [(200, 0), (190, 0.017), (160, 0.03)])
def test_sketch_variance_decreases_with_similarity(shared, deviation):
    rng = random.Random(shared)
    sketcher = Sketcher(shingle_words=1)
    estimates = []
    for _ in range(300):
        words = rng.sample(WORDS, 200)
        left, right = (
            sketcher.summarise(" ".join(w).encode()) for w in (words, words[:shared])
        )
        assert (left[1] == right[1]).any()
        estimates.append(sketcher.estimates([left[2], right[2]])[0, 1])
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.005)
    assert (
        np.std(estimates) <= deviation
        and min(estimates) > sketcher.least_estimate > 0.6
    )


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir(0.001), "documents", "doc_id", "text")
    actual = document_duplicates(spark, sample_dir(0.001)).collect()
    assert Counter(map(tuple, actual)) == brute_force_deduplicate(rows, 2)
