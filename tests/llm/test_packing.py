"""Test bin completion against exhaustive search, and packed sequences against tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm.bin_completion import best_fit, bins_used, complete_bins, lower_bound
from stockflow.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from stockflow.llm.queries import BYTE_TOKENIZER, packed_documents
from stockflow.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    make_dataframe,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def assert_all_items_packed(patterns, counts):
    packed_counts = Counter()
    for lengths, num_bins in patterns:
        assert num_bins > 0 and sum(lengths) < len(counts)
        for length in lengths:
            packed_counts[length] += num_bins
    assert packed_counts == {
        length: count for length, count in enumerate(counts) if count
    }


def optimal_bin_count(lengths, capacity):
    @cache
    def search(item_idx, loads):
        if item_idx == len(lengths):
            return len(loads)
        bins = (*loads, 0)
        options = [
            (*loads[:i], bins[i] + lengths[item_idx], *loads[i + 1 :])
            for i in range(len(bins))
        ]
        return min(
            search(item_idx + 1, tuple(sorted(o)))
            for o in options
            if max(o) <= capacity
        )

    return search(0, ())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=11))
def test_bin_completion_is_optimal_on_small_problems(lengths):
    counts = histogram(lengths, 30)
    patterns = complete_bins(counts)
    assert_all_items_packed(patterns, counts)
    assert lower_bound(counts) <= bins_used(patterns) == optimal_bin_count(lengths, 30)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    patterns = best_fit(histogram(lengths, 20))
    assert sorted(sum(p.lengths) for p in patterns for _ in range(p.bins)) == sorted(
        loads
    )


def test_bin_completion_beats_best_fit_on_billions_of_items():
    counts = histogram([5, 4, 4, 3, 2, 2], 10) * 10**9
    patterns = complete_bins(counts)
    assert_all_items_packed(patterns, counts)
    assert bins_used(patterns) == 2 * 10**9 < bins_used(best_fit(counts))


def test_zero_max_steps_falls_back_to_best_fit():
    counts = histogram([5, 4, 4, 3, 2, 2], 10)
    assert complete_bins(counts, max_steps=0) == best_fit(counts)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_idx, stop in enumerate(stops):
            start = max(stop - capacity, 0)
            yield doc_id, piece_idx, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            prev_row.length for prev_row in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_packs_edge_case_and_long_documents_without_token_loss(spark):
    rows = make_edge_case_rows(
        generate_text(random.Random(1), generate_words(500, 1), 60_000)
    )
    pieces = chunk_documents(
        make_dataframe(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        64,
        end_id=2,
    )
    packed_df = pack_pieces(pieces, 64)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected_pieces(rows, 64))
    expected = {
        seq_id: b"".join(p.ids for p in seq_pieces)
        for seq_id, seq_pieces in collect_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_packs_skewed_lengths_and_duplicate_rows_without_waste(spark):
    rows = [
        (1, length) for length in [5, 4, 4, 3, 2, 2] * 200 + [10] * 3000 + [1] * 1000
    ]
    packed_rows = pack_pieces(
        make_dataframe(spark, rows, "doc_id long, length long"), 10
    ).collect()
    assert len(collect_sequences(packed_rows, 10)) == 400 + 3000 + 100
    assert (
        {row.lane for row in packed_rows}
        == {row.rank for row in packed_rows}
        == {"extra"}
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_pieces(make_dataframe(spark, [(length,)], "length long"), 10)


def test_empty_input_returns_no_pieces(spark):
    pieces = chunk_documents(
        make_dataframe(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 64, end_id=2
    )
    assert pack_pieces(pieces, 64).collect() == []


def test_packs_sample_corpus_near_lower_bound(spark, sample_dir):
    packed_rows = packed_documents(spark, sample_dir(0.001)).collect()
    pieces = expected_pieces(
        read_sample_rows(sample_dir(0.001), "documents", "doc_id", "text"), 1024
    )
    assert {row[:5] for row in packed_rows} == {
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    }
    total_tokens = sum(row.length for row in packed_rows)
    assert len(collect_sequences(packed_rows, 1024)) <= 1.02 * total_tokens / 1024
