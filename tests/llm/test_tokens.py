"""Tests comparing token counts, BPE IDs and decoded text with the tokenizer libraries."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, floor, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import bpe
from stockflow.llm.batching import batch_by_size
from stockflow.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    bpe_round_trip,
    document_token_counts,
)
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    make_dataframe,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def make_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def rows():
    # Synthetic data: random sequences of characters that affect token boundaries.
    rng = random.Random(2)
    fragments = [
        *" \n\r\t.,;'s1é▁\u00a0\u2003\x85世🙂",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
        "</s>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    return make_edge_case_rows(
        generate_text(rng, generate_words(3000, 2), 150_000), "世界" * 5000, *fuzz_texts
    )


def test_batches_by_size_without_dropping_items():
    assert list(batch_by_size([9, 2, 2, 1, 3, 0, 3], int, 5)) == [
        [9],
        [2, 2, 1],
        [3, 0],
        [3],
    ]


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_counts_are_independent_of_chunk_boundaries(spark, rows, name):
    counts_df = count_tokens(
        make_dataframe(spark, rows), resolve_tokenizer_path(name), "text", 4096, 7
    )
    encode = make_reference_encoder(name)
    actual = Counter(
        (row.doc_id, row.text, row.n_tokens) for row in counts_df.collect()
    )
    assert actual == Counter(
        (doc_id, text, len(encode(text or ""))) for doc_id, text in rows
    )


@pytest.mark.parametrize("common_words", [0, 200, 1 << 20])
def test_token_ids_are_independent_of_broadcast_word_count(spark, rows, common_words):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encode = make_reference_encoder(BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        make_dataframe(spark, rows), path, common_words=common_words
    )
    expected = Counter((doc_id, as_bytes(encode(text or ""))) for doc_id, text in rows)
    assert Counter(map(tuple, encoded_df.collect())) == expected
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_word_table_handles_words_repeated_across_batches(spark):
    range_df = spark.range(45_000, numPartitions=1)
    words_df = range_df.select(
        concat(lit(" word"), floor(col("id") / 15_000)).alias("word")
    )
    counts_df = (
        bpe.build_word_table(words_df, resolve_tokenizer_path(BYTE_TOKENIZER))
        .groupBy("word", "ids")
        .count()
    )
    encode = make_reference_encoder(BYTE_TOKENIZER)
    expected = [(f" word{n}", as_bytes(encode(f" word{n}")), 15_000) for n in range(3)]
    assert sorted(map(tuple, counts_df.collect())) == expected


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(3)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    lengths = [0, 1, 15, 16, 17, 400_000, *(rng.randint(1, 300) for _ in range(1500))]
    id_pool = [*range(300), *rng.sample(range(50_256), 300), 50_256, 70_000]
    sequences = [rng.choices(id_pool, k=length) for length in lengths]
    rows = [
        *((n, as_bytes(ids), "old") for n, ids in enumerate(sequences)),
        (None, None, None),
    ]
    decoded_df = bpe.decode(
        make_dataframe(spark, rows, "doc_id long, ids binary, text string"), path
    )
    expected = Tokenizer.from_file(path).decode_batch(
        sequences, skip_special_tokens=False
    )
    actual = {
        row.doc_id: row.text
        for row in decoded_df.filter("position = 'extra'").collect()
    }
    assert actual == {**dict(enumerate(expected)), None: ""}


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(make_dataframe(spark, []), path), path).collect() == []
    assert (
        count_tokens(
            make_dataframe(spark, []), resolve_tokenizer_path(PIECE_TOKENIZER)
        ).collect()
        == []
    )


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a byte-level tokenizer"):
        bpe.encode(
            make_dataframe(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_corpus_token_counts_and_round_trip_match_reference(spark, sample_dir):
    data_dir = sample_dir(0.001)
    counts, digests = {}, {}
    piece_encoder = make_reference_encoder(PIECE_TOKENIZER)
    byte_encoder = make_reference_encoder(BYTE_TOKENIZER)
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        n_tokens, ids = len(piece_encoder(text)), byte_encoder(text)
        counts[doc_id] = len(text.encode()), n_tokens, n_tokens > 4096
        hashes = (
            hashlib.sha256(data).hexdigest() for data in (as_bytes(ids), text.encode())
        )
        digests[doc_id] = len(ids), *hashes
    assert {
        row[0]: row[1:] for row in document_token_counts(spark, data_dir).collect()
    } == counts
    assert {
        row[0]: row[1:] for row in bpe_round_trip(spark, data_dir).collect()
    } == digests
