"""Test quality metrics against a Python reference, and filtering against known low-quality text."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import quality
from stockflow.llm.quality import fit_reference_distributions, evaluate_quality
from stockflow.llm.queries import document_quality
from tests.llm.corpus import (
    split_on_ascii_whitespace,
    make_dataframe,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

SCHEMA = "doc_id long, text string, lang string"
WORDS = {"aa": generate_words(2000, 5), "bb": generate_words(2000, 6, "qrstuvwxyzéñ")}


def expected_quality_metrics(text):
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def character_class(character):
    if character in " \t\n\x0b\x0c\r":
        return "blank"
    if character in "#*$%&|<>":
        return "symbol"
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return "capital"
    return {"L": "letter", "M": "letter", "P": "punctuation", "N": "digit"}.get(
        category[0]
    )


def distance(p_counts, q_counts):
    p, q = (
        np.array([c[key] for key in p_counts | q_counts]) / c.total()
        for c in (p_counts, q_counts)
    )
    kl_divergences = (
        np.sum(x[x > 0] * np.log2(2 * x[x > 0] / (p + q)[x > 0])) for x in (p, q)
    )
    return np.sqrt(sum(kl_divergences) / 2)


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(5)
    langs = ["aa", "bb"] * 60
    texts = [generate_text(rng, WORDS[lang], rng.randint(10, 400)) for lang in langs]
    return list(zip(range(len(texts)), texts, langs))


@pytest.fixture(scope="module")
def references(spark, clean):
    return fit_reference_distributions(
        make_dataframe(spark, [*clean, (0, "too little", "cc"), (0, "x", None)], SCHEMA)
    )


def test_computes_metrics_for_edge_case_repetitive_and_long_texts(spark, references):
    rng = random.Random(6)
    fragments = ["a", "a", "b", "A", "#", " ", " ", " ", "\n", "\r\n", "\t"]
    noisy_texts = [
        "".join(rng.choices(fragments, k=rng.randint(5, 300))) for _ in range(400)
    ]
    texts = [
        "a a a a a",
        "a a a a a a",
        "echo " * 100_000,
        generate_text(rng, WORDS["aa"], 100_000),
    ]
    rows = [
        (*row, rng.choice(["aa", None]))
        for row in make_edge_case_rows(*texts, *noisy_texts)
    ]
    results = evaluate_quality(
        make_dataframe(spark, rows, SCHEMA), references
    ).collect()
    actual = Counter((*row[:6], row.base_failed) for row in results)
    assert actual == Counter(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_jensen_shannon_distances_match_python_implementation(spark, clean, references):
    corpus = [text for _, text, lang in clean if lang == "bb"]
    text = f"{corpus[3].title()} 12, € #É\n世 {corpus[4]}"
    row = evaluate_quality(
        make_dataframe(spark, [(1, text, "bb")], SCHEMA), references
    ).first()
    class_counts = (
        Counter(map(character_class, chars)) for chars in (text, "".join(corpus))
    )
    assert row.character_distance == pytest.approx(distance(*class_counts))

    corpus_words = split_on_ascii_whitespace(" ".join(corpus))
    top_words = dict(Counter(sorted(corpus_words)).most_common(16))
    word_lists = (split_on_ascii_whitespace(text.lower()), corpus_words)
    histograms = (
        Counter(word if word in top_words else None for word in words)
        for words in word_lists
    )
    assert row.word_distance == pytest.approx(distance(*histograms))


@pytest.mark.parametrize("limit", [0, 1000])
def test_rejects_low_quality_texts_and_keeps_clean_or_exempt_texts(
    spark, clean, references, monkeypatch, limit
):
    monkeypatch.setattr(quality, "_BROADCAST_WORDS", limit)
    # Synthetic test data: deliberately corrupted versions of one clean text.
    text = generate_text(random.Random(7), WORDS["aa"], 300)
    numbers = " ".join(map(str, range(300)))
    cases = [
        (text.upper(), "aa", False),
        (text.replace(" ", "### "), "aa", False),
        (" ".join(WORDS["aa"][100:400]), "aa", False),
        (text, "bb", False),
        (numbers, "aa", False),
        (numbers[:40], "aa", True),
        (numbers, "cc", True),
        (numbers, None, True),
        *((doc_text, lang, True) for _, doc_text, lang in clean),
    ]
    docs = make_dataframe(
        spark,
        [(doc_id, doc_text, lang) for doc_id, (doc_text, lang, _) in enumerate(cases)],
        SCHEMA,
    )
    results = sorted(
        evaluate_quality(docs, references).select("doc_id", "kept").collect()
    )
    assert [row.kept for row in results] == [should_keep for *_, should_keep in cases]


def test_empty_input_returns_no_rows(spark):
    docs = make_dataframe(spark, [], SCHEMA)
    assert evaluate_quality(docs, fit_reference_distributions(docs)).collect() == []


def test_quality_filter_agrees_with_sample_corpus_labels(spark, sample_dir):
    result = document_quality(spark, sample_dir(0.01))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning" not in plan
    rows = {row.doc_id: row for row in result.collect()}
    texts = read_sample_rows(sample_dir(0.01), "documents", "doc_id", "text")
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: expected_quality_metrics(text) for doc_id, text in texts
    }
    labels = read_sample_rows(sample_dir(0.01), "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, rows[doc_id].kept)
        for doc_id, label in labels
        if rows[doc_id].n_words >= 10
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
