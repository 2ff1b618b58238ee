"""Test language identification on synthetic languages and held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import language
from stockflow.llm.language import (
    FtrlConfig,
    fit_language_model,
    fit_temperature,
    identify_languages,
    filter_by_language,
)
from stockflow.llm.queries import document_languages
from stockflow.llm.sampling import sample_examples, fingerprint
from tests.llm.corpus import (
    make_dataframe,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

SCHEMA = "doc_id long, text string, lang string"
LETTERS = {"aa": "aeioubcdfg", "bb": "aeiouklmnp", "cc": "аеиоубвгдж"}
WORDS = {lang: generate_words(500, 8, letters) for lang, letters in LETTERS.items()}


def make_corpus(seed, langs):
    rng = random.Random(seed)
    texts = [generate_text(rng, WORDS[lang], rng.randint(8, 80)) for lang in langs]
    return list(zip(range(len(texts)), texts, langs))


@pytest.fixture(scope="module")
def docs(spark):
    invalid_rows = [(0, None, "aa"), (0, "123", "dd"), (None, "no language", None)]
    return make_dataframe(
        spark,
        make_corpus(1, ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 6) + invalid_rows,
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, max_examples=100)


def test_classifies_unseen_texts_including_rare_language(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = identify_languages(
        make_dataframe(spark, make_corpus(2, [*LETTERS] * 30), SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        make_dataframe(spark, make_edge_case_rows()), model
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in LETTERS) == (row.score > 0) == has_letter
        assert has_letter or row.lang_pred == "und"


def test_long_text_is_scored_without_truncation(model, monkeypatch):
    text = f"{WORDS['aa'][0]} " * 50_000 + generate_text(
        random.Random(3), WORDS["bb"], 100_000
    )
    chunked_logits = model.logits(text)
    assert model.predict(text)[0] == "bb"
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 2 * len(text))
    np.testing.assert_array_equal(model.logits(text), chunked_logits)


def test_filters_by_predicted_language_regardless_of_label(spark, model):
    rows = [(doc_id, text, None) for doc_id, text, _ in make_corpus(4, LETTERS)]
    docs = make_dataframe(spark, [*rows, (3, "42", "aa"), (4, None, "aa")], SCHEMA)
    assert filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["bb"]).collect()
    ] == [1]


def test_higher_l1_penalty_increases_sparsity(docs, model):
    sparse_model = fit_language_model(
        docs, max_examples=100, settings=FtrlConfig(l1=0.5)
    )
    assert (
        1 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_dataframe(spark, [], SCHEMA)
    docs = make_dataframe(spark, [(1, "words"), (2, "42")])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(f"text {n:04}", "rare" if n < 10 else "common") for n in range(2000)]
    examples_df = spark.createDataFrame(
        rows + rows[:1] * 1000, "text string, label string"
    )

    def sample(df, max_bytes):
        return sample_examples(
            df, df.select(fingerprint("text"), "label"), 100, max_bytes
        )

    texts, labels = sample(examples_df, 10**6)
    assert 70 < len(set(texts)) == len(texts) <= 100 and labels.count("rare") == 10
    assert sample(examples_df.repartition(7), 90) == (texts[:10], labels[:10])


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir(0.01), "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir(0.01)).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
