"""Tests for GRU gradients and toxicity scores on synthetic and held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import gru
from stockflow.llm.queries import document_toxicity
from stockflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    make_dataframe,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

# Synthetic data: nonsense words used as placeholders for insults.
INSULTS = ["zurgot", "zurgwit", "xystrux", "wuzzy"]
WORDS = generate_words(800, 9)
LABEL_SCHEMA = "doc_id long, toxic int"


def with_insults(rng, text):
    words = text.split()
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_corpus(seed, size):
    rng = random.Random(seed)
    texts = (generate_text(rng, WORDS, rng.randint(5, 200)) for _ in range(size))
    return [
        (n, text if n % 4 else with_insults(rng, text)) for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_corpus(1, 400)
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
    ]
    docs_df = make_dataframe(spark, [*rows, rows[0], (500, None), (None, "no id")])
    config = TrainingConfig(phases=2, steps_per_phase=50)
    return fit_toxicity_model(
        docs_df, make_dataframe(spark, labels, LABEL_SCHEMA), settings=config
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: w + rng.normal(0, 0.2, w.shape) for name, w in initial_weights.items()
    }
    return weights, rng.normal(size=(5, 3, 3)), np.arange(5)[:, None] < [5, 3, 1]


def test_gradients_match_finite_differences(network):
    weights, inputs, mask = network
    d_logits = np.array([1.0, -2.0, 0.5])
    logits, cache = gru.forward(weights, inputs, mask, training=True)
    gradients, d_inputs = gru.backward(weights, cache, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                (gru.forward(weights, inputs, mask)[0] - logits) @ d_logits / 1e-6
            )
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_logits_ignore_padding_but_depend_on_word_order(network):
    weights, inputs, mask = network
    logits = gru.forward(weights, inputs, mask)[0]
    assert gru.forward(weights, inputs[:3], mask[:3])[0][1] == pytest.approx(logits[1])
    assert gru.forward(weights, inputs[::-1], mask)[0][0] != pytest.approx(logits[0])


def test_drops_only_toxic_documents_from_unseen_corpus(spark, model):
    docs_df = make_dataframe(spark, make_corpus(2, 200))
    assert (
        drop_toxic(docs_df, model).collect()
        == docs_df.filter("doc_id % 4 > 0").collect()
    )


def test_detects_toxic_passage_at_any_position_in_long_text(model):
    words = generate_text(random.Random(3), WORDS, 100_000).split()
    texts = [
        [*words[:pos], *INSULTS, *words[pos:]] for pos in (0, 62, 50_000, len(words))
    ]
    clean_score, *toxic_scores = model.scores(pa.array(map(" ".join, [words, *texts])))
    assert clean_score < 0.5 < min(toxic_scores)


def test_scores_all_edge_case_rows(spark, model):
    rows = score_toxicity(make_dataframe(spark, make_edge_case_rows()), model).collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_dataframe(spark, make_corpus(4, 8))
    model = fit_toxicity_model(docs_df, make_dataframe(spark, labels, LABEL_SCHEMA))
    assert {row.score for row in score_toxicity(docs_df, model).collect()} == {0}
    assert score_toxicity(make_dataframe(spark, []), model).collect() == []


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir(0.1), "labels", "doc_id", "toxic"))
    rows = document_toxicity(spark, sample_dir(0.1)).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 40 * confusion_matrix[0, 1]
