"""Toxicity scoring with a GRU over overlapping sliding windows of text.

Each word's input is its embedding concatenated with the mean embedding of its character trigrams.
A text's score is the maximum over its windows, so a toxic passage is not diluted by a long text.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from stockflow.llm import gru
from stockflow.llm.batching import batch_by_size, lengths_to_offsets
from stockflow.llm.frames import sanitize_text
from stockflow.llm.sampling import sample_examples, fingerprint

WINDOW, STRIDE = 64, 48

_WORD = re.compile(r"\w+")
_NOT_WORD = re.compile(r"\W|\Z")
_PASSAGE_CHARACTERS = 1 << 18
_WORDS_PER_BATCH = 1 << 18
_WORDS_PER_CALL = 1 << 13
_WINDOWS_PER_CALL = 512
_TRIGRAM_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EM_STEPS = 40

# Smoothing: count each word in this many extra clean texts to keep the scores of rare words low.
_CLEAN_PSEUDOCOUNT = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Labels apply to texts rather than windows, so each phase finds every text's highest-scoring
    window under the current weights and trains on those. ``label_noise`` is the probability that a
    clean text is labelled toxic; modelling it prevents overfitting to mislabelled texts.
    """

    embedding_size: int = 8
    hidden_size: int = 12
    min_texts_per_word: int = 2
    phases: int = 3
    steps_per_phase: int = 100
    batch_size: int = 128
    learning_rate: float = 0.02
    word_rate: float = 3.0
    trigram_rate: float = 10.0
    word_dropout: float = 0.1
    label_noise: float = 0.03
    seed: int = 0


class _Windows(NamedTuple):
    """Sliding windows. ``tokens`` indexes into ``words``; ``owner`` maps windows to passages."""

    words: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray

    @classmethod
    def over(cls, passages: Sequence[pa.Array]) -> "_Windows":
        encoded = pa.concat_arrays(passages).dictionary_encode()
        lengths = np.array([len(passage) for passage in passages])
        window_counts = -(-np.maximum(lengths - WINDOW, 0) // STRIDE) + 1
        passage_ids = np.repeat(np.arange(len(passages)), window_counts)
        offsets = (
            np.arange(len(passage_ids)) - lengths_to_offsets(window_counts)[passage_ids]
        ) * STRIDE
        bounds = lengths_to_offsets(lengths)
        starts = bounds[passage_ids] + np.minimum(
            offsets, np.maximum(lengths - WINDOW, 0)[passage_ids]
        )
        tokens = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            tokens,
            lengths,
            starts,
            bounds[passage_ids + 1],
            passage_ids,
        )

    def read(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' tokens and a mask that is false for padding, shaped (time, window)."""
        positions = self.starts[window_ids] + np.arange(WINDOW)[:, None]
        ends = self.ends[window_ids]
        return self.tokens[np.minimum(positions, ends - 1)], positions < ends


def _split_passages(text: str) -> Iterator[pa.Array]:
    """Yield lowercased words, splitting long texts into passages that overlap by one window."""
    start, words = 0, []
    while start < len(text):
        end = _NOT_WORD.search(text, start + _PASSAGE_CHARACTERS).start()
        if new_words := _WORD.findall(text[start:end].lower()):
            words = words[-WINDOW:] + new_words
            yield pa.array(words, pa.string())
        start = end


class _Spellings(NamedTuple):
    """Hashed character trigrams, one per character, and the length of each word."""

    trigrams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spellings":
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        codepoints = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32)
        hashes = (
            (codepoints[:-2] * _HASH_MULTIPLIER + codepoints[1:-1]) * _HASH_MULTIPLIER
            + codepoints[2:]
        ) * _HASH_MULTIPLIER
        trigrams = hashes[codepoints[1:-1] != ord(" ")] >> 32 - _TRIGRAM_BITS
        return cls(trigrams, pc.utf8_length(words).to_numpy())


@dataclass(frozen=True)
class ToxicityModel:
    """GRU classifier with embeddings for ``words`` (row 0 is out-of-vocabulary) and ``trigrams``."""

    vocabulary: pa.Array
    weights: gru.Weights

    def word_rows(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index in the word embedding table."""
        return (
            pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy() + 1
        )

    def embed(self, word_rows: np.ndarray, subwords: _Spellings) -> np.ndarray:
        """Concatenate each word's embedding with the mean of its trigram embeddings."""
        trigram_embeddings = self.weights["trigrams"].take(subwords.trigrams, axis=0)
        pooled = np.add.reduceat(
            trigram_embeddings, lengths_to_offsets(subwords.lengths)[:-1]
        )
        pooled /= subwords.lengths[:, None]
        return np.hstack([self.weights["words"][word_rows], pooled])

    def window_logits(self, windows: _Windows) -> np.ndarray:
        """Compute the logit for each window."""
        rows = self.word_rows(windows.words)
        words = windows.words
        batches = (
            slice(i, i + _WORDS_PER_CALL) for i in range(0, len(words), _WORDS_PER_CALL)
        )
        inputs = np.vstack(
            [self.embed(rows[batch], _Spellings.of(words[batch])) for batch in batches]
        )
        logits = []
        for start in range(0, len(windows.starts), _WINDOWS_PER_CALL):
            tokens, mask = windows.read(slice(start, start + _WINDOWS_PER_CALL))
            logits.append(
                gru.forward(self.weights, inputs.take(tokens, axis=0), mask)[0]
            )
        return np.concatenate(logits)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 for a text without words."""
        max_logits = np.full(len(texts), -np.inf)
        passages = (
            (row, passage)
            for row, text in enumerate(texts)
            for passage in _split_passages(text.as_py())
        )
        for batch in batch_by_size(
            passages, lambda item: len(item[1]), _WORDS_PER_BATCH
        ):
            rows, words = zip(*batch)
            windows = _Windows.over(words)
            np.maximum.at(
                max_logits, np.array(rows)[windows.owner], self.window_logits(windows)
            )
        return gru.sigmoid(max_logits)


def _fit_noisy_or(
    windows: _Windows, is_toxic: np.ndarray, label_noise: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency and a toxicity score in [0, 1].

    Fits a noisy-OR model by expectation maximisation, so words that account for many toxic texts
    explain away words that merely co-occur with them. The scores initialise the word embeddings.
    """
    unique_tokens = list(
        map(np.unique, np.split(windows.tokens, np.cumsum(windows.lengths)[:-1]))
    )
    word_ids = np.concatenate(unique_tokens)
    text_ids = np.repeat(
        np.arange(len(unique_tokens), dtype=np.int32), list(map(len, unique_tokens))
    )
    doc_freq = np.bincount(word_ids)
    word_ids = word_ids[is_toxic[text_ids]]
    text_ids = text_ids[is_toxic[text_ids]]
    word_probs = np.full(len(doc_freq), 1e-3)
    for _ in range(_EM_STEPS):
        text_probs = -np.expm1(
            np.bincount(text_ids, np.log1p(-word_probs)[word_ids]) - label_noise
        )
        expected_counts = (
            np.bincount(word_ids, 1 / text_probs[text_ids], len(doc_freq)) * word_probs
        )
        word_probs = expected_counts / (doc_freq + _CLEAN_PSEUDOCOUNT)
    return doc_freq, np.sqrt(word_probs)


def _train_step(
    model: ToxicityModel,
    windows: _Windows,
    window_ids: np.ndarray,
    is_toxic: np.ndarray,
    settings: TrainingConfig,
    rng: np.random.Generator,
) -> gru.Weights:
    """Update the embeddings with one SGD step on the log loss and return the GRU gradients.

    Plain SGD updates each embedding in proportion to its gradient, which keeps the embeddings of
    the many rare words near zero.
    """
    tokens, mask = windows.read(window_ids)
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    words = windows.words.take(unique_tokens)
    weights = model.weights
    rows = model.word_rows(words) * (
        rng.random(len(unique_tokens)) >= settings.word_dropout
    )
    subwords = _Spellings.of(words)
    inputs = model.embed(rows, subwords)
    logits, trace = gru.forward(weights, inputs[inverse], mask, training=True)
    targets = is_toxic * gru.sigmoid(logits - math.log(settings.label_noise))
    gradients, d_tokens = gru.backward(
        weights, trace, (gru.sigmoid(logits) - targets) / len(is_toxic)
    )

    d_inputs = np.zeros_like(inputs)
    np.add.at(d_inputs, inverse, d_tokens)
    d_words, d_pooled = np.hsplit(d_inputs, 2)
    d_pooled /= subwords.lengths[:, None]
    d_trigrams = np.repeat(d_pooled, subwords.lengths, axis=0)
    np.subtract.at(weights["words"], rows, settings.word_rate * d_words)
    np.subtract.at(
        weights["trigrams"], subwords.trigrams, settings.trigram_rate * d_trigrams
    )
    return gradients


def train(
    texts: Sequence[str], labels: Sequence[bool], settings: TrainingConfig
) -> ToxicityModel:
    """Train a model on labelled texts. If either class is missing, it scores every text 0."""
    rng = np.random.default_rng(settings.seed)
    dim = settings.embedding_size
    weights = gru.init_weights(2 * dim, settings.hidden_size, rng)
    weights["words"] = np.zeros((1, dim), np.float32)
    weights["trigrams"] = np.zeros((1 << _TRIGRAM_BITS, dim), np.float32)
    passages = [pa.array(_WORD.findall(text.lower()), pa.string()) for text in texts]
    is_toxic = np.array(
        [label for label, words in zip(labels, passages) if len(words)], bool
    )
    if is_toxic.all() or not is_toxic.any():
        weights["intercept"] -= np.inf
        return ToxicityModel(pa.array([], pa.string()), weights)

    windows = _Windows.over([words for words in passages if len(words)])
    passages.clear()
    pa.default_memory_pool().release_unused()
    doc_freq, word_scores = _fit_noisy_or(windows, is_toxic, settings.label_noise)
    in_vocab = doc_freq >= settings.min_texts_per_word
    direction = rng.choice([-1, 1], dim)
    weights["words"] = np.outer([0, *word_scores[in_vocab]], direction).astype(
        np.float32
    )
    model = ToxicityModel(windows.words.filter(in_vocab), weights)
    optimiser = gru.Adam(weights)

    spans = zip(windows.starts, np.minimum(windows.starts + WINDOW, windows.ends))
    window_scores = np.array(
        [word_scores[windows.tokens[start:end]].sum() for start, end in spans]
    )
    last_windows = np.cumsum(np.bincount(windows.owner)) - 1
    clean_windows = np.flatnonzero(~is_toxic[windows.owner])
    for phase in range(settings.phases):
        window_scores = model.window_logits(windows) if phase else window_scores
        top_windows = np.lexsort((window_scores, windows.owner))[last_windows]
        pools = (
            top_windows[is_toxic],
            top_windows[~is_toxic],
            top_windows[~is_toxic],
            clean_windows,
        )
        for _ in range(settings.steps_per_phase):
            samples = [
                rng.choice(pool, settings.batch_size // len(pools)) for pool in pools
            ]
            window_ids = np.concatenate(samples)
            batch_labels = is_toxic[windows.owner[window_ids]]
            gradients = _train_step(
                model, windows, window_ids, batch_labels, settings, rng
            )
            optimiser.step(gradients, settings.learning_rate / 2**phase)
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 8000,
    max_example_bytes: int = 24 << 20,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by id to ``labels`` (1 for toxic, 0 for clean).

    Training uses at most ``max_examples`` distinct full texts, totalling at most
    ``max_example_bytes``. Null ids and null labels are ignored, and an id with conflicting labels
    is treated as toxic. If either class is missing, the model scores every text 0.
    """
    doc_labels = labels.groupBy(col(doc_id).alias("id")).agg(
        (F.max(label) > 0).alias("label")
    )
    texts = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    labelled = texts.select("id", fingerprint("text")).join(doc_labels, "id")
    return train(
        *sample_examples(texts, labelled, max_examples, max_example_bytes), settings
    )


def _toxicity_column(model: ToxicityModel, text: str) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(sanitize_text(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with each full text's toxicity in [0, 1]. No shuffle is required.

    A text that is null, empty or has no words scores 0, and identical texts get the same score.
    All rows and columns are preserved; an existing ``score`` column is replaced.
    """
    return docs.withColumn("score", _toxicity_column(model, text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.filter(_toxicity_column(model, text) < threshold)
