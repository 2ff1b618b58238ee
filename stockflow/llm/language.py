"""Language identification: sparse multinomial regression on TF-IDF character n-grams.

Document frequencies and predictions are computed on the executors over the full dataset. The
weights are fitted on a bounded sample with FTRL-Proximal (McMahan et al., 2013), and the
probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stockflow.llm.frames import sanitize_text
from stockflow.llm.sampling import sample_examples, fingerprint

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHARACTERS_PER_STEP = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)

# Every Nth example of each language is held out from training and used for calibration.
_CALIBRATION_INTERVAL = 5
_EXCERPT_CHARACTERS = 40


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: the learning rate schedule and elastic-net penalties."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2


class _SparseFeatures(NamedTuple):
    buckets: np.ndarray
    values: np.ndarray


def _ngram_buckets(text: str, num_starts: int) -> np.ndarray:
    """Return the hash bucket of each n-gram starting in the first ``num_starts`` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes, buckets = np.zeros_like(code_points), []
    for shift in range(_MAX_NGRAM_LENGTH):
        last_chars = code_points[shift:]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        buckets.append(hashes[:num_starts] >> 32 - _BUCKET_BITS)
    return np.concatenate(buckets)


def _ngram_counts(text: str) -> _SparseFeatures:
    normalised = (
        f" {text.lower()} ".encode().translate(_ASCII_NON_LETTERS_TO_SPACE).decode()
    )
    step = _CHARACTERS_PER_STEP
    if len(normalised) <= step:
        return _SparseFeatures(
            *np.unique(_ngram_buckets(normalised, step), return_counts=True)
        )
    chunks = (
        normalised[i : i + step + _MAX_NGRAM_LENGTH]
        for i in range(0, len(normalised), step)
    )
    counts = sum(
        np.bincount(_ngram_buckets(chunk, step), minlength=_NUM_BUCKETS)
        for chunk in chunks
    )
    return _SparseFeatures(np.flatnonzero(counts), counts[counts > 0])


def _tf_idf(text: str, idf: np.ndarray) -> _SparseFeatures:
    buckets, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return _SparseFeatures(buckets, values / np.linalg.norm(values))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. Buckets with all-zero weights share row 0 of ``weights``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        buckets, values = _tf_idf(text, self.idf)
        return (values @ self.weights[self.weight_rows[buckets]]).astype(np.float64)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not (self.languages and _has_letter(text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per bucket. An extra bucket holds the total document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_counts[_NUM_BUCKETS] += batch.num_rows
            for text in batch["text"]:
                doc_counts[_ngram_counts(text.as_py()).buckets] += 1
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch({"bucket": seen, "documents": doc_counts[seen]})

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "bucket long, documents long"
    )
    buckets, totals = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    doc_counts = np.zeros(_NUM_BUCKETS + 1)
    doc_counts[buckets.to_numpy()] = totals.to_numpy()
    return (
        1 + np.log((1 + doc_counts[_NUM_BUCKETS]) / (1 + doc_counts[:_NUM_BUCKETS]))
    ).astype(np.float32)


def _fit_ftrl(
    examples: Sequence[tuple[str, int]],
    idf: np.ndarray,
    num_classes: int,
    settings: FtrlConfig,
) -> np.ndarray:
    """Fit a weight per bucket and class with FTRL. The L1 penalty leaves most at exactly 0."""
    z_accum, n_accum = np.zeros((2, _NUM_BUCKETS, num_classes), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -thresholded / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for text, label in examples:
            buckets, values = _tf_idf(text, idf)
            z, n = z_accum[buckets], n_accum[buckets]
            weights = compute_weights(z, n)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / settings.alpha
            z_accum[buckets], n_accum[buckets] = z + gradient - sigma * weights, new_n
    return compute_weights(z_accum, n_accum)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Find the temperature that minimises log loss on held-out ``logits``.

    Labels are smoothed with one pseudo-observation to avoid overconfidence on an error-free sample.
    """
    num_rows, num_classes = logits.shape
    targets = (num_rows * np.eye(num_classes)[list(labels)] + 1 / num_classes) / (
        num_rows + 1
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def _augment_with_excerpts(
    examples: Sequence[tuple[str, int]],
) -> list[tuple[str, int]]:
    """Return each example plus a short random excerpt, to improve accuracy on short texts."""
    rng, augmented = np.random.default_rng(0), []
    for text, label in examples:
        start = rng.integers(len(text))
        excerpt = " ".join(text[start : start + _EXCERPT_CHARACTERS].split()[1:-1])
        augmented += [
            (variant, label) for variant in (text, excerpt) if _has_letter(variant)
        ]
    return augmented


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = 8000,
    max_example_bytes: int = 32 << 20,
    settings: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on ``docs``.

    Document frequencies are computed over all labelled texts. The weights are fitted on at most
    ``max_examples`` distinct texts, totalling at most ``max_example_bytes``. Rows with a null label
    or no letters are excluded from training; if none remain, the model has no languages.
    """
    texts = docs.select(
        sanitize_text(text).alias("text"), col(lang).alias("label")
    ).dropna()
    idf = _inverse_document_frequencies(texts)
    labelled = texts.select(fingerprint("text"), "label")
    sampled = zip(*sample_examples(texts, labelled, max_examples, max_example_bytes))
    examples = [
        (doc_text, label) for doc_text, label in sampled if _has_letter(doc_text)
    ]
    languages = tuple(sorted({label for _, label in examples}))

    training = []
    calibration = []
    label_counts = dict.fromkeys(languages, 0)
    for doc_text, label in examples:
        label_counts[label] += 1
        split = training if label_counts[label] % _CALIBRATION_INTERVAL else calibration
        split.append((doc_text, languages.index(label)))

    dense_weights = _fit_ftrl(
        _augment_with_excerpts(training), idf, len(languages), settings
    )
    nonzero = dense_weights.any(axis=1)
    weights = np.vstack([np.zeros_like(dense_weights[:1]), dense_weights[nonzero]])
    model = LanguageModel(
        languages, idf, np.cumsum(nonzero, dtype=np.int32) * nonzero, weights
    )
    if not calibration:
        return model
    calibration_texts, labels = zip(*_augment_with_excerpts(calibration))
    logits = np.array([model.logits(doc_text) for doc_text in calibration_texts])
    return replace(model, temperature=fit_temperature(logits, labels))


def _prediction_column(model: LanguageModel, text: str) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [model.predict(doc_text.as_py()) for doc_text in texts], result_type
        )

    return predict_language(sanitize_text(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its calibrated probability, ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Very long texts are processed in chunks without truncation, and ties are broken
    alphabetically. All rows are preserved, including duplicates, and empty input is supported.
    Existing ``lang_pred`` and ``score`` columns are replaced; other columns are unchanged.
    """
    prediction = _prediction_column(model, text)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Null texts and texts without letters
    are dropped. If the model has no languages, all other rows are kept. Columns are unchanged, and
    duplicate rows get the same result.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    prediction = _prediction_column(model, text)
    accepted = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.filter(
        prediction.lang_pred.isin(accepted) & (prediction.score >= min_score)
    )
