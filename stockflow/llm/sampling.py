"""Size-limited sampling of labelled texts for training the classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    xxhash64,
)

from stockflow.llm.frames import store


def fingerprint(text: Column | str) -> Column:
    """Return a text's hash and byte size, used during sampling to avoid shuffling the text."""
    digest = xxhash64(text).alias("digest")
    size = octet_length(text).alias("size")
    return struct(digest, size).alias("fingerprint")


def _balanced_sampling_fractions(label_counts: dict, max_rows: int) -> dict:
    """Compute class-balanced sampling fractions, redistributing the unused quota of rare labels."""
    fractions = {}
    for label in sorted(label_counts, key=lambda label: (label_counts[label], label)):
        quota = min(
            label_counts[label], max_rows / (len(label_counts) - len(fractions))
        )
        fractions[label], max_rows = quota / label_counts[label], max_rows - quota
    return fractions


def sample_examples(
    texts: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[str], list]:
    """Sample up to ``max_rows`` full texts, totalling at most ``max_bytes``, with their labels.

    ``labelled`` has :func:`fingerprint` and ``label`` columns, and ``texts`` has a ``text`` column.
    Duplicates and null labels are dropped, and classes are balanced as far as their sizes allow.
    Selection and order are determined by a hash of the text, regardless of partitioning.
    """
    deduped = store(labelled.select("fingerprint", "label").dropna().distinct())
    label_counts = (
        deduped.groupBy("label").count().orderBy(desc("count"), "label").limit(max_rows)
    )
    fractions = _balanced_sampling_fractions(dict(label_counts.collect()), max_rows)
    if not fractions:
        return [], []
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("label")
    ]
    sample_key = (col("fingerprint.digest") / 2.0**64 + 0.5) / fraction
    sampled = []
    for (digest, size), label in (
        deduped.filter(sample_key <= 1).orderBy(sample_key, "label").take(max_rows)
    ):
        if size <= max_bytes:
            sampled.append((digest, label))
            max_bytes -= size

    digests = pa.table(
        {"digest": pa.array([digest for digest, _ in sampled], pa.int64())}
    )
    digests_df = broadcast(texts.sparkSession.createDataFrame(digests))
    sampled_texts = texts.select(xxhash64("text").alias("digest"), "text").join(
        digests_df, "digest", "semi"
    )
    text_by_digest = dict(sampled_texts.dropDuplicates(["digest"]).collect())
    return [text_by_digest[digest] for digest, _ in sampled], [
        label for _, label in sampled
    ]
