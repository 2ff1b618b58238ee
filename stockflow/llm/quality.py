"""Text quality filters in pure Spark SQL, based on repetition and per-language distributions."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    broadcast,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    desc,
    encode,
    explode,
    find_in_set,
    get,
    inline_outer,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from stockflow.functions.binding import bind
from stockflow.llm.frames import store, sanitize_text
from stockflow.operators.skew import salted_join

# Character histogram classes. Characters that match no pattern go into one extra class.
_CLASS_PATTERNS = {
    "blanks": r"\s",
    "small or caseless letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "symbols": "#*$%&|<>",
    "capitals": r"\p{Lu}\p{Lt}",
    "punctuation": r"\p{P}",
    "digits": r"\p{N}",
}
_NUM_CLASSES = len(_CLASS_PATTERNS) + 1
_BLANKS, _LETTERS, _SYMBOLS = range(3)
_WINDOW_WORDS = 5

# Together with the number of common words per language, these cap the broadcast size.
_MAX_COMMON_WORD_BYTES = 24
_BROADCAST_WORDS = 100_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document. Distances are Jensen-Shannon distances in [0, 1].

    A histogram is only compared once the text reaches the minimum length. To allow for sampling
    noise, ``chance_factor`` times the expected divergence of a sample from the reference
    distribution is added to each squared distance threshold.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    max_character_distance: float = 0.28
    max_word_distance: float = 0.23
    min_characters_to_compare: int = 50
    min_words_to_compare: int = 40
    chance_factor: float = 1.5


def _words(text: Column | str) -> Column:
    return array_remove(split(text, r"\s+"), "")


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _count_classes_sequentially(text: Column, patterns: tuple[str, ...]) -> Column:
    """Count code points per class, then unmatched ones, removing matches to shorten later scans."""
    if not patterns:
        return array(length(text))
    return bind(
        regexp_replace(text, f"[{patterns[0]}]+", ""),
        lambda rest: concat(
            array(length(text) - length(rest)),
            _count_classes_sequentially(rest, patterns[1:]),
        ),
    )


def _class_counts(text: Column) -> Column:
    """Build the character histogram, with a fast path for spaces and a-z (most of a typical text)."""

    def build_histogram(counts: Column) -> Column:
        spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        fast_path_count = counts[0]
        rest = F.slice(counts, 2, _NUM_CLASSES)
        leading = array(
            rest[_BLANKS] + spaces, rest[_LETTERS] + fast_path_count - spaces
        )
        return concat(leading, F.slice(rest, _SYMBOLS + 1, _NUM_CLASSES))

    return bind(
        _count_classes_sequentially(text, ("a-z ", *_CLASS_PATTERNS.values())),
        build_histogram,
    )


def _common_word_counts(words: Column, vocab: Column) -> Column:
    """Return the count of each word in ``vocab``, followed by the count of all other words."""

    def count_hits(hits: Column) -> Column:
        counts = transform(
            vocab, lambda _, i: size(hits) - size(array_remove(hits, i + 1))
        )
        return array_append(counts, size(words) - size(hits))

    def lookup_indices(vocab_csv: Column, max_length: Column) -> Column:
        candidates = F.filter(words, lambda word: length(word) <= max_length)
        return transform(candidates, lambda word: find_in_set(lower(word), vocab_csv))

    vocab_csv = array_join(vocab, ",")
    max_length = array_max(transform(vocab, length))
    indices = zip_with(array(vocab_csv), array(max_length), lookup_indices)[0]
    return bind(array_remove(indices, 0), count_hits)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep values whose ``key`` is duplicated. Sorting the values must also sort them by key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind(sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each word is hashed to one byte, and each n-gram is packed into a long with its hash in the
    high bits and its start position in the low bits. Sorting these cheaply finds the few candidate
    duplicates, which are then compared as text to rule out hash collisions.
    """

    def pack_ngrams(word_hashes: Column) -> Column:
        def pack_ngram(start: Column) -> Column:
            return shiftleft(
                crc32(substring(word_hashes, start, _WINDOW_WORDS)), 32
            ).bitwiseOR(start)

        return transform(sequence(lit(1), size(words) - _WINDOW_WORDS + 1), pack_ngram)

    def unpack_ngram(packed_ngram: Column) -> Column:
        start = packed_ngram.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(_WINDOW_WORDS))))

    word_hashes = concat_ws("", transform(words, lambda word: char(crc32(word))))
    packed = bind(encode(word_hashes, "ISO-8859-1"), pack_ngrams)
    candidates = transform(
        _filter_to_duplicate_keys(packed, lambda x: shiftright(x, 32)), unpack_ngram
    )
    starts = sort_array(
        _filter_to_duplicate_keys(candidates, lambda ngram: ngram.text)["start"]
    )
    return when(
        size(words) > _WINDOW_WORDS, bind(starts, count_covered_words)
    ).otherwise(0)


def jensen_shannon_distance(counts: Column, ref_probs: Column) -> Column:
    """Return the base-2 distance between a histogram and a distribution, or null without counts."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def distance(observed: Column) -> Column:
        terms = zip_with(
            observed, ref_probs, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
        )
        return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)))

    return bind(
        counts, lambda arr: when(_array_sum(arr) > 0, distance(_normalize_counts(arr)))
    )


def _normalize_counts(counts: Column) -> Column:
    return bind(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def fit_reference_distributions(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 16,
    min_words: int = 2000,
) -> DataFrame:
    """Compute ``class_shares``, ``common`` words and ``word_shares`` for each language.

    Common words are lowercased and contain no commas; the last share covers all other words.
    Texts with a null language are excluded, as are languages with fewer than ``min_words`` words,
    too few for a reliable estimate. Texts are not deduplicated, so if a corpus is dominated by
    duplicates or junk, fit the references on a cleaner one.
    """
    texts = docs.select(
        col(lang).alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    class_counts = array(*(F.sum(col("counts")[i]) for i in range(_NUM_CLASSES)))
    char_histograms = (
        texts.select("lang", _class_counts(col("text")).alias("counts"))
        .groupBy("lang")
        .agg(class_counts.alias("class_counts"))
    )
    word = col("word")
    is_eligible = (octet_length(word) <= _MAX_COMMON_WORD_BYTES) & ~word.contains(",")
    word_counts = (
        texts.select("lang", explode(split(lower("text"), r"\s+")).alias("word"))
        .filter(word != "")
        .groupBy("lang", when(is_eligible, word).alias("word"))
        .count()
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    rank_window = Window.partitionBy("lang").orderBy(word.isNull(), desc("count"), word)
    entry = when(word.isNotNull(), struct("rank", "word", "count"))
    top_words = (
        word_counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(entry)).alias("top"))
    )
    counts = col("top")["count"]
    references = char_histograms.join(top_words, "lang").join(totals, "lang")
    return store(
        references.filter(col("n_words") >= min_words).select(
            "lang",
            _normalize_counts(col("class_counts")).alias("class_shares"),
            col("top.word").alias("common"),
            _normalize_counts(
                array_append(counts, col("n_words") - _array_sum(counts))
            ).alias("word_shares"),
        )
    )


def _join_references(texts: DataFrame, references: DataFrame) -> DataFrame:
    n_reference_words = references.agg(F.sum(size("word_shares"))).first()[0] or 0
    if n_reference_words <= _BROADCAST_WORDS:
        return texts.join(broadcast(references), "lang", "left")
    return salted_join(texts, references, ["lang"], "left")


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the id, quality metrics, two distances, ``base_failed`` and ``kept`` for each row.

    The metrics are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. Documents that are too short or too repetitive fail the
    base rules. The rest are kept unless their ``character_distance`` or ``word_distance`` from the
    language's reference (see :func:`fit_reference_distributions`) exceeds the threshold. Texts
    are not shuffled as long as the references are small enough to broadcast.

    A null text is treated as empty and fails. A distance is null, and never causes rejection, if
    the text is too short to compare or its language is null or has no reference. Ids may be null
    or duplicated, and other columns are ignored.
    """
    text_col = col("text")
    n_words = col("n_words")

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        word_counts = _common_word_counts(words, col("common"))
        character_distance = jensen_shannon_distance(class_counts, col("class_shares"))
        word_distance = jensen_shannon_distance(word_counts, col("word_shares"))
        counts = {
            "n_words": size(words),
            "word_chars": _array_sum(class_counts) - class_counts[_BLANKS],
            "n_symbols": class_counts[_SYMBOLS],
            "n_dup_lines": _count_duplicate_lines(text_col),
            "n_repeat_words": _count_repeated_words(words),
            "n_characters": _array_sum(class_counts),
        }
        has_min_characters = counts["n_characters"] >= rules.min_characters_to_compare
        has_min_words = counts["n_words"] >= rules.min_words_to_compare
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            when(has_min_characters, character_distance).alias("character_distance"),
            when(has_min_words, word_distance).alias("word_distance"),
        )

    def exceeds_threshold(
        distance_col: str, threshold: float, probs_col: str, sample_size: Column
    ) -> Column:
        expected_divergence = try_divide(
            size(probs_col) - 1, sample_size * 8 * math.log(2)
        )
        is_outlier = (
            col(distance_col) ** 2
            > threshold**2 + rules.chance_factor * expected_divergence
        )
        return coalesce(is_outlier, lit(False))

    texts = docs.select(col(doc_id), col(lang), sanitize_text(text)).toDF(
        "id", "lang", "text"
    )
    metrics = zip_with(
        array(_words(text_col)), array(_class_counts(text_col)), compute_metrics
    )
    metrics_df = _join_references(texts, references).select(
        "id", "class_shares", "word_shares", inline_outer(metrics)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_character_outlier = exceeds_threshold(
        "character_distance",
        rules.max_character_distance,
        "class_shares",
        col("n_characters"),
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, "word_shares", n_words
    )
    return metrics_df.select(
        col("id").alias(doc_id),
        *metrics_df.drop("id", "class_shares", "word_shares", "n_characters").columns,
        base_failed.alias("base_failed"),
        (~(base_failed | is_character_outlier | is_word_outlier)).alias("kept"),
    )
