"""Pack documents into as few training sequences as possible, splitting only oversized ones."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stockflow.llm.batching import concatenate_runs, lengths_to_offsets, slice_by_size
from stockflow.llm.bin_completion import MAX_STEPS, BinPattern, complete_bins
from stockflow.llm.frames import store, get_shuffle_partitions, unique_column_names
from stockflow.llm.vocabulary import (
    ID_BYTES,
    encode_words,
    id_bytes,
    load_byte_level_tokenizer,
    split_words,
)

_WORDS_PER_BATCH = 1 << 21
_WORD_CACHE_BYTES = 48 << 20
_SALT_BUCKETS_PER_TASK = 8


class _CachingEncoder:
    """Encodes pre-split texts, caching each word's token ids. The cache is cleared when full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode(self, texts: pa.ListArray) -> pa.BinaryArray:
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        words = texts.flatten().dictionary_encode()
        # Hashing the batch's few distinct words and scanning the cache is cheaper than the reverse.
        batch_indices = pc.index_in(self._words, value_set=words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, encode_words(self._tokenizer, new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        word_ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return concatenate_runs(word_ids, texts.value_lengths())


def _build_chunk_columns(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, capacity: int
) -> list[pa.Array]:
    """Append ``end_id`` to each encoded document, split it into chunks and return their columns."""
    terminated = pc.binary_join_element_wise(encoded, id_bytes(end_id), b"")
    token_counts = pc.binary_length(terminated).to_numpy().astype(np.int64) // ID_BYTES
    chunk_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
    stop = token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    offsets = pa.py_buffer(
        (lengths_to_offsets(stop - start) * ID_BYTES).astype(np.int32)
    )
    ids = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, offsets, terminated.buffers()[-1]]
    )
    return [
        doc_ids.take(doc_idx),
        *map(pa.array, (chunk_idx.astype(np.int32), start, stop - start)),
        ids,
    ]


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Each chunk has its document id, its index ``piece``, its ``start`` and ``length`` in tokens, and
    its token ``ids`` as little-endian unsigned 32-bit integers. Only oversized documents are split,
    and only their first chunk can be partial. A null or empty text yields one chunk containing just
    ``end_id``. Every row is treated as a document, including duplicates and rows with null ids.
    Empty input produces empty output. Other columns are ignored regardless of their names.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    # Workers reuse broadcast values across tasks, so the encoder cached in this dict is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (load_byte_level_tokenizer(tokenizer_path), {})
    )
    words = docs.select(col(doc_id).alias("id"), split_words(text).alias("words"))
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([words.schema["id"], *chunk_fields])

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, worker_cache = broadcast.value
        encoder = worker_cache.setdefault("lexicon", _CachingEncoder(tokenizer))
        for batch in batches:
            for rows in slice_by_size(
                batch, batch["words"].value_lengths(), _WORDS_PER_BATCH
            ):
                columns = _build_chunk_columns(
                    rows["id"], encoder.encode(rows["words"]), end_id, capacity
                )
                yield pa.record_batch(columns, schema.names)

    return words.mapInArrow(tokenize_and_chunk, schema).withColumnRenamed("id", doc_id)


def _build_slot_table(patterns: list[BinPattern]) -> pa.Table:
    """Build a lookup table of the chunk rank range assigned to each length in each bin pattern."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, num_bins in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * num_bins
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    copies,
                    sequence_id,
                    offset,
                )
            )
            offset += copies * length
        sequence_id += num_bins
    names = [
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)


def _with_ranks(
    chunks: DataFrame, counts: np.ndarray, row_id_col: str, rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each chunk length, salting common lengths to avoid skew."""
    salt_col, base_col = unique_column_names(chunks, "lane", "before")
    rows_per_salt = (
        counts.sum() // (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(chunks)) + 1
    )
    num_salts = lit(counts // rows_per_salt + 1)[col("length")]
    salted = chunks.withColumn(salt_col, pmod(xxhash64(row_id_col), num_salts))
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col("count")
    offsets = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, base_rank.alias(base_col))
    )
    window = Window.partitionBy("length", salt_col).orderBy(
        xxhash64(row_id_col), row_id_col
    )
    return (
        salted.join(F.broadcast(offsets), ["length", salt_col])
        .withColumn(rank_col, col(base_col) + row_number().over(window) - 1)
        .drop(salt_col, base_col)
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Assign each chunk a ``sequence_id``, consecutive from 0, and an ``offset`` in that sequence.

    The histogram of the ``length`` column has at most ``capacity`` entries but fully describes the
    bin packing problem for the corpus. :func:`complete_bins` solves it, and chunks are assigned to
    slots in the resulting patterns by their rank within each length, in a single shuffle. The
    broadcast salt and slot tables are bounded by ``capacity``, ``max_steps`` and the task count.

    Every row is assigned, including duplicates; chunks of equal length are ordered pseudo-randomly.
    A length that is null or outside 1 to ``capacity`` raises ``ValueError``. Other columns are
    preserved, and existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
    produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_id_col, rank_col, slot_col = unique_column_names(
        chunks, "serial", "rank", "slot"
    )
    with_row_ids = store(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    length = col("length")
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(length.between(1, capacity), length)
    for value, count in with_row_ids.groupBy(valid_length).count().collect():
        if value is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        counts[value] = count

    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(complete_bins(counts, max_steps))
    )
    slots = F.broadcast(slots.select(struct("*").alias(slot_col)))
    slot = col(slot_col)
    join_cond = (length == slot["length"]) & col(rank_col).between(
        slot.first_rank, slot.end_rank - 1
    )
    rank_in_slot = col(rank_col) - slot.first_rank
    assigned = _with_ranks(with_row_ids, counts, row_id_col, rank_col).join(
        slots, join_cond
    )
    return assigned.select(
        *(f"`{name}`" for name in chunks.columns),
        (slot.first_sequence + floor(rank_in_slot / slot.copies)).alias("sequence_id"),
        (slot.first_offset + rank_in_slot % slot.copies * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Return each sequence's token ``ids`` and the ``pieces`` metadata for attention masks."""
    chunk_struct = struct("offset", "length", doc_id, "piece", "ids")
    sorted_chunks = sort_array(collect_list(chunk_struct))
    ids = aggregate(sorted_chunks["ids"], lit(b""), lambda acc, x: concat(acc, x))
    metadata = transform(sorted_chunks, lambda chunk: chunk.dropFields("ids"))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"), metadata.alias("pieces"))
