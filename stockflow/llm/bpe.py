"""Byte-level BPE using lookup tables: distinct words for encoding, token pieces for decoding.

Token ids are stored in the format trainers read: packed little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from stockflow.functions.binding import bind
from stockflow.llm.batching import concatenate_runs, lengths_to_offsets, slice_by_size
from stockflow.llm.frames import store
from stockflow.llm.vocabulary import (
    BYTE_ALPHABET,
    ID_BYTES,
    encode_words,
    id_bytes,
    load_byte_level_tokenizer,
    split_words,
)
from stockflow.operators.skew import repartition_by_hash

# With the number of common words, this bounds the broadcast size: a word has at most one id per byte.
_MAX_COMMON_WORD_BYTES = 24
_WORDS_PER_LOOKUP = 3 << 20
_WORDS_PER_BATCH = 1 << 19
_BYTE_PLANES = 3
_IDS_PER_ROW = 16


def build_word_table(words_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column containing the token ids of each ``word``.

    Rows are partitioned and sorted by word, so each distinct word is encoded once. If Spark splits
    the skewed partition of a very frequent word, that word is encoded once per split.
    """
    tokenizer = words_df.sparkSession.sparkContext.broadcast(
        load_byte_level_tokenizer(tokenizer_path)
    )

    def add_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_word, ids = None, pa.array([], pa.binary())
        for batch in batches:
            dict_array = batch["word"].dictionary_encode()
            cached_ids = ids[-1:] if dict_array.dictionary[0] == last_word else ids[:0]
            new_ids = encode_words(
                tokenizer.value, dict_array.dictionary[len(cached_ids) :]
            )
            last_word = dict_array.dictionary[-1]
            ids = pa.concat_arrays([cached_ids, new_ids])
            yield batch.append_column("ids", ids.take(dict_array.indices))

    sorted_df = words_df.hint("rebalance", "word").sortWithinPartitions("word")
    return sorted_df.mapInArrow(add_token_ids, words_df.schema.toDDL() + ", ids binary")


def _get_most_common_words(words_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short, repeated words with their ``count``."""
    counts_df = words_df.groupBy("word").count()
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    candidates_df = store(counts_df.filter(is_short).filter("count > 1"))
    frequency_bucket = floor(8 * log2("count"))
    for bucket, num_words in sorted(
        candidates_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= num_words
        if limit < 0:
            return candidates_df.filter(frequency_bucket > bucket)
    return candidates_df


def _serialize_word_table(word_table_df: DataFrame) -> pa.Buffer:
    """Serialize a word table to a compressed Parquet buffer, sorted by descending count."""
    sink = pa.BufferOutputStream()
    table = word_table_df.toArrow().sort_by([("count", "descending")])
    pq.write_table(table, sink, compression="zstd", use_dictionary=False)
    return sink.getvalue()


def _read_parquet_column(buffer: pa.Buffer, name: str) -> pa.Array:
    return pq.ParquetFile(buffer).read([name], use_threads=False)[name].combine_chunks()


def _compress_word_indices(indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split each text's word indices into byte planes and compress them to about a third the size."""
    planes = indices.astype("<u4").view(np.uint8).reshape(-1, 4).T[:_BYTE_PLANES]
    compress = zstandard.ZstdCompressor(level=1).compress
    spans = zip(offsets, offsets[1:])
    return pa.array(
        [compress(planes[:, start:end].tobytes()) for start, end in spans], pa.binary()
    )


def _compressed_word_counts(compressed: pa.Array) -> pa.Array:
    return pa.array(
        [
            zstandard.frame_content_size(frame) // _BYTE_PLANES
            for frame in compressed.to_pylist()
        ]
    )


def _decompress_word_indices(compressed: pa.Array) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [
        np.frombuffer(decompress(frame), np.uint8) for frame in compressed.to_pylist()
    ]
    planes = np.concatenate(
        [buffer.reshape(_BYTE_PLANES, -1) for buffer in buffers], axis=1
    )
    return sum(plane.astype(np.int32) << 8 * i for i, plane in enumerate(planes))


def _dictionary_encode(texts: pa.ListArray, dictionary: pa.Array) -> pa.ListArray:
    """Encode each text as its compressed word indices (0 if rare), followed by its rare words."""
    words = texts.flatten()
    offsets = lengths_to_offsets(texts.value_lengths())
    indices = pc.index_in(words, value_set=dictionary).fill_null(-1).to_numpy() + 1
    rare_positions = np.flatnonzero(indices == 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    row_indices = np.arange(len(offsets))
    parts = pa.concat_arrays(
        [
            words.take(rare_positions).cast(pa.binary()),
            _compress_word_indices(indices, offsets),
        ]
    )
    order = np.insert(
        np.arange(len(rare_positions)),
        rare_offsets[:-1],
        len(rare_positions) + row_indices[:-1],
    )
    return pa.ListArray.from_arrays(rare_offsets + row_indices, parts.take(order))


def _assemble_token_ids(batch: pa.RecordBatch, common_ids: pa.Array) -> pa.Array:
    """Merge the token ids of each text's common and rare words in their original order."""
    indices = _decompress_word_indices(batch["numbers"]) - 1
    rare_ids = batch["rare_ids"].flatten()
    indices[indices < 0] = len(common_ids) + np.arange(len(rare_ids))
    word_ids = pa.concat_arrays([common_ids, rare_ids]).take(indices)
    return concatenate_runs(word_ids, _compressed_word_counts(batch["numbers"]))


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_words: int = 1 << 20,
) -> DataFrame:
    """Tokenize each row of ``docs_df``, returning its document id and token ``ids``.

    Spark splits the texts into words, :func:`build_word_table` encodes each distinct word once, and
    the ids are joined back by position. Word counts are highly skewed, so the join is split by
    frequency: up to ``common_words`` frequent words are broadcast for a map-side lookup, while all
    other words are shuffled by word, encoded and joined back to their documents.

    Null or empty text produces no token ids, and special token strings map to their token ids.
    Document ids may be null, and duplicate rows each produce a result. Texts are never truncated,
    other columns are ignored regardless of their names, and empty input returns no rows.
    """
    if not 0 <= common_words < 1 << 8 * _BYTE_PLANES:
        raise ValueError(
            f"common_words must be below {1 << 8 * _BYTE_PLANES}, got {common_words}"
        )
    # The struct makes the join key null-safe, and the hash distinguishes texts that share an id.
    join_key = struct(
        col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")
    ).alias("key")
    texts_df = docs_df.select(join_key, split_words(text_col).alias("words"))
    words_df = docs_df.select(explode(split_words(text_col)).alias("word"))
    common_df = build_word_table(
        _get_most_common_words(words_df, common_words), tokenizer_path
    )
    common_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _serialize_word_table(common_df)
    )

    def dictionary_encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dictionary = _read_parquet_column(common_broadcast.value, "word")
        for batch in batches:
            for chunk in slice_by_size(
                batch, batch["words"].value_lengths(), _WORDS_PER_LOOKUP
            ):
                parts = _dictionary_encode(chunk["words"], dictionary)
                yield pa.record_batch({"key": chunk["key"], "parts": parts})

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_ids = _read_parquet_column(common_broadcast.value, "ids")
        for batch in batches:
            for chunk in slice_by_size(
                batch, _compressed_word_counts(batch["numbers"]), _WORDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {"id": chunk["id"], "ids": _assemble_token_ids(chunk, common_ids)}
                )

    schema = texts_df.select("key").schema.toDDL() + ", parts array<binary>"
    # Both consumers read the same parts column, so Spark reuses this exchange and the upstream work.
    dict_encoded_df = repartition_by_hash(
        texts_df.mapInArrow(dictionary_encode_batches, schema), "key"
    )

    rare_words = F.slice("parts", 2, size("parts")).cast("array<string>")
    rare_words_df = dict_encoded_df.select(
        "key", posexplode(rare_words).alias("position", "word")
    )
    rare_ids_df = build_word_table(rare_words_df, tokenizer_path).drop("word")
    sorted_rare = sort_array(collect_list(struct("position", "ids"))).alias("rare")
    rare_by_doc_df = (
        repartition_by_hash(rare_ids_df, "key").groupBy("key").agg(sorted_rare)
    )
    # Duplicate rows share a join key and contribute the same words, so deduplicate the entries.
    deduplicated_rare = F.filter(
        "rare", lambda entry, i: ~entry.eqNullSafe(get("rare", i - 1))
    )
    joined_df = dict_encoded_df.join(rare_by_doc_df, "key", "left").select(
        "key.id",
        col("parts")[0].alias("numbers"),
        deduplicated_rare["ids"].alias("rare_ids"),
    )
    schema = joined_df.select("id").schema.toDDL() + ", ids binary"
    return joined_df.mapInArrow(assemble_batches, schema).withColumnRenamed(
        "id", id_col
    )


def build_piece_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Build a lookup table from each vocabulary ``id`` to the bytes of its ``piece``."""
    char_to_byte = {
        chr(code_point): byte for byte, code_point in enumerate(BYTE_ALPHABET)
    }
    vocabulary = load_byte_level_tokenizer(tokenizer_path).get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    ids = list(map(id_bytes, vocabulary.values()))
    return spark.createDataFrame(pa.table({"id": ids, "piece": pieces}))


def _concatenate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate runs of pieces into texts. Position 0 starts a run and holds its ``row``."""

    def build_output_batch(rows: pa.Array, runs: list[list[bytes]]) -> pa.RecordBatch:
        texts = [b"".join(run).decode(errors="replace") for run in runs]
        return pa.record_batch({"row": rows, "text": pa.array(texts, pa.string())})

    pending_row = []
    pending_run = []
    last_position = -1
    for batch in batches:
        positions = batch["position"].to_numpy()
        if (positions[np.diff(positions, prepend=last_position) != 1] != 0).any():
            raise RuntimeError(
                "the join with the vocabulary changed the order of the tokens"
            )
        last_position = positions[-1]
        run_starts = np.flatnonzero(positions == 0)
        run_lengths = np.diff(run_starts, prepend=0, append=len(positions))
        continuation, *new_runs = concatenate_runs(
            batch["pieces"], run_lengths
        ).to_pylist()
        pending_run.append(continuation)
        if new_runs:
            rows = pa.concat_arrays([*pending_row, batch["row"].take(run_starts)])
            runs = [pending_run] * len(pending_row) + [
                [fragment] for fragment in new_runs
            ]
            yield build_output_batch(rows[:-1], runs[:-1])
            pending_row, pending_run = [rows[-1:]], runs[-1]
    if pending_row:
        yield build_output_batch(pending_row[0], [pending_run])


def decode(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Replace ``ids_col`` with a decoded ``text`` column, including special tokens.

    Token ids are joined with the :func:`build_piece_table` lookup, several per row to amortize the
    per-row overhead. The vocabulary is broadcast, so a text's pieces stay in order within their
    task and are concatenated without a shuffle.

    Null or empty ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. All rows and other columns are preserved; an existing ``text`` column is replaced.
    """

    def split_into_chunks(data: Column) -> Column:
        chunk_bytes = ID_BYTES * _IDS_PER_ROW
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(data, start, chunk_bytes))

    row_struct = struct(
        lit(0).alias(ids_col),
        *(f"`{c}`" for c in encoded_df.drop(ids_col, "text").columns),
    )
    exploded_chunks = posexplode(bind(col(ids_col), split_into_chunks)).alias(
        "position", "chunk"
    )
    joined_df = encoded_df.select(row_struct.alias("row"), exploded_chunks)
    lookup_df = broadcast(build_piece_table(encoded_df.sparkSession, tokenizer_path))
    piece_cols = [f"piece_{i}" for i in range(_IDS_PER_ROW)]
    for i, piece_col in enumerate(piece_cols):
        token_id = substring("chunk", 1 + i * ID_BYTES, ID_BYTES)
        joined_df = joined_df.join(
            lookup_df.toDF("id", piece_col), token_id == col("id"), "left"
        ).drop("id")
    fragments_df = joined_df.select(
        when(col("position") == 0, col("row")).alias("row"),
        "position",
        concat(*(coalesce(piece_col, lit(b"")) for piece_col in piece_cols)).alias(
            "pieces"
        ),
    )
    schema = fragments_df.select("row").schema.toDDL() + ", text string"
    return (
        fragments_df.mapInArrow(_concatenate_pieces, schema)
        .select("row.*", "text")
        .drop(ids_col)
    )
