"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
)

from stockflow.llm import bpe
from stockflow.llm.embedding_dedup import find_near_duplicate_vectors
from stockflow.llm.language import fit_language_model, identify_languages
from stockflow.llm.minhash_dedup import find_near_duplicates
from stockflow.llm.odd_sketch import Sketcher
from stockflow.llm.packing import chunk_documents, pack_pieces
from stockflow.llm.quality import fit_reference_distributions, evaluate_quality
from stockflow.llm.sharding import shard_documents
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.toxicity import fit_toxicity_model, score_toxicity
from stockflow.llm.url_filters import apply_url_rules
from stockflow.llm.vocabulary import ID_BYTES, resolve_tokenizer_path
from stockflow.operators.skew import ensure_min_parallelism
from stockflow.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
CONTEXT_LIMIT = 4096

# Default URL filter rules for crawled pages, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, with a checksum of each text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded = shard_documents(
        docs.select("doc_id", "text", checksum.alias("text_crc32")), NUM_SHARDS
    )
    law = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_TOKENIZER)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", n_bytes, "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(_read_documents(spark, data_dir), tokenizer_path)
    digests = {
        "n_tokens": floor(length("ids") / ID_BYTES),
        "ids_sha256": sha2("ids", 256),
    }
    decoded = bpe.decode(encoded.withColumns(digests), tokenizer_path)
    return decoded.select("doc_id", *digests, sha2("text", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(dict(zip(("verdict", "host", "path"), zip(*URL_RULES))))
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster at a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out())))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their two-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), Sketcher(shingle_words=2, threshold=0.8)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against per-language references fitted on the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(docs, fit_reference_distributions(docs))
    distance_cols = ("character_distance", "word_distance")
    return quality_df.select(*quality_df.drop(*distance_cols).columns, *distance_cols)
