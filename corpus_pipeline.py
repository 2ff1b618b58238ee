"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Filter stages preserve the input schema, and the last stage returns the packing plan.

No stage truncates text or drops a row for having a null id, and empty input gives empty output.
Filter stages pass extra columns through regardless of their names. Duplicate rows are treated
identically until near-deduplication keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.frames import store
from stockflow.llm.language import fit_language_model, filter_by_language
from stockflow.llm.minhash_dedup import drop_near_duplicates
from stockflow.llm.odd_sketch import Sketcher
from stockflow.llm.queries import build_packing_plan, read_corpus_table
from stockflow.llm.toxicity import drop_toxic, fit_toxicity_model
from stockflow.operators.skew import ensure_min_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and drop documents that score 0.5 or higher.

    Null and empty texts are kept. Nothing is dropped unless there are both toxic and clean labels.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def remove_unidentified(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose probability is below 0.5 for every language in the corpus.

    Null texts and texts with no letters are dropped. A null ``lang`` alone does not drop a row.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Identical rows are reduced to one. A text with no words forms its own cluster.
    """
    return drop_near_duplicates(docs, Sketcher(shingle_words=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, ensure_min_parallelism(docs, "doc_id"), sf_dir))
    return docs
