"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from stockflow.llm.frames import store
from tests.llm.corpus import make_dataframe, generate_words, generate_text, write_table
from tests.llm.test_toxicity import WORDS, with_insults

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(14)
    words = {"aa": WORDS, "bb": generate_words(800, 14, "аеиоубвгдж")}
    langs = ["aa", "bb"] * 150
    texts = [generate_text(rng, words[lang], rng.randint(60, 200)) for lang in langs]
    clean = list(zip(range(300), texts, langs))
    toxic = [
        (doc_id, with_insults(rng, text), lang) for doc_id, text, lang in clean[200:]
    ]
    clean[200:] = [
        (300, generate_text(rng, WORDS, 60_000), None),
        (None, generate_text(rng, WORDS, 50), "aa"),
    ]
    no_language = [(400, None, None), (401, "", "aa"), (402, "12 34 !", "bb")]
    duplicates = [
        clean[0],
        (500, clean[1][1], "bb"),
        (501, f"{clean[2][1].upper()} more", "aa"),
    ]
    labels = [(row[0], 0) for row in clean[:150]] + [(row[0], 1) for row in toxic[:70]]
    write_table(tmp_path, "labels", LABEL_SCHEMA, labels)

    expected = Counter([*clean, *toxic, *no_language, *duplicates])
    docs = make_dataframe(
        spark, expected.elements(), "doc_id long, text string, lang string"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rows_to_drop in zip(
        filters, (toxic, no_language, duplicates), strict=True
    ):
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, str(tmp_path)))
        expected -= Counter(rows_to_drop)
        assert docs.dtypes == input_dtypes
        assert Counter(row[:3] for row in docs.collect()) == expected
    pieces = pack(spark, docs, str(tmp_path)).collect()
    assert Counter(p.doc_id for p in pieces if p.piece == 0) == Counter(
        row[0] for row in clean
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_table(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    write_table(tmp_path, "labels", LABEL_SCHEMA, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed_df.columns[-2:] == ["sequence_id", "offset"]
        and packed_df.collect() == []
    )
