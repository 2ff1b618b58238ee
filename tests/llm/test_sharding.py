"""Tests for histogram sort, using a plain sort as the reference."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stockflow.llm.queries import document_shards
from stockflow.llm.sharding import histogram_sort, shard_documents, write_shards
from tests.llm.corpus import make_dataframe, make_edge_case_rows, read_sample_rows


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def shard_sizes(shards):
    return [sum(row.size for row in rows) for rows in shards.values()]


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_sorts_clustered_and_extreme_keys_into_balanced_shards(spark, shards):
    rng = random.Random(shards)
    keys = [rng.choice([0, 10**6, 2**62]) + rng.randrange(3000) for _ in range(6000)]
    keys += [-(2**63), 2**63 - 1, 2**63 - 1]
    rows = [
        (key, tiebreaker, rng.randint(1, 20)) for tiebreaker, key in enumerate(keys)
    ]
    df = make_dataframe(spark, rows, "key long, tie long, size long")
    columns = map(col, ("key", "tie", "size"))
    actual = group_by_shard(
        histogram_sort(df, shards, *columns, 0.002, 0.002).collect()
    )
    assert [row[:3] for shard in actual.values() for row in shard] == sorted(rows)
    assert shard_sizes(actual) == pytest.approx(
        [sum(row[2] for row in rows) / shards] * shards, rel=0.005
    )


def test_colocates_small_groups_and_splits_hot_key(spark):
    texts = [f"text {n // 3}" for n in range(6000)] + ["hot copy"] * 3000
    rows = shard_documents(make_dataframe(spark, enumerate(texts)), 8).collect()
    sizes = shard_sizes(group_by_shard(rows))
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("hot copy") >= 3
    assert set(shards_per_text.values()) == {1}


def test_assigns_shards_to_edge_case_rows_and_oversized_text(spark):
    rows = make_edge_case_rows("long " * 400_000)
    sharded_rows = shard_documents(make_dataframe(spark, rows), 3).collect()
    assert set(group_by_shard(sharded_rows)) <= {0, 1, 2}
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)
    assert {row.sort_key for row in sharded_rows} == {"extra"}


@pytest.mark.parametrize("rows", [[], [(1, "only")], [(1, "same")] * 9])
def test_fewer_distinct_rows_than_shards(spark, rows):
    actual = group_by_shard(shard_documents(make_dataframe(spark, rows), 8).collect())
    assert [len(shard) for shard in actual.values()] == [len(rows)][: len(rows)]


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    sharded_df = shard_documents(
        make_dataframe(spark, ((n, f"text {n}") for n in range(500))), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard_dir in (tmp_path / "out/shard=0", tmp_path / "out/shard=1"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_shards_sample_corpus_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    result_df = document_shards(spark, sample_dir(0.1))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    rows = result_df.collect()
    docs = read_sample_rows(sample_dir(0.1), "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = shard_sizes(group_by_shard(rows))
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)
