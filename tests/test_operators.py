"""Test skew-safe operators against brute-force results, using low thresholds to hit every branch."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, inline, lit, spark_partition_id

from stockflow.functions.clock import MINUTE
from stockflow.operators import cooccurrence
from stockflow.operators.cooccurrence import (
    count_neighbours,
    count_shared_groups,
    build_spanning_edges,
)
from stockflow.operators.graph import connected_components, pagerank
from stockflow.operators.latest import deduplicate_stream
from stockflow.operators.median import exact_medians_by_period
from stockflow.operators.ordered import asof_join, with_block, with_preceding_max
from stockflow.operators.similarity import find_correlated_pairs
from stockflow.operators.skew import (
    collect_rows_by_key,
    find_skewed_keys,
    replicate_rows,
    salted_join,
)
from stockflow.session import default_settings
from stockflow.sinks.streams import write_stream
from tests.tables import MONDAY, timestamp_at, row_counts


@pytest.fixture
def rng():
    return random.Random(3)


def test_collect_rows_by_key_preserves_rows_and_splits_skewed_keys(spark):
    counts = {"hot": 200, None: 200, "a": 9}
    pairs = [(key, n % 90) for key, count in counts.items() for n in range(count)]
    df = spark.createDataFrame(pairs, "key string, n int")
    grouped_df = collect_rows_by_key(
        df, ["key"], "members", find_skewed_keys(df, ["key"], 20)
    )
    assert row_counts(grouped_df.select("key", inline("members"))) == Counter(pairs)
    sizes = [(key, len(members)) for key, members in grouped_df.collect()]
    assert ("a", 9) in sizes and max(size for _, size in sizes) < 60


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    keys = rng.choices(["hot", "a", "b", None], weights=[20, 2, 2, 5], k=200)
    df = spark.createDataFrame(
        [(key, n % 90) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], ["key", "value"]
    )
    salted_df = salted_join(
        df, lookup_df, ["key"], how, hot=find_skewed_keys(df, ["key"], 20)
    )
    assert row_counts(salted_df) == row_counts(df.join(lookup_df, "key", how))


def test_replicate_rows_distributes_copies_across_tasks(spark):
    df = spark.createDataFrame(
        [("hot", 1_001), ("one", 1), ("none", 0)], ["key", "copies"]
    )
    replicated_df = replicate_rows(df, "copies", ["key"], per_task=10)
    assert row_counts(replicated_df) == {("hot",): 1_001, ("one",): 1}
    assert (
        max(
            row_counts(
                replicated_df.select(spark_partition_id().alias("task"))
            ).values()
        )
        < 500
    )


def test_deduplicate_stream_drops_most_duplicates_before_shuffle(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(90_000).selectExpr("if(id < 50, id, NULL) AS key").write.parquet(
        source_path
    )
    deduped_df = deduplicate_stream(
        spark.readStream.schema("key bigint").parquet(source_path), ["key"]
    )
    output_path = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")
    query = write_stream(
        deduped_df, output_path, checkpoint, "parquet", trigger={"availableNow": True}
    )
    query.awaitTermination()
    assert row_counts(spark.read.parquet(output_path)) == {
        (key,): 1 for key in [*range(50), None]
    }
    [state] = query.lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 50


def test_preceding_max_carries_across_blocks(spark, rng):
    values = [rng.choice([None, rng.randrange(100)]) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(values)), "n int, value int")
    blocks_df = with_block(
        df.withColumn("key", lit("a")), ["key"], ["n"], rows_per_block=5
    )
    assert len(row_counts(blocks_df, "block")) > 5
    result_df = with_preceding_max(blocks_df, ["key"], ["n"], before=col("value"))
    expected = [
        max((v for v in values[:n] if v is not None), default=None) for n in range(60)
    ]
    assert row_counts(result_df, "n", "before") == Counter(enumerate(expected))


def test_preceding_max_is_exact_when_sampled_boundaries_exceed_limit(spark):
    df = spark.range(120_000).withColumn("key", lit("hot"))
    blocks_df = with_block(df, ["key"], ["id"], rows_per_block=1)
    result_df = with_preceding_max(blocks_df, ["key"], ["id"], before=col("id"))
    delta_counts_df = result_df.groupBy(col("id") - col("before")).count()
    assert dict(delta_counts_df.collect()) == {None: 1, 1: 119_999}


def test_asof_join_distributes_identical_timestamps_across_tasks(spark):
    timestamp = expr("TIMESTAMP_NTZ '2024-03-04 10:00:00'")
    left_df = spark.range(100_000).select(
        lit("hot").alias("key"), timestamp.alias("time"), "id"
    )
    right_df = left_df.toDF("key", "since", "match")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = asof_join(
            left_df, right_df, ["key"], "time", "since", tie_break="match"
        )
        partition_counts = (
            joined_df.groupBy("match", spark_partition_id()).count().collect()
        )
    assert {row.match for row in partition_counts} == {99_999}
    assert max(row["count"] for row in partition_counts) < 70_000


@pytest.mark.parametrize(
    ("forward", "minutes", "block"), [(False, None, 7), (True, 4, 1), (False, 0, 10**9)]
)
def test_asof_join_matches_nearest_row(spark, rng, forward, minutes, block):
    def make_rows(keys):
        return [
            (rng.choice(keys), timestamp_at(MONDAY, rng.randrange(60)), n)
            for n in range(80)
        ]

    left = make_rows("aaabc")
    right = make_rows("aaabd")
    sign = -1 if forward else 1

    def find_nearest(key, time):
        tolerance = timedelta.max if minutes is None else timedelta(minutes=minutes)
        candidates = [
            (sign * (time - t), -sign * n, n) for k, t, n in right if k == key
        ]
        return min(
            (c for c in candidates if timedelta() <= c[0] <= tolerance), default=[None]
        )

    joined_df = asof_join(
        spark.createDataFrame(left, "key string, time timestamp_ntz, probe int"),
        spark.createDataFrame(right, "key string, since timestamp_ntz, match int"),
        ["key"],
        "time",
        "since",
        forward=forward,
        tie_break="match",
        tolerance=None if minutes is None else minutes * MINUTE,
        rows_per_block=block,
    )
    expected = Counter((n, find_nearest(key, time)[-1]) for key, time, n in left)
    assert row_counts(joined_df, "probe", "match") == expected


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, rng, accuracy):
    groups = [
        [rng.gauss(0, 1) for _ in range(size)] for size in (1, 2, 3, 4, 1_000, 1_001)
    ]
    groups += [[0.0] * 500 + [1.0] * 500, [7.0] * 10]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    medians_df = exact_medians_by_period(
        spark.createDataFrame(rows, ["key", "x"]), ["key"], "x", accuracy
    )
    assert row_counts(medians_df) == Counter(enumerate(map(statistics.median, groups)))


@pytest.fixture
def groups(rng):
    items = [f"item{n}" for n in range(30)]
    sizes = [25, 20, *[9] * 20, *[3] * 20, 1]
    return [sorted(rng.sample(items, size)) for size in sizes] + [["loner"], ["x", "y"]]


def make_memberships(spark, groups):
    rows = [
        (str(group_id), item) for group_id, items in enumerate(groups) for item in items
    ]
    return spark.createDataFrame(rows, ["group", "item"]).cache()


def weights(groups):
    return Counter(pair for items in groups for pair in combinations(items, 2))


@pytest.mark.parametrize(("at_least", "wide"), [(1, 4), (2, 4), (3, 4), (3, 64)])
def test_shared_groups_are_counted_exactly(spark, groups, at_least, wide):
    expected = Counter(
        (*pair, n) for pair, n in weights(groups).items() if n >= at_least
    )
    assert (
        row_counts(count_shared_groups(make_memberships(spark, groups), at_least, wide))
        == expected
    )


def test_single_large_group_avoids_pairwise_expansion(spark):
    large_group_df = spark.range(200_000).selectExpr(
        "'all' AS group", "string(id) AS item"
    )
    members_df = large_group_df.union(make_memberships(spark, [["7", "8"]]))
    assert row_counts(count_shared_groups(members_df, at_least=2)) == {("7", "8", 2): 1}
    assert row_counts(count_neighbours(members_df).groupBy("partners").count()) == {
        (199_999, 200_000): 1
    }


def find_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


@pytest.mark.parametrize(
    ("at_least", "wide", "widest"), [(3, 64, 8), (3, 4, 8), (2, 4, 2)]
)
def test_spanning_edges_preserve_components(
    spark, groups, monkeypatch, at_least, wide, widest
):
    monkeypatch.setattr(cooccurrence, "_WIDEST", widest)
    pairs = {pair for pair, n in weights(groups).items() if n >= at_least}
    edges = (
        build_spanning_edges(make_memberships(spark, groups), at_least, wide)
        .filter("a != b")
        .collect()
    )
    assert {tuple(sorted(edge)) for edge in edges} <= pairs
    assert find_connected_components(edges) == find_connected_components(pairs)


def test_large_overlapping_groups_avoid_pairwise_expansion(spark):
    full_overlap_df = spark.range(60_000).selectExpr(
        "string(id % 3) AS group", "string(id DIV 3) AS item"
    )
    edges_df = build_spanning_edges(full_overlap_df, at_least=3)
    assert row_counts(edges_df.groupBy("b").count()) == {("0", 20_000): 1}

    # Item n belongs to one group per set bit, so its neighbours are all items sharing a set bit.
    group_expr = "explode(filter(sequence(0, 7), bit -> getbit(id, bit) = 1)) AS group"
    partial_overlap_df = spark.range(256 * 80).selectExpr(group_expr, "id AS item")
    actual = dict(count_neighbours(partial_overlap_df).collect())
    non_neighbour_counts = {
        n: 80 * 2 ** (8 - (n % 256).bit_count()) for n in range(256 * 80) if n % 256
    }
    assert actual == {
        n: 256 * 80 - count - 1 for n, count in non_neighbour_counts.items()
    }


@pytest.mark.parametrize(("wide", "widest"), [(4, 2), (4, 8), (64, 8)])
def test_neighbours_are_counted_exactly(spark, groups, monkeypatch, wide, widest):
    monkeypatch.setattr(cooccurrence, "_WIDEST", widest)
    expected = {
        "loner": 0,
        **Counter(item for pair in weights(groups) for item in pair),
    }
    assert (
        dict(count_neighbours(make_memberships(spark, groups), wide).collect())
        == expected
    )


@pytest.mark.parametrize("limits", [{}, {"wide": 4, "edges_per_task": 10}])
def test_pagerank_matches_power_iteration(spark, groups, limits):
    nodes = sorted({item for pair in weights(groups) for item in pair})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights(groups).items():
        matrix[nodes.index(a), nodes.index(b)] = matrix[
            nodes.index(b), nodes.index(a)
        ] = weight
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(6):
        scores = 0.15 / len(nodes) + 0.85 * matrix @ (scores / matrix.sum(axis=0))
    ranks_df = pagerank(make_memberships(spark, groups), iterations=6, **limits)
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(zip(nodes, scores)), rel=1e-10
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_connected_components_handles_long_chains_and_hubs(spark, rng, tasks):
    edges = [(n, n + 1) for n in range(299)] + [(1_000, n) for n in range(1_001, 1_200)]
    edges = rng.sample(edges, len(edges)) + [(2_000, 2_001), (2_001, 2_000)]
    edges_df = spark.createDataFrame(edges, ["a", "b"]).repartition(tasks)
    components = defaultdict(list)
    for node, component in sorted(
        connected_components(edges_df, links_per_lot=50).collect()
    ):
        components[component].append(node)
    assert list(components.values()) == [
        [*range(300)],
        [*range(1_000, 1_200)],
        [2_000, 2_001],
    ]


@pytest.mark.parametrize("block_size", [8, 2_000])
def test_correlated_pairs_have_high_recall_and_no_false_positives(spark, block_size):
    noise = np.random.default_rng(5).standard_normal((124, 50))
    values = np.vstack([noise[np.arange(120) % 4] + 0.45 * noise[4:], np.full(50, 0.1)])
    rows = [
        (f"{n:03d}", list(range(50)), series.tolist())
        for n, series in enumerate(values)
    ]
    series = spark.createDataFrame(
        rows, "id string, positions array<int>, values array<double>"
    )
    pairs = find_correlated_pairs(
        series, list(range(50)), 0.8, block_size=block_size
    ).collect()

    corr_matrix = np.corrcoef(values[:120])
    true_pairs = {
        (a, b) for a, b in combinations(range(120), 2) if corr_matrix[a, b] >= 0.8
    }
    actual = {(int(a), int(b)): value for a, b, value in pairs}
    assert len(actual) == len(pairs) >= 0.98 * len(true_pairs) > 500
    assert actual.keys() <= true_pairs
    assert actual == pytest.approx({pair: corr_matrix[pair] for pair in actual})
