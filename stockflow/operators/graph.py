"""Iterative graph algorithms. Lineage is truncated by materializing tables to shared storage."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    substr,
    xxhash64,
)

from stockflow.operators.cooccurrence import LARGE_GROUP_THRESHOLD, count_shared_groups
from stockflow.operators.skew import ROWS_PER_TASK, find_skewed_keys, salted_join
from stockflow.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(pairs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("target"))
        for src, dst in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directions)), *extra_cols)


def _local_components(edges: DataFrame, seed: int, links_per_lot: int) -> DataFrame:
    """Label each ``node`` with a random representative of its component within each edge chunk."""

    def label_components(endpoints: list[pa.Array]) -> pa.RecordBatch:
        nodes = pa.concat_arrays(
            [*endpoints[0::2], *endpoints[1::2]]
        ).dictionary_encode()
        rank = np.random.default_rng(seed).permutation(len(nodes.dictionary))
        a, b = rank[nodes.indices.to_numpy()].reshape(2, -1)
        root = np.arange(len(rank))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        node_ids = nodes.dictionary.take(np.argsort(rank))
        return pa.record_batch({"node": node_ids, "component": node_ids.take(root)})

    def label_partition(batches):
        endpoints, num_edges = [], 0
        for batch in batches:
            endpoints += batch.columns
            num_edges += batch.num_rows
            if num_edges >= links_per_lot:
                yield label_components(endpoints)
                endpoints, num_edges = [], 0
        if num_edges:
            yield label_components(endpoints)

    return edges.mapInArrow(label_partition, edges.toDF("node", "component").schema)


def connected_components(
    edges: DataFrame, links_per_lot: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    A component is identified by one of its nodes. In each iteration, every task contracts the
    nodes connected by its local edges, regardless of partitioning, and a node seen by several
    tasks selects one of their labels using a fresh hash. The graph shrinks by at least a constant
    factor, so even a long chain needs only logarithmically many iterations until at most
    ``links_per_lot`` edges remain (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while edges.count() > links_per_lot:
        candidates = _local_components(edges, len(mappings), links_per_lot)
        representative = min_by("component", xxhash64("component", lit(len(mappings))))
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        skewed_keys = {side: find_skewed_keys(edges, [side]) for side in "ab"}
        for side in "ab":
            edges = salted_join(
                edges,
                mapping.toDF(side, f"merged_{side}"),
                [side],
                hot=skewed_keys[side],
            )
        endpoints = ("merged_a", "merged_b")
        contracted = edges.select(
            least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
        )
        edges = materialize(contracted.filter(col("a") != col("b")).distinct())

    components = materialize(
        _local_components(edges.coalesce(1), len(mappings), links_per_lot)
    )
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, components.toDF("component", "later"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
        components = materialize(components)
    return components


def _build_propagation_step(
    edges: DataFrame, edges_per_task: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that propagates ``score`` along weighted edges and sums it per target."""
    edges = materialize(edges)
    skewed_keys = find_skewed_keys(edges, ["node"], edges_per_task)
    skewed_keys = None if skewed_keys.isEmpty() else materialize(skewed_keys)

    def propagate(scores: DataFrame) -> DataFrame:
        # Without the hint, Spark may broadcast the highly compressed edges, reducing parallelism.
        if skewed_keys is None:
            messages = edges.join(scores.hint("shuffle_hash"), "node")
        else:
            messages = salted_join(
                edges, scores, ["node"], hot=skewed_keys, hint="shuffle_hash"
            )
        weighted_sum = F.sum(col("score") * col("weight"))
        return messages.groupBy(col("target").alias("node")).agg(
            weighted_sum.alias("score")
        )

    return propagate


def pagerank(
    members: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    wide: int = LARGE_GROUP_THRESHOLD,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute weighted PageRank for the items in distinct ``(group, item)`` string pairs.

    Edge weights are the number of groups two items share; isolated items are excluded.
    Groups larger than ``wide`` are not expanded into cliques. Their members instead send their
    contributions to a virtual hub node, receive its total, and subtract their own contribution.
    This gives the same scores with a linear number of edges.
    """
    item_node = concat(lit("i"), "item")
    hub_node = concat(lit("p"), "group")

    def build_edges(
        df: DataFrame, source: Column, target: Column, weight: float
    ) -> DataFrame:
        return df.select(source, target, lit(weight)).toDF("node", "target", "weight")

    size = col("size")
    group_sizes = (
        members.groupBy("group").agg(count("*").alias("size")).filter(size > 1)
    )
    sized_members = materialize(salted_join(members, group_sizes, ["group"]))
    nodes = materialize(
        sized_members.groupBy(item_node.alias("node")).agg(
            F.sum(size - 1).alias("strength")
        )
    )
    small_groups = sized_members.filter(size <= wide)
    large_groups = sized_members.filter(size > wide)

    pairs = count_shared_groups(small_groups.select("group", item_node.alias("item")))
    weighted_edges = materialize(
        _symmetrize_edges(pairs, col("shared").alias("weight"))
        .unionByName(build_edges(large_groups, item_node, hub_node, 1.0))
        .unionByName(build_edges(large_groups, item_node, item_node, -1.0))
    )
    normalized_weight = (col("weight") / col("strength")).alias("weight")
    out_edges = salted_join(weighted_edges, nodes, ["node"]).select(
        "node", "target", normalized_weight
    )
    steps = [_build_propagation_step(out_edges, edges_per_task)]
    if not large_groups.isEmpty():
        self_loops = build_edges(nodes, col("node"), col("node"), 1.0)
        steps.append(
            _build_propagation_step(
                build_edges(large_groups, hub_node, item_node, 1.0).unionByName(
                    self_loops
                ),
                edges_per_task,
            )
        )

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        for propagate in steps:
            scores = propagate(scores)
        scores = scores.withColumn(
            "score", (1 - damping) * uniform_score + damping * col("score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.select(substr("node", lit(2)).alias("item"), "score")
