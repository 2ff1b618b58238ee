"""Near-duplicate detection with MinHash LSH, odd-sketch screening and exact Jaccard verification.

The candidate pairs of a bucket are never materialised as rows. Texts are compared in batches of
bounded size, and each batch emits only the edges that merge previously separate components.

1. Exact duplicates are collapsed into one node.
2. Each node that shares an LSH bucket is batched by its anchor, the smallest node in any of its
   buckets. This takes linear work and connects nearly everything, regardless of cluster size.
3. A bucket that still spans components is split into tiles, and each pair of tiles that may contain
   a missing edge becomes a batch. Every candidate pair is therefore either connected or compared.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from stockflow.llm.components import skew_join_groups, with_component_representatives
from stockflow.llm.frames import store, unique_column_names, sanitize_text
from stockflow.llm.odd_sketch import Sketcher
from stockflow.operators.graph import connected_components
from stockflow.operators.skew import repartition_by_hash

# A text's weight is 1, plus 1 per this many bytes, which bounds tiles by both row count and size.
_BYTES_PER_WEIGHT = 1 << 14
TILE_WEIGHT = 256

_BATCH_KEYS = ("group", "left", "right")


def _dedup_key(doc_id: Column, text: Column) -> Column:
    """Hash the text for exact deduplication. Blank texts must not match, so hash their ids."""
    fallback = concat(lit(b"\xff"), to_json(array(doc_id)).cast("binary"))
    return unhex(
        sha2(when(text.rlike(r"\S"), text.cast("binary")).otherwise(fallback), 256)
    )


def _build_nodes(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return one row per distinct text with its minimum id, row count, LSH bands and sketch."""

    @arrow_udf("n_shingles long, bands array<long>, sketch binary")
    def summarise(texts: pa.Array) -> pa.Array:
        fields = {
            "n_shingles": pa.int64(),
            "bands": pa.list_(pa.int64()),
            "sketch": pa.binary(),
        }
        return pa.array(
            [sketcher.summarise(text.as_py()) for text in texts], pa.struct(fields)
        )

    weight = (floor(length("text") / _BYTES_PER_WEIGHT) + 1).alias("weight")
    distinct = (
        docs.select("id", "digest", weight, summarise("text").alias("summary"))
        .groupBy("digest", "weight")
        .agg(F.min("id"), count("*"), first("summary"))
        .toDF("digest", "weight", "id", "copies", "summary")
    )
    node = monotonically_increasing_id().alias("node")
    return store(distinct.select(node, "digest", "weight", "id", "copies", "summary.*"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the smallest as ``anchor``."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n"), F.min("node").alias("anchor")
    )
    return store(
        skew_join_groups(members, store(buckets.filter("n > 1")), "bucket", "n").drop(
            "n"
        )
    )


def _screen_candidates(sketcher: Sketcher, lot: pa.Table) -> pa.Table:
    """Return the nodes in the batch ``lot`` that may gain an edge, with a ``partners`` bitmap."""
    group, left, right = (lot[name][0].as_py() for name in _BATCH_KEYS)
    pair_mask = np.triu(
        sketcher.estimates(lot["sketch"].to_pylist()) >= sketcher.least_estimate, 1
    )
    for col_name in (
        ("component", "home", "tile") if left != right else ("component", "home")
    ):
        values = lot[col_name].to_numpy()
        pair_mask &= values[:, None] != values
    # A pair that shares several buckets is compared only in the first one.
    bands = lot["bands"].combine_chunks().flatten().to_numpy().reshape(len(lot), -1)
    for keys in bands.T[: np.argmax(bands[0] == group)]:
        pair_mask &= keys[:, None] != keys
    indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    bitmaps = pa.array(map(bytes, np.packbits(pair_mask[indices], axis=1)), pa.binary())
    members = lot.select([*_BATCH_KEYS, "node", "component"]).take(indices)
    return members.append_column("place", [indices]).append_column("partners", bitmaps)


def _verify_candidates(sketcher: Sketcher, lot: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    nodes = lot["node"].to_numpy()
    indices = lot["place"].to_numpy()
    components = lot["component"].to_numpy().copy()
    texts = lot["text"]
    shingles = cache(lambda i: sketcher.shingles(texts[i].as_py()))
    edges = []
    for a, bitmap in enumerate(lot["partners"].to_pylist()):
        for b in np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8))[indices]
        ).tolist():
            if components[a] != components[b] and sketcher.are_linked(
                shingles(a), shingles(b)
            ):
                components[components == components[b]] = components[a]
                edges.append((nodes[a], nodes[b]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_verified_links(
    batches: DataFrame, candidates: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return verified edges ``a``, ``b``. Text is joined only to nodes that pass screening."""

    def apply_per_batch(members: DataFrame, func, schema: str) -> DataFrame:
        grouped = repartition_by_hash(members, *_BATCH_KEYS).groupBy(*_BATCH_KEYS)
        return grouped.applyInArrow(lambda lot: func(sketcher, lot), schema)

    base_ddl = ", ".join(
        f"`{name}` long" for name in (*_BATCH_KEYS, "node", "component", "place")
    )
    with_sketches = batches.join(candidates.select("node", "bands", "sketch"), "node")
    screened = apply_per_batch(
        with_sketches, _screen_candidates, f"{base_ddl}, partners binary"
    )
    with_texts = screened.join(candidates.select("node", "text"), "node")
    return apply_per_batch(with_texts, _verify_candidates, "a long, b long")


def _build_anchor_batches(candidates: DataFrame, batch_weight: float) -> DataFrame:
    """Batch nodes by anchor. Large groups are hash-partitioned twice so their batches overlap.

    Nodes with the same ``home`` have all shared a batch and do not need to be compared again.
    """
    groups = candidates.groupBy("anchor").agg(F.sum("weight").alias("total"))
    members = skew_join_groups(
        candidates.select("node", "anchor", "weight"), groups, "anchor", "total"
    )
    num_batches = ceil(col("total") / batch_weight)
    replica = col("deal")
    tile = replica * num_batches + pmod(xxhash64("node", replica), num_batches)
    home_batch = when(num_batches == 1, col("anchor")).otherwise(-1 - col("node"))
    replicated = members.withColumn(
        "deal", explode(sequence(lit(0), (num_batches > 1).cast("int")))
    )
    return replicated.select(
        col("anchor").alias("group"),
        *(tile.alias(name) for name in ("left", "right", "tile")),
        "node",
        home_batch.alias("home"),
        "weight",
        "deal",
    )


def _build_bucket_batches(members: DataFrame, tile_weight: int) -> DataFrame:
    """Build batches covering every pair in a bucket that differs in ``component`` and ``home``.

    In a large bucket, tiles of the largest component by weight are paired with the other tiles,
    but not with each other.
    """
    weight = col("weight")
    is_large = F.sum("weight") > tile_weight
    largest = F.max(struct(weight, "component"))
    main_weight = when(is_large, largest.weight).otherwise(0)
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum(weight).alias("weight"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
            F.sum(weight).alias("total"),
            when(is_large, largest.component).alias("main"),
            ceil(main_weight / tile_weight).alias("main_tiles"),
            ceil((F.sum(weight) - main_weight) / tile_weight).alias("other_tiles"),
        )
        .filter("is_open")
    )
    num_main = col("main_tiles")
    num_other = col("other_tiles")
    node_hash = xxhash64("node")
    in_main = col("component").eqNullSafe(col("main"))
    tile = when(in_main, num_other + pmod(node_hash, num_main)).otherwise(
        pmod(node_hash, num_other)
    )
    num_paired_tiles = when(in_main, num_other).otherwise(num_other + num_main)
    return (
        skew_join_groups(members, store(unresolved_buckets), "bucket", "total")
        .withColumn("tile", tile)
        .withColumn("met", explode(sequence(lit(0), num_paired_tiles - 1)))
        .select(
            col("bucket").alias("group"),
            least("tile", "met").alias("left"),
            greatest("tile", "met").alias("right"),
            *("tile", "node", "component", "home"),
        )
    )


def _cluster_texts(docs: DataFrame, sketcher: Sketcher, tile_weight: int) -> DataFrame:
    """Return each distinct text in ``docs`` with its cluster representative as ``leader``."""
    nodes = _build_nodes(docs, sketcher)
    buckets = _find_shared_buckets(nodes)
    anchored = nodes.join(
        buckets.groupBy("node").agg(F.min("anchor").alias("anchor")), "node"
    )
    join_key = struct("digest", "id").alias("source")
    texts = docs.select(join_key, "text").dropDuplicates(["source"])
    candidates = store(
        anchored.withColumn("source", join_key).join(texts, "source").drop("source")
    )

    batches = store(_build_anchor_batches(candidates, tile_weight / 4))
    node = col("node")
    singletons = batches.drop("weight", "deal").withColumns(
        {"component": node, "home": node}
    )
    components = connected_components(
        _find_verified_links(singletons, candidates, sketcher)
    )
    node_components = (
        batches.filter("deal = 0")
        .select("node", "weight", "home")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    members = store(buckets.drop("anchor").join(node_components, "node"))
    new_edges = _find_verified_links(
        _build_bucket_batches(members, tile_weight), candidates, sketcher
    )
    return with_component_representatives(
        nodes, components.toDF("a", "b").union(new_edges), "digest"
    )


def _prepare_documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    digest = _dedup_key(col(doc_id), sanitize_text(text))
    return docs.select(doc_id, digest, sanitize_text(text).cast("binary")).toDF(
        "id", "digest", "text"
    )


def find_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    ``tile_weight`` is the approximate number of texts per tile; it affects only the execution plan.

    Texts are compared without truncation. Null, empty and whitespace-only texts match nothing.
    Null ids sort last. If different texts in a component share the minimum id, only one is kept,
    while identical rows all get the same result. Other columns are ignored regardless of their
    names, and empty input produces empty output.
    """
    prepared = _prepare_documents(docs, doc_id, text)
    clusters = _cluster_texts(prepared, sketcher, tile_weight)
    clusters = store(clusters.select("digest", "copies", "n_shingles", "leader"))
    is_kept = col("id").eqNullSafe(col("leader.id")) & (
        col("digest") == col("leader.digest")
    )
    return skew_join_groups(prepared.drop("text"), clusters, "digest", "copies").select(
        col("id").alias(doc_id),
        "n_shingles",
        col("leader.id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` cluster, with columns unchanged."""
    clusters = _cluster_texts(
        _prepare_documents(docs, doc_id, text), sketcher, tile_weight
    )
    (key_col,) = unique_column_names(docs, "source_row")
    leaders = clusters.filter("digest = leader.digest").select(
        struct("digest", "id").alias(key_col)
    )
    digest = _dedup_key(col(doc_id), sanitize_text(text))
    keyed = docs.withColumn(
        key_col, struct(digest.alias("digest"), col(doc_id).alias("id"))
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(store(leaders), key_col, "semi")
        .drop(key_col)
    )
