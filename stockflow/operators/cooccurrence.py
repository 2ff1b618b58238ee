"""Co-occurrence operators for items that share groups.

Every function takes distinct ``(group, item)`` memberships and reads them several times, so pass
a materialized DataFrame. Enumerating the pairs of a small group costs at most ``wide`` rows per
member. Larger groups are handled by exact methods that avoid enumerating their pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from stockflow.operators.latest import top_n_per_key
from stockflow.operators.skew import find_skewed_keys, salted_join
from stockflow.workspace import materialize, materialize_all

LARGE_GROUP_THRESHOLD = 64

# Number of a group's members that one task joins against the rest of the group.
_MEMBERS_PER_TASK = 256

# An item's signature holds up to this many of its largest groups, which skip pair enumeration.
_WIDEST = 8


def find_large_groups(members: DataFrame, wide: int) -> DataFrame:
    """Return the groups with more than ``wide`` items, along with their ``size``."""
    return (
        members.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > wide)
    )


def _get_largest_memberships(
    members: DataFrame, groups: DataFrame, max_per_item: int
) -> DataFrame:
    skewed_keys = find_skewed_keys(groups, ["group"], counted_in="size")
    with_sizes = salted_join(members, groups, ["group"], hot=skewed_keys)
    ranked = top_n_per_key(with_sizes, ["item"], max_per_item, desc("size"), "group")
    return materialize(ranked.select("group", "item"))


def _join_on_group(members_a: DataFrame, members_b: DataFrame) -> DataFrame:
    skewed_keys = find_skewed_keys(members_a, ["group"], _MEMBERS_PER_TASK)
    left = members_a.withColumnRenamed("item", "a")
    right = members_b.withColumnRenamed("item", "b")
    return salted_join(left, right, ["group"], hot=skewed_keys).select("a", "b")


def _count_pairs(members: DataFrame) -> DataFrame:
    pairs = _join_on_group(members, members).filter(col("a") < col("b"))
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def count_shared_groups(
    members: DataFrame, at_least: int = 1, wide: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return pairs ``a < b`` that share ``at_least`` or more groups, with the count as ``shared``.

    Candidate generation excludes each item's ``at_least - 1`` largest groups. A qualifying pair still
    co-occurs in its smallest common group (prefix filtering; Bayardo, Ma and Srikant, 2007), so a
    single huge group yields no candidates. Excluded groups are then checked for candidates only.
    """
    meets_threshold = col("shared") >= at_least
    large_groups = find_large_groups(members, wide)
    if at_least == 1 or large_groups.isEmpty():
        return _count_pairs(members).filter(meets_threshold)

    excluded = _get_largest_memberships(
        members, materialize(large_groups), at_least - 1
    )
    candidates = materialize(
        _count_pairs(members.join(excluded, ["group", "item"], "left_anti"))
    )

    def find_excluded_matches(item_col: str, other_col: str) -> DataFrame:
        candidate_groups = salted_join(
            candidates, excluded.withColumnRenamed("item", item_col), [item_col]
        )
        other_members = members.withColumnRenamed("item", other_col)
        return salted_join(
            materialize(candidate_groups),
            other_members,
            ["group", other_col],
            "left_semi",
        )

    matches = (
        find_excluded_matches("a", "b")
        .unionByName(find_excluded_matches("b", "a"))
        .distinct()
    )
    counts = candidates.unionByName(matches.select("a", "b", lit(1).alias("shared")))
    return (
        counts.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_threshold)
    )


def _build_group_signatures(
    members: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return item signatures (``circle``: sorted largest groups) and the remaining memberships."""
    largest = _get_largest_memberships(members, materialize(groups), _WIDEST)
    signatures = largest.groupBy("item").agg(
        sort_array(collect_list("group")).alias("circle")
    )
    return materialize_all(
        signatures, members.join(largest, ["group", "item"], "left_anti")
    )


def _non_empty_subsets(array_col: str) -> Column:
    """Return all non-empty subsets of an array column."""

    def select_subset(mask: Column) -> Column:
        return F.filter(array_col, lambda _, i: getbit(mask, i) == 1)

    return transform(
        sequence(lit(1), F.pow(2, size(array_col)).cast("int") - 1), select_subset
    )


def build_spanning_edges(
    members: DataFrame, at_least: int, wide: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as :func:`count_shared_groups`.

    Items whose signatures share a subset of ``at_least`` groups are linked to one representative.
    Only pairs that co-occur outside a signature are enumerated.
    """
    large_groups = find_large_groups(members, wide)
    if large_groups.isEmpty():
        return _count_pairs(members).filter(col("shared") >= at_least).select("a", "b")

    signatures, remaining = _build_group_signatures(members, large_groups)
    subsets = F.filter(
        _non_empty_subsets("circle"), lambda subset: size(subset) == at_least
    )
    item_subsets = materialize(
        signatures.select(col("item").alias("a"), explode(subsets).alias("set"))
    )
    star_edges = salted_join(
        item_subsets, item_subsets.groupBy("set").agg(F.min("a").alias("b")), ["set"]
    )

    candidates = materialize(
        _join_on_group(remaining, members).filter("a != b").groupBy("a", "b").count()
    )
    signature_groups = signatures.select(
        col("item").alias("a"), explode("circle").alias("group")
    )
    candidate_groups = materialize(salted_join(candidates, signature_groups, ["a"]))
    other_members = members.withColumnRenamed("item", "b")
    matches = salted_join(candidate_groups, other_members, ["group", "b"], "left_semi")
    counts = candidates.union(matches.select("a", "b", lit(1))).groupBy("a", "b")
    pair_edges = counts.agg(F.sum("count").alias("shared")).filter(
        col("shared") >= at_least
    )
    return star_edges.select("a", "b").union(pair_edges.select("a", "b"))


def count_neighbours(
    members: DataFrame, wide: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Count the other items that share a group with each ``item``, as ``partners``.

    Neighbours with overlapping signatures are counted by inclusion-exclusion over the subsets of
    the item's signature. Only pairs that co-occur outside a signature are enumerated.
    """
    large_groups = find_large_groups(members, wide)
    if large_groups.isEmpty():
        pairs = _join_on_group(members, members).distinct()
        return pairs.groupBy(col("a").alias("item")).agg(
            (count("*") - 1).alias("partners")
        )

    signatures, remaining = _build_group_signatures(members, large_groups)
    subsets = (
        signatures.groupBy("circle")
        .count()
        .withColumn("set", explode(_non_empty_subsets("circle")))
    )
    subsets = materialize(subsets)
    sign = size("set") % 2 * 2 - 1
    terms = subsets.groupBy("set").agg(F.sum(sign * col("count")).alias("term"))
    union_sizes = (
        salted_join(subsets, terms, ["set"])
        .groupBy("circle")
        .agg(F.sum("term").alias("count"))
    )
    overlap_counts = salted_join(signatures, union_sizes, ["circle"]).select(
        "item", "count"
    )

    pairs = _join_on_group(remaining, members)
    pairs = pairs.union(pairs.select("b", "a")).distinct()
    for side in "ab":
        pairs = salted_join(
            materialize(pairs), signatures.toDF(side, f"circle_{side}"), [side], "left"
        )
    disjoint_pairs = pairs.filter(
        ~arrays_overlap("circle_a", "circle_b").eqNullSafe(True)
    )
    counts = overlap_counts.union(disjoint_pairs.groupBy("a").count())
    return counts.groupBy("item").agg((F.sum("count") - 1).alias("partners"))
