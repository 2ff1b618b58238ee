"""Group confirmed duplicate pairs into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from stockflow.llm.frames import store
from stockflow.operators.graph import connected_components
from stockflow.operators.skew import find_skewed_keys, salted_join


def skew_join_groups(
    df: DataFrame, groups_df: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Join ``df`` with the materialized ``groups_df``, salting hot keys based on ``count_col``."""
    return salted_join(
        df,
        groups_df,
        [join_key],
        hot=find_skewed_keys(groups_df, [join_key], counted_in=count_col),
    )


def with_component_representatives(
    nodes_df: DataFrame, edges_df: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Add a ``leader`` column with the representative of each node's connected component.

    ``nodes_df`` has a unique ``node`` and an ``id``; ``edges_df`` has endpoints ``a`` and ``b``.
    The representative is a struct of the ``id`` and ``tie_breakers`` of the node that sorts first
    by those columns, with null ids last.
    """
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", *tie_breakers)
    components_df = connected_components(edges_df)
    representatives_df = (
        components_df.join(nodes_df, "node")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"), count("*").alias("members"))
    )
    assignments_df = skew_join_groups(
        components_df, store(representatives_df), "component", "members"
    ).select("node", "leader")
    return nodes_df.join(assignments_df, "node", "left").withColumn(
        "leader", coalesce("leader", sort_key)
    )
