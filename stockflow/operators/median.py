"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, percentile_approx, when


def exact_medians_by_period(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of a non-null double column for a few groups of any size.

    ``keys`` must be low-cardinality calendar keys (a date, or a month and a label), as one row per
    group is broadcast. Spark's built-in ``median`` collects a whole group in one task. Here,
    approximate percentiles first bound the median. Values outside the bounds are only counted,
    and those within, about ``6 / accuracy`` of the group, are ranked exactly. Scans ``df`` twice.
    """
    margin = 3 / accuracy
    value = col(value_col)
    # percentile_approx picks the lower of two middle values, so negate to get the upper bound.
    bounds = df.groupBy(*keys).agg(
        percentile_approx(value, 0.5 - margin, accuracy).alias("_low"),
        (-percentile_approx(-value, 0.5 - margin, accuracy)).alias("_high"),
    )
    clamped = (
        when(value < col("_low"), float("-inf"))
        .when(value > col("_high"), float("inf"))
        .otherwise(value)
    )
    counts = (
        df.join(broadcast(bounds), list(keys))
        .groupBy(*keys, clamped.alias(value_col))
        .count()
    )

    window = Window.partitionBy(*keys)
    ranked = counts.withColumn(
        "_past_half",
        2 * F.sum("count").over(window.orderBy(value_col))
        - F.sum("count").over(window),
    )
    lower = F.min(when(col("_past_half") >= 0, value))
    upper = F.min(when(col("_past_half") > 0, value))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
