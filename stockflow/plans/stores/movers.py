"""A typed history of the top movers, for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace

from stockflow.feeds.movers import CATEGORIES, ranked_items, rankings, with_payload
from stockflow.feeds.responses import get_latest_responses, read_successful
from stockflow.functions import typed
from stockflow.schemas import RUN_KEYS
from stockflow.sinks.table import publish
from stockflow.workspace import scratch_dir


def build_movers_history(responses: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the items of each run's latest payload with a ranking.

    Malformed numbers become null; their rows are kept with ``complete`` set to false.
    """
    has_ranking = coalesce(*(col("payload")[name] for name in CATEGORIES)).isNotNull()
    valid_responses = with_payload(responses).drop("body").filter(has_ranking)
    percent = regexp_replace("change_percentage", r"%\z", "")
    items = ranked_items(
        rankings(get_latest_responses(valid_responses, RUN_KEYS))
    ).select(
        *RUN_KEYS,
        "category",
        "position",
        "ticker",
        typed.signed_amount(col("price")).alias("price"),
        typed.signed_amount(col("change_amount")).alias("change_amount"),
        typed.signed_amount(percent).alias("change_percent"),
        typed.volume(col("volume")).alias("volume"),
    )
    is_complete = typed.all_not_null(
        "ticker", "price", "change_amount", "change_percent", "volume"
    )
    return publish(items.withColumn("complete", is_complete), path)


def movers_typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movers history from all landed payloads and return it."""
    responses = read_successful(spark, data_dir, "movers_responses")
    return build_movers_history(responses, scratch_dir(spark, "movers-history"))
