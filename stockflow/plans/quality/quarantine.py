"""Quarantine invalid records with a reason instead of dropping them or failing the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from stockflow.feeds import news
from stockflow.feeds.bars import data_lines, has_all_cells, with_typed_cells
from stockflow.feeds.responses import read_successful
from stockflow.functions import typed
from stockflow.operators.columns import with_columns_computed_once
from stockflow.operators.skew import ensure_min_parallelism
from stockflow.schemas import BAR_VALUE_COLUMNS
from stockflow.sinks.table import publish
from stockflow.sources.tables import read_table
from stockflow.workspace import cached, scratch_dir


def _explode_valid_parents(
    parents: DataFrame, children: Column, name: str, child_error: Column
) -> DataFrame:
    """Explode and validate the children of valid parents; keep one row per rejected parent."""
    reason = col("reason")
    pos_column = f"{name}_pos"
    exploded = posexplode_outer(when(reason.isNull(), children)).alias(pos_column, name)
    return parents.select("*", exploded).withColumns(
        {
            "reason": when(col(pos_column).isNull(), reason).otherwise(child_error),
            pos_column: coalesce(col(pos_column) + 1, lit(0)),
        }
    )


def quarantine_news(responses: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with one row per invalid response, article or item.

    Positions are 1-based; 0 means the error is at a higher nesting level.
    """
    feed = col("feed")
    items = col("article.ticker_sentiment")
    published_at = typed.compact_time(col("article.time_published"))
    article_error = when(published_at.isNull(), "bad_time").when(
        items.isNull(), "no_items"
    )
    item_error = when(col("item.ticker").isNull(), "no_ticker").when(
        col("item.ticker_sentiment_label").isNull(), "no_label"
    )
    checked = with_columns_computed_once(responses, feed=news.feed("time_published"))
    checked = checked.select(
        "fetch_id", "feed", news.response_error_reason(feed).alias("reason")
    )
    checked = _explode_valid_parents(checked, feed, "article", article_error)
    checked = _explode_valid_parents(checked, items, "item", item_error)
    rejects = checked.select("fetch_id", "article_pos", "item_pos", "reason")
    return publish(rejects.dropna(subset="reason"), path)


def news_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid records in all landed news."""
    responses = ensure_min_parallelism(
        read_table(spark, data_dir, "news_responses"), "fetch_id"
    )
    return quarantine_news(responses, scratch_dir(spark, "news-rejects"))


def validate_intraday_bars(
    responses: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate intraday lines, then overwrite and return the ``bars`` and ``quarantine`` tables.

    A quarantined line keeps its raw text, and ``verdict`` names the first check it failed.
    """
    low = col("low_price")
    high = col("high_price")
    in_range = col("open_price").between(low, high) & col("close_price").between(
        low, high
    )
    status = (
        when(~has_all_cells(), "cell_count")
        .when(col("bar_time").isNull(), "bad_time")
        .when(~typed.all_not_null(*BAR_VALUE_COLUMNS), "bad_number")
        .when((low == 0) | ~in_range, "bad_range")
        .otherwise("ok")
    )
    is_valid = col("verdict") == "ok"
    lines = data_lines(responses.select("fetch_id", "ticker", "body"))
    checked = with_typed_cells(lines, "bar_time", typed.iso_time).withColumn(
        "verdict", status
    )
    lineage_columns = ("fetch_id", "line_no", "ticker")
    with cached(
        checked.drop("cells").withColumn("line", when(~is_valid, col("line")))
    ) as checked:
        bars = checked.filter(is_valid).select(
            *lineage_columns, "bar_time", *BAR_VALUE_COLUMNS
        )
        rejects = checked.filter(~is_valid).select(*lineage_columns, "verdict", "line")
        return publish(bars, f"{output_dir}/bars"), publish(
            rejects, f"{output_dir}/quarantine"
        )


def intraday_bars_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed intraday line's validation status, with typed values for valid lines."""
    responses = read_successful(spark, data_dir, "intraday_responses")
    bars, rejects = validate_intraday_bars(responses, scratch_dir(spark, "validated"))
    valid_bars = bars.withColumn("verdict", lit("ok"))
    return rejects.drop("line").unionByName(valid_bars, allowMissingColumns=True)
