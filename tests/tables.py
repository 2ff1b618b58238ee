"""Test helpers for building small input tables and inspecting results."""

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stockflow.schemas import PRICE_TYPE, TABLE_SCHEMAS

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
CSV_HEADER = "timestamp,open,high,low,close,volume"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE_TYPE: pa.decimal128(18, 4),
}


def timestamp_at(day: date, minutes: float = 0) -> datetime:
    """Return the timestamp for 10:00 on ``day``, offset by ``minutes``."""
    return datetime(day.year, day.month, day.day, 10) + timedelta(minutes=minutes)


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Append ``rows`` (in schema column order) to a table in ``data_dir`` as one Parquet file."""
    fields = (field.split(" ") for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_input_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every input table, empty unless rows are provided, and return the directory path."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row as a tuple of ``columns`` (all columns by default)."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def ranking_page(*tickers: str) -> str:
    """Build an HTML page that ranks ``tickers`` in the given order."""
    return "".join(
        f'<div class="company-code"><span class="rank">{rank}</span> {ticker}</div>'
        for rank, ticker in enumerate(tickers, 1)
    )


def price_csv(*timestamps: object, close: object = 1) -> str:
    """Build a CSV response body with one price bar per timestamp."""
    return "\n".join(
        [CSV_HEADER, *(f"{timestamp},1,9,1,{close},100" for timestamp in timestamps)]
    )


def movers_payload(*gainers: str) -> str:
    """Build a complete movers JSON payload with only the gainers list populated."""
    metrics = {
        "price": "2.5",
        "change_amount": "1",
        "change_percentage": "4%",
        "volume": "1,000",
    }
    items = [{"ticker": ticker, **metrics} for ticker in gainers]
    return json.dumps(
        {"top_gainers": items, "top_losers": [], "most_actively_traded": []}
    )


def article(url: str, *tickers: str, label: str = "Bullish", **fields: object) -> dict:
    """Build an article that assigns the sentiment ``label`` to each of ``tickers``."""
    items = [{"ticker": ticker, "ticker_sentiment_label": label} for ticker in tickers]
    return {
        "url": url,
        "time_published": "20240304T090000",
        "ticker_sentiment": items,
        **fields,
    }


def news_payload(*articles: dict) -> str:
    """Build a news JSON payload with ``articles`` as its feed."""
    return json.dumps({"feed": articles})
