"""Helpers for building small test corpora. All text is synthetic, including malformed text."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "123 456 !!!",
    "It's  two  blanks ,\n\n a  \n line\r\nend;don't. ",
    "no\u00a0break \u00a0 wide\u3000 next\x85 line\u2028 x\x1c y \u180e z",
    "École ÜBER straße İstanbul ǅ e\u0301",
    "你好，世界。こんにちは 🙂🙂 👩\u200d👩\u200d👧 𝒜.",
    "before <|endoftext|> and  <|endoftext|>\n<s> </s> <unk> <0x0A>",
    "nul\x00byte ▁ ▁▁piece▁ \ufeff\ufffd",
    "x" * 9000,
    " " * 5000 + "y",
]

# Column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    """id key tie size shard slot row lane rank serial before source_row sort_key
    sort_range words ids piece start length offset sequence_id position score lang_pred n_tokens
    label digest node vector weight count kept component_id n_words host path rule verdict
    common""".split()
)


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    df = spark.createDataFrame(list(rows), schema)
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return numbered edge-case texts, plus a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts], start=1))
    return [
        *rows,
        rows[6],
        (7, "the same id, another text"),
        (None, "no id"),
        (None, None),
    ]


def generate_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` distinct words of three to eight letters from ``alphabet``."""
    rng, words = random.Random(seed), {}
    while len(words) < count:
        words["".join(rng.choices(alphabet, k=rng.randint(3, 8)))] = None
    return list(words)


def generate_text(rng: random.Random, words: list[str], length: int) -> str:
    """Generate text by sampling ``length`` words with a Zipf distribution over ``words``."""
    return " ".join(
        rng.choices(words, [1 / (rank + 1) for rank in range(len(words))], k=length)
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_table(data_dir, name: str, schema: dict[str, pa.DataType], rows) -> None:
    """Write ``rows`` as a Parquet table in ``data_dir``."""
    records = [dict(zip(schema, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema)), f"{data_dir}/{name}.parquet"
    )


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
