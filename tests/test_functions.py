"""Tests comparing column expressions with Python's parsers. All malformed input is synthetic."""

import csv
import html
import json
import random
from datetime import date, datetime
from decimal import Decimal
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import col

from stockflow.functions import clock, text, typed
from stockflow.functions.json import is_object, is_valid, parse_object, string_field


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_matches_reference(spark, expression, reference, values):
    actual = dict(zip(values, evaluate_expression(spark, expression, values)))
    assert {
        value: actual[value] for value in values if actual[value] != reference(value)
    } == {}


def generate_random_strings(fragments, count=2_000, max_fragments=10):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def test_csv_cells_matches_csv_module(spark):
    lines = generate_random_strings(['"', '"', ",", ",", "a", " ", "\\", "$1", "é"])
    assert_matches_reference(
        spark, text.csv_cells, lambda line: next(csv.reader([line])), lines
    )


def test_splits_lines_only_on_lf_crlf_or_cr(spark):
    bodies = ["h\r\na\rb\n\nc\x0bd\u2028e\n", "\nh", "h", "", None]
    expected = [["a", "b", "c\x0bd\u2028e"], ["h"], [], [], []]
    assert evaluate_expression(spark, text.lines_after_header, bodies) == expected


def test_strip_and_split_handle_unicode_whitespace(spark):
    values = generate_random_strings(
        [" ", "\t", "\r", "\xa0", "\x85", "\u2003", "\u3000", "\u200b", "a"], 500
    )
    assert_matches_reference(spark, text.strip_blanks, str.strip, values)
    assert_matches_reference(spark, text.words, str.split, values)


def test_utf8_text_returns_null_for_empty_or_invalid_bytes(spark):
    values = ["é📈".encode(), b"", None, b"\xff", b"\xed\xa0\x80", b"\xc0\xaf"]
    assert evaluate_expression(spark, text.utf8_text, values, "binary") == [
        "é📈",
        *[None] * 5,
    ]


@pytest.mark.parametrize(
    ("convert", "good", "value", "bad"),
    [
        (
            typed.price,
            "007.5",
            Decimal("7.5"),
            ["-1", "1.", ".5", "1.23456", "1e3", "1" * 15],
        ),
        (typed.signed_amount, "-0.25", Decimal("-0.25"), ["+1", "--1", "1,000"]),
        (typed.volume, "9" * 18, 10**18 - 1, ["9" * 19, "1.0", "٣"]),
        (typed.iso_date, "2024-02-29", date(2024, 2, 29), ["2023-02-29", "2024-2-9"]),
        (
            typed.iso_time,
            "2024-03-10 02:30:00",
            datetime(2024, 3, 10, 2, 30),
            ["2024-03-10"],
        ),
        (
            typed.compact_time,
            "20240310T023000",
            datetime(2024, 3, 10, 2, 30),
            ["20240310T0230", "20240230T023000", "20240310T240000", "20240310T235960"],
        ),
    ],
)
def test_type_conversions_require_exact_format(spark, convert, good, value, bad):
    bad = [*bad, f" {good}", f"{good}\n", "", None]
    assert evaluate_expression(spark, convert, [good, *bad]) == [
        value,
        *[None] * len(bad),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_times = [datetime(2024, 3, 10, 2, 44, 59, 999_999)]
    floored = evaluate_expression(
        spark, lambda t: clock.floor_minutes(t, 15), dst_gap_times, "timestamp_ntz"
    )
    assert floored == [datetime(2024, 3, 10, 2, 30)]
    micros = evaluate_expression(
        spark, clock.epoch_micros, dst_gap_times, "timestamp_ntz"
    )
    assert micros == [1_710_038_699_999_999]


_INVALID = object()


def try_parse_json(document):
    try:
        return json.loads(document, parse_constant=int)
    except ValueError:
        return _INVALID


def make_corrupted_documents():
    rng = random.Random(0)
    valid = [
        '{"ticker":"A","event":"b"}',
        '{"a": [1, {"b": null}],\n"ticker": "\\u00e9"} ',
        "[1]",
    ]
    documents = [
        *valid,
        "null",
        '"text"',
        '{"a": NaN}',
        '{"ticker": 7}',
        '{},"a":{}',
        "{}{}",
    ]
    documents += ['{"a": 1, "a": 2, "ticker": "A"}', '{"ticker": "A", "ticker": "B"}']
    documents += [f'{valid[0]}],"{key}":[{{}}' for key in ("x", "values")]
    documents += [
        f'{valid[0]}],"whole":true}} junk',
        f"{valid[0]},{{}}]}}",
        f"{valid[0]},null",
    ]
    for document in rng.choices(valid, k=1_500):
        pos = rng.randrange(len(document) + 1)
        replacement = rng.choice(["", '"', "'", "}", "{", ",", "\n", "\\", "x"])
        documents.append(
            document[:pos] + replacement + document[pos + rng.choice([0, 1, 99]) :]
        )
    return documents


def test_json_validation_checks_entire_document(spark):
    documents = make_corrupted_documents()
    assert_matches_reference(
        spark,
        is_valid,
        lambda document: try_parse_json(document) is not _INVALID,
        documents,
    )
    assert_matches_reference(
        spark,
        is_object,
        lambda document: isinstance(try_parse_json(document), dict),
        documents,
    )


def test_string_field_matches_json_module(spark):
    def extract_ticker(document):
        parsed = try_parse_json(document)
        value = parsed.get("ticker") if isinstance(parsed, dict) else None
        return value if isinstance(value, str) else None

    assert_matches_reference(
        spark,
        lambda value: string_field(value, "ticker"),
        extract_ticker,
        make_corrupted_documents(),
    )


def test_parse_object_nulls_only_values_with_mismatched_types(spark):
    schema = "a array<struct<x string>>, b array<struct<x string>>"
    document = '{"a": "text", "b": [{"x": "1"}, 5, {"x": "2"}]}'
    [parsed] = evaluate_expression(
        spark, lambda value: parse_object(value, schema), [document]
    )
    assert parsed.asDict(recursive=True) == {
        "a": None,
        "b": [{"x": "1"}, None, {"x": "2"}],
    }


class DivWordParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.open_divs, self.found = [], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.open_divs.append([])
            if "code" in (dict(attrs).get("class") or "").split():
                self.found.append(self.open_divs[-1])

    def handle_endtag(self, tag):
        if tag == "div" and self.open_divs:
            self.open_divs.pop()

    def handle_data(self, data):
        if not self.cdata_elem:
            for words in self.open_divs:
                words.extend(data.split())
