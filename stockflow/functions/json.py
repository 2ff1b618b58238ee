"""Strict JSON parsing.

Spark's JSON functions accept single quotes, ignore content after the first value and return
partial results for truncated documents. To validate the entire payload, it is parsed inside an
envelope: an array in which a sentinel must immediately follow it. The envelope key and the
sentinel are random, so a payload can't close the envelope and forge them.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from stockflow.functions.binding import bind

_SENTINEL_KEY = f"seal_{secrets.token_hex(12)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Matches the contents of a JSON string without escape sequences.
_UNESCAPED_STRING_PATTERN = r'[^"\\\x00-\x1f]*+'


def _wrap_in_envelope(text: Column) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _extract_single_value(values: Column, sentinel: Column) -> Column:
    return when(sentinel & (array_size(values) == 2), get(values, 0))


def _parse_variant(text: Column) -> Column:
    def extract_payload(values: Column) -> Column:
        return _extract_single_value(
            values, try_variant_get(get(values, 1), f"$.{_SENTINEL_KEY}", "boolean")
        )

    envelope = try_parse_json(_wrap_in_envelope(text))
    return bind(
        try_variant_get(envelope, f"$.{_SENTINEL_KEY}", "array<variant>"),
        extract_payload,
    )


def parse_object(text: Column, fields: str) -> Column:
    """Parse the given ``fields`` into a struct, or null if ``text`` is not a valid JSON object.

    A field with a mismatched type becomes null without affecting the other fields: the few
    payloads that the fast typed parser rejects are reparsed as variants.
    """
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, unparsed string"

    def extract_payload(envelope: Column) -> Column:
        values = envelope[_SENTINEL_KEY]
        strict = _extract_single_value(
            values, get(values, 1)[_SENTINEL_KEY]
        ).dropFields(_SENTINEL_KEY)
        lenient = try_variant_get(_parse_variant(text), "$", f"struct<{fields}>")
        return when(envelope["unparsed"].isNull(), strict).otherwise(lenient)

    return bind(
        from_json(_wrap_in_envelope(text), schema, _STRICT_JSON_OPTIONS),
        extract_payload,
    )


def is_object(text: Column) -> Column:
    """Return whether ``text`` is a valid JSON object, regardless of its keys."""
    return parse_object(text, "any_key string").isNotNull()


def is_valid(text: Column) -> Column:
    """Return whether ``text`` is valid JSON of any type."""
    return is_object(text) | _parse_variant(text).isNotNull()


def string_field(text: Column, name: str) -> Column:
    """Extract the top-level field ``name`` from a valid JSON object, or null if not a string.

    The common case, a small flat object of unescaped strings with this field first, uses a regex
    fast path that is several times cheaper than parsing.
    """
    other_fields_pattern = f'(?:, ?(?!"{name}")"{_UNESCAPED_STRING_PATTERN}": ?"{_UNESCAPED_STRING_PATTERN}")*+'
    flat_object_pattern = (
        rf'\A\{{"{name}": ?"({_UNESCAPED_STRING_PATTERN})"{other_fields_pattern}\}}\z'
    )
    parsed = bind(
        parse_object(text, f"{name} variant")[name],
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )
    return coalesce(
        get(regexp_extract_all(text, lit(flat_object_pattern), 1), 0), parsed
    )
