"""Column functions for cleaning text and splitting it into lines, words and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    try_validate_utf8,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Matches a comma, an optional quoted section (possibly unterminated), then the rest of the field.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF, CRLF or CR. A trailing line ending produces an empty last element."""
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return split(text, "\n")


def lines_after_header(text: Column) -> Column:
    """Return the non-empty lines after the header line, or an empty array for null input."""
    lines = split_lines(coalesce(text, lit("")))
    return F.filter(lines, lambda line, index: (index > 0) & (line != ""))


def strip_blanks(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def words(text: Column) -> Column:
    """Split ``text`` into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE_PATTERN}]+"), 0)


def terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric terms. Null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def drop_last_character(text: Column) -> Column:
    """Remove the last character of ``text`` unconditionally."""
    return left(text, length(text) - 1)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for null, empty or invalid input."""
    return when(length(data) > 0, try_validate_utf8(data.cast("string")))


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields.

    Unlike ``from_csv``, this preserves the actual field count. A line contains no line breaks, so
    LF can safely mark the start of each field and CR the end of its quoted section.
    """
    marked = regexp_replace(concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1\r$2")
    unquoted = regexp_replace(marked, r'\A\n|"(")|\r([^\n]*+)', "$1$2")
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))
