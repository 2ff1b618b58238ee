"""Strict casts for provider strings. Values that don't match the expected format become null."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, when

from stockflow.schemas import PRICE_TYPE

_AMOUNT_PATTERN = r"[0-9]{1,14}(?:[.][0-9]{1,4})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(_matches(text, pattern), text.try_cast(data_type))


def price(text: Column) -> Column:
    """Parse an unsigned amount with at most four decimal places."""
    return _cast_if_matches(text, _AMOUNT_PATTERN, PRICE_TYPE)


def signed_amount(text: Column) -> Column:
    """Parse an amount with at most four decimal places and an optional minus sign."""
    return _cast_if_matches(text, f"-?{_AMOUNT_PATTERN}", PRICE_TYPE)


def volume(text: Column) -> Column:
    """Parse an unsigned integer of 1 to 18 digits."""
    return _cast_if_matches(text, "[0-9]{1,18}", "bigint")


def iso_date(text: Column) -> Column:
    """Parse a valid date in the format ``2024-03-01``."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def iso_time(text: Column) -> Column:
    """Parse a valid timestamp in the format ``2024-03-01 09:30:00``."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def compact_time(text: Column) -> Column:
    """Parse a valid timestamp in the format ``20240301T093000``."""
    iso_text = regexp_replace(text, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    is_well_formed = _matches(text, "(?!0000)[0-9]{8}T[0-9]{6}")
    return when(is_well_formed, iso_text.try_cast("timestamp_ntz"))


def all_not_null(*col_names: str) -> Column:
    """Return whether all the named columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))
