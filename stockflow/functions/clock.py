"""Arithmetic on ``timestamp_ntz`` values that never depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, hour, lit, pmod, unix_micros

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The regular session in minutes since midnight: from 09:30 up to but excluding 16:00.
SESSION_OPEN = 9 * 60 + 30
SESSION_CLOSE = 16 * 60

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration(micros: Column | int) -> Column:
    """An interval of so many microseconds."""
    return expr(_MICROSECOND) * micros


def epoch_micros(time: Column) -> Column:
    """Microseconds since 1970; a date counts as its midnight."""
    since_epoch = time.cast("timestamp_ntz") - expr(_EPOCH)
    return call_function("div", since_epoch, expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """The time so many microseconds after the start of 1970."""
    return expr(_EPOCH) + duration(micros)


def to_utc_ntz(instant: Column) -> Column:
    """What a clock in UTC showed at a zoned timestamp."""
    return from_micros(unix_micros(instant))


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, rounded towards zero."""
    return call_function("div", end - start, expr("INTERVAL '0.001' SECOND"))


def minute_of_day(time: Column) -> Column:
    """Whole minutes since midnight."""
    return hour(time) * 60 + F.minute(time)


def at_minute(day: Column, minute: Column) -> Column:
    """The time so many minutes after the midnight that starts ``day``."""
    return day.cast("timestamp_ntz") + expr("INTERVAL '1' MINUTE") * minute


def floor_micros(micros: Column, width: Column | int) -> Column:
    """:func:`floor_minutes` on :func:`epoch_micros`, for steps that needn't build a time yet."""
    return micros - pmod(micros, DAY) % (lit(MINUTE).cast("bigint") * width)


def floor_minutes(time: Column, width: Column | int) -> Column:
    """The start of the window of ``width`` minutes, counted from midnight, holding ``time``."""
    return from_micros(floor_micros(epoch_micros(time), width))


def in_session(time: Column) -> Column:
    """Whether ``time`` falls in the regular session."""
    return minute_of_day(time).between(SESSION_OPEN, SESSION_CLOSE - 1)
