"""Parsing and validation of clock times, which diaries record as unpadded ``HHMM``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    struct,
    substring,
    when,
)

MINUTES_PER_DAY = 24 * 60

# Matches 00:00 to 23:59, plus 24:00 for end-of-day midnight.
_CLOCK_TIME_PATTERN = r"\A(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)\z"


def hhmm_to_text(hhmm: Column) -> Column:
    """Zero-pad or truncate to four characters and insert a colon: ``930`` becomes ``09:30``.

    Returns null for an empty string. The range is not validated; see :func:`parse_clock_time`.
    """
    return when(hhmm != "", overlay(lpad(hhmm, 4, "0"), lit(":"), 3, 0))


def is_valid_clock_time(text: Column) -> Column:
    """Check whether ``text`` is a valid ``HH:MM`` time."""
    return text.rlike(_CLOCK_TIME_PATTERN)


def format_clock_time(text: Column) -> Column:
    """Format ``HH:MM`` as ``HH:MM:SS``; null if the time is invalid."""
    return when(is_valid_clock_time(text), concat(text, lit(":00")))


def is_hhmm(text: Column) -> Column:
    """Check whether ``text`` is a valid time in the diary ``HHMM`` format."""
    return (length(text) <= 4) & is_valid_clock_time(hhmm_to_text(text))


def is_published_clock(text: Column) -> Column:
    """Check whether ``text`` is an ``HH:MM:SS`` time from 00:00:00 to 24:00:00."""
    has_seconds = text.rlike(r"\A.{5}:[0-5][0-9]\z")
    return is_valid_clock_time(left(text, lit(5))) & has_seconds & (text <= "24:00:00")


def clock_time_to_seconds(text: Column) -> Column:
    """Convert ``HH:MM`` to seconds since midnight; null if the time is invalid."""
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (1, 4))
    return when(is_valid_clock_time(text), hours * 3600 + minutes * 60)


def parse_clock_time(text: Column) -> Column:
    """Parse ``HH:MM`` into ``struct(text, seconds)``; null if the time is invalid."""
    parsed = struct(
        format_clock_time(text).alias("text"),
        clock_time_to_seconds(text).alias("seconds"),
    )
    return when(is_valid_clock_time(text), parsed)


def minutes_until(start_seconds: Column, end_seconds: Column) -> Column:
    """Return the minutes elapsed between two times of day, wrapping around midnight."""
    return pmod((end_seconds - start_seconds) / 60, lit(MINUTES_PER_DAY))
