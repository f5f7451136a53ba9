"""Conversions between numbers and strings, and arithmetic that ignores nulls.

Nothing here raises on bad data or depends on ``spark.sql.ansi.enabled``.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, try_divide, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

# A decimal number in ASCII digits, with optional sign, fraction, exponent and surrounding spaces.
NUMERIC_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Spark formats doubles in scientific notation at or above this magnitude.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double; null if it is invalid.

    Stricter than a cast, which also accepts ``NaN``, ``Infinity``, ``1f`` and hexadecimal.
    """
    return when(text.rlike(NUMERIC_PATTERN), finite_or_null(text.try_cast("double")))


def is_whole(number: Column) -> Column:
    """Check whether ``number`` is finite and has no fractional part."""
    return number - rint(number) == 0


def to_plain_string(value: Column, data_type: DataType) -> Column:
    """Format ``value`` in plain notation: ``930.0`` as ``930`` and ``1e7`` as ``10000000``."""
    if not isinstance(data_type, (DoubleType, FloatType)):
        return value.cast("string")
    formatted = call_function("format_number", value, lit("0.##########"))
    return (
        when(F.abs(finite_or_null(value)) >= _SCIENTIFIC_NOTATION_THRESHOLD, formatted)
        .when(is_whole(value), value.try_cast("bigint").cast("string"))
        .otherwise(value.cast("string"))
    )


def safe_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to the ``target`` type; null if it cannot be represented.

    Numeric targets require strictly numeric strings, and integer targets require whole numbers:
    ``'1994.0'`` becomes 1994, while ``'unk'``, ``'NaN'`` and ``1994.5`` become null.
    """
    if isinstance(target, StringType):
        return to_plain_string(value, source)
    if not isinstance(target, NumericType) or isinstance(source, IntegralType):
        return value.try_cast(target)
    if isinstance(source, NumericType):
        number = finite_or_null(value.cast("double"))
    else:
        value = value.cast("string")
        number = parse_number(value)
    # Try the direct cast first, since casting through a double can lose precision.
    converted = coalesce(value.try_cast(target), number.try_cast(target))
    if isinstance(target, IntegralType):
        return when(is_whole(number), converted)
    return (
        number
        if isinstance(target, DoubleType)
        else when(number.isNotNull(), converted)
    )


def format_fixed(number: Column, decimals: int) -> Column:
    """Format ``number`` to exactly ``decimals`` places, with no digit grouping or negative zero.

    Rounds the shortest decimal representation half away from zero, so 1.005 becomes ``1.01``.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", F.round(number, decimals), lit(pattern))


def sum_non_null(*numbers: Column) -> Column:
    """Sum the non-null ``numbers``; null if all are null."""
    total = reduce(operator.add, (coalesce(number, lit(0)) for number in numbers))
    return when(coalesce(*numbers).isNotNull(), total)


def count_true(*conditions: Column) -> Column:
    """Count the ``conditions`` that are true, treating null as false."""
    return reduce(
        operator.add, (cond.eqNullSafe(True).cast("bigint") for cond in conditions)
    )


def count_non_null(*values: Column) -> Column:
    """Count the non-null ``values``."""
    return count_true(*(value.isNotNull() for value in values))


def mean_non_null(*numbers: Column) -> Column:
    """Return the mean of the non-null ``numbers``; null if all are null."""
    return try_divide(sum_non_null(*numbers), count_non_null(*numbers))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is 0."""
    return try_divide(100.0 * part, total)
