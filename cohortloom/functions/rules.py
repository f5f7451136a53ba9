"""Row-level validation rules. Each returns true for a violation and false otherwise, never null."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, isnull, lit

from cohortloom.functions.documents import is_json

# A lower-case letter, then lower-case letters, digits and underscores.
NAME_PATTERN = "[a-z][a-z0-9_]*"


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def is_malformed_json(text: Column) -> Column:
    """Flag non-null strings that are not valid JSON."""
    return text.isNotNull() & ~is_json(text)


def violates_pattern(text: Column, regex: str = NAME_PATTERN) -> Column:
    """Flag non-null strings that do not fully match ``regex``."""
    return _null_to_false(~text.rlike(rf"\A(?:{regex})\z"))


def is_missing_when(condition: Column, value: Column) -> Column:
    """Flag null or empty values in rows where ``condition`` is true."""
    return _null_to_false(condition) & ~_null_to_false(value.cast("string") != "")


def is_mismatch(left: Column, right: Column) -> Column:
    """Flag values that differ, using null-safe equality."""
    return ~left.eqNullSafe(right)


def is_not_allowed(
    value: Column, allowed: Iterable[Any], where: Column | None = None
) -> Column:
    """Flag values not in ``allowed``, optionally only in rows matching ``where``.

    Null is allowed only if ``None`` is listed.
    """
    allowed = list(allowed)
    is_allowed = _null_to_false(
        value.isin([item for item in allowed if item is not None])
    )
    if None in allowed:
        is_allowed = is_allowed | value.isNull()
    return ~is_allowed if where is None else _null_to_false(where) & ~is_allowed


def is_out_of_bounds(
    size: Column, low: Column | int | None = None, high: Column | int | None = None
) -> Column:
    """Flag sizes below ``low`` or above ``high``, treating a null size as 0."""
    size = coalesce(size, lit(0))
    return _null_to_false(size < lit(low)) | _null_to_false(size > lit(high))


def has_incomplete_elements(elements: Column, required: Iterable[str]) -> Column:
    """Flag struct arrays that are null or have an element with a null ``required`` field."""
    is_invalid = elements.isNull()
    for name in required:
        is_invalid = is_invalid | exists(elements[name], isnull)
    return is_invalid
