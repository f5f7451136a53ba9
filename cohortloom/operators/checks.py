"""Data-quality checks for any table. Each ``check_*`` returns the rows that fail it.

To evaluate multiple row-level rules in one pass, call :func:`failed_checks` with conditions from
:mod:`cohortloom.functions.rules`.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    count,
    explode,
    length,
    lower,
    when,
)
from pyspark.sql.types import ArrayType

from cohortloom.functions import rules
from cohortloom.functions.documents import parse_document, variant_to_string_structs
from cohortloom.functions.names import column
from cohortloom.operators.joins import join_on, disable_broadcast


def failed_checks(violations: Mapping[str, Column]) -> Column:
    """Return the names of the rules each row violates, given ``{name: violation condition}``."""
    return array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )


def _is_array_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, ArrayType)


def check_json(df: DataFrame, name: str) -> DataFrame:
    """Return rows where the column contains malformed JSON."""
    return df.filter(rules.is_malformed_json(column(name)))


def check_structure(df: DataFrame, name: str, required: Sequence[str]) -> DataFrame:
    """Return rows with valid JSON that is not an array of objects with ``required`` string fields."""
    parsed = df.withColumn("_document", parse_document(column(name), required))
    incomplete = rules.has_incomplete_elements(
        variant_to_string_structs(F.col("_document"), required), required
    )
    return parsed.filter(F.col("_document").isNotNull() & incomplete).drop("_document")


def check_pattern(
    df: DataFrame, name: str, regex: str = rules.NAME_PATTERN
) -> DataFrame:
    """Return rows where the column does not fully match ``regex``."""
    return df.filter(rules.violates_pattern(column(name), regex))


def check_required_when(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """Return rows where ``condition`` is true and the column is null or empty."""
    return df.filter(rules.is_missing_when(condition, column(name)))


def check_columns_match(
    df: DataFrame, left: str | Column, right: str | Column
) -> DataFrame:
    """Return rows where two columns or expressions differ, using null-safe comparison."""
    operands = (column(col) if isinstance(col, str) else col for col in (left, right))
    return df.filter(rules.is_mismatch(*operands))


def check_allowed_values(
    df: DataFrame, name: str, allowed: Iterable[Any], where: Column | None = None
) -> DataFrame:
    """Return rows whose value is not in ``allowed``, optionally filtered by ``where``."""
    return df.filter(rules.is_not_allowed(column(name), allowed, where))


def check_size(
    df: DataFrame, name: str, low: int | None = None, high: int | None = None
) -> DataFrame:
    """Return rows whose string or array length is below ``low`` or above ``high``."""
    size_fn = array_size if _is_array_column(df, name) else length
    return df.filter(rules.is_out_of_bounds(size_fn(column(name)), low, high))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with duplicate ``keys``, adding the row count per key as ``n_rows``."""
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )
    return join_on(df, disable_broadcast(duplicate_keys), keys, "inner")


def check_references(
    child: DataFrame,
    name: str,
    parent: DataFrame,
    key: str,
    ignore_case: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``child`` rows whose foreign key is not in ``parent``, once per ``missing`` value.

    Column ``name`` holds a foreign key to ``parent[key]``, or an array of them; nulls are
    ignored. ``within`` lists additional join keys that must match between child and parent.
    """
    values = column(name) if _is_array_column(child, name) else array(column(name))
    references = child.withColumn("missing", explode(values)).filter(
        "missing IS NOT NULL"
    )
    parent_keys = parent.select(*within, column(key).alias("missing"))
    if ignore_case:
        references = references.withColumn("missing", lower("missing"))
        parent_keys = parent_keys.withColumn("missing", lower("missing"))
    return join_on(
        references,
        disable_broadcast(parent_keys.distinct()),
        [*within, "missing"],
        "left_anti",
    )
