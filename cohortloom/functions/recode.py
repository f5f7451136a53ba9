"""Recoding of raw responses into release labels and codes."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN from ``(condition, result)`` pairs, defaulting to ``otherwise``."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return when(text != "", text)


def top_code(value: Column, threshold: float, replacement: float) -> Column:
    """Replace values above ``threshold`` with ``replacement`` to de-identify outliers."""
    return when(value > threshold, replacement).otherwise(value)


def threshold_flag(
    value: Column, threshold: float, on_null: str | None = None
) -> Column:
    """Return ``yes`` above ``threshold``, ``no`` at or below it, and ``on_null`` for null."""
    return first_match(
        [(value > threshold, "yes"), (value <= threshold, "no")], on_null
    )


def recode_values(
    code: Column, mapping: Mapping[Any, Any], on_null: Any = None, on_other: Any = None
) -> Column:
    """Map ``code`` to its label, using ``on_null`` for null and ``on_other`` if it is unmapped."""
    cases = [(code == key, label) for key, label in mapping.items()]
    return first_match([*cases, (code.isNull(), on_null)], on_other)


def recode_partial(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Replace mapped codes and leave all other values unchanged."""
    return recode_values(code, mapping, on_other=code)


def bucketize(
    value: Column, bins: Mapping[float, str], default: str, on_null: Any = None
) -> Column:
    """Label ``value`` using ``bins`` keyed by exclusive upper bound; ``default`` if none match."""
    cases = [
        (value < upper_bound, label) for upper_bound, label in sorted(bins.items())
    ]
    return first_match([*cases, (value.isNotNull(), default)], on_null)


def current_smoker(
    smoke: Column, smoke_curr: Column, otherwise: str | None = None
) -> Column:
    """Recode the Y/N ever- and current-smoking flags to ``yes`` or ``no``; N takes precedence."""
    is_nonsmoker = (smoke == "N") | (smoke_curr == "N")
    return first_match([(is_nonsmoker, "no"), (smoke_curr == "Y", "yes")], otherwise)


def file_prefix(study: str, visit: Column, subject: Column) -> Column:
    """Build the ``<study>-visit<visit>-<subject>`` prefix for overnight signal files.

    Returns null if either key is null.
    """
    visit_text, subject_text = (
        key.try_cast("bigint").cast("string") for key in (visit, subject)
    )
    return concat(lit(f"{study}-visit"), visit_text, lit("-"), subject_text)


def extract_wave(question: Column) -> Column:
    """Extract the survey wave from a question's column name: ``q23a_s1`` gives ``S1``."""
    return concat(lit("S"), null_if_empty(regexp_extract(question, "_s([0-9]+)", 1)))


def question_to_measure(
    question: Column, crosswalk: Mapping[str, Sequence[str]]
) -> Column:
    """Look up the measure for ``question`` in ``crosswalk``; null if it is unmapped."""
    return first_match(
        (question.isin(*names), measure) for measure, names in crosswalk.items()
    )
