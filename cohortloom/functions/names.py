"""Helpers for quoting SQL identifiers and literals.

Extracts have hundreds of columns. Building a Column object for each costs several JVM calls,
so these helpers build expressions over many columns as a single SQL string.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Escape ``text`` as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or spaces."""
    return col(quoted(name))


def array_of(names: Iterable[str]) -> Column:
    """Combine the named columns, which must share a type, into an array."""
    return expr(f"array({', '.join(map(quoted, names))})")


def struct_of(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a literal array of strings."""
    return expr(f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)")
