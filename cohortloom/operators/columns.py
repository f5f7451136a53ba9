"""Operators for cleaning, selecting and reordering columns, and related row filters.

Every operator here is a single projection or filter, regardless of table width.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, lower
from pyspark.sql.types import DataType, StringType

from cohortloom.functions.names import column, quoted
from cohortloom.functions.numbers import safe_cast, to_plain_string

# The metadata key that stores a column's label.
LABEL = "label"


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``ValueError`` unless ``df`` has all of ``names``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def columns_by_type(df: DataFrame, names: Iterable[str]) -> dict[DataType, list[str]]:
    """Group ``names`` by their data type in ``df``, so that each group fits into one array."""
    types = {field.name: field.dataType for field in df.schema}
    groups: dict[DataType, list[str]] = {}
    for name in names:
        groups.setdefault(types[name], []).append(name)
    return groups


def column_as_text(df: DataFrame, name: str) -> Column:
    """Return the column ``name`` as a plain string, regardless of its type in ``df``."""
    return to_plain_string(column(name), df.schema[name].dataType)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: expr(f"nullif({quoted(name)}, '')") for name in string_columns}
    )


def _require_distinct(names: Iterable[str]) -> None:
    counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in counts.items() if count > 1)
    if duplicates:
        raise ValueError(
            f"column names collide when lower-cased: {', '.join(duplicates)}"
        )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case all column names; names that differ only in case raise ``ValueError``."""
    _require_distinct(df.columns)
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def coerce_types(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns to new types; values that cannot be cast become null."""
    cast_columns = {}
    for name, target in types.items():
        target_type = DataType.fromDDL(target) if isinstance(target, str) else target
        cast_columns[name] = safe_cast(
            column(name), df.schema[name].dataType, target_type
        )
    return df.withColumns(cast_columns)


def with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add labels to column metadata. They are preserved in Parquet and shown in listings."""
    labelled_columns = {
        name: column(name).alias(
            name, metadata=df.schema[name].metadata | {LABEL: label}
        )
        for name, label in labels.items()
    }
    return (
        df.select(*(labelled_columns.get(name, quoted(name)) for name in df.columns))
        if labels
        else df
    )


def strip_labels(df: DataFrame) -> DataFrame:
    """Remove the label from every column's metadata, preserving values and other metadata."""
    if not any(LABEL in field.metadata for field in df.schema):
        return df
    unlabelled_columns = []
    for field in df.schema:
        metadata = {key: value for key, value in field.metadata.items() if key != LABEL}
        # Wrap in coalesce: an aliased bare column inherits its metadata, an expression does not.
        unlabelled_columns.append(
            coalesce(column(field.name)).alias(field.name, metadata=metadata)
        )
    return df.select(*unlabelled_columns)


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns in order (all by default), excluding those in ``drop``."""
    if keep is not None:
        require_columns(df, keep)
        df = df.selectExpr(*map(quoted, keep))
    return df.drop(*drop)


def select_by_manifest(
    df: DataFrame, manifest: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select ``keys``, then the columns listed in ``manifest.id`` in their ``df`` order.

    Case, duplicates and blank ids are ignored. An unknown name raises ``ValueError``.
    """
    names_df = (
        manifest.filter(col("id") != "").select(lower("id").alias("name")).distinct()
    )
    # Collecting one more name than the table has columns is enough to detect an unknown name.
    manifest_names = {row.name for row in names_df.take(len(df.columns) + 1)}
    unknown = sorted(manifest_names - {name.lower() for name in df.columns})
    if unknown:
        raise ValueError(f"the manifest lists unknown columns: {', '.join(unknown)}")
    selected = [
        name
        for name in df.columns
        if name.lower() in manifest_names and name not in keys
    ]
    return project_columns(df, [*keys, *selected])


def map_matching_columns(
    df: DataFrame, pattern: str, function: Callable[[Column], Column]
) -> DataFrame:
    """Transform every column whose name contains a match of ``pattern`` with ``function``."""
    return df.withColumns(
        {name: function(column(name)) for name in matching_columns(df, pattern)}
    )


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match of the regular expression ``pattern``."""
    return [name for name in df.columns if re.search(pattern, name)]


def apply_renames(names: Sequence[str], mapping: Mapping[str, str]) -> list[str]:
    """Apply ``{old: new}`` to ``names``; unknown or colliding names raise ``ValueError``."""
    if unknown := sorted(set(mapping) - set(names)):
        raise ValueError(f"the table lacks the columns {', '.join(unknown)}")
    new_names = [mapping.get(name, name) for name in names]
    _require_distinct(new_names)
    return new_names


def alias_columns(
    df: DataFrame, mapping: Mapping[str, str], keep_source: bool = False
) -> DataFrame:
    """Rename columns by ``{old: new}``, or with ``keep_source`` append copies under new names."""
    if keep_source:
        require_columns(df, mapping)
        return df.withColumns({new: column(old) for old, new in mapping.items()})
    return df.toDF(*apply_renames(df.columns, mapping))


def with_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add a literal column for each entry in ``values``."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def relocate_column(df: DataFrame, name: str, after: str) -> DataFrame:
    """Move the column ``name`` so that it immediately follows the column ``after``."""
    require_columns(df, [name, after])
    column_order = [other for other in df.columns if other != name]
    column_order.insert(column_order.index(after) + 1, name)
    return project_columns(df, column_order)


def all_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the named columns are null."""
    return expr(" AND ".join(f"{quoted(name)} IS NULL" for name in names) or "true")


def filter_all_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the non-responses: rows in which all of the named columns are null."""
    return df.filter(all_null(names))


def filter_visit(
    df: DataFrame, visit: int, visit_column: str = "visit_no"
) -> DataFrame:
    """Return the rows for the given visit."""
    return df.filter(column(visit_column) == visit)
