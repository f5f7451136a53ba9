"""Reshaping between wide and long formats, and unioning DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    get,
    inline,
    lit,
    posexplode,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from cohortloom.functions.names import array_of, column, quoted, string_array_literal
from cohortloom.functions.numbers import count_true
from cohortloom.operators.columns import coerce_types, columns_by_type


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    name_col: str,
    value_col: str,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot ``cols`` (by default all except ``id_cols``) to long format, preserving nulls.

    Mixed numeric types are widened; any other mix of types is converted to plain strings.
    """
    cols = (
        [name for name in df.columns if name not in id_cols]
        if cols is None
        else list(cols)
    )
    types = columns_by_type(df, cols)
    id_aliases = {name: f"_id_{i}" for i, name in enumerate(id_cols)}
    df = df.withColumns({alias: column(name) for name, alias in id_aliases.items()})
    if len(types) > 1 and not all(
        isinstance(data_type, NumericType) for data_type in types
    ):
        df = coerce_types(df, dict.fromkeys(cols, StringType()))
    values = array_of(cols) if cols else string_array_literal([])
    exploded_df = df.select(
        *id_aliases.values(), posexplode(values).alias("_place", value_col)
    )
    return exploded_df.select(
        *(F.col(alias).alias(name) for name, alias in id_aliases.items()),
        string_array_literal(cols)[F.col("_place")].alias(name_col),
        value_col,
    )


def numbers_to_long(
    df: DataFrame, id_cols: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to ``variable`` and a double ``value``; see :func:`to_long`."""
    long_df = to_long(df, id_cols, "variable", "value", cols)
    return long_df.withColumn("value", F.col("value").cast("double"))


def to_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    name_col: str,
    value_col: str,
    pivot_values: Sequence[str],
    conflicts_col: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``id_cols`` and a column per pivot value; see :func:`collapse_rows`."""
    exprs = {
        name: when(F.col(name_col) == name, F.col(value_col)) for name in pivot_values
    }
    sparse_df = df.select(*id_cols, *(expr.alias(name) for name, expr in exprs.items()))
    return collapse_rows(sparse_df, id_cols, pivot_values, conflicts_col)


def collapse_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    conflicts_col: str | None = None,
) -> DataFrame:
    """Aggregate to one row per ``id_cols``, taking each column's single distinct non-null value.

    Conflicting values fail the job. If ``conflicts_col`` is set, they produce null instead, and
    that column holds the number of conflicting columns in the row.
    """
    exprs, conflicts = [], []
    for name in cols:
        min_value = F.min(column(name))
        has_conflict = min_value != F.max(column(name))
        error = raise_error(f"different values compete for one cell of {name}")
        exprs.append(
            when(has_conflict, None if conflicts_col else error).otherwise(min_value)
        )
        conflicts.append(has_conflict)
    aggregates = [expr.alias(name) for name, expr in zip(cols, exprs)]
    if conflicts_col:
        aggregates.append(count_true(*conflicts).alias(conflicts_col))
    return df.groupBy(*id_cols).agg(*aggregates)


def stack_groups(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, str | Column]],
) -> DataFrame:
    """Unpivot groups of columns into rows without a shuffle.

    ``groups`` maps each label to ``{output column: source}``. All groups need the same outputs.
    """

    def build_struct(label: str, sources: Mapping[str, str | Column]) -> Column:
        fields = [
            (column(source) if isinstance(source, str) else source).alias(name)
            for name, source in sources.items()
        ]
        return struct(lit(label).alias(label_col), *fields)

    return df.select(
        *id_cols, inline(F.array(*(build_struct(*group) for group in groups.items())))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    A column that is a string in any input is converted to a plain string in all of them.
    """
    string_cols = {name for df in dfs for name, dtype in df.dtypes if dtype == "string"}

    def align_types(df: DataFrame) -> DataFrame:
        to_cast = [
            name
            for name, dtype in df.dtypes
            if name in string_cols and dtype != "string"
        ]
        return coerce_types(df, dict.fromkeys(to_cast, StringType())) if to_cast else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, dfs),
    )


def union_with_source_label(
    label_col: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union ``tables``, prepending a ``label_col`` that identifies each row's source."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return union_by_name(*labelled_dfs)


def _pack_integers(values: Column) -> Column:
    """Pack an integer array into a struct: ``narrow`` tinyints if all values fit, else ``wide``."""

    def pack(array: Column) -> Column:
        narrow = struct(
            array.cast("array<tinyint>").alias("narrow"), lit(None).alias("wide")
        )
        wide = struct(lit(None).alias("narrow"), array.alias("wide"))
        overflows_tinyint = (array_min(array) < -128) | (array_max(array) > 127)
        return when(overflows_tinyint, wide).otherwise(narrow)

    # A lambda keeps these loops out of whole-stage codegen, where they are very slow on wide rows.
    return get(transform(F.array(values), pack), 0)


def _unpack_integers(packed: Column, data_type: DataType) -> Column:
    return coalesce(
        packed["wide"], transform(packed["narrow"], lambda n: n.cast(data_type))
    )


class ColumnPacker:
    """Packs pass-through columns into one array per data type.

    Spark copies a wide row field by field in every operator, and disables whole-stage codegen for
    rows with more than 100 fields. An array is copied as one block and counts as one field.

    Sorts buffer rows uncompressed, so a row's integers are downcast to one byte each if all of
    them fit, and keep their original type otherwise.
    """

    def __init__(self, df: DataFrame, cols: Sequence[str]):
        self._arrays, self._whole = {}, {}
        for data_type, group in columns_by_type(df, cols).items():
            array_col = f"_folded_{group[0]}"
            self._arrays[array_col] = group
            if isinstance(data_type, IntegralType):
                self._whole[array_col] = data_type

    def fold(self, df: DataFrame) -> DataFrame:
        """Replace each column group with one array at the position of its first column."""
        array_exprs = {
            group[0]: f"array({', '.join(map(quoted, group))}) AS {quoted(array_col)}"
            for array_col, group in self._arrays.items()
        }
        dropped_cols = {name for group in self._arrays.values() for name in group[1:]}
        remaining_cols = (name for name in df.columns if name not in dropped_cols)
        packed_df = df.selectExpr(
            *(array_exprs.get(name, quoted(name)) for name in remaining_cols)
        )
        return packed_df.withColumns(
            {name: _pack_integers(column(name)) for name in self._whole}
        )

    def unfold(self, df: DataFrame) -> DataFrame:
        """Replace each packed array with its original columns."""
        select_exprs, widened_arrays = [], {}
        for name in df.columns:
            if name in self._whole:
                widened_arrays[name] = _unpack_integers(column(name), self._whole[name])
            indexed_cols = enumerate(self._arrays.get(name, ()))
            unpack_exprs = [
                f"get({quoted(name)}, {i}) AS {quoted(col)}" for i, col in indexed_cols
            ]
            select_exprs += unpack_exprs or [quoted(name)]
        return df.withColumns(widened_arrays).selectExpr(*select_exprs)
