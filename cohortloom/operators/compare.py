"""Cell-by-cell comparison of two versions of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType

from cohortloom.functions.names import quoted, struct_of
from cohortloom.operators.checksums import BitmapFilter, key_range_id, row_checksum
from cohortloom.operators.joins import join_on
from cohortloom.operators.reshape import union_by_name

# Relative tolerance for numeric equality: about half of a double's significant digits.
DEFAULT_TOLERANCE = 1.5e-8


def differing_cells(
    old: Column,
    new: Column,
    types: Mapping[str, DataType],
    tolerance: float = DEFAULT_TOLERANCE,
) -> Column:
    """Compare two structs on the fields in ``types`` and return an array of the differences.

    Each element has ``variable``, and either ``old_number`` and ``new_number`` or ``old_text``
    and ``new_text``. Comparison is null-safe. Numbers are equal if they differ by at most
    ``tolerance`` relative to the old value.
    """
    cells = []
    for name, data_type in types.items():
        numeric_values = [lit(None).cast("double")] * 2
        text_values = [lit(None).cast("string")] * 2
        differs = ~old[name].eqNullSafe(new[name])
        if isinstance(data_type, NumericType):
            old_value, new_value = numeric_values = [
                old[name].cast("double"),
                new[name].cast("double"),
            ]
            differs &= coalesce(
                F.abs(new_value - old_value) > tolerance * F.abs(old_value), differs
            )
        else:
            text_values = [old[name].cast("string"), new[name].cast("string")]
        cell = struct(
            lit(name).alias("variable"),
            numeric_values[0].alias("old_number"),
            numeric_values[1].alias("new_number"),
            text_values[0].alias("old_text"),
            text_values[1].alias("new_text"),
        )
        cells.append(when(differs, cell))
    return array_compact(array(*cells))


def in_changed_ranges(
    old: DataFrame, new: DataFrame, keys: Sequence[str], types: Mapping[str, DataType]
) -> tuple[DataFrame, DataFrame]:
    """Prune the key ranges in which both tables are equal on the columns in ``types``.

    Only checksums are shuffled; rows are filtered in the tasks that read them.
    """
    numeric_columns = {
        name for name, data_type in types.items() if isinstance(data_type, NumericType)
    }
    casts = {
        name: "double" if name in numeric_columns else "string"
        for name in (*keys, *types)
    }
    cast_exprs = [f"{cast}({quoted(name)})" for name, cast in casts.items()]
    checksum_dfs = (
        df.select(
            key_range_id(df, keys).alias("tile"),
            (sign * row_checksum(cast_exprs)).alias("sum"),
        )
        for df, sign in ((old, -1), (new, 1))
    )
    deltas_df = (
        DataFrame.union(*checksum_dfs)
        .groupBy("tile")
        .agg(F.sum("sum").alias("balance"))
    )
    changed_ranges = BitmapFilter(deltas_df.filter("balance <> 0"), col("tile"))
    return changed_ranges.filter(old, key_range_id(old, keys)), changed_ranges.filter(
        new, key_range_id(new, keys)
    )


def diff_releases(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the changes from ``old`` to ``new`` across their shared columns.

    ``change_kind`` is ``added`` or ``removed`` for a key on one side only, and ``changed`` for
    each cell that :func:`differing_cells` finds. ``new`` must have one row per key. ``old`` may
    have duplicate keys: each of its rows is compared, and the results are deduplicated.

    Checksums first identify the changed key ranges, so the join shuffles only their rows. This
    costs an extra scan of both tables, so they should be materialized.
    """
    old_value_columns = set(old.columns) - set(keys)
    types = {
        field.name: field.dataType
        for field in new.schema
        if field.name in old_value_columns
    }
    if not types:
        raise ValueError("the releases share no columns besides their keys")
    old, new = in_changed_ranges(old, new, keys, types)
    old_structs_df = old.select(*keys, struct_of(types).alias("old"))
    new_structs_df = new.select(*keys, struct_of(types).alias("new"))

    # Use two one-sided joins, because Spark cannot split skewed partitions in a full outer join.
    added_df = join_on(
        new.select(*keys), old.select(*keys).distinct(), keys, "left_anti"
    )
    is_matched = col("new").isNotNull()
    changed_cells = when(
        is_matched, differing_cells(col("old"), col("new"), types, tolerance)
    )
    diff_df = (
        join_on(old_structs_df, new_structs_df, keys, "left")
        .select(
            *keys,
            when(is_matched, "changed").otherwise("removed").alias("change_kind"),
            inline_outer(changed_cells),
        )
        .filter("change_kind = 'removed' OR variable IS NOT NULL")
    )
    return union_by_name(
        diff_df, added_df.withColumn("change_kind", lit("added"))
    ).distinct()
