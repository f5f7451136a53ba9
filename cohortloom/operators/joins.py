"""Null-safe joins: null keys match each other, as is usual in statistical packages."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortloom.functions.names import column, struct_of
from cohortloom.operators.columns import project_columns
from cohortloom.sources.workspace import materialize_with_metrics

Overlap = Literal["suffix", "right"]

# The columns that :func:`pack_key` adds.
PACKED_KEY = ("_key_hash", "_key")

# A key with more rows than this is salted across several tasks.
ROWS_PER_TASK = 100_000
# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = 16 << 20

_SALT_SEED = "_dealt"
_MATCHED = "_matched"
_SALT = "_salt"
_NUM_SALTS = "_splits"


def pack_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``PACKED_KEY``: two non-null columns that match if and only if ``keys`` match.

    Spark partitions a null-safe join differently from a window over the same nullable columns,
    so deduplicating and then joining would shuffle a table twice. On the packed key both steps
    share one shuffle. The hash comes first because numbers sort much faster than structs. Tables
    to be joined must use the same data types for ``keys``.
    """
    return df.withColumns(dict(zip(PACKED_KEY, (xxhash64(*keys), struct_of(keys)))))


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality; the key columns appear once in the result.

    The ``left`` side may be skewed. Adaptive query execution (AQE) broadcasts the right side if it
    is small, and otherwise splits the skewed partitions. Splitting requires both sides to come
    directly from a shuffle, which a null-safe join ensures even if the right side was just
    aggregated.
    """
    for key in set(keys) & set(PACKED_KEY):
        types = sorted({df.schema[key].dataType.simpleString() for df in (left, right)})
        if len(types) > 1:
            raise ValueError(
                f"packed keys of different types never match: {' and '.join(types)}"
            )
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        (
            column(key) == col(alias)
            if key in PACKED_KEY
            else column(key).eqNullSafe(col(alias))
        )
        for key, alias in aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(column(key), aliases[key]) for key in keys}
        )
    return joined_df.drop(*aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of a table that grows with the data.

    Spark broadcasts based on a size estimate that starts from the compressed file size, shrinks
    with every projection and survives a checkpoint. For parsed documents and sparse flags it is
    too low by orders of magnitude, and the driver would have to hold the whole table.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and mark it for broadcast only if it fits in ``BROADCAST_BYTES``."""
    df, metrics = materialize_with_metrics(df)
    return broadcast(df) if metrics["bytes"] <= BROADCAST_BYTES else df.hint("merge")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows and the number of salts each needs."""
    num_salts = ceil(count("*") / rows_per_task).alias(_NUM_SALTS)
    return df.groupBy(*keys).agg(num_salts).filter(col(_NUM_SALTS) > 1)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join with salting to handle key skew on the ``right`` side.

    AQE can split only the left side of a left join. The right rows of a hot key are therefore
    salted by a hash of their ``spread_by`` column, and its left rows are replicated for each
    salt. Without hot keys this is a plain join.
    """
    hot_keys_df = broadcast_if_small(find_hot_keys(right, keys, rows_per_task))
    if hot_keys_df.isEmpty():
        return join_on(left, right, keys, "left")

    def with_num_salts(df: DataFrame) -> DataFrame:
        return join_on(df, hot_keys_df, keys, "left").fillna(1, [_NUM_SALTS])

    replicated_df = with_num_salts(left).withColumn(
        _SALT, explode(sequence(lit(0), col(_NUM_SALTS) - 1))
    )
    salted_df = with_num_salts(right).withColumns(
        {_SALT: pmod(xxhash64(spread_by), col(_NUM_SALTS)), _SALT_SEED: lit(True)}
    )
    joined_df = join_on(
        replicated_df, salted_df.drop(_NUM_SALTS), [*keys, _SALT], "left"
    )
    # A hot key always has matches, so drop the left replicas whose salt received no right rows.
    return joined_df.filter(col(_SALT_SEED) | (col(_NUM_SALTS) == 1)).drop(
        _NUM_SALTS, _SALT, _SALT_SEED
    )


def left_merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    overlap: Overlap | Sequence[Overlap] = "suffix",
    spread_by: str | None = None,
) -> DataFrame:
    """Left join on ``keys`` and resolve overlapping column names.

    ``overlap`` controls how columns present on both sides are handled. ``suffix`` keeps both, as
    ``<name>_x`` and ``<name>_y``. ``right`` keeps one, which takes the right value (even a null)
    for matched rows. Passing both rules returns all three columns.

    If ``right`` may have duplicate keys, set ``spread_by`` to one of its non-key columns that
    distinguishes those rows; see :func:`salted_left_join`.
    """
    rules = {overlap} if isinstance(overlap, str) else set(overlap)
    if not rules or not rules <= {"suffix", "right"}:
        raise ValueError(f"overlap must be 'suffix', 'right' or both, not {overlap!r}")
    right_columns = set(right.columns) - set(keys)
    shared_columns = [name for name in left.columns if name in right_columns]
    if shared_columns:
        right = right.withColumnsRenamed({name: f"{name}_y" for name in shared_columns})
        right = right.withColumn(_MATCHED, lit(True))
    if spread_by is None:
        joined_df = join_on(left, right, keys, "left")
    else:
        spread_by = f"{spread_by}_y" if spread_by in shared_columns else spread_by
        joined_df = salted_left_join(left, right, keys, spread_by)
    return (
        _resolve_overlap(joined_df, shared_columns, rules)
        if shared_columns
        else joined_df
    )


def _resolve_overlap(
    joined_df: DataFrame, shared_columns: Sequence[str], rules: set[str]
) -> DataFrame:
    left_suffix = "_x" if "suffix" in rules else ""
    joined_df = joined_df.withColumnsRenamed(
        {name: name + left_suffix for name in shared_columns}
    )
    if "right" in rules:
        resolved_columns = {
            name: when(col(_MATCHED), column(f"{name}_y")).otherwise(
                column(name + left_suffix)
            )
            for name in shared_columns
        }
        joined_df = joined_df.withColumns(resolved_columns)
    columns_to_drop = (
        [] if "suffix" in rules else [f"{name}_y" for name in shared_columns]
    )
    return joined_df.drop(_MATCHED, *columns_to_drop)


def lookup_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Add the named columns to ``left`` from ``right``, which must have one row per key."""
    return left_merge(left, project_columns(right, [*keys, *names]), keys)


def anti_join_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``left`` rows with no match in ``right``, joining on all shared columns."""
    shared_columns = [name for name in left.columns if name in right.columns]
    if not shared_columns:
        raise ValueError("the tables have no column in common")
    return join_on(left, right, shared_columns, "left_anti")
