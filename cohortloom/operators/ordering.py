"""Global sorting and row numbering."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from cohortloom.functions.names import column
from cohortloom.sources.workspace import materialize

Nulls = Literal["first", "last"]

# monotonically_increasing_id() stores the row index within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_BITS = 33


def stable_sort(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str] = (),
    nulls: Nulls = "last",
) -> DataFrame:
    """Sort ascending by ``keys``, breaking ties by the original order recorded in ``tiebreak``."""
    if nulls not in ("first", "last"):
        raise ValueError(f"nulls must be 'first' or 'last', not {nulls!r}")
    ascending = asc_nulls_last if nulls == "last" else asc_nulls_first
    return df.orderBy(*(ascending(column(name)) for name in (*keys, *tiebreak)))


def number_rows(sorted_df: DataFrame, alias: str) -> DataFrame:
    """Number the rows of a sorted DataFrame from 1, without moving them to a single partition.

    Each partition numbers its own rows. The checkpoint fixes the partition boundaries, so the
    per-partition offsets remain valid if an executor is lost.
    """
    checkpointed_df = materialize(
        sorted_df.withColumn(alias, monotonically_increasing_id())
    )
    partition_id = shiftright(alias, _ROW_BITS).cast("int")
    partition_sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=1)
    )
    row_index = col(alias).bitwiseAND((1 << _ROW_BITS) - 1)
    return checkpointed_df.withColumn(
        alias, expr(f"array({offsets_sql})")[partition_id] + row_index
    )
