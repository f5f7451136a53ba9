"""Skew-tolerant lags and running sums for arbitrarily large groups.

A standard window sorts each group in one task, and one subject may account for a third of a table.
This module splits each group into blocks of consecutive rows and applies windows per block. Only
the block boundary rows are shuffled to one task, to propagate values from each block to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from cohortloom.functions.names import struct_of
from cohortloom.operators.joins import join_on
from cohortloom.sources.workspace import materialize

_BLOCK = "_block"
_IS_BLOCK_END = "_ends_block"
_CARRY_FORWARD = "_carried"
_OFFSET = "_offset"
_TOTAL = "_total"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows split into blocks. The sort key must be unique within each group."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    ranged: bool = False

    @classmethod
    def by_value(
        cls, df: DataFrame, group_cols: Sequence[str], *order_by: str
    ) -> "OrderedGroups":
        """Order by any columns, using range partitioning to balance blocks regardless of skew."""
        df_by_range = df.repartitionByRange(*group_cols, *order_by)
        return cls(
            df_by_range.withColumn(_BLOCK, spark_partition_id()),
            group_cols,
            order_by,
            ranged=True,
        )

    @classmethod
    def by_ordinal(
        cls, df: DataFrame, group_cols: Sequence[str], ordinal_col: str, block_bits: int
    ) -> "OrderedGroups":
        """Order by a sequence number with few gaps, avoiding the range shuffle.

        Ordinals that differ only in their ``block_bits`` lowest bits share a block.
        """
        block_id = shiftright(col(ordinal_col).cast("bigint"), block_bits)
        return cls(df.withColumn(_BLOCK, block_id), group_cols, [ordinal_col])

    def with_previous(self, cols: Sequence[str], alias: str = "previous") -> DataFrame:
        """Add a struct of the previous row's ``cols``, or null for a group's first row."""
        values = struct_of(cols)
        local_df = self.rows.withColumns(
            {
                alias: lag(values).over(self._in_block()),
                _IS_BLOCK_END: self._ends_block(),
            }
        )
        boundaries = self._among(col(alias).isNull() | col(_IS_BLOCK_END)).orderBy(
            *self.order
        )
        previous = coalesce(col(alias), lag(values).over(boundaries))
        return local_df.withColumn(alias, previous).drop(_BLOCK, _IS_BLOCK_END)

    def with_running_sum(
        self, amount: Column, alias: str, total: str | None = None
    ) -> DataFrame:
        """Add the running sum of ``amount`` through the current row, treating nulls as 0.

        If set, ``total`` names an additional column for the group total.
        """
        within_block = self._in_block()
        across_blocks = self._blocks()
        local_exprs = {
            alias: zeroifnull(F.sum(amount).over(_cumulative_frame(within_block)))
        }
        carry_exprs = {
            _CARRY_FORWARD: F.sum(alias).over(_preceding_frame(across_blocks))
        }
        final_exprs = {alias: col(alias) + zeroifnull(_CARRY_FORWARD)}
        if total:
            local_exprs[total] = zeroifnull(F.sum(amount).over(_whole(within_block)))
            carry_exprs[_TOTAL] = F.sum(alias).over(_whole(across_blocks))
            final_exprs[total] = coalesce(_TOTAL, total)
        joined_df = self._across_blocks(self.rows.withColumns(local_exprs), carry_exprs)
        return joined_df.withColumns(final_exprs).drop(*carry_exprs)

    def with_running_count(
        self, start: Column, amount: Column, alias: str
    ) -> DataFrame:
        """Add a running count: the group's first non-null ``start`` plus each later ``amount``.

        The count is null before the first non-null ``start``.
        """
        cumulative = _cumulative_frame(self._in_block())
        prior_blocks = _preceding_frame(self._blocks())
        # The count is the running sum of all amounts plus an offset set by the first start value.
        local_df = self.rows.withColumn(
            _TOTAL, zeroifnull(F.sum(amount).over(cumulative))
        )
        local_df = local_df.withColumn(
            _OFFSET, first(start - col(_TOTAL), True).over(cumulative)
        )
        prior_sum = zeroifnull(F.sum(_TOTAL).over(prior_blocks))
        carry_exprs = {
            _CARRY_FORWARD: prior_sum
            + first(col(_OFFSET) - prior_sum, True).over(prior_blocks)
        }
        return (
            self._across_blocks(local_df, carry_exprs)
            .withColumn(alias, coalesce(_CARRY_FORWARD, _OFFSET) + col(_TOTAL))
            .drop(_CARRY_FORWARD, _OFFSET, _TOTAL)
        )

    def with_earlier_extremes(self, **aggregates: tuple[Callable, Column]) -> DataFrame:
        """Add the min or max over all preceding rows for each ``alias=(F.min or F.max, value)``."""
        local_exprs, carry_exprs, final_exprs = {}, {}, {}
        for alias, (agg, value) in aggregates.items():
            merge = least if agg is F.min else greatest
            carry_col = f"{_CARRY_FORWARD}_{alias}"
            local_exprs[alias] = agg(value).over(_preceding_frame(self._in_block()))
            carry_exprs[carry_col] = agg(merge(alias, value)).over(
                _preceding_frame(self._blocks())
            )
            final_exprs[alias] = merge(alias, carry_col)
        joined_df = self._across_blocks(self.rows.withColumns(local_exprs), carry_exprs)
        return joined_df.withColumns(final_exprs).drop(*carry_exprs)

    def _across_blocks(
        self, local_df: DataFrame, carry_exprs: dict[str, Column]
    ) -> DataFrame:
        """Evaluate ``carry_exprs`` on each block's last row and join the results to all its rows.

        The results are null for single-block groups. Checkpointing fixes the block assignment, so
        that both sides of the join, and any retry, see the same blocks.
        """
        checkpointed_df = materialize(
            local_df.withColumn(_IS_BLOCK_END, self._ends_block())
        )
        carry_df = (
            checkpointed_df.filter(_IS_BLOCK_END)
            .withColumns(
                {**carry_exprs, "_blocks": count("*").over(_whole(self._blocks()))}
            )
            .filter("_blocks > 1")
            .select(*self._block(), *carry_exprs)
        )
        # Safe to broadcast: at most two groups extend beyond each range partition, at any scale.
        carry_df = broadcast(carry_df) if self.ranged else carry_df
        return join_on(checkpointed_df, carry_df, self._block(), "left").drop(
            _BLOCK, _IS_BLOCK_END
        )

    def _block(self) -> list[str]:
        return [*self.group, _BLOCK]

    def _blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_BLOCK)

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(self._block()).orderBy(*self.order)

    def _ends_block(self) -> Column:
        return lead(lit(1)).over(self._in_block()).isNull()

    def _among(self, condition: Column) -> WindowSpec:
        """Return a window partitioning rows that match ``condition`` by group, others by block."""
        return Window.partitionBy(*self.group, when(~condition, col(_BLOCK)))


def cumulative_count(
    df: DataFrame,
    subject: str,
    visit: str,
    initial: str,
    increment: str,
    alias: str = "cumulative",
) -> DataFrame:
    """Add a cumulative count per subject: a baseline plus the ``increment`` of each later visit.

    The baseline is the first non-null ``initial`` value in visit order; the count is null before
    it. A null ``increment`` counts as 0. ``df`` must have one row per subject and visit.
    """
    visits = OrderedGroups.by_value(df, [subject], visit)
    return visits.with_running_count(col(initial), col(increment), alias)


def merge_adjacent_runs(
    runs: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    *aggregates: Column,
) -> DataFrame:
    """Merge adjacent runs within each group (gaps and islands).

    ``runs`` holds non-overlapping ordinal ranges from ``start`` to ``end``, inclusive. Adjacent
    runs have the same number of uncovered ordinals below them, which serves as the grouping key.
    """
    length = col(end) - col(start) + 1
    coverage = OrderedGroups.by_value(runs, group_cols, start).with_running_sum(
        length, "_covered"
    )
    return (
        coverage.groupBy(*group_cols, (col(end) - col("_covered")).alias("_uncovered"))
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_uncovered")
    )
