"""Range checksums for finding differences between tables without shuffling their rows.

The checksum of a key range is the sum of its rows' 64-bit hashes. Each task computes partial sums,
so only one number per range is shuffled, regardless of row width or duplicate keys.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    from_json,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cohortloom.functions.names import column, quoted
from cohortloom.sources.workspace import materialize

# A key range spans 2 ** KEY_RANGE_BITS consecutive values of each integer key.
KEY_RANGE_BITS = 4
# Maximum number of rows in a bitmap filter. Each holds two longs, for 8 MB in total.
_SIEVE_WORDS = 1 << 19


def row_checksum(values: Iterable[str]) -> Column:
    """Hash SQL expressions and their null flags, returning a decimal that is safe to sum."""
    values = list(values)
    null_flags = ", ".join(f"isnull({value})" for value in values)
    return expr(
        f"CAST(xxhash64({', '.join(values)}, array({null_flags})) AS DECIMAL(20))"
    )


def key_range_id(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the ID of the small range that contains a row's key.

    Every integer key is bucketed, so a subject with many visits spans many ranges. For other key
    types, each value is its own range.
    """
    integer_columns = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    buckets = {
        key: shiftright(column(key).cast("long"), KEY_RANGE_BITS)
        for key in keys
        if key in integer_columns
    }
    return xxhash64(*(buckets.get(key, column(key)) for key in keys))


class BitmapFilter:
    """A fixed-size bitmap of hashed values, broadcast to filter a table without a shuffle.

    It has no false negatives. The false positive rate is one in 33 million per stored value.
    """

    def __init__(self, df: DataFrame, value: Column) -> None:
        word_index, bit_mask = self._place(value)
        words_df = df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(bit_mask).alias("_sieve_bits")
        )
        self._words = broadcast(materialize(words_df))

    @staticmethod
    def _place(value: Column) -> tuple[Column, Column]:
        value_hash = xxhash64(value)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(value_hash, 64).cast("int")
        )
        return pmod(shiftright(value_hash, 6), _SIEVE_WORDS), bit_mask

    def filter(self, df: DataFrame, value: Column) -> DataFrame:
        """Keep rows whose ``value`` may be in the set. Its type must match the stored values."""
        word_index, bit_mask = self._place(value)
        is_bit_set = (word_index == col("_sieve_word")) & (
            bit_mask.bitwiseAND(col("_sieve_bits")) != 0
        )
        return df.join(self._words, is_bit_set, "semi")


@dataclass(frozen=True)
class KeyRanges:
    """Numbered ranges over integer keys, sorted ascending with nulls last.

    A range starts at each key whose hash has a chosen remainder. Boundaries therefore depend only
    on which keys exist: a new key changes or splits one range and leaves all others unchanged.
    """

    keys: Sequence[str]
    starts: list[list[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], keys_per_range: int) -> "KeyRanges":
        """Build ranges that hold an average of ``keys_per_range`` distinct keys of ``df``."""
        keys_df = df.select(_sort_key(keys).alias("key"))
        boundaries_df = keys_df.filter(xxhash64("key") % keys_per_range == 0)
        min_key = [0, -(1 << 63)] * len(keys)
        return cls(
            keys,
            [min_key, *sorted(key for (key,) in boundaries_df.distinct().collect())],
        )

    def number(self) -> Column:
        """Return the index of a row's range, found by binary search."""
        starts = from_json(lit(json.dumps(self.starts)), "array<array<long>>")
        steps = [1 << power for power in reversed(range(len(self.starts).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(starts, index + step) <= _sort_key(self.keys)
            return when(can_advance, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)

    def labels(self, tables: Sequence[DataFrame], context: str = "") -> list[str]:
        """Return a label per range that sorts in key order and changes with its rows in ``tables``.

        Changing the tables' schemas or ``context`` changes every label.
        """
        context = _digest(context, *(df.dtypes for df in tables))
        checksum_dfs = (
            df.select(
                self.number(),
                row_checksum([str(table_index), *map(quoted, df.columns)]),
            )
            for table_index, df in enumerate(tables)
        )
        by_range = (
            reduce(DataFrame.union, checksum_dfs)
            .toDF("range", "checksum")
            .groupBy("range")
        )
        checksums = dict(by_range.agg(F.sum("checksum")).collect())
        labels = []
        for range_index, start in enumerate(self.starts):
            key_parts = zip(start[::2], start[1::2])
            prefix = "".join(
                f"{null_flag}{value + (1 << 63):016x}" for null_flag, value in key_parts
            )
            labels.append(f"{prefix}-{_digest(checksums.get(range_index), context)}")
        return labels


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _sort_key(keys: Sequence[str]) -> Column:
    parts = (
        f"bigint(isnull({key})), bigint(coalesce({key}, 0))"
        for key in map(quoted, keys)
    )
    return expr(f"array({', '.join(parts)})")
