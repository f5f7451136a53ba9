"""Deduplication by key and reporting of duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, sha2, unhex
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cohortloom.functions.names import quoted
from cohortloom.operators.columns import columns_by_type

_RANK = "_rank"

# Normalize values so that they serialize to the same JSON if and only if they are equal: empty
# strings become null, -0.0 becomes 0.0, and timestamps keep microsecond precision.
_NORMALIZE_SQL_BY_TYPE = {
    StringType(): "nullif({}, '')",
    DoubleType(): "{} + 0",
    FloatType(): "{} + 0",
    TimestampType(): "unix_micros({})",
    TimestampNTZType(): "string({})",
}


def dedup_first(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; null keys match each other.

    Spark plans this as a group limit before the shuffle, so each map task sends at most one row
    per key and heavily duplicated keys do not cause skew.
    """
    if not order_by:
        raise ValueError(
            "rows have no order of their own; name the columns that define 'first'"
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(_RANK, rank).filter(col(_RANK) == 1).drop(_RANK)


def content_digest(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a SHA-256 digest of the named columns' values, treating empty strings as null."""
    array_exprs = []
    for data_type, group in columns_by_type(df, names).items():
        sql_template = _NORMALIZE_SQL_BY_TYPE.get(data_type, "{}")
        array_exprs.append(
            f"array({', '.join(sql_template.format(quoted(name)) for name in group)})"
        )
    return unhex(sha2(expr(f"to_json(struct({', '.join(array_exprs)}))"), 256))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: str, content_columns: Sequence[str]
) -> DataFrame:
    """Return each duplicate key with its ``n_rows``, ``n_versions`` and ``first_<order_by>``.

    ``n_versions`` counts the distinct values of ``content_columns``, so 1 means exact duplicates.
    Only a digest of each row is shuffled.
    """
    first_alias = f"first_{order_by}"
    digests_df = df.select(
        *keys, order_by, content_digest(df, content_columns).alias("_content")
    )
    versions_df = digests_df.groupBy(*keys, "_content").agg(
        count("*").alias("n_rows"), F.min(order_by).alias(first_alias)
    )
    return (
        versions_df.groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min(first_alias).alias(first_alias),
        )
        .filter(col("n_rows") > 1)
    )
