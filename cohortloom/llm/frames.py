"""DataFrame transformations shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cohortloom.llm.batches import ROW_BYTES
from cohortloom.operators.joins import broadcast_if_small
from cohortloom.sources.workspace import materialize

# Shuffle overhead dominates above this partition count, so partitions grow in size instead.
MAX_PARTITIONS = 100_000
# Rows whose duplicates exceed 1 / _HEAVY_PARTS of a table's size are salted across groups.
_HEAVY_PARTS = 1_000


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), _text().alias("text")
    )


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``. Together with ``doc_id``, it identifies a document."""
    return unhex(substring(sha2(_text(), 256), 1, 32)).alias("digest")


def match_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against ``lookup`` on ID and digest."""
    keys = broadcast_if_small(
        lookup.select("doc_id", "digest").distinct().toDF("id", "listed")
    )
    keyed_docs = docs.select(struct("*").alias("row"), "doc_id", text_digest())
    join_condition = col("doc_id").eqNullSafe(col("id")) & (
        col("digest") == col("listed")
    )
    return keyed_docs.join(keys, join_condition, how).select("row.*")


def partition_into_groups(docs: DataFrame, group_bytes: int) -> DataFrame:
    """Hash-partition documents into groups of about ``group_bytes``, identified by ``group``.

    Each group's rows are contiguous within one partition and deterministically ordered. Groups are
    assigned by row content, except that heavily duplicated rows are salted by input partition to
    reduce skew.
    """
    row_hash = xxhash64("doc_id", "text")
    bytes_by_hash = materialize(
        docs.groupBy(row_hash.alias("hash")).agg(
            F.sum(octet_length("text") + ROW_BYTES).alias("bytes")
        )
    )
    total_bytes = bytes_by_hash.agg(F.sum("bytes")).first()[0] or 1
    skewed_keys = bytes_by_hash.filter(
        col("bytes") > max(group_bytes, total_bytes / _HEAVY_PARTS)
    ).collect()
    salt = when(row_hash.isin([row.hash for row in skewed_keys]), spark_partition_id())
    num_groups = math.ceil(total_bytes / group_bytes)
    return (
        docs.withColumn(
            "group", pmod(xxhash64(row_hash, salt), lit(num_groups)).cast("int")
        )
        .repartitionById(min(num_groups, MAX_PARTITIONS), "group")
        .sortWithinPartitions("group", "doc_id", "text")
    )
