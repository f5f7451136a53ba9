"""Read folders of source files into DataFrames."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower, regexp_extract

from cohortloom.sources.listing import Tree
from cohortloom.sources.storage import (
    hidden_files,
    modified_at,
    read_bytes,
    size_in_bytes,
)
from cohortloom.sources.tables import create_literal_table

MAX_HIDDEN_BYTES = 64 << 20


def file_extension(file_path: Column) -> Column:
    """Return the lower-cased text after a path's last dot, or an empty string if it has no dot."""
    return lower(regexp_extract(file_path, r"\.([^.]*)\z", 1))


def has_extension(file_path: Column, extensions: Collection[str]) -> Column:
    """Check if a path ends in one of ``extensions`` (e.g. ``csv``, ``tar.gz``), ignoring case."""
    return file_path.rlike(rf"(?i)\.(?:{'|'.join(map(re.escape, extensions))})\z")


def filter_by_extension(files: DataFrame, *extensions: str) -> DataFrame:
    """Filter to files whose path ends in one of the lower-case ``extensions``, ignoring case."""
    return files.filter(has_extension(col("file_path"), extensions))


def read_files(
    spark: SparkSession, path: str, extensions: Collection[str]
) -> DataFrame:
    """Read the files under ``path`` that have one of ``extensions``, including hidden files.

    Returns ``file_path``, ``delivered_at`` (the modification time in UTC) and ``body``. Listing
    and reading are distributed across tasks.
    """
    tree = Tree.at(spark, path)
    if tree is None:
        return _read_files_with_spark(spark, path, extensions)
    matching_files = tree.files(spark).filter(has_extension(col("name"), extensions))
    return tree.with_bodies(matching_files).select(
        concat(lit(f"{tree.root}/"), "name").alias("file_path"),
        col("modified").alias("delivered_at"),
        "body",
    )


def _read_files_with_spark(
    spark: SparkSession, path: str, extensions: Collection[str]
) -> DataFrame:
    """Implement :func:`read_files` for glob patterns and file systems that only Spark can access.

    Spark's readers skip names that begin with ``_`` or ``.``, so those files are read one by one
    on the driver. Raises ``ValueError`` if their total size exceeds ``MAX_HIDDEN_BYTES``.
    """
    suffixes = tuple(f".{extension}" for extension in extensions)
    hidden_paths = [
        file for file in hidden_files(spark, path) if file.lower().endswith(suffixes)
    ]
    if sum(size_in_bytes(spark, file) for file in hidden_paths) > MAX_HIDDEN_BYTES:
        raise ValueError(
            f"Spark cannot read files such as {hidden_paths[0]}; drop the leading _ or ."
        )

    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    modified_at_expr = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    files = binary_files.selectExpr(
        "path AS file_path", f"{modified_at_expr} AS delivered_at", "content AS body"
    )
    hidden_rows = [
        (file, modified_at(spark, file), read_bytes(spark, file))
        for file in hidden_paths
    ]
    return filter_by_extension(files, *extensions).union(
        create_literal_table(spark, hidden_rows, files.schema)
    )
