"""Hash-bucketed Parquet tables that can be joined without a shuffle.

Spark normally stores bucketing metadata in its catalog. Here it is stored in a manifest next to the
data files and catalog entries are temporary, so any session can read a table without a metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.names import quoted, text_literal
from cohortloom.sources.commits import recover, replacing
from cohortloom.sources.storage import (
    MANIFEST_FILE,
    qualify_path,
    join_path,
    read_json_metadata,
    write_note,
)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table (but not its files) on exit."""
    name = f"cohortloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str],
    num_buckets: int,
    source: Any = None,
) -> None:
    """Write ``df`` as the table ``name``, bucketed by ``keys`` with one sorted file per bucket.

    Tables with the same bucket count and key types are joined bucket by bucket. Each bucket is
    processed by one task, so keys in ``df`` should be unique to avoid skew. ``source`` is recorded
    in the manifest to track the table's lineage.
    """
    spark = df.sparkSession
    with replacing(spark, folder, name) as path, _temp_table_name(spark) as temp_table:
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(temp_table, "parquet", path=qualify_path(spark, path))
        layout = {"columns": spark.table(temp_table).schema.toDDL(), "keys": list(keys)}
        write_note(
            spark,
            join_path(path, MANIFEST_FILE),
            layout | {"buckets": num_buckets, "source": source},
        )


def read_bucket_spec(
    spark: SparkSession, folder: str, name: str
) -> dict[str, Any] | None:
    """Return a committed table's manifest, with ``keys``, ``buckets`` and ``source``, or None."""
    recover(spark, join_path(folder, name), only_begun=True)
    return read_json_metadata(spark, join_path(folder, name, MANIFEST_FILE))


def read_bucketed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a bucketed table, exposing its bucketing to the query planner."""
    path = join_path(folder, name)
    bucket_spec = read_bucket_spec(spark, folder, name)
    if bucket_spec is None:
        raise FileNotFoundError(f"there is no finished bucketed table at {path}")
    keys = ", ".join(map(quoted, bucket_spec["keys"]))
    with _temp_table_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({bucket_spec['columns']}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {int(bucket_spec['buckets'])} BUCKETS "
            f"LOCATION {text_literal(qualify_path(spark, path))}"
        )
        return spark.table(temp_table).hint("merge")
