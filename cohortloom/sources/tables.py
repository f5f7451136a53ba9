"""Read study inputs and write job results as Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.sources.commits import recover, replacing
from cohortloom.sources.storage import join_path, exists, size_in_bytes

# Target on-disk bytes per partition for rows that are expensive to process.
_TASK_BYTES = 32 << 20


def table_file_name(name: str) -> str:
    """Return the file name of the input table ``name``."""
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or directory."""
    return join_path(data_dir, table_file_name(name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether input table ``name`` exists, recovering an interrupted commit if needed."""
    path = table_path(data_dir, name)
    return exists(spark, path) or recover(spark, path, only_begun=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a study input table, recovering an interrupted commit if needed."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException:
        if not recover(spark, table_path(data_dir, name), only_begun=True):
            raise
    return read_table(spark, data_dir, name)


def fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Hash the tables' file paths, sizes and modification times without reading file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(data_dir, table) for table in tables])
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, row_id: str
) -> DataFrame:
    """Read an input table and hash-partition it by ``row_id``.

    Use this for rows that cost far more to process than to shuffle, such as whole files.
    Repartitioning avoids skew by spreading consecutive expensive rows across tasks.
    """
    n_partitions = size_in_bytes(spark, table_path(data_dir, name)) // _TASK_BYTES
    n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
    return read_table(spark, data_dir, name).repartition(n_partitions, row_id)


def store_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in ``folder`` and read it back.

    An existing table with that name is replaced only after the write completes.
    """
    with replacing(df.sparkSession, folder, name) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(join_path(folder, name))


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has planner size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
