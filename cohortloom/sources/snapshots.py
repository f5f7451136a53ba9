"""Snapshot tables that hold the current data and a full, dated snapshot of each run.

:class:`cohortloom.sources.history.HistoryTable` keeps the same history without a full copy per date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.commits import OutputTransaction, recover
from cohortloom.sources.listing import Tree
from cohortloom.sources.storage import join_path, list_names, plain_name

SNAPSHOT = "snapshot"
CURRENT = "current"


def write_snapshot(df: DataFrame, folder: str, name: str, run_date: date) -> DataFrame:
    """Write ``df`` as the current snapshot of table ``name`` and archive it under ``YYYYMMDD``.

    Snapshots are partitions of one Parquet table. Rows are encoded once and the files are copied
    in parallel; on stores that only Spark can access, they are read back and rewritten instead.
    Both partitions are committed in one transaction, so a failed run leaves earlier snapshots
    readable and rerunning a date leaves other dates untouched. Returns the current snapshot, read
    back from storage.
    """
    spark = df.sparkSession
    txn = OutputTransaction(spark, folder, name)
    dated = f"{SNAPSHOT}={run_date:%Y%m%d}"
    current = f"{SNAPSHOT}={CURRENT}"
    staged_paths = {
        partition: join_path(txn.staging, partition) for partition in (dated, current)
    }
    df.write.parquet(staged_paths[dated])
    if tree := Tree.at(spark, txn.staging):
        tree.copy_folder(spark, dated, current)
    else:
        spark.read.schema(df.schema).parquet(staged_paths[dated]).write.parquet(
            staged_paths[current]
        )
    txn.commit_parts(
        staged_paths,
        [entry for entry in list_names(spark, txn.path) if entry in staged_paths],
    )
    return spark.read.schema(df.schema).parquet(join_path(txn.path, current))


def read_snapshots(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all snapshots of a table. The ``snapshot`` column is ``current`` or ``YYYYMMDD``."""
    table_path = join_path(folder, plain_name(name))
    recover(spark, table_path, only_begun=True)
    return spark.read.parquet(table_path)
