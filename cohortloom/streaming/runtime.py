"""Utilities for reading tables as streams and upserting streaming output into a table."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.storage import (
    MANIFEST_FILE,
    qualify_path,
    join_path,
    is_folder,
    prepare_output_path,
    modified_at,
    read_json_metadata,
    size_in_bytes,
    write_note,
)
from cohortloom.sources.tables import create_literal_table, table_path

# Cap each micro-batch by fraction of the table and by size in bytes, to limit the work lost when
# a query is interrupted.
MAX_BATCH_SHARE = 0.4
MAX_BATCH_BYTES = 256 << 30
# Number of files to split a single-file table into.
_NUM_SPLITS = 12

# State is not evicted without a watermark, so keep it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class SourceReplacedError(RuntimeError):
    """Raised when a source table no longer matches the one the stream was checkpointed on."""


def _require_same_source(
    spark: SparkSession, source: str, work_dir: str, name: str
) -> None:
    """Record the stream's source directory or file version, and raise if it later differs."""
    fingerprint = {"path": qualify_path(spark, source)}
    if not is_folder(spark, source):
        fingerprint |= {
            "bytes": size_in_bytes(spark, source),
            "at": str(modified_at(spark, source)),
        }
    metadata_path = join_path(work_dir, "sources", f"{name}.json")
    if (saved_fingerprint := read_json_metadata(spark, metadata_path)) is None:
        write_note(spark, metadata_path, fingerprint)
    elif saved_fingerprint != fingerprint:
        raise SourceReplacedError(
            f"{source} has been replaced since the stream in {work_dir} began, so its new rows "
            "cannot be told from the old; start again with a new output folder, or let rows "
            "arrive as further files in a folder"
        )


def _split_into_files(df: DataFrame, work_dir: str, name: str) -> str:
    """Write ``df`` as multiple files, unless already written, and return their directory."""
    spark = df.sparkSession
    split_dir = join_path(work_dir, "pieces", name)
    if read_json_metadata(spark, join_path(split_dir, MANIFEST_FILE)) is None:
        n_rows = df.count()
        writer = df.write.option("maxRecordsPerFile", math.ceil(n_rows / _NUM_SPLITS))
        writer.parquet(prepare_output_path(spark, work_dir, "pieces", name))
        write_note(spark, join_path(split_dir, MANIFEST_FILE), {"rows": n_rows})
    return split_dir


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str, work_dir: str
) -> DataFrame:
    """Read the table ``name`` as a stream with the columns declared in ``schema``.

    A directory is read in place, and files added later are picked up as new rows. A single file
    cannot span micro-batches, so it is first split into multiple files under ``work_dir``, once.
    If the source file changes afterwards, ``SourceReplacedError`` is raised.
    """
    source = table_path(data_dir, name)
    _require_same_source(spark, source, work_dir, name)
    if not is_folder(spark, source):
        source = _split_into_files(
            spark.read.schema(schema).parquet(source), work_dir, name
        )
    batch_bytes = min(MAX_BATCH_SHARE * size_in_bytes(spark, source), MAX_BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", int(batch_bytes) + 1
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(source)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs so a starting query inherits them."""
    # Spark's default of 200 shuffle partitions is too high for one machine and too low for a large
    # cluster, and a streaming query's partition count is not adjusted later.
    sc = spark.sparkContext
    n_partitions = max(
        sc.defaultParallelism, 1 if sc.master.startswith("local") else 200
    )
    defaults = {**_STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(n_partitions)}
    unset_configs = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_configs:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)


def _start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    mode: str,
    **trigger: object,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    with _QUERY_START_LOCK, _apply_state_defaults(stream_df.sparkSession):
        return (writer.trigger(**trigger) if trigger else writer).start()


def start_upserts(
    changes_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    mode: str = "update",
    **trigger: object,
) -> StreamingQuery:
    """Start upserting micro-batches of ``changes_df`` into ``table``, resuming from the checkpoint.

    Each batch contains one complete row per key. Replaying a batch after an interruption is
    therefore idempotent: no rows are lost or duplicated.
    """
    spark = changes_df.sparkSession
    if not table.exists():
        table.upsert(create_literal_table(spark, [], changes_df.schema))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return _start_query(changes_df, write_batch, checkpoint_dir, mode, **trigger)


def process_available(
    changes_df: DataFrame, keys: Sequence[str], work_dir: str, mode: str = "update"
) -> DataFrame:
    """Upsert all available rows, stop, and return the table stored under ``work_dir``.

    A later call with the same directory resumes from the checkpoint, even after a failure.
    """
    table = KeyedTable(changes_df.sparkSession, join_path(work_dir, "table"), keys)
    checkpoint_dir = join_path(work_dir, "progress")
    start_upserts(
        changes_df, table, checkpoint_dir, mode, availableNow=True
    ).awaitTermination()
    return table.read()


def process_available_from_log(
    stream_df: DataFrame,
    compute_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
    keys: Sequence[str],
    work_dir: str,
) -> DataFrame:
    """Like :func:`process_available`, for streams that must retain every input row.

    A state store needs several lookups and writes per row, so each batch is appended to a Parquet
    log instead. ``compute_new_rows`` receives all logged rows and the table's existing ``keys``,
    which must also be columns of ``stream_df``, and returns the rows missing from the table. A
    batch replayed after an interruption overwrites its own log segment.
    """
    spark = stream_df.sparkSession
    log_dir = join_path(work_dir, "arrivals")
    table = KeyedTable(spark, join_path(work_dir, "table"), keys)
    if not table.exists():
        empty_df = create_literal_table(spark, [], stream_df.schema)
        table.upsert(compute_new_rows(empty_df, empty_df.select(*keys)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(
            prepare_output_path(spark, log_dir, f"batch-{batch_id}"), compression="zstd"
        )
        batch_paths = (join_path(log_dir, f"batch-{i}") for i in range(batch_id + 1))
        history_df = spark.read.schema(stream_df.schema).parquet(*batch_paths)
        table.upsert(compute_new_rows(history_df, table.read().select(*keys)))

    checkpoint_dir = join_path(work_dir, "progress")
    _start_query(
        stream_df, write_batch, checkpoint_dir, "append", availableNow=True
    ).awaitTermination()
    return table.read()
