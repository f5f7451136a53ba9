"""Distributed file listing, reading and copying using PyArrow file systems.

Unlike Spark's file listing, this includes empty files and names that start with ``_`` or ``.``.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.sources.storage import qualify_path, join_path, list_names, unique_name
from cohortloom.sources.tables import create_literal_table
from cohortloom.sources.workspace import materialize_with_metrics

# Maximum directories a task lists per input directory. The rest are deferred to the next round.
FOLDERS_PER_TURN = 100

_BATCH_BYTES = 8 << 20
_TASK_BYTES = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 32 << 10
_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.timestamp("us"),
        "folder": pa.bool_(),
    }
)


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


@dataclass(frozen=True)
class Tree:
    """A directory tree accessible from executors. File names are paths relative to ``root``."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Tree | None":
        """Return the tree at ``folder``, or None for a file, glob or store Arrow cannot open."""
        root = qualify_path(spark, folder)
        try:
            fs, path = locate(root)
            is_dir = fs.get_file_info(path).type == FileType.Directory
        except (pa.ArrowException, OSError):
            return None
        return cls(root.rstrip("/")) if is_dir else None

    def files(self, spark: SparkSession) -> DataFrame:
        """List all files recursively, with their ``name``, ``size`` and ``modified`` time (UTC).

        Listing runs in rounds, each of which repartitions the pending directories across tasks.
        """
        pending_df = create_literal_table(spark, [("",)], "name string")
        file_dfs = []
        while True:
            entries = pending_df.mapInArrow(
                self._list, from_arrow_schema(_ENTRY_SCHEMA, True)
            )
            entries, metrics = materialize_with_metrics(
                entries, folders=count_if("folder")
            )
            file_dfs.append(entries.where("NOT folder").drop("folder"))
            if not metrics["folders"]:
                return reduce(DataFrame.union, file_dfs)
            cores = spark.sparkContext.defaultParallelism
            n_partitions = max(
                min(metrics["folders"], cores), metrics["folders"] // FOLDERS_PER_TURN
            )
            pending_df = (
                entries.where("folder").select("name").repartition(n_partitions, "name")
            )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add each file's contents as a binary ``body`` column to rows from :meth:`files`."""
        (cost_bytes,) = files.agg(
            zeroifnull(F.sum(col("size") + _OPEN_COST_BYTES))
        ).first()
        n_partitions = max(
            cost_bytes // _TASK_BYTES,
            files.sparkSession.sparkContext.defaultParallelism,
        )
        schema = f"{files.schema.toDDL()}, body binary"
        return files.repartition(n_partitions, "name").mapInArrow(self._read, schema)

    def copy_folder(self, spark: SparkSession, source: str, target: str) -> None:
        """Copy files in parallel from the flat subdirectory ``source`` to a new one, ``target``."""
        names = [(name,) for name in list_names(spark, join_path(self.root, source))]
        files = create_literal_table(spark, names, "name string")
        n_partitions = max(min(len(names), spark.sparkContext.defaultParallelism), 1)
        copy_files = partial(self._copy, source=source, target=target)
        files.repartition(n_partitions).mapInArrow(copy_files, files.schema).collect()

    def _copy(
        self, batches: Iterator[pa.RecordBatch], source: str, target: str
    ) -> Iterator[pa.RecordBatch]:
        fs, root = locate(self.root)
        fs.create_dir(join_path(root, target))
        for batch in batches:
            for name in batch["name"].to_pylist():
                # Copy via a temp path so a killed or rerun task leaves no partial target file.
                temp_path = join_path(root, unique_name("copying"))
                fs.copy_file(join_path(root, source, name), temp_path)
                fs.move(temp_path, join_path(root, target, name))
            yield batch

    def _list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = locate(self.root)
        for start_dir in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            pending_dirs, n_listed = deque([start_dir]), 0
            while pending_dirs and n_listed < FOLDERS_PER_TURN:
                folder = pending_dirs.popleft()
                n_listed = n_listed + 1
                files = []
                for entry in fs.get_file_info(FileSelector(f"{root}/{folder}")):
                    name = folder + entry.base_name
                    if entry.type == FileType.Directory:
                        pending_dirs.append(f"{name}/")
                    elif entry.type == FileType.File:
                        files.append(
                            (
                                name,
                                entry.size,
                                entry.mtime_ns // 1_000_000 * 1_000,
                                False,
                            )
                        )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(files, pa.struct(_ENTRY_SCHEMA))
                )
            deferred = [(name, None, None, True) for name in pending_dirs]
            yield pa.RecordBatch.from_struct_array(
                pa.array(deferred, pa.struct(_ENTRY_SCHEMA))
            )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = locate(self.root)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for n_read, name in enumerate(batch["name"].to_pylist(), start=1):
                with fs.open_input_file(f"{root}/{name}") as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BATCH_BYTES or n_read == len(batch):
                    rows = batch.slice(n_read - len(bodies), len(bodies))
                    yield rows.append_column("body", pa.array(bodies, pa.binary()))
                    bodies, buffered_bytes = [], 0
