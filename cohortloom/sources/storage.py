"""Path and metadata file helpers for any file system configured in Spark (HDFS, S3, local, ...)."""

import json
import re
import uuid
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession

# The manifest is written last, so its presence marks a directory as complete.
MANIFEST_FILE = "_receipt.json"
# Backup directory for output replaced by a later run. Spark ignores names that start with "_".
BACKUP_DIR = "_replaced"
# Config key that overrides the backup directory, which must be on the output's file system.
BACKUP_DIR_SETTING = "spark.cohortloom.replacedDir"

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._=-]*")


def join_path(folder: str, *segments: str) -> str:
    """Join path ``segments`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def plain_name(name: str) -> str:
    """Validate that ``name`` is a single path segment, safe from path traversal, and return it."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return name


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return the modification time of ``path`` as a naive UTC datetime."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    mtime_ms = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime(1970, 1, 1) + timedelta(milliseconds=mtime_ms)


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List files under ``folder`` that Spark skips due to a ``_`` or ``.`` path segment prefix."""
    fs = _get_fs_and_path(spark, folder)[0]
    hidden_paths = set()
    parent_glob = qualify_path(spark, folder)
    while len(
        fs.globStatus(_get_fs_and_path(spark, join_path(parent_glob, "*"))[1]) or ()
    ):
        for entry in fs.globStatus(
            _get_fs_and_path(spark, join_path(parent_glob, "[_.]*"))[1]
        ):
            files = fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                hidden_paths.add(files.next().getPath().toString())
        parent_glob = join_path(parent_glob, "[^_.]*")
    return sorted(hidden_paths)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def unique_name(name: str) -> str:
    """Append a UTC timestamp and a random suffix to ``name``."""
    return f"{name}.{datetime.now(timezone.utc):%Y%m%dT%H%M%S}.{uuid.uuid4().hex[:8]}"


def make_unpublished_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a unique path for staging or backing up output of ``folder``."""
    backup_dir = spark.conf.get(BACKUP_DIR_SETTING, None) or join_path(
        folder, BACKUP_DIR
    )
    return join_path(backup_dir, unique_name(name))


def prepare_output_path(spark: SparkSession, folder: str, *segments: str) -> str:
    """Return the path of ``segments`` under ``folder``, moving any existing data to a backup.

    This ensures that a rerun or a mistyped path never destroys data. Backups go to the directory
    configured by ``BACKUP_DIR_SETTING``, which defaults to ``<folder>/_replaced``.
    """
    path = join_path(folder, *map(plain_name, segments))
    if exists(spark, path):
        move(spark, path, make_unpublished_path(spark, folder, segments[-1]))
    return path


def write_note(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write ``metadata`` to a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata, sort_keys=True).encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON metadata file, returning None if it is missing or partially written."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except ValueError:
        return None
