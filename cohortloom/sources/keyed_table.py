"""A stored table with one current row per key, for jobs that upsert into plain Parquet."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import StructType

from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import join_on
from cohortloom.sources.storage import (
    MANIFEST_FILE,
    join_path,
    list_names,
    prepare_output_path,
    read_json_metadata,
    size_in_bytes,
    write_note,
)

MAX_BROADCAST_KEYS = 1_000_000

COMMIT = "commit"
_COMMIT_FOLDER = re.compile(rf"{COMMIT}=([0-9]+)")


class _CommitManifest(NamedTuple):
    """The table state after a commit: the live commits, their sizes in bytes, and the schema."""

    live: list[int]
    sizes: list[int]
    schema: dict


_EMPTY_MANIFEST = _CommitManifest([], [], {})


class KeyedTable:
    """A merge-on-read table of numbered commits in one folder; the latest wins for each key.

    An upsert writes only the rows it changes, so its cost scales with the batch, not the table.
    A commit becomes visible once its manifest is written: a writer that fails earlier leaves the
    table unchanged, and the next writer rewrites that commit. Only one writer may run at a time.

    When there are more than ``compact_after`` commits, all but the oldest are compacted into one.
    The oldest, which holds most of the table, is rewritten only once the others together reach
    its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any commit has completed."""
        return bool(self._receipt().live)

    def next_commit(self) -> int:
        """Return the next upsert's commit ID, which is higher than that of any completed commit."""
        return max(self._receipt().live, default=-1) + 1

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._latest_rows(self._receipt())

    def lookup(self, lookup_keys: DataFrame, max_rows: int) -> DataFrame:
        """Return the current rows for ``lookup_keys``, which has at most ``max_rows`` rows.

        Small key sets are broadcast to filter the table during the scan; larger ones use a
        shuffle join.
        """
        keys = lookup_keys.select(*self.keys).distinct()
        if max_rows <= MAX_BROADCAST_KEYS:
            keys = broadcast(keys)
        return self._latest_rows(self._receipt(), keys)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows with new keys and replace existing ones. Keys must be unique in ``rows``."""
        manifest = self._commit(rows, self._receipt())
        if len(manifest.live) > self.compact_after:
            n_retained = 1 if manifest.sizes[0] > sum(manifest.sizes[1:]) else 0
            compacted = self._latest_rows(
                manifest._replace(live=manifest.live[n_retained:])
            )
            self._commit(compacted, manifest, n_retained)

    def superseded(self) -> list[str]:
        """Return the folders made obsolete by compaction, for a retention policy to remove."""
        live_ids = self._receipt().live
        obsolete_ids = (
            n
            for n in self._numbers()
            if n < max(live_ids, default=0) and n not in live_ids
        )
        return [self._folder(commit_id) for commit_id in obsolete_ids]

    def _latest_rows(
        self, manifest: _CommitManifest, keys: DataFrame | None = None
    ) -> DataFrame:
        if not manifest.live:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        reader = self.spark.read.schema(
            StructType.fromJson(manifest.schema).add(COMMIT, "long")
        )
        rows = reader.option("basePath", self.path).parquet(
            *map(self._folder, manifest.live)
        )
        if keys is not None:
            rows = join_on(rows, keys, self.keys, "left_semi")
        if len(manifest.live) > 1:
            rows = dedup_first(rows, self.keys, desc(COMMIT))
        return rows.drop(COMMIT)

    def _commit(
        self, rows: DataFrame, previous: _CommitManifest, n_retained: int | None = None
    ) -> _CommitManifest:
        """Commit ``rows`` on top of the oldest ``n_retained`` live commits (all by default)."""
        commit_id = max(previous.live, default=-1) + 1
        folder = prepare_output_path(self.spark, self.path, f"{COMMIT}={commit_id}")
        rows.write.parquet(folder)
        manifest = _CommitManifest(
            [*previous.live[:n_retained], commit_id],
            [*previous.sizes[:n_retained], size_in_bytes(self.spark, folder)],
            rows.schema.jsonValue(),
        )
        write_note(self.spark, join_path(folder, MANIFEST_FILE), manifest._asdict())
        return manifest

    def _folder(self, commit_id: int) -> str:
        return join_path(self.path, f"{COMMIT}={commit_id}")

    def _numbers(self) -> list[int]:
        matches = map(_COMMIT_FOLDER.fullmatch, list_names(self.spark, self.path))
        return sorted(int(match[1]) for match in matches if match)

    def _receipt(self) -> _CommitManifest:
        for commit_id in reversed(self._numbers()):
            if metadata := read_json_metadata(
                self.spark, join_path(self._folder(commit_id), MANIFEST_FILE)
            ):
                return _CommitManifest(**metadata)
        return _EMPTY_MANIFEST
