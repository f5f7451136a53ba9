"""Table history stored as row versions with validity periods (SCD Type 2), not full snapshots.

Each run appends a folder with the full new row versions (``opened``) and the updated end times of
earlier periods, by key only (``ended``). No file is rewritten, so storage grows with the changes.
A run is committed once its manifest is written, so a failed run leaves the history unchanged.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct, when
from pyspark.sql.types import StructType

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.names import quoted
from cohortloom.operators.checksums import BitmapFilter, row_checksum
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import join_on, disable_broadcast
from cohortloom.sources.storage import (
    MANIFEST_FILE,
    join_path,
    list_names,
    prepare_output_path,
    read_json_metadata,
    write_note,
)
from cohortloom.sources.workspace import materialize_with_metrics

VALID_FROM, VALID_TO = "valid_from", "valid_to"

_RUN_FOLDER_PREFIX = "run-"
_OPENED_BY = "_opened_by"
_ENDED_BY = "_ended_by"
_NEW_END = "_new_end"
_CONTENT = "_content"
# The type of ``_OPENED_BY``, which identifies each period of a key, including retracted ones.
_PERIOD_ID_TYPE = "struct<run: int, since: timestamp_ntz>"


def as_timestamp_ntz(time: date | datetime) -> Column:
    """Return ``time`` as a ``timestamp_ntz`` literal; a date is treated as midnight."""
    return lit(time.isoformat()).cast("timestamp_ntz")


class HistoryTable:
    """The row versions of a table that has one row per ``keys`` at any time; keys may be null.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for a current version. Columns
    may be added over time, and are null in earlier versions.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)

    def latest_change(self) -> datetime | None:
        """Return the effective time of the latest stored change, or None if there are none."""
        manifest = self._receipt()
        return (
            manifest
            and manifest["latest"]
            and datetime.fromisoformat(manifest["latest"])
        )

    def periods(self) -> DataFrame:
        """Return every row version with its validity period."""
        return self._periods().drop(_OPENED_BY, _CONTENT)

    def as_of(self, time: date | datetime) -> DataFrame:
        """Return a snapshot of the table as of ``time``."""
        timestamp = as_timestamp_ntz(time)
        is_valid = (col(VALID_FROM) <= timestamp) & coalesce(
            col(VALID_TO) > timestamp, lit(True)
        )
        return self.periods().filter(is_valid).drop(VALID_FROM, VALID_TO)

    def record(
        self, timeline: DataFrame, enrich: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Reconcile the history with ``timeline``, writing only the differences.

        ``timeline`` holds all periods, with the keys and a few columns that distinguish versions.
        ``enrich`` adds the remaining columns to new periods. A stored period that is no longer in
        the timeline, for example after a backdated correction, is retracted.
        """
        self._store_changes(timeline, lit(True), None, enrich)

    def record_snapshot(self, df: DataFrame, time: date | datetime) -> None:
        """Record snapshot ``df`` as effective from ``time``, which must not precede any change.

        Rows are compared by checksum. Reusing the latest time replaces the snapshot stored for it.
        """
        latest = self.latest_change()
        if latest and datetime.fromisoformat(time.isoformat()) < latest:
            raise ValueError(
                f"the history has changes up to {latest}, which is after {time}"
            )
        rows = df.withColumn(_CONTENT, row_checksum(map(quoted, sorted(df.columns))))

        def enrich(new_periods: DataFrame) -> DataFrame:
            candidates = BitmapFilter(new_periods, col(_CONTENT)).filter(
                rows, col(_CONTENT)
            )
            return join_on(
                candidates,
                disable_broadcast(new_periods),
                [*self.keys, _CONTENT],
                "inner",
            )

        versions = rows.select(
            *self.keys, _CONTENT, expr(f"NULL::TIMESTAMP_NTZ AS {VALID_TO}")
        )
        self._store_changes(
            versions, col(VALID_TO).isNull(), as_timestamp_ntz(time), enrich
        )

    def _store_changes(
        self,
        incoming: DataFrame,
        scope: Column,
        effective_at: Column | None,
        enrich: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Reconcile the stored periods in ``scope`` with the ``incoming`` periods.

        Periods missing from ``incoming`` are closed at ``effective_at``. If that is None, they are
        closed at their own start time, which retracts them.
        """
        manifest = self._receipt()
        join_keys = incoming.drop(VALID_TO).columns
        changes = incoming.withColumn("_wanted", lit(True))
        if manifest:
            stored = (
                self._periods().filter(scope).withColumnRenamed(VALID_TO, "_stored_end")
            )
            stored = stored.select(*join_keys, _OPENED_BY, "_stored_end")
            changes = join_on(changes, stored, join_keys, "full").filter(
                f"_wanted IS NULL OR {_OPENED_BY} IS NULL OR NOT {VALID_TO} <=> _stored_end"
            )
        else:
            changes = changes.withColumn(_OPENED_BY, lit(None).cast(_PERIOD_ID_TYPE))
        valid_from = col(VALID_FROM) if effective_at is None else effective_at
        valid_to = when(col("_wanted"), col(VALID_TO)).otherwise(valid_from)
        changes, metrics = materialize_with_metrics(
            changes.withColumns({VALID_FROM: valid_from, VALID_TO: valid_to}).drop(
                "_wanted", "_stored_end"
            ),
            latest=coalesce(F.max(VALID_FROM).cast("string"), lit("")),
        )
        if manifest and not metrics["bytes"]:
            return

        run_id = manifest["run"] + 1 if manifest else 0
        period_id = struct(lit(run_id), VALID_FROM).cast(_PERIOD_ID_TYPE)
        opened = enrich(
            changes.filter(col(_OPENED_BY).isNull()).withColumn(_OPENED_BY, period_id)
        )
        ended = changes.filter(col(_OPENED_BY).isNotNull()).select(
            *self.keys,
            _OPENED_BY,
            col(VALID_TO).alias(_NEW_END),
            lit(run_id).alias(_ENDED_BY),
        )
        stored_schema = (
            StructType.fromJson(manifest["opened"]) if manifest else StructType()
        )
        schemas = {
            "opened": _merge_schemas(stored_schema, opened.schema),
            "ended": ended.schema,
        }
        folder = prepare_output_path(
            self.spark, self.path, f"{_RUN_FOLDER_PREFIX}{run_id}"
        )
        run_concurrently(
            self.spark,
            partial(opened.write.parquet, join_path(folder, "opened")),
            partial(ended.write.parquet, join_path(folder, "ended")),
        )
        latest = max(metrics["latest"], manifest and manifest["latest"] or "") or None
        schemas_json = {
            dataset: schema.jsonValue() for dataset, schema in schemas.items()
        }
        write_note(
            self.spark,
            join_path(folder, MANIFEST_FILE),
            schemas_json | {"run": run_id, "latest": latest},
        )

    def _receipt(self) -> dict | None:
        run_names = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(_RUN_FOLDER_PREFIX)
        )
        newest_first = sorted(
            run_names, key=lambda name: (len(name), name), reverse=True
        )
        manifests = (
            read_json_metadata(self.spark, join_path(self.path, name, MANIFEST_FILE))
            for name in newest_first
        )
        return next(filter(None, manifests), None)

    def _periods(self) -> DataFrame:
        manifest = self._receipt()
        if manifest is None:
            raise FileNotFoundError(f"there is no history at {self.path}")
        run_paths = [
            join_path(self.path, f"{_RUN_FOLDER_PREFIX}{run_id}")
            for run_id in range(manifest["run"] + 1)
        ]
        opened, ended = (
            self.spark.read.schema(StructType.fromJson(manifest[dataset])).parquet(
                *(join_path(run_path, dataset) for run_path in run_paths)
            )
            for dataset in ("opened", "ended")
        )
        period_keys = [*self.keys, _OPENED_BY]
        latest_ends = dedup_first(ended, period_keys, desc(_ENDED_BY))
        joined = join_on(opened, disable_broadcast(latest_ends), period_keys, "left")
        return (
            joined.withColumn(
                VALID_TO, expr(f"nvl2({_ENDED_BY}, {_NEW_END}, {VALID_TO})")
            )
            .filter(f"NOT {VALID_FROM} <=> {VALID_TO}")
            .drop(_NEW_END, _ENDED_BY)
        )


def _merge_schemas(existing: StructType, new: StructType) -> StructType:
    """Append added columns to the ``existing`` schema. Raise if a column's type has changed."""
    common_cols = set(existing.names) & set(new.names)
    type_conflicts = [
        name
        for name in common_cols
        if existing[name].simpleString() != new[name].simpleString()
    ]
    if type_conflicts:
        raise ValueError(
            f"the history has other types for the columns {sorted(type_conflicts)}"
        )
    return StructType(
        [*existing, *(field for field in new if field.name not in common_cols)]
    )
