"""Incremental upserts of late-arriving covariates into a persistent table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.names import struct_of
from cohortloom.operators.columns import with_constants
from cohortloom.sources.keyed_table import COMMIT, KeyedTable
from cohortloom.sources.storage import join_path
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.study import SUBJECT, VISIT, VISIT_KEY, deduplicate_keep_first

# Rows with the same value in this column belong to the same delivery.
DELIVERED_AT = "delivered_at"
# By default, deliveries before this cutoff date are merged in a separate run.
INTERIM_MERGE_DATES = (date(2025, 7, 1),)


def _latest_rows(candidates: DataFrame) -> DataFrame:
    """Return the latest delivered row for each visit, with ``n_deliveries`` summed per visit."""
    payload = struct_of(
        name for name in candidates.columns if name not in (*VISIT_KEY, "n_deliveries")
    )
    latest = candidates.groupBy(*VISIT_KEY).agg(
        max_by(payload, DELIVERED_AT).alias("latest"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return latest.select(*VISIT_KEY, "latest.*", "n_deliveries")


class CovariateStore:
    """Store for each visit's current covariates, the delivery log and quarantined rows.

    The delivery log and quarantine are written first, under the table's next commit number, and
    become visible only when that commit completes. This updates all three atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, join_path(folder, "current"), VISIT_KEY)

    def merged_deliveries(self) -> DataFrame:
        """Return the deliveries merged so far, each with its ``n_rows``."""
        return self._read_log("deliveries")

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for a missing subject or visit number."""
        return self._read_log("quarantine")

    def merge(self, covariates: DataFrame) -> None:
        """Upsert whole deliveries from ``covariates``, skipping any that are already merged.

        Each visit keeps its first row from its latest delivery, so the result does not depend on
        the order in which deliveries are merged.
        """
        table_exists = self.table.exists()
        if table_exists:
            unmerged = covariates.join(
                self.merged_deliveries(), DELIVERED_AT, "left_anti"
            )
            covariates = unmerged.select(*covariates.columns)
        has_key = col(SUBJECT).isNotNull() & col(VISIT).isNotNull()
        row_counts = covariates.groupBy(DELIVERED_AT).agg(count("*").alias("n_rows"))
        deliveries, _ = run_concurrently(
            self.spark,
            partial(self._write_log, "deliveries", row_counts),
            partial(self._write_log, "quarantine", covariates.filter(~has_key)),
        )

        incoming = covariates.filter(has_key)
        candidates = deduplicate_keep_first(incoming, [*VISIT_KEY, DELIVERED_AT])
        candidates = with_constants(candidates, {"n_deliveries": 1})
        if table_exists:
            n_rows = deliveries.agg(F.sum("n_rows")).first()[0] or 0
            existing = self.table.lookup(incoming, n_rows)
            candidates = candidates.unionByName(existing, allowMissingColumns=True)
        self.table.upsert(_latest_rows(candidates))

    def _write_log(self, name: str, entries: DataFrame) -> DataFrame:
        return store_table(
            entries,
            join_path(self.folder, name),
            f"{COMMIT}={self.table.next_commit()}",
        )

    def _read_log(self, name: str) -> DataFrame:
        entries = self.spark.read.parquet(join_path(self.folder, name))
        return entries.filter(col(COMMIT) < self.table.next_commit()).drop(COMMIT)


def upsert_late_covariates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interim_merges: Sequence[date] = INTERIM_MERGE_DATES,
) -> DataFrame:
    """Upsert all covariate deliveries into the store and return the current row for each visit.

    Deliveries before each cutoff date in ``interim_merges`` are merged and committed first.
    """
    store = CovariateStore(spark, resolve_output_dir(spark, output, "covariates"))
    covariates = read_table(spark, data_dir, "late_covariates")
    for cutoff in interim_merges:
        store.merge(
            covariates.filter(col(DELIVERED_AT) < lit(cutoff).cast("timestamp_ntz"))
        )
    store.merge(covariates)
    return store.table.read()
