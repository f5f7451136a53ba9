"""Staging tables of deduplicated, identically bucketed visit extracts for downstream jobs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.columns import blank_to_null
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import PACKED_KEY, left_merge, pack_key
from cohortloom.operators.reshape import ColumnPacker
from cohortloom.plans.release.datasets import (
    ORDER_AND_KEY_COLUMNS,
    build_drug_flag_packer,
    one_per_visit,
    read_extracts,
)
from cohortloom.sources.buckets import read_bucket_spec, read_bucketed, write_bucketed
from cohortloom.sources.storage import size_in_bytes
from cohortloom.sources.tables import fingerprint_tables, table_path
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.study import INGESTION_COLUMNS, SOURCE_ORDER, VISIT_KEY, drug_columns

# Deduplication rule per extract: keep each visit's first row or its latest delivery.
KEEP_FIRST_TABLES = ("clinic_visits", "drug_flags", "mslt_diaries")
KEEP_LATEST_TABLES = ("late_covariates", "right_pressures")

_BUCKET_BYTES = 32 << 20
_MIN_BUCKETS = 8


def _latest_per_visit(extract: DataFrame) -> DataFrame:
    keyed = pack_key(blank_to_null(extract), VISIT_KEY)
    return dedup_first(keyed, PACKED_KEY, desc("delivered_at"), SOURCE_ORDER)


def _bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Return a power-of-two bucket count, so that it changes only as the input size doubles."""
    estimated_buckets = (
        size_in_bytes(spark, table_path(data_dir, "clinic_visits")) // _BUCKET_BYTES
    )
    return max(1 << estimated_buckets.bit_length(), _MIN_BUCKETS)


def staged_extracts(
    extracts: Mapping[str, DataFrame], data_dir: str, staging_dir: str
) -> dict[str, DataFrame]:
    """Return the extracts, deduplicated by visit, from bucketed tables in ``staging_dir``.

    An extract is restaged only if its files in ``data_dir`` or the bucket count have changed. All
    tables are bucketed by ``PACKED_KEY``, so joining them on it needs no shuffle.
    """
    spark = next(iter(extracts.values())).sparkSession
    num_buckets = _bucket_count(spark, data_dir)

    def stage_extract(
        name: str, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        fingerprint = fingerprint_tables(spark, data_dir, [name])
        bucket_spec = read_bucket_spec(spark, staging_dir, name)
        if bucket_spec is None or (bucket_spec["source"], bucket_spec["buckets"]) != (
            fingerprint,
            num_buckets,
        ):
            flag_packer = ColumnPacker(extracts[name], drug_columns(extracts[name]))
            deduplicated = flag_packer.unfold(
                deduplicate(flag_packer.fold(extracts[name]))
            )
            write_bucketed(
                deduplicated, staging_dir, name, PACKED_KEY, num_buckets, fingerprint
            )
        return read_bucketed(spark, staging_dir, name)

    staging_tasks = (
        partial(
            stage_extract,
            name,
            _latest_per_visit if name in KEEP_LATEST_TABLES else one_per_visit,
        )
        for name in extracts
    )
    return dict(zip(extracts, run_concurrently(spark, *staging_tasks)))


def staged_visit_records(
    spark: SparkSession, data_dir: str, staged: str | None = None
) -> DataFrame:
    """Join the five staged extracts into one row per visit without a shuffle.

    Each visit gets its first drug and diary rows and its latest covariates and right-side
    pressures. Overlapping column names are suffixed with ``_x`` and ``_y``. The extracts are stored
    in the ``staged`` directory for reuse by later runs and the release jobs.
    """
    required_columns = dict.fromkeys(KEEP_FIRST_TABLES, ORDER_AND_KEY_COLUMNS)
    required_columns |= dict.fromkeys(
        KEEP_LATEST_TABLES, (*ORDER_AND_KEY_COLUMNS, "delivered_at")
    )
    staging_dir = resolve_output_dir(spark, staged, "staged")
    tables = staged_extracts(
        read_extracts(spark, data_dir, required_columns), data_dir, staging_dir
    )
    visits, drugs, *other_tables = (
        table.drop(*INGESTION_COLUMNS) for table in tables.values()
    )
    flag_packer = build_drug_flag_packer(drugs, visits, *other_tables)
    for table in (flag_packer.fold(drugs), *other_tables):
        visits = left_merge(visits, table.drop(*VISIT_KEY), PACKED_KEY)
    return flag_packer.unfold(visits.drop(*PACKED_KEY))
