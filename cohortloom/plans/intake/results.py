"""Incrementally load delivered files into a table of the latest lab and test results per visit."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, sha2
from pyspark.sql.types import StructType

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.plans.intake.files import (
    BLOOD_PANEL_SCHEMA,
    COGNITIVE_TESTS_SCHEMA,
    TRANSPORT_DECODERS,
    WORKBOOK_DECODERS,
)
from cohortloom.sources.deliveries import (
    Decoder,
    decode_files,
    extract_typed_rows,
    rejected_files,
)
from cohortloom.sources.folders import filter_by_extension
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.storage import join_path
from cohortloom.sources.tables import create_literal_table, read_table, store_table
from cohortloom.sources.workspace import cached, materialize, resolve_output_dir
from cohortloom.study import (
    SUBJECT,
    VISIT,
    VISIT_KEY,
    delivered_files,
    read_identified_visits,
)

_FILE_LOG_SCHEMA = """
    file_id BIGINT, file_path STRING, delivered_at TIMESTAMP_NTZ, sha256 STRING, problem STRING
"""


class ResultKind(NamedTuple):
    """A type of result, with its file decoders and declared schema."""

    name: str
    decoders: dict[str, Decoder]
    schema: StructType


RESULT_KINDS = (
    ResultKind("blood", TRANSPORT_DECODERS, BLOOD_PANEL_SCHEMA),
    ResultKind("test", WORKBOOK_DECODERS, COGNITIVE_TESTS_SCHEMA),
)


def stage_new_files(
    spark: SparkSession, data_dir: str, folder: str, kind: ResultKind
) -> DataFrame:
    """Decode the files not yet logged in ``folder`` and return all rows staged there.

    Files are deduplicated by content hash, keeping the earliest delivery. The file log is written
    last, so an interrupted run can be retried idempotently.
    """
    file_log = KeyedTable(spark, join_path(folder, "files"), ["file_id"])
    staging_table = KeyedTable(spark, join_path(folder, "rows"), ["sha256", "row_no"])
    processed_files = (
        file_log.read()
        if file_log.exists()
        else create_literal_table(spark, [], _FILE_LOG_SCHEMA)
    )
    deliveries = filter_by_extension(
        read_table(spark, data_dir, "delivered_files"), *kind.decoders
    )
    content_hash = sha2("body", 256).alias("sha256")
    deliveries = deliveries.select("file_id", "file_path", "delivered_at", content_hash)
    new_files = materialize(deliveries.join(processed_files, "file_id", "anti"))

    all_files = new_files.union(processed_files.drop("problem"))
    unique_files = dedup_first(all_files, ["sha256"], "delivered_at", "file_id")
    to_decode = broadcast_if_small(
        unique_files.join(new_files, "file_id", "semi")["file_id", "sha256"]
    )
    files = delivered_files(spark, data_dir, "delivered_at").join(to_decode, "file_id")
    with cached(decode_files(files, kind.decoders, kind.schema.names)) as decoded:
        staging_table.upsert(extract_typed_rows(decoded, kind.schema).drop("file_path"))
        errors = (
            rejected_files(decoded)
            .unionByName(processed_files)
            .select("sha256", "problem")
        )
        file_log.upsert(
            join_on(new_files, errors.dropna().distinct(), ["sha256"], "left")
        )
    store_table(file_log.read().filter("problem IS NOT NULL"), folder, "rejected")
    return staging_table.read()


def _get_latest_results(
    spark: SparkSession, data_dir: str, folder: str, kind: ResultKind
) -> DataFrame:
    """Return the latest delivered row per visit for ``kind``, quarantining rows with null keys."""
    kind_dir = join_path(folder, kind.name)
    staged = stage_new_files(spark, data_dir, kind_dir, kind)
    has_key = col(SUBJECT).isNotNull() & col(VISIT).isNotNull()
    store_table(staged.filter(~has_key), kind_dir, "quarantine")
    latest = dedup_first(
        staged.filter(has_key), VISIT_KEY, desc("delivered_at"), "file_id", "row_no"
    )
    lineage_columns = (
        col(name).alias(f"{kind.name}_{name}") for name in ("file_id", "delivered_at")
    )
    value_columns = (name for name in kind.schema.names if name not in VISIT_KEY)
    return latest.select(*VISIT_KEY, *lineage_columns, *value_columns)


def merge_delivered_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest blood panel and test scores for each visit, with source file lineage.

    A later delivery replaces the entire earlier row, but redelivering an old file has no effect.
    Ties are broken by lowest file ID, then row number. ``known_visit`` is false for results with no
    matching clinic visit. Reruns with the same ``output`` decode only new files and retain the rows
    already staged. Rejected files and rows with null keys are recorded there for each result kind.
    """
    output_dir = resolve_output_dir(spark, output, "delivered-results")
    blood, tests = run_concurrently(
        spark,
        *(
            partial(_get_latest_results, spark, data_dir, output_dir, kind)
            for kind in RESULT_KINDS
        ),
    )
    visits = read_identified_visits(spark, data_dir).select(
        *VISIT_KEY, lit(True).alias("known_visit"), "study_date"
    )
    results = visits.join(
        blood.join(tests, list(VISIT_KEY), "full"), list(VISIT_KEY), "right"
    )
    return store_table(results.fillna(False, ["known_visit"]), output_dir, "results")
