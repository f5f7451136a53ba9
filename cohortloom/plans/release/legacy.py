"""The legacy release profile: three datasets, dated snapshots and data quality reports."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, size
from pyspark.sql.types import DoubleType

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.codebook import collect_declarations
from cohortloom.operators.columns import LABEL, coerce_types
from cohortloom.operators.compare import diff_releases
from cohortloom.operators.medications import drugs_taken
from cohortloom.operators.ordering import stable_sort
from cohortloom.operators.profile import (
    describe_dataset,
    frequency_table,
    numeric_summary,
)
from cohortloom.operators.reshape import ColumnPacker, union_with_source_label
from cohortloom.plans.harmonize.layouts import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    LEGACY_PROFILE,
    format_legacy,
    harmonize_legacy,
)
from cohortloom.plans.release.current import (
    describe_published,
    publish,
    release_harmonized_dataset,
)
from cohortloom.plans.release.datasets import (
    ORDER_AND_KEY_COLUMNS,
    diaries_with_demographics,
    build_drug_flag_packer,
    one_per_visit,
    read_extracts,
    visits_with_drugs,
)
from cohortloom.sources.history import HistoryTable
from cohortloom.sources.snapshots import (
    CURRENT,
    SNAPSHOT,
    read_snapshots,
    write_snapshot,
)
from cohortloom.sources.storage import join_path, plain_name
from cohortloom.sources.tables import has_table, read_table, store_table
from cohortloom.sources.workspace import cached, resolve_output_dir
from cohortloom.study import (
    INGESTION_COLUMNS,
    SOURCE_ORDER,
    VISIT,
    VISIT_KEY,
    drug_columns,
    deduplicate_keep_first,
)

LEGACY_VERSION = "0.7.0"
# Default snapshot dates. The last date is repeated, and its second run overwrites the first.
FREEZE_DATES = (date(2010, 1, 1), date(2020, 1, 1), date(2026, 1, 1), date(2026, 1, 1))

_VISIT_COLUMNS = (*ORDER_AND_KEY_COLUMNS, *LEGACY_PROFILE.source_columns())


def _sort_by_visit_key(df: DataFrame) -> DataFrame:
    return stable_sort(df, VISIT_KEY, nulls="first")


def _resolve_column_labels(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, str | None]:
    """Map each column to its label in the extract, falling back to its codebook display name."""
    fields = [
        field for table in tables for field in read_table(spark, data_dir, table).schema
    ]
    labels = {}
    if has_table(spark, data_dir, "codebook"):
        column_names = (field.name.lower() for field in fields)
        declarations = collect_declarations(
            read_table(spark, data_dir, "codebook"), column_names
        )
        labels = {name: entry.display_name for name, entry in declarations.items()}
    labelled_fields = (field for field in fields if LABEL in field.metadata)
    return labels | {
        field.name.lower(): field.metadata[LABEL] for field in labelled_fields
    }


def legacy_harmonized_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = LEGACY_VERSION,
) -> DataFrame:
    """Publish the legacy 22-column layout, with its missing-value labels and fixed precision.

    The layout is retained so that analyses written against earlier releases stay reproducible.
    Measures are strings with the original rounding, and null keys sort first.
    """
    (visits,) = read_extracts(
        spark, data_dir, {"clinic_visits": _VISIT_COLUMNS}
    ).values()
    formatted = format_legacy(harmonize_legacy(deduplicate_keep_first(visits)))
    return publish(
        _sort_by_visit_key(formatted),
        resolve_output_dir(spark, output, "release"),
        "harmonized",
        version,
    )


def legacy_release_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    version: str = LEGACY_VERSION,
    run_date: date | None = None,
) -> DataFrame:
    """Build a full legacy release and return a summary of each of its three datasets.

    The CSV datasets are written to ``output/<version>`` and four reports to its ``reports``
    subdirectory; report results never block the export. ``main`` and ``mslt`` are also saved to
    ``store`` (default ``output/tables``) as current tables and as snapshots dated ``run_date``.
    """
    root = resolve_output_dir(spark, output, "release")
    store = store or join_path(root, "tables")
    required_columns = {
        "clinic_visits": _VISIT_COLUMNS,
        "drug_flags": ORDER_AND_KEY_COLUMNS,
        "mslt_diaries": ORDER_AND_KEY_COLUMNS,
    }
    visits, drugs, diaries = read_extracts(spark, data_dir, required_columns).values()
    reports_dir = join_path(root, plain_name(version), "reports")

    save_snapshot = partial(
        write_snapshot, folder=store, run_date=run_date or date.today()
    )
    main, mslt = run_concurrently(
        spark,
        partial(
            save_snapshot,
            visits_with_drugs(visits, drugs).drop(*INGESTION_COLUMNS),
            name="main",
        ),
        partial(save_snapshot, diaries_with_demographics(diaries, visits), name="mslt"),
    )
    harmonized = harmonize_legacy(main)
    labels = _resolve_column_labels(spark, data_dir, required_columns)
    flag_packer = build_drug_flag_packer(drugs, visits)
    datasets = {
        "main": flag_packer.unfold(_sort_by_visit_key(flag_packer.fold(main))),
        "mslt": _sort_by_visit_key(mslt),
        "harmonized": _sort_by_visit_key(format_legacy(harmonized)),
    }
    reports = {
        "main-contents": describe_dataset(main, labels),
        "mslt-contents": describe_dataset(mslt, labels),
        "numeric-summary": numeric_summary(harmonized, CONTINUOUS_COLUMNS),
        "frequency-tables": frequency_table(
            harmonized, CATEGORICAL_COLUMNS, recoded=True
        ),
    }
    written_dfs = run_concurrently(
        spark,
        *(
            partial(publish, df, root, dataset, version)
            for dataset, df in datasets.items()
        ),
        *(
            partial(store_table, report, reports_dir, name)
            for name, report in reports.items()
        ),
    )

    summaries = []
    for dataset, df in zip(datasets, written_dfs):
        is_female = (
            col("std_sex") == "female" if dataset == "harmonized" else col("sex") == "F"
        )
        summaries.append(
            describe_published(dataset, df, count_if(is_female).alias("n_female"))
        )
    return reduce(DataFrame.union, summaries)


def compare_published_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the harmonized dataset in both profiles and diff the files by visit key.

    The diff shows what changes for a researcher migrating from the legacy release to the current
    one: added or removed visits, changed labels, and precision that the legacy formats dropped.
    """
    root = resolve_output_dir(spark, output, "release")
    legacy, current = run_concurrently(
        spark,
        partial(legacy_harmonized_dataset, spark, data_dir, root),
        partial(release_harmonized_dataset, spark, data_dir, root),
    )
    legacy = coerce_types(legacy, dict.fromkeys(CONTINUOUS_COLUMNS, DoubleType()))
    clinic_rows = current.filter(col("std_visit").eqNullSafe(col(VISIT).cast("string")))
    return diff_releases(legacy, clinic_rows, VISIT_KEY)


def snapshot_with_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: Sequence[date] = FREEZE_DATES,
    periods: bool = False,
) -> DataFrame:
    """Snapshot the visits and their drug flags as of the start of each date in ``run_dates``.

    Each run overwrites the current table and writes a dated snapshot. Returns one row per snapshot
    and visit, with the number of drugs taken. With ``periods``, each run stores only changed rows,
    snapshots are reconstructed from that history, and ``run_dates`` must be non-decreasing.
    """
    snapshot_dir = resolve_output_dir(spark, output, "snapshots")
    required_columns = {
        "clinic_visits": (*ORDER_AND_KEY_COLUMNS, "received_at"),
        "drug_flags": ORDER_AND_KEY_COLUMNS,
    }
    visits, drugs = read_extracts(spark, data_dir, required_columns).values()
    flag_columns = drug_columns(drugs)
    drugs_with_count = drugs.withColumn(
        "n_drugs", size(drugs_taken(flag_columns)).cast("bigint")
    )
    # Every run uses all drug rows, so cache them to read, deduplicate and shuffle only once.
    flag_packer = ColumnPacker(drugs, flag_columns)
    history_table = HistoryTable(
        spark, join_path(snapshot_dir, "visit-periods"), VISIT_KEY
    )
    with cached(one_per_visit(flag_packer.fold(drugs_with_count))) as drug_rows:
        for run_date in run_dates:
            received_visits = visits.filter(
                col("received_at") < lit(run_date).cast("timestamp_ntz")
            )
            snapshot = flag_packer.unfold(visits_with_drugs(received_visits, drug_rows))
            if periods:
                history_table.record_snapshot(snapshot, run_date)
            else:
                write_snapshot(snapshot, snapshot_dir, "visits", run_date)
    output_columns = (*VISIT_KEY, SOURCE_ORDER, "age", "bmi", "n_drugs")
    if periods:
        snapshot_dates = {f"{day:%Y%m%d}": day for day in run_dates} | {
            CURRENT: date.max
        }
        snapshots = {
            label: history_table.as_of(day).select(*output_columns)
            for label, day in snapshot_dates.items()
        }
        return union_with_source_label(SNAPSHOT, snapshots)
    return read_snapshots(spark, snapshot_dir, "visits").select(
        SNAPSHOT, *output_columns
    )
