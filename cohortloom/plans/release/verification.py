"""Validation of release files against the data dictionary published with them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_if, when, zeroifnull

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.clock import is_published_clock
from cohortloom.functions.names import string_array_literal
from cohortloom.operators.codebook import (
    check_conformance,
    check_text_records,
    collect_declarations,
)
from cohortloom.operators.reshape import union_with_source_label
from cohortloom.plans.release.current import (
    RECIPES,
    VERSION,
    file_name,
    release_build_all,
)
from cohortloom.sources.csv_files import CsvFile
from cohortloom.sources.releases import read_release_text, single_files
from cohortloom.sources.tables import create_literal_table, read_table, store_table
from cohortloom.sources.workspace import resolve_output_dir

_FINDING_COLUMNS = ("dataset", "column_name", "status", "n_values", "n_bad")


def _require_matching_versions(version: str, dictionary_version: str) -> None:
    if version.split(".")[:2] != dictionary_version.split(".")[:2]:
        raise ValueError(
            f"dictionary {dictionary_version} does not describe release {version}"
        )


def _read_files(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, CsvFile]:
    files = run_concurrently(
        spark, *(partial(CsvFile.read, spark, path) for path in paths.values())
    )
    for path, file in zip(paths.values(), files):
        if len(set(file.header)) < len(file.header):
            raise ValueError(f"the header of {path} repeats a name")
    return dict(zip(paths, files))


def _check_files(
    files: Mapping[str, CsvFile], codebook: DataFrame, folder: str
) -> DataFrame:
    """Return findings for single-file datasets, writing malformed records to ``quarantine``."""
    malformed_records = {dataset: file.malformed() for dataset, file in files.items()}
    quarantine = store_table(
        union_with_source_label("dataset", malformed_records), folder, "quarantine"
    )
    malformed_counts = dict.fromkeys(files, 0) | dict(
        quarantine.groupBy("dataset").count().collect()
    )
    totals = create_literal_table(
        codebook.sparkSession,
        [
            (dataset, files[dataset].n_records - count, count)
            for dataset, count in malformed_counts.items()
        ],
        "dataset string, n_records long, n_malformed long",
    )
    declarations = collect_declarations(
        codebook, (name for file in files.values() for name in file.header)
    )
    findings_by_dataset = {
        dataset: check_text_records(
            file.records, file.header, declarations, is_published_clock
        )
        for dataset, file in files.items()
    }
    return (
        union_with_source_label("dataset", findings_by_dataset)
        .join(totals, "dataset")
        .select(
            *(
                "dataset",
                "column_name",
                "is_number",
                "status",
                "n_records",
                "n_malformed",
            ),
            *("n_values", "n_chars", "n_bad", "first_bad_record"),
        )
    )


def _write_report(findings: DataFrame, folder: str) -> DataFrame:
    findings = store_table(findings, folder, "findings")
    failure_counts = {
        "n_unchecked_columns": count_if(col("status") != "checked"),
        "n_bad_columns": count_if(col("n_bad") > 0),
    }
    if "n_malformed" in findings.columns:
        failure_counts["n_malformed"] = zeroifnull(F.max("n_malformed"))
    verdict = (
        when(sum(failure_counts.values()) == 0, "pass")
        .otherwise("fail")
        .alias("verdict")
    )
    grouped_findings = findings.filter("status <> 'unreleased'").groupBy("dataset")
    count_columns = (count.alias(name) for name, count in failure_counts.items())
    store_table(grouped_findings.agg(verdict, *count_columns), folder, "verdicts")
    return findings


def check_release(
    spark: SparkSession,
    release: str,
    data_dir: str,
    version: str = VERSION,
    dictionary_version: str = VERSION,
    report: str | None = None,
) -> DataFrame:
    """Validate one version's datasets in the ``release`` directory against the study's codebook.

    Column names and values are read from the CSV files, which are not modified. Returns one row per
    dataset and column, as ``check_conformance`` does, plus one per variable absent from every
    dataset. These ``findings`` are written to ``report`` along with ``verdicts``: a dataset passes
    if all its columns could be checked and all values are valid. Raises ``ValueError`` if the
    dictionary's major or minor version differs from the release's. Single-file datasets written by
    other tools are validated as in ``check_release_files``.
    """
    _require_matching_versions(version, dictionary_version)
    single_file_paths = single_files(spark, release, version)
    dataset_paths = {
        name: single_file_paths[file_name(name)]
        for name in RECIPES
        if file_name(name) in single_file_paths
    }
    native_datasets = {
        name: read_release_text(spark, release, file_name(name), version)
        for name in RECIPES
        if name not in dataset_paths
    }
    files = _read_files(spark, dataset_paths)
    published_columns = {
        name for df, _ in native_datasets.values() for name in df.columns
    }
    published_columns |= {name for file in files.values() for name in file.header}
    codebook = read_table(spark, data_dir, "codebook")
    declarations = collect_declarations(codebook, published_columns)
    findings_by_dataset = {
        dataset: check_conformance(
            df, declarations, is_published_clock, numeric_columns
        )
        for dataset, (df, numeric_columns) in native_datasets.items()
    }
    unreleased_variables = codebook.filter(
        ~array_contains(string_array_literal(published_columns), col("var_id"))
    )
    findings_by_dataset["none"] = unreleased_variables.selectExpr(
        "var_id AS column_name", "'unreleased' AS status", "0L AS n_values"
    )

    report_dir = resolve_output_dir(spark, report, "release-check")
    findings = union_with_source_label("dataset", findings_by_dataset)
    if files:
        findings = findings.unionByName(_check_files(files, codebook, report_dir), True)
    return _write_report(findings, report_dir).select(*_FINDING_COLUMNS)


def check_release_files(
    spark: SparkSession,
    release: str,
    data_dir: str,
    version: str = VERSION,
    dictionary_version: str = VERSION,
    report: str | None = None,
) -> DataFrame:
    """Validate a release written by another tool, with one CSV file per dataset and no schema.

    Every ``.csv`` file in ``release/<version>`` is treated as a dataset, regardless of name or
    size. The files are not modified. Returns one row per dataset and column, as
    ``check_text_records`` does, with counts of well-formed and malformed records. The ``findings``,
    ``quarantine`` (malformed records) and ``verdicts`` tables are written to ``report``. A dataset
    passes if no record is malformed, all columns could be checked and all values are valid. Raises
    ``ValueError`` if the dictionary's major or minor version differs from the release's.
    """
    _require_matching_versions(version, dictionary_version)
    single_file_paths = single_files(spark, release, version)
    dataset_paths = {
        name.removesuffix(file_name("")): path
        for name, path in single_file_paths.items()
    }
    if not dataset_paths:
        raise FileNotFoundError(f"version {version} under {release} has no CSV file")
    if len(dataset_paths) < len(single_file_paths):
        raise ValueError(
            f"two files of version {version} are named for the same dataset"
        )
    report_dir = resolve_output_dir(spark, report, "release-check")
    codebook = read_table(spark, data_dir, "codebook")
    return _write_report(
        _check_files(_read_files(spark, dataset_paths), codebook, report_dir),
        report_dir,
    )


def check_published_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = VERSION,
    report: str | None = None,
) -> DataFrame:
    """Build a full release and validate the written files against the codebook.

    Joins and conversions can introduce violations that the extracts did not have: a column gets a
    suffix that is not in the dictionary, or minutes become clock times. Only the written files
    reflect what researchers receive.
    """
    root = resolve_output_dir(spark, output, "release")
    release_build_all(spark, data_dir, root, version)
    return check_release(spark, root, data_dir, version, version, report)
