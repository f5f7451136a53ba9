"""Publish a full release with configurable column names and a matching data dictionary."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, posexplode

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.names import quoted, string_array_literal
from cohortloom.operators.reshape import union_with_source_label
from cohortloom.plans.release.current import (
    file_name,
    plan_datasets,
    under_published_names,
)
from cohortloom.sources.commits import OutputTransaction
from cohortloom.sources.releases import (
    read_release_csv,
    read_release_text,
    write_release_csv,
)
from cohortloom.sources.storage import join_path
from cohortloom.sources.tables import read_table
from cohortloom.sources.workspace import materialize, resolve_output_dir

VARIABLES_FILE = "dictionary-variables"
CODE_LISTS_FILE = "dictionary-code-lists"

# Version, column renames and withdrawn columns for the study's next release.
NEXT_VERSION = "0.9.0"
NEXT_COLUMN_RENAMES = {
    "subj_id": "person_id",
    "visit_no": "stay_no",
    "sex": "sex_code",
    "std_sbp_mean": "std_systolic",
    "std_dbp_mean": "std_diastolic",
}
NEXT_WITHDRAWN_COLUMNS = (
    "race",
    "std_race",
    "stroke_ynd",
    "stroke_year",
    "stroke_years_ago",
)

_DECLARED_FIELDS = ("display_name", "var_type", "units", "domain_id")


def _profile_written_columns(
    df: DataFrame, source_names: Mapping[str, str]
) -> DataFrame:
    """Profile a dataset read back from its files in one pass, returning one row per column."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    source_name_array = string_array_literal(
        source_names.get(name, name) for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS counts")
        .select("n_rows", posexplode("counts").alias("place", "n_values"))
        .select(
            get(string_array_literal(df.columns), "place").alias("column_name"),
            expr("place + 1 AS column_no"),
            get(source_name_array, "place").alias("source_name"),
            "n_rows",
            "n_values",
        )
    )


def _dictionary_files(entries: DataFrame) -> dict[str, DataFrame]:
    """Build the dictionary's variable and code list tables, sorted by dataset and column order."""
    variables = entries.selectExpr(
        *("dataset", "column_name", "column_no", "source_name"),
        *(f"nullif({name}, '') AS {name}" for name in _DECLARED_FIELDS),
        *("n_rows", "n_values"),
    )
    codes = entries.select(
        "*", posexplode("choices").alias("place", "choice")
    ).selectExpr(
        "dataset",
        "column_name",
        "column_no",
        "domain_id",
        "place + 1 AS code_no",
        "choice.*",
    )
    return {
        VARIABLES_FILE: variables.orderBy("dataset", "column_no"),
        CODE_LISTS_FILE: codes.orderBy("dataset", "column_no", "code_no"),
    }


def release_with_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = NEXT_VERSION,
    rename: Mapping[str, str] = NEXT_COLUMN_RENAMES,
    withdraw: Sequence[str] = NEXT_WITHDRAWN_COLUMNS,
    staged: str | None = None,
) -> DataFrame:
    """Publish all four datasets and a data dictionary, applying column renames and withdrawals.

    ``rename`` and ``withdraw`` apply to every dataset that has the column. Unknown names, name
    collisions and withdrawn key columns raise ``ValueError`` before anything is written. The
    dictionary and its code lists take columns and counts from the written files, and definitions
    from the codebook. The version is written to a staging directory and committed atomically, so
    readers never see partial output or stale files from an earlier run. Returns the dictionary
    read back from the published release.
    """
    output_dir = resolve_output_dir(spark, output, "release")
    codebook = read_table(spark, data_dir, "codebook")
    codebook = codebook.select(
        col("var_id").alias("source_name"), *_DECLARED_FIELDS, "choices"
    )
    datasets, sharing_context = plan_datasets(spark, data_dir, staged=staged)
    datasets = under_published_names(datasets, rename, withdraw)

    transaction = OutputTransaction(spark, output_dir, version)
    write = partial(write_release_csv, root=transaction.staging, version=version)
    source_names = {new: old for old, new in rename.items()}

    def write_and_profile(dataset: str) -> DataFrame:
        write(datasets[dataset], name=file_name(dataset))
        df, _ = read_release_text(
            spark, transaction.staging, file_name(dataset), version
        )
        return _profile_written_columns(df, source_names)

    with sharing_context:
        profiles = run_concurrently(
            spark, *(partial(write_and_profile, dataset) for dataset in datasets)
        )
    profiles = union_with_source_label("dataset", dict(zip(datasets, profiles)))
    files = _dictionary_files(
        materialize(profiles.join(codebook, "source_name", "left"))
    )
    run_concurrently(
        spark, *(partial(write, df, name=name) for name, df in files.items())
    )
    transaction.commit(join_path(transaction.staging, version))
    return read_release_csv(spark, output_dir, VARIABLES_FILE, version)
