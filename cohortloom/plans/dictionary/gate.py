"""Release gate for the latest version of each study's dictionary.

Most dictionaries have some lint findings, so the gate fails only if a version introduces new ones.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    desc,
    every,
    explode,
    lit,
    row_number,
    when,
)

from cohortloom.functions.recode import first_match, null_if_empty
from cohortloom.operators.checks import failed_checks
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import broadcast_if_small, join_on, disable_broadcast
from cohortloom.plans.dictionary.history import numbered_versions
from cohortloom.plans.dictionary.lint import (
    MIN_LABELS,
    MAX_DISPLAY_NAME_LENGTH,
    lint,
    needs_units,
    length_rules,
)
from cohortloom.sources.dictionaries import (
    VARIABLES,
    file_kind,
    file_stem,
    filter_by_kind,
    parse_files,
)
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workspace import materialize, resolve_output_dir
from cohortloom.study import DICTIONARY_KEY, dictionary_files

_LOCATION_COLUMNS = (*DICTIONARY_KEY, "file_path")


def _parse_variables(files: DataFrame) -> DataFrame:
    return parse_files(filter_by_kind(files, VARIABLES)).filter("loadable")


def _filter_by_dictionaries(files: DataFrame, dictionaries: DataFrame) -> DataFrame:
    dictionary_keys = broadcast_if_small(dictionaries.select(*DICTIONARY_KEY))
    return files.join(dictionary_keys, list(DICTIONARY_KEY), "semi")


def baseline_settings(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Build each study's settings from the default limits and the units in its first version."""
    first_versions = dedup_first(versions, ["study"], "numbers", "dict_version")
    units = collect_set(null_if_empty(col("units"))).alias("valid_units")
    study_units = (
        _parse_variables(_filter_by_dictionaries(files, first_versions))
        .groupBy("study")
        .agg(units)
    )
    limits = {
        "longest_name": lit(MAX_DISPLAY_NAME_LENGTH),
        "fewest_labels": lit(MIN_LABELS),
    }
    return (
        first_versions.select("study")
        .join(disable_broadcast(study_units), "study", "left")
        .withColumns(limits)
    )


def find_style_violations(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per variable file and violated style rule, using its study's ``settings``."""
    fields = ("display_name", "var_type", "units", "n_labels")
    variables = materialize(_parse_variables(files).select(*_LOCATION_COLUMNS, *fields))
    limits = broadcast_if_small(settings.drop("valid_units"))
    with_limits = join_on(variables, limits, ["study"], "inner")
    length_failures = failed_checks(
        length_rules(col("longest_name"), col("fewest_labels"))
    )
    valid_units = disable_broadcast(
        settings.select("study", explode("valid_units").alias("units"))
    )
    unit_violations = join_on(
        variables.filter(needs_units()), valid_units, ["study", "units"], "left_anti"
    )
    return with_limits.select(
        *_LOCATION_COLUMNS, explode(length_failures).alias("check_name")
    ).union(unit_violations.select(*_LOCATION_COLUMNS, lit("units")))


def dictionary_release_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Classify findings for each study's latest dictionary as ``new``, ``known`` or ``mended``.

    Runs the standard checks and style rules on the latest and previous versions. Findings are
    keyed by kind, file name and check, so moving a file does not affect them. ``settings`` is the
    path to a Parquet table of ``study``, ``valid_units``, ``longest_name`` and ``fewest_labels``;
    studies missing from it default to the units in their first version. Writes ``findings`` and a
    ``verdicts`` table with one row per study. A study fails if it has any new finding.
    """
    files = dictionary_files(spark, data_dir)
    listing = read_table(spark, data_dir, "dictionary_files")
    dictionaries = materialize(listing.select(*DICTIONARY_KEY).distinct())
    versions = numbered_versions(dictionaries)
    study_settings = baseline_settings(files, versions)
    if settings:
        overrides = spark.read.parquet(settings)
        study_settings = study_settings.join(
            disable_broadcast(overrides), "study", "anti"
        ).unionByName(overrides)

    version_window = Window.partitionBy("study").orderBy(
        desc("numbers"), desc("dict_version")
    )
    recent_versions = versions.withColumn(
        "age", row_number().over(version_window)
    ).filter("age <= 2")
    latest = recent_versions.filter("age = 1").select(
        "study", col("dict_version").alias("new_version")
    )
    latest = broadcast_if_small(latest)
    recent_files = _filter_by_dictionaries(files, recent_versions)
    violations = find_style_violations(
        recent_files, materialize(study_settings)
    ).unionByName(lint(recent_files).drop("file_id"))

    in_latest = col("dict_version") == col("new_version")
    status = first_match(
        [(every(in_latest), "new"), (bool_or(in_latest), "known")], "mended"
    )
    finding_key = (
        file_kind().alias("kind"),
        file_stem().alias("file_stem"),
        "check_name",
    )
    findings = join_on(violations, latest, ["study"], "inner").groupBy(
        "study", "new_version", *finding_key
    )
    output_dir = resolve_output_dir(spark, output, "dictionary-gate")
    findings = store_table(findings.agg(status.alias("status")), output_dir, "findings")

    new_counts = (
        findings.filter("status = 'new'")
        .groupBy("study")
        .agg(count("*").alias("n_new"))
    )
    studies = dictionaries.select("study").distinct().join(latest, "study", "left")
    verdicts = studies.join(disable_broadcast(new_counts), "study", "left").fillna(
        0, ["n_new"]
    )
    verdict = when(col("n_new") == 0, "pass").otherwise("fail")
    store_table(verdicts.withColumn("verdict", verdict), output_dir, "verdicts")
    return findings
