"""Jobs that flatten data dictionaries into tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lower,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    trim,
)

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.rules import has_incomplete_elements
from cohortloom.operators.joins import join_on
from cohortloom.sources.dictionaries import (
    DOMAINS,
    REQUIRED_OPTION_FIELDS,
    VARIABLES,
    export_dictionary,
    get_export_name,
    select_forms,
    filter_by_kind,
    select_options,
    parse_files,
    get_invalid_files,
    select_variables,
)
from cohortloom.sources.releases import read_release_csv, write_release_csv
from cohortloom.sources.workspace import cached, materialize, resolve_output_dir
from cohortloom.study import DICTIONARY_KEY, dictionary_files


def _distinct_lower(array_col: str) -> Column:
    """Lowercase and deduplicate an array of names."""
    return array_distinct(transform(array_col, lambda name: lower(name)))


def dictionary_export(
    spark: SparkSession, data_dir: str, output: str | None = None, edition: str = "all"
) -> DataFrame:
    """Export all variables, code list options and forms as CSV, and return the variables.

    A fourth dataset under ``output/<edition>`` lists the files that could not be loaded.
    """
    root = resolve_output_dir(spark, output, "dictionary-export")
    with cached(parse_files(dictionary_files(spark, data_dir))) as parsed:
        tables = select_variables(parsed), select_options(parsed), select_forms(parsed)
        run_concurrently(
            spark,
            partial(export_dictionary, *tables, root, edition),
            partial(
                write_release_csv,
                get_invalid_files(parsed),
                root,
                "unloadable-files",
                edition,
            ),
        )
    return read_release_csv(spark, root, get_export_name(VARIABLES), edition)


def load_dictionary_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the options of every code list, numbered in their listed order.

    This is the order in which the questionnaire displays the answers, which may differ from the
    order of the codes.
    """
    return select_options(parse_files(dictionary_files(spark, data_dir)))


def load_dictionary_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every questionnaire form with the number of variables that reference it.

    Form names are matched case-insensitively. A count of 0 indicates an unreferenced form.
    """
    parsed = parse_files(dictionary_files(spark, data_dir))
    join_keys = [*DICTIONARY_KEY, "name"]
    counts = (
        select_variables(parsed)
        .select(*DICTIONARY_KEY, explode(_distinct_lower("forms")).alias("name"))
        .groupBy(*join_keys)
        .agg(count("*").alias("n_variables"))
    )
    forms = select_forms(parsed).withColumn("name", lower("file_stem"))
    return (
        join_on(forms, counts, join_keys, "left")
        .drop("name")
        .fillna(0, ["n_variables"])
    )


def equivalent_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equivalent code lists, whose columns can be pooled.

    Lists are equivalent if they have the same set of (code, label) pairs after trimming and
    lowercasing the labels. Grouping by a hash of that set avoids pairwise comparison.
    """
    domains = parse_files(filter_by_kind(dictionary_files(spark, data_dir), DOMAINS))
    is_complete = ~has_incomplete_elements(col("options"), REQUIRED_OPTION_FIELDS)
    pairs = transform(
        "options",
        lambda option: array(option["value"], lower(trim(option["display_name"]))),
    )
    code_lists = materialize(
        domains.filter(is_complete & (size("options") > 0))
        .withColumn("pairs", sort_array(array_distinct(pairs)))
        .select(
            "file_id",
            "study",
            sha2(to_json("pairs"), 256).alias("meaning"),
            size("pairs").cast("bigint").alias("n_options"),
        )
    )
    groups = code_lists.groupBy("meaning").agg(
        F.min("file_id").alias("group_id"),
        count("*").alias("n_files"),
        count_distinct("study").alias("n_studies"),
    )
    equivalent_lists = join_on(
        code_lists, groups.filter("n_files > 1"), ["meaning"], "inner"
    )
    return equivalent_lists.select(
        "file_id", "group_id", "n_files", "n_studies", "n_options"
    )
