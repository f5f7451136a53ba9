"""Dictionary lint checks. All dictionaries are processed together but validated independently."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from cohortloom.functions import rules
from cohortloom.functions.recode import null_if_empty
from cohortloom.operators.checks import check_references, check_unique, failed_checks
from cohortloom.operators.joins import join_on
from cohortloom.operators.reshape import union_by_name
from cohortloom.sources.dictionaries import (
    DOMAINS,
    FORMS,
    REQUIRED_OPTION_FIELDS,
    VARIABLES,
    file_kind,
    file_stem,
    extract_link_targets,
    filter_by_kind,
    parse_files,
    select_variables,
)
from cohortloom.sources.tables import store_table
from cohortloom.sources.workspace import materialize, resolve_output_dir
from cohortloom.study import DICTIONARY_KEY, dictionary_files

# The types that a variable may declare.
VARIABLE_TYPES = ("identifier", "choices", "integer", "numeric", "text", "time")
CHECKS = (
    "json",
    "name_format",
    "name_unique",
    "name_match",
    "type",
    "domain_specified",
    "domain_exists",
    "domain_format",
    "form_exists",
)

# Default limits for the optional checks.
MAX_DISPLAY_NAME_LENGTH = 255
VALID_UNITS = ("minutes", "hours")
MIN_LABELS = 2

# Calculations are free text. Any word other than a function call or a keyword is an identifier.
FORMULA_KEYWORDS = ("and", "else", "if", "not", "or", "then")
_FORMULA_IDENTIFIER_PATTERN = r"(?<![a-z0-9_'\"])[a-z][a-z0-9_]*+(?! *\()"

_FILE_COLUMNS = ("file_id", *DICTIONARY_KEY, "file_path")


def _reference_key(kind: Column, name: Column) -> Column:
    """Build the lowercase ``<kind>/<name>`` key used to reference a code list or form."""
    return concat(kind, lit("/"), lower(name))


def _referenced_keys(domain: Column) -> Column:
    """Return the keys of the forms and code list that a parsed variable references."""
    form_keys = transform("forms", lambda name: _reference_key(lit(FORMS), name))
    return array_append(
        coalesce(form_keys, array()), _reference_key(lit(DOMAINS), domain)
    )


def _file_rules() -> Mapping[str, Column]:
    """Return the failure condition for each single-file check."""
    is_valid = col("valid_json")
    kind = col("kind")
    var_type = col("var_type")
    name = col("file_stem")
    domain = col("domain_id")
    options = col("options")
    is_variable = is_valid & (kind == VARIABLES)
    is_domain = is_valid & (kind == DOMAINS)
    return {
        "json": ~is_valid,
        "name_format": rules.violates_pattern(name),
        "name_match": is_valid & ~is_domain & rules.is_mismatch(col("id"), name),
        "type": rules.is_not_allowed(var_type, VARIABLE_TYPES, where=is_variable),
        "domain_specified": rules.is_missing_when(
            is_variable & (var_type == "choices"), domain
        ),
        "domain_format": is_domain
        & rules.has_incomplete_elements(options, REQUIRED_OPTION_FIELDS),
    }


def lint(files: DataFrame) -> DataFrame:
    """Return one row per dictionary file and failed ``check_name``."""
    referenced_keys = _referenced_keys(null_if_empty(col("domain_id")))
    checked = materialize(
        parse_files(files).select(
            *_FILE_COLUMNS,
            _reference_key(col("kind"), col("file_stem")).alias("entry"),
            when(col("kind") == VARIABLES, referenced_keys).alias("uses"),
            failed_checks(_file_rules()).alias("failed"),
        )
    )
    duplicates = check_unique(checked, [*DICTIONARY_KEY, "entry"])
    dangling_refs = check_references(
        checked, "uses", checked, "entry", within=DICTIONARY_KEY
    )
    ref_check = when(col("missing").startswith(DOMAINS), "domain_exists").otherwise(
        "form_exists"
    )
    findings = [
        checked.select(*_FILE_COLUMNS, explode("failed").alias("check_name")),
        duplicates.select(*_FILE_COLUMNS, lit("name_unique")),
        dangling_refs.select(*_FILE_COLUMNS, ref_check).distinct(),
    ]
    return reduce(DataFrame.union, findings)


def verdicts(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Summarize each dictionary with ``passed``, ``n_files`` and a failure count per check."""
    check = col("check_name")
    return (
        union_by_name(
            files.select(*DICTIONARY_KEY), findings.select(*DICTIONARY_KEY, check)
        )
        .groupBy(*DICTIONARY_KEY)
        .agg(
            (count(check) == 0).alias("passed"),
            count_if(check.isNull()).alias("n_files"),
            *(count_if(check == name).alias(f"n_{name}") for name in CHECKS),
        )
    )


def dictionary_lint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all standard checks, write ``findings`` and ``verdicts``, and return the findings.

    Validates dictionaries before publication: files must be valid JSON, have well-formed, unique
    names and a known type, and reference only existing code lists and forms.
    """
    output_dir = resolve_output_dir(spark, output, "dictionary-lint")
    files = dictionary_files(spark, data_dir)
    findings = store_table(lint(files), output_dir, "findings")
    store_table(verdicts(files, findings), output_dir, "verdicts")
    return findings


def needs_units() -> Column:
    """Return whether a parsed variable is numeric or integer, so extra style rules apply."""
    return col("var_type").isin("numeric", "integer")


def length_rules(
    max_name_length: Column | int, min_labels: Column | int
) -> dict[str, Column]:
    """Return the style rules for a parsed variable's display name length and label count."""
    return {
        "name_length": rules.is_out_of_bounds(
            length("display_name"), high=max_name_length
        ),
        "two_labels": needs_units()
        & rules.is_out_of_bounds(col("n_labels"), low=min_labels),
    }


def dictionary_optional_checks(
    spark: SparkSession,
    data_dir: str,
    valid_units: Sequence[str] = VALID_UNITS,
    longest_name: int = MAX_DISPLAY_NAME_LENGTH,
    fewest_labels: int = MIN_LABELS,
) -> DataFrame:
    """Find overlong display names and numeric variables with invalid units or too few labels.

    These style rules are too strict for most dictionaries, so they do not affect the lint verdict.
    """
    style_rules = length_rules(longest_name, fewest_labels)
    style_rules["units"] = rules.is_not_allowed(
        col("units"), valid_units, where=needs_units()
    )
    variables = parse_files(
        filter_by_kind(dictionary_files(spark, data_dir), VARIABLES)
    ).filter("loadable")
    return variables.select(
        *_FILE_COLUMNS, explode(failed_checks(style_rules)).alias("check_name")
    )


def description_links(files: DataFrame) -> DataFrame:
    """Return one row per link in a variable's description, with a lowercase ``target``."""
    link = explode(extract_link_targets(col("description"))).alias("link")
    links = select_variables(parse_files(files)).select(
        "file_id", *DICTIONARY_KEY, "file_stem", link
    )
    return links.withColumn("target", lower("link")).drop("link")


def variable_names(files: DataFrame) -> DataFrame:
    """Return the lowercase ``name`` of every variable file, including malformed files."""
    return filter_by_kind(files, VARIABLES).select(
        *DICTIONARY_KEY, lower(file_stem()).alias("name")
    )


def dictionary_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find description links that do not resolve to a variable in the same dictionary.

    Descriptions reference other variables as ``:name:``. Renaming or removing the target variable
    leaves the link dangling.
    """
    files = dictionary_files(spark, data_dir)
    links = description_links(files)
    names = variable_names(files)
    return (
        check_references(links, "target", names, "name", within=DICTIONARY_KEY)
        .groupBy("file_id", *DICTIONARY_KEY, "target")
        .agg(count("*").alias("n_mentions"))
    )


def dictionary_formula_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inputs to each variable's calculation and whether its dictionary defines them.

    A derived variable cannot be reproduced if its inputs are undocumented.
    """
    files = dictionary_files(spark, data_dir)
    tokens = regexp_extract_all(
        lower("calculation"), lit(_FORMULA_IDENTIFIER_PATTERN), 0
    )
    input_name = explode(array_except(tokens, lit(list(FORMULA_KEYWORDS)))).alias(
        "name"
    )
    inputs = select_variables(parse_files(files)).select(
        "file_id", *DICTIONARY_KEY, "file_stem", input_name
    )
    defined_names = variable_names(files).distinct().withColumn("defined", lit(True))
    return join_on(inputs, defined_names, [*DICTIONARY_KEY, "name"], "left").fillna(
        False, ["defined"]
    )


def dictionary_unused_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code lists and forms that no variable in the same dictionary references.

    Each is either obsolete and safe to remove, or indicates a misspelled reference.
    """
    files = dictionary_files(spark, data_dir)
    references = select_variables(parse_files(files)).select(
        *DICTIONARY_KEY, explode(_referenced_keys(col("domain_id"))).alias("entry")
    )
    defined_entries = files.filter(file_kind() != VARIABLES).withColumns(
        {
            "kind": file_kind(),
            "file_stem": file_stem(),
            "entry": _reference_key(file_kind(), file_stem()),
        }
    )
    unused = check_references(
        defined_entries, "entry", references, "entry", within=DICTIONARY_KEY
    )
    return unused.select("file_id", *DICTIONARY_KEY, "kind", "file_stem")
