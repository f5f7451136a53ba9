"""Data dictionaries: trees of JSON files that define variables, code lists (domains) and forms.

``files`` is a DataFrame with a ``file_path`` of the form ``KIND/[FOLDER/]NAME.json`` and the
file's text in ``body``. Other columns, such as study and version, are passed through. Malformed
files never fail a job: a field that is missing or has the wrong type is null.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    explode,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.documents import (
    as_boolean,
    as_string,
    as_strings,
    count_elements,
    get_variant_field,
    starts_with_bracket,
    parse_document,
    variant_to_string_structs,
)
from cohortloom.functions.recode import first_match
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import join_on
from cohortloom.sources.folders import read_files
from cohortloom.sources.releases import write_release_csv
from cohortloom.sources.storage import qualify_path

VARIABLES = "variables"
DOMAINS = "domains"
FORMS = "forms"

# Maps each output column to its source JSON field and a converter that enforces its type.
_FIELDS = {
    "id": ("id", as_string),
    "display_name": ("display_name", as_string),
    "description": ("description", as_string),
    "var_type": ("type", as_string),
    "domain_id": ("domain", as_string),
    "units": ("units", as_string),
    "calculation": ("calculation", as_string),
    "labels": ("labels", as_strings),
    "n_labels": ("labels", count_elements),
    "forms": ("forms", as_strings),
    "commonly_used": ("commonly_used", as_boolean),
    "code_book": ("code_book", as_string),
}
REQUIRED_OPTION_FIELDS = ("value", "display_name")
_OPTION_FIELDS = (*REQUIRED_OPTION_FIELDS, "description")
_PARSED_COLUMNS = (
    "kind",
    "folder",
    "file_stem",
    "valid_json",
    "loadable",
    "options",
    *_FIELDS,
)

# In a description, :name: links to the variable of that name.
_LINK_PATTERN = ":([A-Za-z][A-Za-z0-9_]*+):"


def read_dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary's JSON files under ``path`` as ``file_path`` and ``body``."""
    root = qualify_path(spark, path)
    files = read_files(spark, root, ["json"]).select(
        substr("file_path", lit(len(root) + 2)).alias("file_path"),
        col("body").cast("string").alias("body"),
    )
    return files.filter(file_kind().isin(VARIABLES, DOMAINS, FORMS))


def file_kind() -> Column:
    """Return the top-level folder of ``file_path``."""
    return substring_index("file_path", "/", 1)


def file_stem() -> Column:
    """Return the file name in ``file_path`` without the ``.json`` extension."""
    name = substring_index("file_path", "/", -1)
    return left(name, length(name) - len(".json"))


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Filter to the files under one top-level folder. Supports Parquet predicate pushdown."""
    return files.filter(col("file_path").startswith(f"{kind}/"))


def extract_link_targets(description: Column) -> Column:
    """Extract the ``:name:`` link targets from a description, preserving case and duplicates."""
    return regexp_extract_all(description, lit(_LINK_PATTERN), 1)


def parse_files(files: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed JSON fields, keeping one row per file.

    Adds ``kind``, ``folder`` and ``file_stem`` from the path; ``valid_json``; ``loadable``, true
    for a valid array under ``domains/`` or a valid object elsewhere; an array's ``options``; and
    the fields of an object. Spark extracts only the fields that are used downstream.
    """
    json_fields = sorted({*(field for field, _ in _FIELDS.values()), *_OPTION_FIELDS})
    # The generator makes Spark parse each file once instead of once per filter on its fields.
    parsed = explode(array(parse_document(col("body"), json_fields)))
    document, body = col("_document"), col("body")
    expected_bracket = when(file_kind() == DOMAINS, "[").otherwise("{")
    columns = {
        "kind": file_kind(),
        "folder": btrim(regexp_extract("file_path", "(?s)/.*/", 0), lit("/")),
        "file_stem": file_stem(),
        "valid_json": document.isNotNull(),
        "loadable": document.isNotNull() & starts_with_bracket(body, expected_bracket),
        "options": variant_to_string_structs(document, _OPTION_FIELDS),
        **{
            name: convert(get_variant_field(document, field))
            for name, (field, convert) in _FIELDS.items()
        },
    }
    return (
        files.withColumn("_document", parsed)
        .withColumns(columns)
        .drop("_document", "body")
    )


def _select_loadable(
    parsed: DataFrame, kind: str, columns: Sequence[str | Column]
) -> DataFrame:
    passthrough_cols = [
        name for name in parsed.columns if name not in (*_PARSED_COLUMNS, "file_path")
    ]
    return (
        filter_by_kind(parsed, kind)
        .filter("loadable")
        .select(*passthrough_cols, *columns)
    )


def select_variables(parsed: DataFrame) -> DataFrame:
    """Return one row per loadable variable file of :func:`parse_files`; ``folder`` is its topic."""
    fields = [name for name in _FIELDS if name not in ("id", "n_labels", "code_book")]
    return _select_loadable(
        parsed, VARIABLES, ["folder", "file_stem", col("id").alias("var_id"), *fields]
    )


def select_options(parsed: DataFrame) -> DataFrame:
    """Return one row per option of each loadable domain; ``option_no`` is its 1-based position."""
    exploded = posexplode_outer("options").alias("place", "option")
    options = _select_loadable(
        parsed, DOMAINS, [col("file_stem").alias("domain_id"), exploded]
    )
    fields = {
        "option_no": col("place") + 1,
        "code": col("option.value"),
        "display_name": col("option.display_name"),
        "description": col("option.description"),
    }
    return (
        options.filter("place IS NOT NULL").withColumns(fields).drop("place", "option")
    )


def select_forms(parsed: DataFrame) -> DataFrame:
    """Return one row per loadable questionnaire form."""
    columns = ["file_stem", col("id").alias("form_id"), "display_name", "code_book"]
    return _select_loadable(parsed, FORMS, columns)


def build_codebook(parsed: DataFrame) -> DataFrame:
    """Build one dictionary's codebook: a row per ``var_id``, with its code list in ``choices``.

    Variables are joined to code lists by case-insensitive name. Files with the same name are
    deduplicated, keeping the first by path.
    """

    def to_choice(option: Column) -> Column:
        return struct(
            option["value"].alias("code"), option["display_name"].alias("label")
        )

    def dedup_by_stem(kind: str, key_col: str) -> DataFrame:
        keyed_files = (
            filter_by_kind(parsed, kind)
            .filter("loadable")
            .withColumn(key_col, lower("file_stem"))
        )
        return dedup_first(keyed_files, [key_col], "file_path")

    choices = transform("options", to_choice).alias("choices")
    code_lists = dedup_by_stem(DOMAINS, "list").select("list", choices)
    variables = dedup_by_stem(VARIABLES, "var_id").withColumn(
        "list", lower("domain_id")
    )
    return join_on(variables, code_lists, ["list"], "left").select(
        "var_id", "folder", "display_name", "var_type", "units", "domain_id", "choices"
    )


def get_invalid_files(parsed: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, each with its ``problem``."""
    problem = first_match(
        [
            (~col("valid_json"), "not valid JSON"),
            (col("kind") == DOMAINS, "not a JSON array"),
        ],
        otherwise="not a JSON object",
    )
    return (
        parsed.filter("NOT loadable")
        .withColumn("problem", problem)
        .drop(*_PARSED_COLUMNS)
    )


def load_variables(spark: SparkSession, path: str) -> DataFrame:
    """Load the variables from the dictionary folder at ``path``."""
    return select_variables(parse_files(read_dictionary_files(spark, path)))


def load_domains(spark: SparkSession, path: str) -> DataFrame:
    """Load the options of all code lists from the dictionary folder at ``path``."""
    return select_options(parse_files(read_dictionary_files(spark, path)))


def load_forms(spark: SparkSession, path: str) -> DataFrame:
    """Load the forms from the dictionary folder at ``path``."""
    return select_forms(parse_files(read_dictionary_files(spark, path)))


def export_dictionary(
    variables: DataFrame, options: DataFrame, forms: DataFrame, root: str, version: str
) -> None:
    """Write the three tables as CSV datasets of a release, with arrays joined by ``;``."""
    flat_variables = variables.withColumns(
        {name: array_join(name, ";") for name in ("labels", "forms")}
    )
    tables = {VARIABLES: flat_variables, DOMAINS: options, FORMS: forms}
    writes = [
        partial(write_release_csv, table, root, get_export_name(kind), version)
        for kind, table in tables.items()
    ]
    run_concurrently(variables.sparkSession, *writes)


def get_export_name(kind: str) -> str:
    """Return the dataset name that :func:`export_dictionary` uses for one kind of file."""
    return f"data-dictionary-{kind}"
