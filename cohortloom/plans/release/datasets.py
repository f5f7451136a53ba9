"""Build the four release datasets from the raw extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, LongType, StringType

from cohortloom.functions.clock import format_clock_time, hhmm_to_text
from cohortloom.functions.recode import recode_partial
from cohortloom.operators.columns import (
    blank_to_null,
    coerce_types,
    lowercase_columns,
    map_matching_columns,
    matching_columns,
    relocate_column,
    require_columns,
    select_by_manifest,
    strip_labels,
    with_constants,
)
from cohortloom.operators.joins import PACKED_KEY, lookup_columns, left_merge, pack_key
from cohortloom.operators.ordering import stable_sort
from cohortloom.operators.reshape import ColumnPacker, union_by_name
from cohortloom.plans.harmonize.layouts import (
    MAILED_VISIT,
    harmonize_survey,
    harmonize_visits,
)
from cohortloom.sources.tables import read_table
from cohortloom.study import (
    INGESTION_COLUMNS,
    SOURCE_ORDER,
    SUBJECT,
    TEXT_YEARS,
    VISIT,
    VISIT_KEY,
    drug_columns,
    deduplicate_keep_first,
)

ORDER_AND_KEY_COLUMNS = (SOURCE_ORDER, *VISIT_KEY)

# By convention, every diary column with "time" in its name is published as a clock time. This also
# matches the nap durations; STRICT_CLOCK_COLUMN_PATTERN leaves those as minutes.
CLOCK_COLUMN_PATTERN = "time"
STRICT_CLOCK_COLUMN_PATTERN = "^(bed|wake)time"

# Wave 1 accepted a season as the month of the last blood pressure reading: spring, summer and
# autumn are published as April, July and October.
SEASON_QUESTION = "q17b_s1"
SEASON_MONTHS = {21: 4, 22: 7, 23: 10}


def read_extracts(
    spark: SparkSession, data_dir: str, required_columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Read the given tables, lowercasing column names, stripping labels and casting keys to bigint.

    Raises ``ValueError`` if a table is missing any of its ``required_columns``.
    """
    extracts = {}
    for table, names in required_columns.items():
        extract = strip_labels(lowercase_columns(read_table(spark, data_dir, table)))
        require_columns(extract, names, table)
        keys_to_cast = [
            name
            for name, dtype in extract.dtypes
            if name in VISIT_KEY and dtype != "bigint"
        ]
        extracts[table] = coerce_types(extract, dict.fromkeys(keys_to_cast, LongType()))
    return extracts


def one_per_visit(extract: DataFrame) -> DataFrame:
    """Keep the first row per visit, partitioned by the packed key for downstream joins.

    An already deduplicated result is returned unchanged, so it can be shared between datasets.
    """
    if set(PACKED_KEY) <= set(extract.columns):
        return extract
    return deduplicate_keep_first(
        pack_key(blank_to_null(extract), VISIT_KEY), PACKED_KEY
    )


def build_drug_flag_packer(drugs: DataFrame, *join_dfs: DataFrame) -> ColumnPacker:
    """Build a packer for the drug flags, excluding columns that also appear in ``join_dfs``.

    Those columns stay unpacked so that the join can resolve the name collisions.
    """
    other_columns = {name for df in join_dfs for name in df.columns}
    return ColumnPacker(
        drugs, [name for name in drug_columns(drugs) if name not in other_columns]
    )


def _with_drugs(visits: DataFrame, drugs: DataFrame) -> DataFrame:
    flags = one_per_visit(drugs).drop(*VISIT_KEY, *INGESTION_COLUMNS)
    return left_merge(one_per_visit(visits), flags, PACKED_KEY)


def visits_with_drugs(visits: DataFrame, drugs: DataFrame) -> DataFrame:
    """Left join visits to drug flags, keeping the first row per visit key on each side."""
    packer = build_drug_flag_packer(drugs, visits)
    return packer.unfold(_with_drugs(visits, packer.fold(drugs)).drop(*PACKED_KEY))


def diaries_with_demographics(diaries: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the first diary row per visit, with the sex and race recorded at that visit."""
    diaries = one_per_visit(diaries)
    visits = one_per_visit(visits)
    enriched = lookup_columns(diaries, visits, PACKED_KEY, ["sex", "race"])
    return enriched.drop(*PACKED_KEY, *INGESTION_COLUMNS)


def build_main(
    visits: DataFrame,
    drugs: DataFrame,
    covariates: DataFrame,
    manifest: DataFrame,
    *partition_columns: Column
) -> DataFrame:
    """Join visits to drug flags and the covariates listed in ``manifest``, in release order.

    Year strings are cast to numbers. Covariates are not deduplicated, so a visit appears once per
    matching covariate row. ``partition_columns`` are prepended and must be monotonic in the key
    (ascending), so a writer can partition by them without another sort.
    """
    packer = build_drug_flag_packer(drugs, visits, covariates)
    visits = coerce_types(visits, dict.fromkeys(TEXT_YEARS, DoubleType()))
    base = _with_drugs(visits, packer.fold(drugs)).drop(*INGESTION_COLUMNS)
    selected_covariates = select_by_manifest(
        blank_to_null(covariates), manifest, [*VISIT_KEY, SOURCE_ORDER]
    )
    keyed_covariates = pack_key(selected_covariates, VISIT_KEY).drop(*VISIT_KEY)
    merged = left_merge(
        base, keyed_covariates, PACKED_KEY, spread_by=SOURCE_ORDER
    ).drop(*PACKED_KEY)
    projected = merged.select(*partition_columns, "*") if partition_columns else merged
    ordered = stable_sort(
        projected,
        [*projected.columns[: len(partition_columns)], *VISIT_KEY],
        [SOURCE_ORDER],
    )
    return packer.unfold(ordered.drop(SOURCE_ORDER))


def build_mslt(
    diaries: DataFrame, visits: DataFrame, clock_pattern: str = CLOCK_COLUMN_PATTERN
) -> DataFrame:
    """Build the MSLT (nap test) diary dataset with sex and race, in release order.

    Columns matching ``clock_pattern`` are converted from ``HHMM`` to ``HH:MM:SS``. Invalid times
    become null.
    """
    ordered = stable_sort(diaries_with_demographics(diaries, visits), VISIT_KEY)
    as_text = coerce_types(
        ordered, dict.fromkeys(matching_columns(ordered, clock_pattern), StringType())
    )
    return map_matching_columns(
        as_text, clock_pattern, lambda hhmm: format_clock_time(hhmm_to_text(hhmm))
    )


def build_survey(surveys: DataFrame) -> DataFrame:
    """Return all mailed survey rows as visit 0 in release order, with seasons recoded to months."""
    months = recode_partial(col(SEASON_QUESTION), SEASON_MONTHS)
    with_visit = with_constants(surveys, {VISIT: lit(MAILED_VISIT).cast("bigint")})
    recoded = relocate_column(
        with_visit.withColumn(SEASON_QUESTION, months), VISIT, after="agency"
    )
    return stable_sort(recoded, [SUBJECT], [SOURCE_ORDER]).drop(SOURCE_ORDER)


def build_harmonized(
    visits: DataFrame, surveys: DataFrame, cap_survey_age: bool = False
) -> DataFrame:
    """Union clinic visits and answered survey waves under a common schema.

    Rows are sorted by subject, with clinic visits in visit number order followed by survey waves.
    """
    clinic = harmonize_visits(one_per_visit(visits))
    mailed = harmonize_survey(
        deduplicate_keep_first(surveys, [SUBJECT]), cap_survey_age
    )
    combined = union_by_name(
        with_constants(clinic, {"mailed": False}),
        with_constants(mailed, {"mailed": True}),
    )
    return stable_sort(combined, [SUBJECT], ["mailed", VISIT, "std_visit"]).drop(
        "mailed"
    )
