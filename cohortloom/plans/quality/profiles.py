"""Summary statistics for release measures and raw columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from cohortloom.operators.codebook import collect_declarations
from cohortloom.operators.pairwise import correlations
from cohortloom.operators.profile import (
    approx_distinct,
    approx_quantiles,
    describe_dataset,
    frequency_table,
    histograms,
    numeric_summary,
)
from cohortloom.operators.quantiles import group_statistics, find_iqr_outliers
from cohortloom.operators.reshape import numbers_to_long, union_with_source_label
from cohortloom.plans.harmonize.layouts import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    harmonize_legacy,
)
from cohortloom.plans.release.datasets import (
    diaries_with_demographics,
    visits_with_drugs,
)
from cohortloom.sources.tables import read_table
from cohortloom.study import (
    INGESTION_COLUMNS,
    CONTINUOUS_MEASURES,
    VISIT,
    VISIT_KEY,
    top_code_age,
    read_release_visits,
)

RANGE_CHECK_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def qc_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread, min and max of each continuous harmonized measure.

    No values are excluded, since an impossible minimum or maximum is the quickest way to spot a
    data entry error.
    """
    return numeric_summary(
        harmonize_legacy(read_release_visits(spark, data_dir)), CONTINUOUS_COLUMNS
    )


def qc_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label frequencies for each categorical column of the legacy profile.

    Codes with no harmonization mapping are counted under the null label.
    """
    harmonized = harmonize_legacy(read_release_visits(spark, data_dir))
    return frequency_table(harmonized, CATEGORICAL_COLUMNS, recoded=True)


def dataset_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column position, type, label and completeness for the merged visit and MSLT tables.

    The report accompanies a release and reveals columns that are empty or have the wrong type.
    """
    visits, drugs, diaries, codebook = (
        read_table(spark, data_dir, table)
        for table in ("clinic_visits", "drug_flags", "mslt_diaries", "codebook")
    )
    declarations = collect_declarations(
        codebook, [*visits.columns, *drugs.columns, *diaries.columns]
    )
    labels = {name: entry.display_name for name, entry in declarations.items()}
    datasets = {
        "main": visits_with_drugs(visits, drugs).drop(*INGESTION_COLUMNS),
        "mslt": diaries_with_demographics(diaries, visits),
    }
    return union_with_source_label(
        "dataset", {name: describe_dataset(df, labels) for name, df in datasets.items()}
    )


def extreme_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers more than three interquartile ranges below Q1 or above Q3.

    Each row identifies a visit and a value to verify against the source. Quartiles are exact.
    """
    return find_iqr_outliers(
        read_release_visits(spark, data_dir), VISIT_KEY, CONTINUOUS_MEASURES
    )


def _declared_numeric_columns(visits: DataFrame, codebook: DataFrame) -> list[str]:
    """Return the numeric columns that the codebook declares as numbers rather than codes."""
    numeric_columns = [
        field.name for field in visits.schema if isinstance(field.dataType, NumericType)
    ]
    declarations = collect_declarations(codebook, numeric_columns).items()
    return sorted(
        name for name, entry in declarations if entry.var_type in ("numeric", "integer")
    )


def variable_stats_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, central tendency and range per numeric codebook variable and visit number.

    A data portal displays these statistics alongside the variable's definition. Medians are exact.
    """
    visits = read_release_visits(spark, data_dir)
    names = _declared_numeric_columns(visits, read_table(spark, data_dir, "codebook"))
    return group_statistics(
        numbers_to_long(visits, [VISIT], names), ["variable", VISIT], "value"
    )


def variable_histograms(
    spark: SparkSession, data_dir: str, bins: int = 12
) -> DataFrame:
    """Compute histogram counts for each numeric variable by visit number.

    Equal-width bins span the variable's full range, so counts are comparable across visits.
    """
    visits = read_release_visits(spark, data_dir)
    names = _declared_numeric_columns(visits, read_table(spark, data_dir, "codebook"))
    return histograms(visits, names, [VISIT], bins)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of continuous release measures over visits with both values.

    Unexpectedly weak or strong correlations suggest swapped or shifted columns.
    """
    visits = read_release_visits(spark, data_dir).withColumn(
        "age", top_code_age(col("age"))
    )
    return correlations(visits, CONTINUOUS_MEASURES)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the continuous release measures for a quick range check.

    Runs in a single pass. Each estimate is an observed value.
    """
    visits = read_release_visits(spark, data_dir)
    return approx_quantiles(visits, CONTINUOUS_MEASURES, RANGE_CHECK_PERCENTS)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to help identify keys, code lists and constants.

    Intended for initial profiling of a new extract. Scans each table once without shuffling rows.
    """
    tables = ("clinic_visits", "late_covariates", "mslt_diaries", "mailed_surveys")
    profiles = {
        table: approx_distinct(read_table(spark, data_dir, table)) for table in tables
    }
    return union_with_source_label("table_name", profiles)
