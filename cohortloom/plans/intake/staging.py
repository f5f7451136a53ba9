"""Stage directories of source files as Parquet input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from cohortloom.operators.columns import (
    alias_columns,
    coerce_types,
    with_constants,
    with_labels,
)
from cohortloom.operators.ordering import number_rows, stable_sort
from cohortloom.sources.deliveries import file_labels, infer_schema, ingest
from cohortloom.sources.dictionaries import (
    build_codebook,
    parse_files,
    read_dictionary_files,
)
from cohortloom.sources.folders import read_files
from cohortloom.sources.sas import SAS_DECODERS, TRANSPORT_DECODERS
from cohortloom.sources.storage import join_path, plain_name
from cohortloom.sources.tables import (
    has_table,
    read_table,
    store_table,
    table_file_name,
)
from cohortloom.sources.workbooks import WORKBOOK_DECODERS
from cohortloom.study import DICTIONARY_KEY, SOURCE_ORDER, VISIT_KEY


def stage_extract(
    spark: SparkSession,
    source: str,
    data_dir: str,
    table: str,
    schema: str | None = None,
    rename: Mapping[str, str] | None = None,
    arrival: str | None = None,
) -> DataFrame:
    """Stage the SAS files and workbooks in a directory as an input table.

    ``src_row`` is assigned in order of file path and row number. ``schema`` is a DDL string using
    the source column names, and is inferred if omitted. ``rename`` maps lowercase source names to
    the study's names. Rejected files are recorded under ``<data_dir>/staging/<table>/rejected``.

    Columns that ``schema`` declares as dates or timestamps are converted from serial numbers;
    invalid dates are recorded in ``undated``, alongside the rejected files. Column labels from
    transport files are preserved. ``arrival`` names a column to hold the modification time of each
    row's source file: snapshots require ``received_at`` on visits, and upserts require
    ``delivered_at`` on covariates.
    """
    decoders, rename = SAS_DECODERS | WORKBOOK_DECODERS, rename or {}
    arrival_columns = [col("delivered_at").alias(arrival)] if arrival else []
    files = read_files(spark, source, decoders).select(
        "file_path", *arrival_columns, "body"
    )
    source_schema = (
        StructType.fromDDL(schema) if schema else infer_schema(files, decoders)
    )
    df = ingest(
        files,
        decoders,
        source_schema,
        join_path(data_dir, "staging", plain_name(table)),
    )
    df = number_rows(stable_sort(df, ["file_path", "row_no"]), SOURCE_ORDER)
    df = alias_columns(df.drop("file_path", "row_no"), rename)
    keys = [name for name in VISIT_KEY if name in df.columns]
    df = coerce_types(df, dict.fromkeys(keys, LongType()))
    labels = file_labels(files, TRANSPORT_DECODERS, source_schema.names)
    df = with_labels(
        df, {rename.get(name, name): label for name, label in labels.items()}
    )
    return store_table(df, data_dir, table_file_name(table))


def stage_dictionary(
    spark: SparkSession, source: str, data_dir: str, study: str, version: str
) -> DataFrame:
    """Load a dictionary directory into ``dictionary_files`` and rebuild ``codebook`` from it.

    Replaces any existing rows for this study and version, and preserves all others. Returns the
    codebook, which is used to validate and label the study's extracts.
    """
    files = stable_sort(read_dictionary_files(spark, source), ["file_path"])
    files = with_constants(
        number_rows(files, "file_id"), dict(zip(DICTIONARY_KEY, (study, version)))
    )
    staged = files
    if has_table(spark, data_dir, "dictionary_files"):
        existing = read_table(spark, data_dir, "dictionary_files")
        max_file_id = existing.agg(F.max("file_id")).first()[0] or 0
        other_dictionaries = existing.filter(
            (col("study") != study) | (col("dict_version") != version)
        )
        staged = other_dictionaries.unionByName(
            files.withColumn("file_id", col("file_id") + max_file_id)
        )
    store_table(staged, data_dir, table_file_name("dictionary_files"))
    return store_table(
        build_codebook(parse_files(files)), data_dir, table_file_name("codebook")
    )
