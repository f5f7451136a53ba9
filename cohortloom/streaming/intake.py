"""Streaming ingestion of clinic visits and delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    length,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from cohortloom.functions.recode import recode_values
from cohortloom.operators.codebook import (
    Declarations,
    collect_declarations,
    decode_choices,
)
from cohortloom.plans.harmonize.layouts import CLINIC_SEX
from cohortloom.sources.tables import read_table
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.streaming.runtime import process_available, stream_table
from cohortloom.study import CLINIC_SCHEMA, SOURCE_ORDER, VISIT_KEY, top_code_age

VISIT_SCHEMA = """
    src_row BIGINT, subj_id BIGINT, visit_no BIGINT, received_at TIMESTAMP_NTZ,
    age DOUBLE, sex STRING, bmi DOUBLE, ahi DOUBLE
"""
FILE_SCHEMA = (
    "file_id BIGINT, file_path STRING, delivered_at TIMESTAMP_NTZ, body BINARY"
)


def aggregate_visits(visits: DataFrame) -> DataFrame:
    """Return each visit's first row in source order, with its row count and last received time.

    Ages are top-coded before aggregation, so exact high ages never reach the state store.
    """
    record = struct(
        SOURCE_ORDER,
        top_code_age(col("age")).alias("std_age"),
        recode_values(col("sex"), CLINIC_SEX).alias("std_sex"),
        "bmi",
        "ahi",
    )
    aggregated_df = visits.groupBy(*VISIT_KEY).agg(
        F.min(record).alias("first"),
        count("*").alias("n_received"),
        F.max("received_at").alias("last_received_at"),
    )
    return aggregated_df.select(*VISIT_KEY, "first.*", "n_received", "last_received_at")


def file_ledger(files: DataFrame) -> DataFrame:
    """Return the file size, first delivery and delivery count for each content hash.

    File contents are hashed map-side, so they are never shuffled or kept in state.
    """
    files_by_hash = files.groupBy(
        sha2("body", 256).alias("sha256"),
        length("body").cast("bigint").alias("n_bytes"),
    )
    first_delivery = F.min(struct("delivered_at", "file_id", "file_path"))
    return files_by_hash.agg(
        first_delivery["file_id"].alias("first_file_id"),
        first_delivery["file_path"].alias("first_path"),
        count("*").alias("n_deliveries"),
    )


def count_unknown_codes_by_month(
    visits: DataFrame, declarations: Declarations
) -> DataFrame:
    """Count all values and those not in the code list, per arrival month and coded variable."""
    month = date_format(col("received_at").cast("date"), "yyyy-MM")
    decoded_df = decode_choices(
        visits.withColumn("arrival_month", month), ["arrival_month"], declarations
    )
    return decoded_df.groupBy("arrival_month", "variable").agg(
        count("*").alias("n_values"), count_if(~col("listed")).alias("n_unknown")
    )


def stream_visit_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated, disclosure-safe visit table as new rows arrive.

    The table previews the next release without waiting for it to be built. For each visit, the
    first row in source order is kept, even if it arrives last.
    """
    work_dir = resolve_output_dir(spark, output, "visit-intake")
    visits = stream_table(spark, data_dir, "clinic_visits", VISIT_SCHEMA, work_dir)
    return process_available(aggregate_visits(visits), VISIT_KEY, work_dir)


def stream_file_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register files as they arrive so that duplicate deliveries are loaded only once.

    Files are deduplicated by the SHA-256 of their raw bytes, regardless of file name.
    """
    work_dir = resolve_output_dir(spark, output, "file-ledger")
    files = stream_table(spark, data_dir, "delivered_files", FILE_SCHEMA, work_dir)
    return process_available(file_ledger(files), ["sha256"], work_dir)


def stream_conformance_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str = CLINIC_SCHEMA,
) -> DataFrame:
    """Monitor incoming visits for codes missing from the codebook, by arrival month.

    A rise in unknown codes reveals that a site has changed its forms well before the next release.
    Only the columns in ``schema`` that have a code list are read and monitored.
    """
    work_dir = resolve_output_dir(spark, output, "conformance-monitor")
    source_schema = StructType.fromDDL(schema)
    declarations = collect_declarations(
        read_table(spark, data_dir, "codebook"), source_schema.names
    )
    coded_variables = {
        name: entry
        for name, entry in declarations.items()
        if entry.coded and entry.labels
    }
    read_schema = StructType(
        [
            field
            for field in source_schema
            if field.name in ("received_at", *coded_variables)
        ]
    )
    visits = stream_table(
        spark, data_dir, "clinic_visits", read_schema.toDDL(), work_dir
    )
    counts_df = count_unknown_codes_by_month(visits, coded_variables)
    return process_available(counts_df, ["arrival_month", "variable"], work_dir)
