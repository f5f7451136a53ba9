"""Ingest lab result files and files from earlier releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    posexplode,
    transform,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from cohortloom.sources.csv_records import parse_records
from cohortloom.sources.deliveries import decode_files, describe_files, ingest
from cohortloom.sources.folders import file_extension
from cohortloom.sources.sas import TRANSPORT_DECODERS
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workbooks import decode_workbook
from cohortloom.sources.workspace import materialize, resolve_output_dir
from cohortloom.study import VISIT_KEY, delivered_files


def _keyed_schema(**columns: DataType) -> StructType:
    schema = StructType()
    for name, data_type in {**dict.fromkeys(VISIT_KEY, LongType()), **columns}.items():
        schema.add(name, data_type)
    return schema


BLOOD_PANEL_SCHEMA = _keyed_schema(
    glucose=DoubleType(),
    hdl=DoubleType(),
    ldl=DoubleType(),
    fasting=StringType(),
    lab_note=StringType(),
)
COGNITIVE_TESTS_SCHEMA = _keyed_schema(
    sdmt=DoubleType(),
    ttt=DoubleType(),
    digitcan=DoubleType(),
    impairment_text=StringType(),
)
EARLIER_RELEASE_SCHEMA = _keyed_schema(
    age=DoubleType(),
    sex=StringType(),
    race=IntegerType(),
    bmi=DoubleType(),
    sbp_mean=DoubleType(),
    apnea_treatment1=StringType(),
)

WORKBOOK_DECODERS = {"xlsx": decode_workbook}


def ingest_sas_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load blood panels from SAS transport files into one table and record rejected files.

    Columns are matched by name because their case, order and count vary between labs. Each row
    retains its source file and row number. Corrupt files and files with duplicate column names are
    rejected without failing the job.
    """
    output_dir = resolve_output_dir(spark, output, "blood-panels")
    files = delivered_files(spark, data_dir)
    return ingest(files, TRANSPORT_DECODERS, BLOOD_PANEL_SCHEMA, output_dir).drop(
        "file_path"
    )


def sas_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the column metadata and non-missing counts of each SAS transport file.

    The file's label is shown next to the codebook label because it often reveals a change of unit
    or method before the values do. Includes columns that ingestion ignores or rejects. Files that
    cannot be decoded are written with their ``problem`` to the ``rejected`` table under ``output``.
    """
    metadata = materialize(
        describe_files(delivered_files(spark, data_dir), TRANSPORT_DECODERS)
    )
    rejected = metadata.filter("problem IS NOT NULL").drop("n_rows", "columns")
    store_table(rejected, resolve_output_dir(spark, output, "sas-contents"), "rejected")
    codebook = read_table(spark, data_dir, "codebook").select("var_id", "display_name")
    return (
        metadata.select(
            "file_id", "n_rows", posexplode("columns").alias("place", "column")
        )
        .selectExpr("file_id", "n_rows", "place + 1 AS column_no", "column.*")
        .join(codebook, col("var_id") == lower("column_name"), "left")
        .selectExpr(
            *(
                "file_id",
                "column_no",
                "column_name",
                "data_type",
                "n_bytes",
                "file_label",
            ),
            *("display_name AS codebook_label", "n_rows", "n_filled"),
        )
    )


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load cognitive test scores from workbooks into one table and record rejected files.

    Only the first sheet is read, with its header in row 1. Scores entered as text are cast to
    numbers where possible. Corrupt files and files with duplicate column names are rejected without
    failing the job.
    """
    output_dir = resolve_output_dir(spark, output, "cognitive-tests")
    files = delivered_files(spark, data_dir)
    return ingest(files, WORKBOOK_DECODERS, COGNITIVE_TESTS_SCHEMA, output_dir).drop(
        "file_path"
    )


def read_earlier_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the earlier release and quarantine records with the wrong number of fields.

    The earlier release is the baseline for comparison with the next one. Non-numeric text in a
    numeric column, such as ``NA``, becomes null and the record is retained.
    """
    output_dir = resolve_output_dir(spark, output, "earlier-release")
    records = materialize(
        parse_records(delivered_files(spark, data_dir), EARLIER_RELEASE_SCHEMA)
    )
    malformed = records.filter("malformed IS NOT NULL").drop(
        *EARLIER_RELEASE_SCHEMA.names
    )
    store_table(malformed, output_dir, "quarantine")
    return records.filter("malformed IS NULL").select(
        "file_id", *EARLIER_RELEASE_SCHEMA.names
    )


def delivery_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the delivered files by file format and column.

    Counts the files with and without each column, its case variants and its name collisions. This
    exposes renamed or dropped columns, which matching by name would otherwise hide. ``declared``
    indicates whether the column is in the codebook.
    """
    decoded = decode_files(
        delivered_files(spark, data_dir), TRANSPORT_DECODERS | WORKBOOK_DECODERS
    )
    headers = materialize(
        decoded.filter("names IS NOT NULL")
        .groupBy(file_extension(col("file_path")).alias("file_kind"), "names")
        .agg(count("*").alias("copies"))
    )
    group_keys = ["file_kind", "column_name"]
    lowercase_names = transform("names", lambda name: lower(name))
    spellings = F.filter("names", lambda name: lower(name) == col("column_name"))
    occurrences = headers.withColumn(
        "column_name", explode(array_distinct(lowercase_names))
    ).select(
        *group_keys, "copies", posexplode(spellings).alias("earlier_uses", "spelling")
    )
    column_stats = occurrences.groupBy(*group_keys).agg(
        expr("sum(if(earlier_uses = 0, copies, 0)) AS n_files"),
        count_distinct("spelling").alias("n_spellings"),
        expr("sum(if(earlier_uses = 1, copies, 0)) AS n_collisions"),
    )
    # Safe to broadcast: one row for each of the two file formats.
    file_counts = broadcast(
        headers.groupBy("file_kind").agg(F.sum("copies").alias("n_decodable"))
    )
    codebook = read_table(spark, data_dir, "codebook").select("var_id")
    return (
        column_stats.join(file_counts, "file_kind")
        .join(codebook, col("var_id") == col("column_name"), "left")
        .selectExpr(
            *group_keys,
            "n_files",
            "n_decodable - n_files AS n_without",
            "n_spellings",
            "n_collisions",
            "var_id IS NOT NULL AS declared",
        )
    )
