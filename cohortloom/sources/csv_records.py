"""Parse CSV text stored in a column according to RFC 4180.

Spark's CSV reader needs files on a file system, so the text is split with regular expressions in
the JVM. All quantifiers are possessive, which keeps matching linear in the length of a file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cohortloom.sources.deliveries import cast_text_cell
from cohortloom.sources.folders import filter_by_extension

_RECORD_PATTERN = r'(?:"[^"]*+"?+|[^"\r\n]++)++'
_FIELD_AND_COMMA_PATTERN = r'\G((?:"[^"]*+"|[^",]++)*+),'
_RECORDS_PER_CHUNK = 1_000
_CHUNK_PATTERN = rf"(?:{_RECORD_PATTERN}[\r\n]*+){{1,{_RECORDS_PER_CHUNK}}}+"


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def extract_records(text: Column) -> Column:
    """Split text into raw records, skipping blank lines. The text must start outside quotes."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def extract_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields, omitting one with an unterminated quote."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode each ``.csv`` file's ``body`` into ``record_no`` and ``record``; the header is 0.

    Files are first split into chunks of 1,000 records, which are repartitioned across tasks.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    chunks = regexp_extract_all(col("body").cast("string"), lit(_CHUNK_PATTERN), 0)
    records = posexplode(extract_records(col("piece"))).alias("place", "record")
    return (
        filter_by_extension(files, "csv")
        .select(*passthrough_cols, posexplode(chunks).alias("piece_no", "piece"))
        .repartition(*passthrough_cols, "piece_no")
        .select(*passthrough_cols, "piece_no", records)
        .select(
            *passthrough_cols,
            expr(f"piece_no * {_RECORDS_PER_CHUNK} + place AS record_no"),
            "record",
        )
    )


def parse_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse UTF-8 ``.csv`` files into one row per record, skipping headers and blank lines.

    Returns the file metadata, ``record_no``, ``n_fields`` and the columns of ``schema``, which are
    null when a field is empty or cannot be cast. For a record with too few or too many fields,
    ``malformed`` also holds the raw text.
    """
    records = split_records(files).filter("record_no > 0")
    return records.withColumn("fields", extract_fields(col("record"))).select(
        *records.drop("record").columns,
        size("fields").alias("n_fields"),
        when(size("fields") != len(schema), col("record")).alias("malformed"),
        *(
            cast_text_cell(get("fields", index), field)
            for index, field in enumerate(schema)
        ),
    )
