"""Load a delivery of many small spreadsheet-like files as one table.

``files`` is a DataFrame with ``file_path`` and the file's bytes in ``body``. Spark distributes the
files across tasks, and a decoder turns each file into text or numeric columns. Casting and null
handling are done in Spark, so that the same rules apply to every format.
"""

import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import accumulate, zip_longest
from typing import NamedTuple
from xml.etree.ElementTree import ParseError

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    every,
    explode,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    rint,
    timestamp_add,
    when,
    year,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.names import quoted, string_array_literal
from cohortloom.functions.numbers import safe_cast
from cohortloom.functions.recode import null_if_empty
from cohortloom.operators.reshape import to_long
from cohortloom.sources.folders import file_extension, filter_by_extension
from cohortloom.sources.tables import store_table
from cohortloom.sources.workspace import cached


class DateEncoding(NamedTuple):
    """A file's epoch and time unit: dates count days, timestamps units of ``moment_seconds``."""

    day_zero: date
    moment_seconds: int


class Sheet(NamedTuple):
    """A decoded file: row numbers and named columns of strings or doubles.

    Some formats also declare a label and a stored width in bytes for each column.
    """

    row_numbers: pa.Array
    names: list[str]
    columns: list[pa.Array]
    calendar: DateEncoding | None = None
    labels: Sequence[str] = ()
    widths: Sequence[int] = ()


Decoder = Callable[[bytes], Sheet]

# Errors that decoders raise on corrupt input. The file is rejected without failing the job.
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ParseError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)
# The maximum number of columns in a worksheet.
MAX_COLUMNS = 16_384
_ROWS_PER_CHUNK = 10_000
_SECONDS_PER_DAY = 86_400
# Upper bound on the number of days in the supported date range (years 1 to 9999).
_MAX_DAY_OFFSET = 3_660_000
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)
_DECODED_COLUMNS = ("names", "problem", "calendar", "rows")
_DATE_ENCODING_TYPE = pa.struct({"day_zero": pa.date32(), "moment_seconds": pa.int32()})
_COLUMN_INFO_TYPE = pa.struct(
    {
        "column_name": pa.string(),
        "data_type": pa.string(),
        "n_bytes": pa.int32(),
        "file_label": pa.string(),
        "n_filled": pa.int64(),
    }
)
_FILE_CONTENTS_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "n_rows": pa.int64(),
        "columns": pa.list_(_COLUMN_INFO_TYPE),
    }
)


def _to_cell_array(values: pa.Array) -> pa.StructArray:
    """Convert a column to ``(number, text)`` structs, populating the field matching its type."""
    data_types = (pa.float64(), pa.string())
    arrays = [
        values if values.type == data_type else pa.nulls(len(values), data_type)
        for data_type in data_types
    ]
    return pa.StructArray.from_arrays(arrays, ["number", "text"])


def _try_decode(body: bytes, decoder: Decoder) -> tuple[Sheet, str | None]:
    """Return ``(sheet, None)``, or an empty sheet and an error message if decoding fails."""
    empty_sheet = Sheet(pa.array([], pa.int64()), [], [])
    try:
        return (decoder(body), None) if body else (empty_sheet, "the file is empty")
    except _DECODE_ERRORS as error:
        return empty_sheet, f"cannot be decoded: {error}"


def _pieces(
    body: bytes, decoder: Decoder, selected_cols: Sequence[str]
) -> Iterator[tuple]:
    """Decode one file and yield a tuple of ``_DECODED_COLUMNS`` values per chunk of rows."""
    sheet, error = _try_decode(body, decoder)
    names = None if error else sheet.names
    columns_by_name = {
        name.lower(): cells for name, cells in zip(sheet.names, sheet.columns)
    }
    if len(columns_by_name) < len(sheet.names):
        error = "two column names are equal ignoring case"

    null_column = pa.nulls(len(sheet.row_numbers), pa.string())
    cells = (
        _to_cell_array(columns_by_name.get(name.lower(), null_column))
        for name in selected_cols
    )
    rows = pa.StructArray.from_arrays(
        [sheet.row_numbers, *cells], ["row_no", *selected_cols]
    )
    rows = rows[:0] if error else rows
    yield names, error, sheet.calendar, rows[:_ROWS_PER_CHUNK]
    for start in range(_ROWS_PER_CHUNK, len(rows), _ROWS_PER_CHUNK):
        yield None, None, sheet.calendar, rows[start : start + _ROWS_PER_CHUNK]


def _to_record_batch(files: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
    file_indices, names, errors, date_encodings, rows = zip(*chunks)
    offsets = list(accumulate(map(len, rows), initial=0))
    return (
        files.take(list(file_indices))
        .append_column("names", pa.array(names, pa.list_(pa.string())))
        .append_column("problem", pa.array(errors, pa.string()))
        .append_column("calendar", pa.array(date_encodings, _DATE_ENCODING_TYPE))
        .append_column(
            "rows", pa.ListArray.from_arrays(offsets, pa.concat_arrays(rows))
        )
    )


def decode_files(
    files: DataFrame, decoders: dict[str, Decoder], selected_cols: Sequence[str] = ()
) -> DataFrame:
    """Decode the files that have one of the extensions in ``decoders``.

    Replaces ``body`` with the file's column ``names`` if it could be decoded, a ``problem`` if it
    is rejected, and otherwise its ``rows``: structs of ``row_no`` and the cells of
    ``selected_cols``. A large file spans several chunks; ``names`` and ``problem`` are null after
    the first.
    """
    passthrough_schema = files.drop("body").schema
    passthrough_cols = passthrough_schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, n_rows = [], 0
            for file_index, (body, extension) in enumerate(
                zip(batch["body"], batch["_extension"])
            ):
                for chunk in _pieces(
                    body.as_py(), decoders[extension.as_py()], selected_cols
                ):
                    pending.append((file_index, *chunk))
                    n_rows += len(chunk[-1])
                    if n_rows >= _ROWS_PER_CHUNK:
                        yield _to_record_batch(batch.select(passthrough_cols), pending)
                        pending, n_rows = [], 0
            if pending:
                yield _to_record_batch(batch.select(passthrough_cols), pending)

    cells_ddl = "".join(
        f", {quoted(name)}: struct<number: double, text: string>"
        for name in selected_cols
    )
    schema = (
        f"{passthrough_schema.toDDL()}, names array<string>, problem string, "
        "calendar struct<day_zero: date, moment_seconds: int>, "
        f"rows array<struct<row_no: bigint{cells_ddl}>>"
    )
    supported_files = filter_by_extension(files, *decoders)
    return supported_files.withColumn(
        "_extension", file_extension(col("file_path"))
    ).mapInArrow(decode_batches, schema)


def _contents(body: bytes, decoder: Decoder) -> tuple:
    sheet, error = _try_decode(body, decoder)
    columns = []
    column_metadata = zip_longest(sheet.names, sheet.widths, sheet.labels)
    for cells, (name, width, label) in zip(sheet.columns, column_metadata):
        data_type = "text" if cells.type == pa.string() else "number"
        is_populated = (
            pc.not_equal(cells, "") if data_type == "text" else cells.is_valid()
        )
        columns.append((name, data_type, width, label or None, is_populated.true_count))
    return error, len(sheet.row_numbers), columns


def describe_files(files: DataFrame, decoders: dict[str, Decoder]) -> DataFrame:
    """Profile each file that has one of the extensions in ``decoders``.

    Replaces ``body`` with a ``problem`` if the file cannot be decoded, its ``n_rows``, and its
    ``columns`` in order: ``column_name``, ``data_type``, ``n_bytes``, ``file_label`` and
    ``n_filled``. Cell values never leave the task that decodes them.
    """

    @arrow_udf(from_arrow_type(_FILE_CONTENTS_TYPE))
    def profile_files(bodies: pa.Array, extensions: pa.Array) -> pa.Array:
        pairs = zip(bodies, map(decoders.get, extensions.to_pylist()))
        return pa.array(
            [_contents(body.as_py(), decoder) for body, decoder in pairs],
            _FILE_CONTENTS_TYPE,
        )

    profile = profile_files.asNondeterministic()(
        "body", file_extension(col("file_path"))
    )
    profiled_files = filter_by_extension(files, *decoders).withColumn("body", profile)
    return profiled_files.select(*files.drop("body").columns, "body.*")


def file_labels(
    files: DataFrame, decoders: dict[str, Decoder], names: Sequence[str]
) -> dict:
    """Map each labelled column in ``names`` (case-insensitive) to its most common label."""
    names_by_lower = {name.lower(): name for name in names}
    columns = describe_files(files, decoders).select(inline("columns"))
    labels = (
        columns.where("file_label IS NOT NULL")
        .where(
            array_contains(string_array_literal(names_by_lower), lower("column_name"))
        )
        .groupBy(lower("column_name").alias("name"), "file_label")
        .count()
        .groupBy("name")
        .agg(expr("min(struct(-count, file_label)).file_label"))
    )
    return {names_by_lower[name]: label for name, label in labels.collect()}


def cast_text_cell(text: Column, field: StructField) -> Column:
    """Cast a cell's text to ``field``; empty or invalid text becomes null."""
    return safe_cast(null_if_empty(text), StringType(), field.dataType).alias(
        field.name
    )


def _cast_decoded_cell(
    cell: Column, date_encoding: Column, field: StructField
) -> Column:
    """Cast a decoded cell to ``field``, converting serial dates with the file's date encoding."""
    data_type = field.dataType
    from_text = cast_text_cell(cell["text"], field)
    if not isinstance(data_type, _TIME_TYPES):
        return coalesce(
            safe_cast(cell["number"], DoubleType(), data_type), from_text
        ).alias(field.name)
    serial = _cast_decoded_cell(
        cell, date_encoding, StructField("serial", DoubleType())
    )
    seconds = serial * (
        _SECONDS_PER_DAY
        if isinstance(data_type, DateType)
        else date_encoding["moment_seconds"]
    )
    milliseconds = when(
        F.abs(seconds) < _MAX_DAY_OFFSET * _SECONDS_PER_DAY, rint(1_000 * seconds)
    )
    epoch = date_encoding["day_zero"].cast("timestamp_ntz")
    timestamp = timestamp_add("millisecond", milliseconds.cast("long"), epoch)
    from_serial = when(
        year(timestamp).between(date.min.year, date.max.year), timestamp.cast(data_type)
    )
    return when(serial.isNull(), from_text).otherwise(from_serial).alias(field.name)


def extract_typed_rows(decoded: DataFrame, schema: StructType) -> DataFrame:
    """Explode :func:`decode_files` output into file metadata, ``row_no`` and ``schema`` columns."""
    passthrough_cols = [
        name for name in decoded.columns if name not in _DECODED_COLUMNS
    ]
    row = col("row")
    date_encoding = col("calendar")
    cells = (
        _cast_decoded_cell(row[field.name], date_encoding, field) for field in schema
    )
    return decoded.withColumn("row", explode("rows")).select(
        *passthrough_cols, "row.row_no", *cells
    )


def find_invalid_date_cells(
    decoded: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Return the non-empty cells of date or timestamp ``fields`` that were cast to null."""
    passthrough_cols = [
        name for name in decoded.columns if name not in _DECODED_COLUMNS
    ]

    def get_invalid_value(field: StructField) -> Column:
        cell = col("row")[field.name]
        cast_failed = _cast_decoded_cell(cell, col("calendar"), field).isNull()
        value = when(cast_failed, coalesce(cell["number"].cast("string"), cell["text"]))
        return F.struct(lit(field.name).alias("column_name"), value.alias("value"))

    rows = decoded.withColumn("row", explode("rows"))
    cells = rows.select(
        *passthrough_cols, "row.row_no", inline(array(*map(get_invalid_value, fields)))
    )
    return cells.where("value <> ''")


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the files that :func:`decode_files` rejected, each with its ``problem``."""
    return decoded.where("problem IS NOT NULL").drop("names", "calendar", "rows")


def infer_schema(files: DataFrame, decoders: dict[str, Decoder]) -> StructType:
    """Infer the accepted files' lower-cased schema, using bigint or double where all cells cast.

    This decodes the files twice, so prefer an explicit schema for recurring deliveries.
    """
    headers = decode_files(files, decoders).where("problem IS NULL")
    ordered_columns = (
        headers.select(posexplode("names").alias("place", "name"))
        .groupBy(lower("name").alias("name"))
        .agg(avg("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(ordered_columns) <= MAX_COLUMNS:
        raise ValueError(
            f"the readable files must have between 1 and {MAX_COLUMNS} columns"
        )
    names = [row.name for row in ordered_columns]
    rows = decode_files(files, decoders, names).select(inline("rows"))
    all_integers, all_numeric = (
        every(
            _cast_decoded_cell(
                col("cell"), lit(None), StructField("cell", data_type)
            ).isNotNull()
        )
        for data_type in (LongType(), DoubleType())
    )
    inferred_types = (
        to_long(rows, [], "name", "cell", names)
        .where("cell.number IS NOT NULL OR cell.text <> ''")
        .groupBy("name")
        .agg(when(all_integers, "long").when(all_numeric, "double").otherwise("string"))
    )
    types = dict(inferred_types.collect())
    schema = StructType()
    for name in names:
        schema.add(name, types.get(name, "string"))
    return schema


def ingest(
    files: DataFrame, decoders: dict[str, Decoder], schema: StructType, folder: str
) -> DataFrame:
    """Decode ``files`` once, write the ``rows`` and ``rejected`` tables, and return ``rows``.

    If ``schema`` has date or timestamp columns, their invalid cells go to the ``undated`` table.
    """
    with cached(decode_files(files, decoders, schema.names)) as decoded:
        tables = {
            "rows": extract_typed_rows(decoded, schema),
            "rejected": rejected_files(decoded),
        }
        if time_fields := [
            field for field in schema if isinstance(field.dataType, _TIME_TYPES)
        ]:
            tables["undated"] = find_invalid_date_cells(decoded, time_fields)
        writes = (
            partial(store_table, table, folder, name) for name, table in tables.items()
        )
        return run_concurrently(files.sparkSession, *writes)[0]
