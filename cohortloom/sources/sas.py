"""Readers for SAS transport files (``.xpt``, version 5) and native datasets (``.sas7bdat``)."""

import io
import math
import struct
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.operators.columns import with_labels
from cohortloom.sources.deliveries import (
    DateEncoding,
    Decoder,
    Sheet,
    decode_files,
    file_labels,
    extract_typed_rows,
)
from cohortloom.sources.folders import read_files

# SAS stores dates as days and datetimes as seconds since 1960-01-01.
_CALENDAR = DateEncoding(date(1960, 1, 1), moment_seconds=1)

# The transport format follows SAS technical paper TS-140. A file is a sequence of 80-byte records:
# eight header records, the column descriptors, one more header, and then the observations.
_RECORD_BYTES = 80
_HEADER_RECORDS = {0: b"LIBRARY", 3: b"MEMBER", 4: b"DSCRPTR", 7: b"NAMESTR"}
# Column descriptor: type (1 numeric, 2 character), width, name, label, and offset within a row.
_NAMESTR_FORMAT = ">H2xH2x8s40s28xI"
_NUMERIC = 1
# A missing numeric value is encoded as one of these bytes followed by zeros.
_IS_MISSING_MARKER = np.isin(np.arange(256), list(b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _read_header_record(body: bytes, index: int, header_name: bytes) -> bytes:
    record = body[index * _RECORD_BYTES : (index + 1) * _RECORD_BYTES]
    if not record.startswith(b"HEADER RECORD*******" + header_name.ljust(8)):
        raise ValueError(f"the {header_name.decode()} header is missing")
    return record


def _numbers(cells: np.ndarray) -> pa.Array:
    """Convert IBM hexadecimal floating-point values of up to eight bytes to doubles."""
    padded = np.zeros((len(cells), 8), np.uint8)
    padded[:, 1 : cells.shape[1]] = cells[:, 1:]
    first_byte = cells[:, 0].astype(int)
    fraction = padded.view(">u8").ravel()
    magnitude = np.ldexp(fraction.astype(float), 4 * (first_byte % 128 - 64) - 56)
    is_missing = (fraction == 0) & _IS_MISSING_MARKER[first_byte]
    return pa.array(np.where(first_byte < 128, magnitude, -magnitude), mask=is_missing)


def _decode_text_column(cells: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(cells.tobytes())]
    return _decode_strings(
        pa.Array.from_buffers(pa.binary(cells.shape[1]), len(cells), buffers)
    )


def _decode_strings(raw: pa.Array) -> pa.Array:
    try:
        return pc.ascii_rtrim(raw.cast(pa.string()), " ")
    except pa.ArrowInvalid:
        return pa.array([cell and _text(cell) for cell in raw.to_pylist()], pa.string())


def _text(raw: bytes) -> str:
    """Strip trailing spaces and decode as UTF-8, falling back to Latin-1.

    Neither SAS format declares its encoding reliably.
    """
    try:
        return raw.rstrip(b" ").decode()
    except UnicodeDecodeError:
        return raw.rstrip(b" ").decode("latin-1")


def decode_transport(body: bytes) -> Sheet:
    """Parse a SAS transport file, raising ``ValueError`` if it is truncated.

    ``pandas.read_sas`` is not used for this format: it reads 0 as 5.4e-79, can mistake blank
    strings in the last rows for padding, and only warns about truncated files.
    """
    headers = {
        name: _read_header_record(body, index, name)
        for index, name in _HEADER_RECORDS.items()
    }
    namestr_bytes = int(headers[b"MEMBER"][74:78])
    n_columns = int(headers[b"NAMESTR"][54:58])
    offsets = (8 * _RECORD_BYTES + index * namestr_bytes for index in range(n_columns))
    columns = [struct.unpack_from(_NAMESTR_FORMAT, body, offset) for offset in offsets]
    obs_header_index = 8 + math.ceil(n_columns * namestr_bytes / _RECORD_BYTES)
    _read_header_record(body, obs_header_index, b"OBS")

    data = body[(obs_header_index + 1) * _RECORD_BYTES :]
    row_width = sum(width for _, width, *_ in columns)
    if not columns or not all(
        0 < width <= row_width - offset for _, width, *_, offset in columns
    ):
        raise ValueError("the columns do not make up an observation")
    # The last record is padded with up to 79 spaces, which must not be counted as rows.
    n_rows = math.ceil(
        max(len(data.rstrip(b" ")), len(data) - _RECORD_BYTES + 1) / row_width
    )
    if len(body) % _RECORD_BYTES or n_rows * row_width > len(data):
        raise ValueError("the observations are cut short")

    rows = np.frombuffer(data, np.uint8, n_rows * row_width).reshape(n_rows, row_width)
    arrays = [
        (_numbers if col_type == _NUMERIC else _decode_text_column)(
            rows[:, offset : offset + width]
        )
        for col_type, width, *_, offset in columns
    ]
    _, widths, names, labels, _ = zip(*columns)
    names, labels = list(map(_text, names)), [
        _text(label.rstrip(b"\0")) for label in labels
    ]
    return Sheet(
        pa.array(np.arange(n_rows) + 1), names, arrays, _CALENDAR, labels, widths
    )


def _convert_native_column(values: pd.Series) -> pa.Array:
    array = pa.array(values, from_pandas=True)
    if pa.types.is_binary(array.type):
        return _decode_strings(array)
    return array if array.type == pa.float64() else array.cast(pa.string())


def decode_dataset(body: bytes) -> Sheet:
    """Parse a native SAS dataset with pandas. Date-formatted columns become ISO strings."""
    pdf = pd.read_sas(io.BytesIO(body), format="sas7bdat")
    arrays = [_convert_native_column(values) for _, values in pdf.items()]
    return Sheet(
        pa.array(np.arange(len(pdf)) + 1), list(pdf.columns), arrays, _CALENDAR
    )


TRANSPORT_DECODERS: dict[str, Decoder] = {"xpt": decode_transport}
SAS_DECODERS = TRANSPORT_DECODERS | {"sas7bdat": decode_dataset}


def read_sas_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all SAS files under ``path`` into one DataFrame.

    The result has ``file_path``, ``row_no`` and the columns of ``schema``. Columns are matched by
    name, ignoring case, and keep their labels from the transport files. Files that fail to load
    produce no rows; use :func:`cohortloom.sources.deliveries.ingest` to have them reported.
    """
    files = read_files(spark, path, SAS_DECODERS).drop("delivered_at")
    typed_df = extract_typed_rows(
        decode_files(files, SAS_DECODERS, schema.names), schema
    )
    return with_labels(typed_df, file_labels(files, TRANSPORT_DECODERS, schema.names))
