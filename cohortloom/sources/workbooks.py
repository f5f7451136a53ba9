"""Reader for Excel workbooks (``.xlsx``, as standardized in ECMA-376)."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from functools import reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.sources.deliveries import (
    DateEncoding,
    Decoder,
    Sheet,
    decode_files,
    extract_typed_rows,
)
from cohortloom.sources.folders import read_files

# Both Excel date systems count in days. The default 1900 system is correct from March 1900 onward.
_CALENDAR_1900 = DateEncoding(date(1899, 12, 30), moment_seconds=86_400)
_CALENDAR_1904 = DateEncoding(date(1904, 1, 1), moment_seconds=86_400)

# Escape sequence for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Parse an archive part incrementally, yielding elements with the local name ``name``."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _text(element: Element) -> str:
    """Extract cell or shared string text, joining rich text runs and skipping phonetic hints."""
    fragments = []
    for child in element:
        tag = _local_name(child.tag)
        if tag in ("t", "v"):
            fragments.append(
                _ESCAPE.sub(lambda match: chr(int(match[1], 16)), child.text or "")
            )
        elif tag in ("is", "r"):
            fragments.append(_text(child))
    return "".join(fragments)


def _column_index(letters: str) -> int:
    return reduce(lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1, letters, 0)


def _parse_nonempty_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    cells, col_index = {}, 0
    for cell in row:
        col_index = (
            _column_index(cell.get("r", "").rstrip("0123456789")) or col_index + 1
        )
        value = _text(cell)
        if value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        elif value and cell.get("t") == "b":
            value = "FALSE" if value == "0" else "TRUE"
        if value:
            cells[col_index] = value
    return cells


def decode_workbook(body: bytes) -> Sheet:
    """Parse the first sheet in workbook order, using row 1 as header and skipping blank rows."""
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        workbook = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook)
        sheet_ids = [
            value
            for sheet in _iter_elements(archive, workbook, "sheet")
            for name, value in sheet.attrib.items()
            if _local_name(name) == "id"
        ]
        date1904_flags = {
            props.get("date1904")
            for props in _iter_elements(archive, workbook, "workbookPr")
        }
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        rows, row_no = {}, 0
        for row in _iter_elements(archive, parts[sheet_ids[0]], "row"):
            row_no = int(row.get("r", row_no + 1))
            if cells := _parse_nonempty_cells(row, shared_strings):
                rows[row_no] = cells
    header = rows.pop(1, {})
    columns = [
        pa.array([row.get(index) for row in rows.values()], pa.string())
        for index in header
    ]
    date_encoding = _CALENDAR_1904 if date1904_flags & {"1", "true"} else _CALENDAR_1900
    return Sheet(
        pa.array(list(rows), pa.int64()), list(header.values()), columns, date_encoding
    )


WORKBOOK_DECODERS: dict[str, Decoder] = {"xlsx": decode_workbook}


def read_excel_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the first sheet of every workbook under ``path`` into one DataFrame.

    The result has ``file_path``, ``row_no`` (the row number in the sheet) and the columns of
    ``schema``, matched by name, ignoring case. Files that fail to load produce no rows; use
    :func:`cohortloom.sources.deliveries.ingest` to have them reported.
    """
    files = read_files(spark, path, WORKBOOK_DECODERS).drop("delivered_at")
    return extract_typed_rows(
        decode_files(files, WORKBOOK_DECODERS, schema.names), schema
    )
