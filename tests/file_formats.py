"""Builders for the SAS transport (XPORT) files and XLSX workbooks used in reader tests."""

import io
import math
import struct
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _pad_to_record_length(content: bytes) -> bytes:
    return content + b" " * (-len(content) % 80)


def _build_header_record(record_type: str, digits: str = "") -> bytes:
    return _pad_to_record_length(
        f"HEADER RECORD*******{record_type:8}HEADER RECORD!!!!!!!{digits:0<30}".encode()
    )


def _encode_ibm_float(value: float | str | None) -> bytes:
    if value is None or isinstance(value, str):
        return (value or ".").encode().ljust(8, b"\0")
    if value == 0:
        return bytes(8)
    exponent = math.ceil(math.frexp(value)[1] / 4)
    fraction = int(math.ldexp(abs(value), 56 - 4 * exponent))
    return bytes([exponent + 64 + 128 * (value < 0)]) + fraction.to_bytes(7, "big")


def build_transport_file(columns: Sequence[tuple], rows: Sequence[Sequence]) -> bytes:
    """Build a SAS transport file from ``(name, width[, label])`` column specs and rows.

    Only character columns have a width. A letter in a numeric column is a special missing value.
    """
    descriptors, offset = b"", 0
    for column_number, (name, width, *label) in enumerate(columns, start=1):
        header = struct.pack(
            ">4h8s",
            2 if width else 1,
            0,
            width or 8,
            column_number,
            f"{name:8}".encode(),
        )
        header += "".join(label).encode().ljust(40)
        descriptors += (header.ljust(84, b"\0") + struct.pack(">i", offset)).ljust(
            140, b"\0"
        )
        offset += width or 8
    observations = b"".join(
        (value or "").encode().ljust(width) if width else _encode_ibm_float(value)
        for row in rows
        for value, (_, width, *_) in zip(row, columns)
    )
    timestamp = "01JAN25:00:00:00"
    return b"".join(
        [
            _build_header_record("LIBRARY"),
            _pad_to_record_length(
                f"{'SAS     SAS     SASLIB  9.4':64}{timestamp}{timestamp}".encode()
            ),
            _build_header_record("MEMBER", "000000000000000001600000000140"),
            _build_header_record("DSCRPTR"),
            _pad_to_record_length(
                f"{'SAS     TEST    SASDATA 9.4':64}{timestamp}{timestamp}".encode()
            ),
            _build_header_record("NAMESTR", f"{len(columns):010}"),
            _pad_to_record_length(descriptors),
            _build_header_record("OBS"),
            _pad_to_record_length(observations),
        ]
    )


def build_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", properties: str = ""
) -> bytes:
    """Build a workbook with ``rows_xml`` in its first sheet, which is not stored as sheet1.xml."""

    def build_relationships(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(entries)}</Relationships>'
        )

    def build_sheet(content: str) -> str:
        return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships(root=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>'
        '<sheet name="data" sheetId="2" r:id="b"/><sheet name="about" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet(
            '<row r="2"><c r="A2"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(*rows: Sequence, properties: str = "") -> bytes:
    """Build a workbook with ``rows`` starting at row 1, omitting nulls and using shared strings."""
    shared_strings, xml = [], ""
    for row_number, row in enumerate(rows, start=1):
        xml += f'<row r="{row_number}">'
        for column_letter, value in zip("ABCDEFGHIJKL", row):
            if isinstance(value, str):
                xml += f'<c r="{column_letter}{row_number}" t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif value is not None:
                xml += f'<c r="{column_letter}{row_number}"><v>{value!r}</v></c>'
        xml += "</row>"
    return build_workbook_from_xml(xml, "".join(shared_strings), properties)
