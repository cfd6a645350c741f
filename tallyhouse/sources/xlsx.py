"""Parse the first sheet of ``.xlsx`` (ECMA-376) files into rows of cells, inside Spark tasks.

Spark has no built-in Excel source, so this step runs in Python. It contains no business logic:
header validation, null markers and type conversion are handled downstream, in the JVM.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from string import digits
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

SHEET_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("kind", pa.string()),
        ("header", pa.list_(pa.string())),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("times", pa.list_(pa.timestamp("us"))),
    ]
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")
_COLUMN_LETTERS = re.compile("[A-Z]{1,3}")
_ROWS_PER_BATCH = 10_000


class _Row(NamedTuple):
    """A sheet row: its number, cell text, and date cell timestamps (None if it has no dates)."""

    row_no: int
    cells: list[str | None]
    times: list[datetime | None] | None


def unpack_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``(file_path, kind, content)`` into rows of ``SHEET_SCHEMA``.

    Each file yields a metadata row with a null ``row_no``, followed by the rows below its header.
    The header is null if the file is not a complete workbook.
    """
    buffer = []
    for batch in batches:
        for path, kind, content in zip(*batch.columns):
            header, rows = _read_sheet(content.as_py())
            file_metadata = (path.as_py(), kind.as_py(), header)
            for row in ((None, None, None), *rows):
                buffer.append(file_metadata + row)
                if len(buffer) == _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*buffer)), schema=SHEET_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=SHEET_SCHEMA)


def _read_sheet(content: bytes) -> tuple[list | None, list[_Row]]:
    """Read the header and data rows eagerly, so a corrupt file yields no partial output."""
    try:
        rows = list(_Workbook(content).rows())
    except MemoryError:
        raise
    except Exception:
        # Corruption can raise ZIP, zlib, XML, lookup or numeric errors; all reject the file.
        return None, []
    return (rows[0].cells, rows[1:]) if rows else ([], [])


class _Workbook:
    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        root = fromstring(self._archive.read(workbook_part))
        parts = self._links(workbook_part)
        self._ns = root.tag.removesuffix("workbook")
        sheet_attrs = root.find("{*}sheets/{*}sheet").attrib
        self._sheet = next(
            parts[rel] for name, rel in sheet_attrs.items() if name.endswith("}id")
        )
        properties = root.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = self._find_date_styles(parts.get("styles"))
        self._strings = list(
            map(self._text, self._elements(parts.get("sharedStrings"), "si"))
        )

    def rows(self) -> Iterator[_Row]:
        row_no = 0
        for row in self._elements(self._sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"impossible row number {row_no}")
            cells, timestamps = [], []
            for cell in row.findall(self._ns + "c"):
                # A cell without a reference directly follows the previous cell.
                skipped = _column_index(cell.get("r", "A").rstrip(digits)) - len(cells)
                if skipped > 0:
                    cells += [None] * skipped
                    timestamps += [None] * skipped
                text, timestamp = self._value(cell)
                cells.append(text)
                timestamps.append(timestamp)
            yield _Row(row_no, cells, timestamps if any(timestamps) else None)

    def _value(self, cell: Element) -> tuple[str | None, datetime | None]:
        cell_type = cell.get("t", "n")
        raw = cell.findtext(self._ns + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._ns + "is"))), None
        if not raw or cell_type == "e":
            return None, None
        if cell_type == "s":
            return self._strings[int(raw)], None
        try:
            if cell_type == "n":
                is_date = cell.get("s", "0") in self._date_styles
                return _normalize_number(raw), (
                    self._serial_time(float(raw)) if is_date else None
                )
            if cell_type == "d":
                return raw, datetime.fromisoformat(raw.removesuffix("Z")).replace(
                    tzinfo=None
                )
        except (ArithmeticError, ValueError):
            # Treat an unparseable value as null instead of rejecting the file.
            return None, None
        return ("TRUE" if raw == "1" else "FALSE") if cell_type == "b" else raw, None

    def _serial_time(self, days: float) -> datetime | None:
        # The 1900 date system treats 1900 as a leap year, which shifts the epoch from day 60 on.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 30 + (days < 60))
        )
        try:
            return epoch + timedelta(seconds=round(days * 86_400))
        except (OverflowError, ValueError):
            return None

    def _text(self, item: Element) -> str:
        """Extract plain or rich text, excluding phonetic hints."""
        runs = [item, *item.findall(self._ns + "r")]
        text = "".join(run.findtext(self._ns + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _find_date_styles(self, part: str | None) -> set[str]:
        if part is None:
            return set()
        styles = fromstring(self._archive.read(part))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.get("numFmtId"))] = bool(
                _DATE_LETTERS.search(code)
            )
        fmt_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, fmt_id in enumerate(fmt_ids)
            if is_date_format.get(fmt_id)
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        directory, name = posixpath.split(part)
        targets = {}
        for rel in fromstring(
            self._archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(directory, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _elements(self, part: str | None, name: str) -> Iterator[Element]:
        if part is not None:
            tag = self._ns + name
            for _, element in iterparse(self._archive.open(part)):
                if element.tag == tag:
                    yield element
                    element.clear()


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: ``A`` is 0 and ``AB`` is 27."""
    number = 0
    for letter in _COLUMN_LETTERS.fullmatch(letters)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _normalize_number(raw: str) -> str:
    """Normalize integer values, which may be IDs: ``7.0`` and ``7E0`` both become ``7``."""
    number = Decimal(raw)
    is_integer = (
        number.is_finite() and number.adjusted() < 40 and number == number.to_integral()
    )
    return str(int(number)) if is_integer else raw
