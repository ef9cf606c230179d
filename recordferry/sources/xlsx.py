"""Read cell text from one sheet of an ``.xlsx`` file. This is the only per-row Python code; it runs on executors."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions raised for corrupt archives, unsupported file formats and malformed parts.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The highest row number that the format allows.
MAX_SHEET_ROWS = 2**20

Cells = dict[int, str]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _extract_string_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    return "".join(
        child.text or "" if child.tag.endswith("}t") else child.findtext("{*}t", "")
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _rows(
    sheet: io.BufferedIOBase, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_number = 0
    for _, row in ElementTree.iterparse(sheet):
        if not row.tag.endswith("}row"):
            continue
        row_number = int(row.get("r", row_number + 1))
        index = -1
        cells = {}
        if not 1 <= row_number <= MAX_SHEET_ROWS:
            raise ValueError(f"A sheet cannot have a row {row_number}")
        namespace = row.tag.removesuffix("row")
        for cell in row:
            index = _column_index(cell.attrib["r"]) if "r" in cell.attrib else index + 1
            inline_string = cell.find(f"{namespace}is")
            text = (
                cell.findtext(f"{namespace}v")
                if inline_string is None
                else _extract_string_text(inline_string)
            )
            if text and cell.get("t") == "s":
                text = shared_strings[int(text)]
            if text:
                cells[index] = text
        row.clear()
        yield row_number, cells


def read_sheet_rows(
    file: BinaryIO, sheet_name: str | None
) -> Iterator[tuple[int, Cells]] | None:
    """Return row numbers and non-empty cells of the named sheet (default: the first), or None if it is missing."""
    archive = zipfile.ZipFile(file)
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    sheets = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )
    if not sheets:
        raise ValueError("The file is not a workbook")
    for sheet in sheets:
        if sheet_name in (None, sheet.get("name")):
            (relationship_id,) = [
                value for name, value in sheet.attrib.items() if name.endswith("}id")
            ]
            has_shared_strings = parts.get("sharedStrings") in archive.namelist()
            string_items = (
                ElementTree.fromstring(archive.read(parts["sharedStrings"]))
                if has_shared_strings
                else []
            )
            return _rows(
                archive.open(parts[relationship_id]),
                [_extract_string_text(item) for item in string_items],
            )
    return None
