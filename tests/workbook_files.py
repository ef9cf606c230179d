"""Build minimal in-memory XLSX workbooks for tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _build_relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{entries}</Relationships>"


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_cell_xml(address, value, shared_strings):
    """Serialize a str as a shared string, a tuple as inline rich text with a phonetic hint, or a number as is."""
    if isinstance(value, str):
        shared_strings.append(value)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
    if isinstance(value, tuple):
        runs_xml = "".join(
            f"<r><rPr><b/></rPr><t>{escape(run)}</t></r>" for run in value
        )
        return f'<c r="{address}" t="inlineStr"><is>{runs_xml}<rPh><t>hint</t></rPh></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def build_workbook(sheets, cut_sheets_at=None):
    """Return an XLSX workbook as bytes. ``sheets`` maps sheet names, in tab order, to ``{row_number: cells}``."""
    buffer = io.BytesIO()
    shared_strings = []
    sheet_entries_xml = ""
    relationships = [("s", "sharedStrings", "/xl/strings.xml")]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            part_path, rows_xml = f"worksheets/sheet{len(sheets) - sheet_index}.xml", ""
            for row_number, cells in rows.items():
                cell_elements = [
                    _build_cell_xml(
                        f"{_column_letters(column_index)}{row_number}",
                        value,
                        shared_strings,
                    )
                    for column_index, value in enumerate(cells)
                ]
                rows_xml += f'<row r="{row_number}">{"".join(cell_elements)}</row>'
            worksheet_xml = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{part_path}", worksheet_xml[:cut_sheets_at])
            sheet_entries_xml += f'<sheet name="{name}" r:id="t{sheet_index}"/>'
            relationships.append((f"t{sheet_index}", "worksheet", part_path))
        string_items_xml = "".join(
            f"<si><t>{escape(text)}</t></si>" for text in shared_strings
        )
        workbook_xml = f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheet_entries_xml}</sheets></workbook>'
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{MAIN_NAMESPACE}">{string_items_xml}</sst>'
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(*relationships)
        )
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml(("w", "officeDocument", "xl/workbook.xml")),
        )
    return buffer.getvalue()
