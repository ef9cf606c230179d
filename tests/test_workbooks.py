"""Test that generated workbooks are read back exactly as written."""

import io

import pytest

from recordferry.plans.workbooks import queries, sheets
from recordferry.plans.workbooks.sheets import HEADERS, SHEET_NAME
from recordferry.sources import workbooks
from recordferry.sources.files import list_files_recursive
from recordferry.sources.workbooks import read_workbooks
from tests.support import assert_rows, make_dictionary_row, table
from tests.workbook_files import build_workbook

FULL_ROW = [f" {name} <é📦>\n" for name in HEADERS]
REGULAR_SHEETS = {
    SHEET_NAME: {1: list(HEADERS.values()), 2: FULL_ROW, 3: ["", None], 7: FULL_ROW}
}
REARRANGED_SHEETS = {
    "Cover": {1: ["Topic"], 2: [None, "remark"]},
    SHEET_NAME: {
        1: ["STYPE", "FILE", "FILE", "COLUMN", "TABLE", *[None] * 25, "LEN"],
        2: ["INT", ("F", ""), "second", ("A", "B"), "T", *[None] * 25, 12.0],
        3: ["date", "F", None, "NEW", "T"],
        4: [None, None, "only an ignored cell"],
    },
}
# Some of these files are intentionally corrupt.
FILES = {
    "2024/regular v1.xlsx": build_workbook(REGULAR_SHEETS),
    "copy 100% v1.XLSX": build_workbook(REGULAR_SHEETS),
    "v242.xlsx": build_workbook(REARRANGED_SHEETS),
    "renamed.xlsx": build_workbook({"Other": {2: ["G", 5]}}),
    "cut file.xlsx": build_workbook(REGULAR_SHEETS)[:300],
    "cut sheet.xlsx": build_workbook(REGULAR_SHEETS, cut_sheets_at=-40),
    "empty é.xlsx": b"",
    "foreign.xlsx": b"plain text",
    "notes.txt": b"not a workbook",
    "_draft.xlsx": build_workbook(REGULAR_SHEETS),
    ".old/tucked away.xlsx": build_workbook(REGULAR_SHEETS),
    "far row.xlsx": build_workbook({SHEET_NAME: {2**40: ["x"]}}),
    "macros.xlsm": build_workbook({"Other": {}}),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    for name, content in FILES.items():
        file = root / "workbooks" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    rows = [
        make_dictionary_row("AB", sql_type="int"),
        make_dictionary_row("OLD"),
        make_dictionary_row("NEW", sql_type=None),
        make_dictionary_row("X", file_source="G"),
    ]
    table(spark, "data_dictionary", rows).write.parquet(
        f"{root}/data_dictionary.parquet"
    )
    return str(root)


def test_sheets_are_read_by_name_and_columns_by_header(spark, folder):
    def make_sparse_row(**cells):
        return [cells.get(name) for name in HEADERS]

    assert_rows(
        queries.workbook_sheet_scan(spark, folder).drop("path"),
        [
            *[
                (row_number, version, *FULL_ROW)
                for row_number in (2, 7)
                for version in (1, 1001, None, None)
            ],
            (
                2,
                242,
                *make_sparse_row(
                    file="F", stype="INT", column_name="AB", table_name="T", len="12.0"
                ),
            ),
            (
                3,
                242,
                *make_sparse_row(
                    file="F", stype="date", column_name="NEW", table_name="T"
                ),
            ),
            (4, 242, *make_sparse_row()),
        ],
    )


def test_first_sheets_are_read_by_position(spark, folder):
    selected_cells = FULL_ROW[:4] + FULL_ROW[5:12] + FULL_ROW[15:]
    padded_rows = [(2, None, "remark", *[None] * 16), (2, "G", "5", *[None] * 16)]
    assert_rows(
        queries.workbook_dictionary_shred(spark, folder).drop("path"),
        [(2, *selected_cells), (7, *selected_cells)] * 4 + padded_rows,
    )
    candidates = [FULL_ROW[:2]] * 8 + [(None, "remark"), ("G", "5")]
    assert_rows(
        queries.sheet_to_sources(spark, folder),
        [("PROD", "1", *cells) for cells in candidates],
    )


def test_skipped_workbooks_are_reported_with_status(spark, folder):
    skipped = sheets.get_skipped_workbooks(
        sheets.scan_by_header(read_workbooks(spark, folder))
    ).collect()
    names = ("cut file", "cut sheet", "empty é", "foreign", "far row")
    unreadable = [(f"{name}.xlsx", "unreadable") for name in names] + [
        ("notes.txt", "unreadable")
    ]
    file_statuses = [(path.split("/")[-1], status) for path, status in skipped]
    assert_rows(
        file_statuses,
        [("renamed.xlsx", "no_sheet"), ("macros.xlsm", "no_sheet"), *unreadable],
    )


def test_combination_counts_include_null_groups(spark, folder):
    counts_df = queries.combination_counts(spark, folder, ("file",))
    regular_counts = [
        (1, FULL_ROW[0], 2),
        (1001, FULL_ROW[0], 2),
        (None, FULL_ROW[0], 4),
    ]
    assert_rows(counts_df, [*regular_counts, (242, "F", 2), (242, None, 1)])


def test_reconciliation_covers_only_files_referenced_in_workbooks(spark, folder):
    assert_rows(
        queries.workbook_dictionary_reconcile(spark, folder)
        .filter("version_number = 242")
        .drop("version_number"),
        [
            ("F", "T", "OLD", "only_in_dictionary", None, "varchar"),
            ("F", "T", "NEW", "type_differs", "date", None),
        ],
    )


def test_workbooks_are_read_from_binary_table(spark, data_dir):
    row_count = queries.workbook_sheet_scan(spark, data_dir).count()
    assert (
        sum(
            row["count"]
            for row in queries.combination_counts(spark, data_dir).collect()
        )
        == row_count
        > 0
    )


def test_recursive_listing_finds_all_files_regardless_of_depth_or_name(spark, tmp_path):
    names = [
        "_a",
        ".b",
        "c._COPYING_",
        "k=v/_d/.e/f",
        "[g]*{h}?/%41 é:#",
        *[f"many/{n % 7}/{n}" for n in range(50)],
    ]
    (tmp_path / "hollow" / "inside").mkdir(parents=True)
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    files_df = list_files_recursive(spark, tmp_path).select("path", "length")
    assert_rows(
        files_df, [(f"file:{tmp_path}/{name}", size) for size, name in enumerate(names)]
    )
    assert (
        sheets.scan_by_header(
            list_files_recursive(spark, tmp_path / "hollow")
        ).collect()
        == []
    )
    with pytest.raises(NotADirectoryError):
        list_files_recursive(spark, tmp_path / "absent")


def test_scan_reads_files_over_row_size_limit_and_reports_deleted_files(
    spark, tmp_path
):
    # Create sparse files with a leading 3 GB hole; the ZIP format allows data before the archive.
    for name, content in {
        "large": build_workbook(REGULAR_SHEETS),
        "foreign": b"plain text",
        "vanishing": b"",
    }.items():
        with open(tmp_path / name, "wb") as file:
            file.seek(3 * 2**30)
            file.write(content)
    files_df = list_files_recursive(spark, tmp_path)
    (tmp_path / "vanishing").unlink()
    scan_df = sheets.scan_by_header(files_df).selectExpr(
        "substring_index(path, '/', -1)", "status", "sheet_row"
    )
    unreadable = [(name, "unreadable", None) for name in ("foreign", "vanishing")]
    assert_rows(
        scan_df,
        [
            *[("large", "loaded", row_number) for row_number in (None, 2, 7)],
            *unreadable,
        ],
    )


def test_storage_error_is_not_treated_as_corrupt_workbook(monkeypatch):
    class FailingFile(io.BytesIO):
        def size(self):
            return len(self.getvalue())

        def readinto(self, _buffer):
            raise OSError("connection reset")

    monkeypatch.setattr(
        workbooks,
        "open_file",
        lambda _path: FailingFile(build_workbook(REGULAR_SHEETS)),
    )
    with pytest.raises(workbooks.StorageReadError), workbooks._open_workbook(
        {"path": "any"}
    ) as file:
        workbooks._read_sheet(file, None, [0])
