"""Read the data dictionary sheet of a workbook by header name or column position."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions.keys import PARTITION_KEY, ROW_KEY
from recordferry.functions.names import version_in_file_name
from recordferry.operators.compare import ComparisonSide, diff_by_key
from recordferry.operators.skew import join_lookup
from recordferry.plans.dictionary.lookups import FILE_VERSION_KEY, FILE_COLUMN_KEY
from recordferry.sources.datasets import Dataset
from recordferry.sources.workbooks import LOADED, scan_sheets
from recordferry.workspace import save

log = logging.getLogger(__name__)

SHEET_NAME = "Data Dictionary Output"

# Maps column names to sheet headers, in the sheet's left-to-right order.
HEADERS = {
    "file": "FILE",
    "rectype": "RECTYPE",
    "field": "FIELD",
    "occflg": "OCCFLG",
    "subscript": "SUBSCRIPT",
    "table_name": "TABLE",
    "column_name": "COLUMN",
    "seq": "SEQ",
    "stype": "STYPE",
    "len": "LEN",
    "dec_places": "DEC",
    "nullind": "NULLIND",
    "src_ix": "SRC IX",
    "key_count": "KEY COUNT",
    "ix_flag": "IX FLAG",
    "kseq": "KSEQ",
    "ix_name": "IX NAME",
    "ix_type": "IX TYPE",
    "rule": "RULE",
    "issue": "ISSUE",
    "is_base64": "IsBase64",
    "legacy_easy_data_type": "LegacyEasyDataType",
}
# The dictionary does not use the subscript and source index columns.
DICTIONARY_COLUMNS = tuple(
    name
    for name in HEADERS
    if name not in ("subscript", "src_ix", "key_count", "ix_flag")
)


def scan_by_header(
    workbooks: DataFrame, columns: Sequence[str] = tuple(HEADERS)
) -> DataFrame:
    """Scan the dictionary sheet by sheet name and headers, adding the version parsed from each file name."""
    scan_df = scan_sheets(
        workbooks, {name: HEADERS[name] for name in columns}, SHEET_NAME
    )
    version = version_in_file_name(F.col("path")).alias("version_number")
    return scan_df.select("path", "status", "sheet_row", version, *columns)


def scan_by_position(
    workbooks: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS
) -> DataFrame:
    """Scan each workbook's first sheet by standard column position, ignoring the headers."""
    return scan_sheets(workbooks, {name: list(HEADERS).index(name) for name in columns})


def get_data_rows(scan_df: DataFrame) -> DataFrame:
    """Return the sheet data rows from a scan result."""
    return scan_df.filter(F.col("sheet_row").isNotNull()).drop("status")


def get_skipped_workbooks(scan_df: DataFrame) -> DataFrame:
    """Return the scanned workbooks that were unreadable or missing the sheet."""
    return scan_df.filter(F.col("status") != LOADED).select("path", "status")


def store_scan(scan_df: DataFrame, target: Dataset) -> DataFrame:
    """Save a scan to avoid reparsing, partitioned by ``status`` so skipped workbooks are listed separately."""
    stored_df = target.replace(scan_df, ["status"])
    if skipped_count := get_skipped_workbooks(stored_df).count():
        log.warning(
            "Skipped %d workbooks; they are listed under %s", skipped_count, target.path
        )
    return stored_df


def count_combinations(
    rows: DataFrame, columns: Sequence[str] = tuple(HEADERS)
) -> DataFrame:
    """Count the rows for each distinct combination of values, including nulls."""
    return rows.groupBy(*columns).count()


def build_source_candidates(rows: DataFrame, environment: str) -> DataFrame:
    """Map each sheet row to the source entity schema, without deduplicating."""
    return rows.select(
        F.lit(environment).alias(PARTITION_KEY),
        F.lit("1").alias("is_active"),
        F.col("file").alias(ROW_KEY),
        "rectype",
    )


def reconcile(workbooks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Diff the workbooks against the dictionary, limited to the versions and files that the workbooks cover."""
    key_columns = [*FILE_VERSION_KEY, *FILE_COLUMN_KEY]
    scan_df = scan_by_header(workbooks, ["file", *FILE_COLUMN_KEY, "stype"])
    rows = get_data_rows(scan_df).withColumnRenamed("file", "file_source")
    workbook_df = save(rows.select(*key_columns, "stype").dropna(subset=key_columns))
    file_versions = workbook_df.select(FILE_VERSION_KEY).distinct()
    declared_df = join_lookup(
        dictionary,
        file_versions,
        FILE_VERSION_KEY,
        "left_semi",
        spread_by=FILE_COLUMN_KEY,
    )
    return diff_by_key(
        ComparisonSide(
            workbook_df, F.lower("stype"), "workbook_type", only_here="only_in_workbook"
        ),
        ComparisonSide(
            declared_df,
            F.lower("sql_type"),
            "dictionary_type",
            only_here="only_in_dictionary",
        ),
        key_columns,
        differs="type_differs",
    )
