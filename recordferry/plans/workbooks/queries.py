"""Entry points that run the workbook jobs on the workbooks in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordferry.functions.names import version_in_file_name
from recordferry.plans.dictionary.vocabulary import DEFAULT_ENVIRONMENT
from recordferry.plans.workbooks import sheets
from recordferry.sources.datasets import Dataset
from recordferry.sources.inputs import read_table
from recordferry.sources.workbooks import read_workbooks


def _materialize_sheet_rows(scan: DataFrame) -> DataFrame:
    return sheets.get_data_rows(
        sheets.store_scan(scan, Dataset.scratch(scan.sparkSession, "sheets"))
    )


def workbook_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each workbook's dictionary sheet, matching columns by header."""
    return _materialize_sheet_rows(
        sheets.scan_by_header(read_workbooks(spark, data_dir))
    )


def workbook_dictionary_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dictionary columns from each workbook's first sheet by position."""
    return _materialize_sheet_rows(
        sheets.scan_by_position(read_workbooks(spark, data_dir))
    )


def combination_counts(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("file", "rectype", "stype"),
) -> DataFrame:
    """Count sheet rows grouped by version and ``columns``."""
    sheet_rows = _materialize_sheet_rows(
        sheets.scan_by_header(read_workbooks(spark, data_dir), columns)
    )
    return sheets.count_combinations(sheet_rows, ["version_number", *columns])


def sheet_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row of every workbook's first sheet to a source entity."""
    sheet_rows = sheets.get_data_rows(
        sheets.scan_by_position(read_workbooks(spark, data_dir), ["file", "rectype"])
    )
    return sheets.build_source_candidates(sheet_rows, DEFAULT_ENVIRONMENT)


def version_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dictionary version from each workbook's file name."""
    paths = read_workbooks(spark, data_dir).select("path")
    return paths.withColumn("version_number", version_in_file_name(paths["path"]))


def workbook_dictionary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that differ between the workbooks and the data dictionary."""
    return sheets.reconcile(
        read_workbooks(spark, data_dir), read_table(spark, data_dir, "data_dictionary")
    )
