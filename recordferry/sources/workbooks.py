"""Read multiple workbooks into one DataFrame. Workbooks are not splittable, so the work is partitioned by file."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordferry.operators.frames import is_broadcastable, get_parallelism
from recordferry.sources import xlsx
from recordferry.sources.files import open_file, list_files_recursive
from recordferry.sources.inputs import read_table
from recordferry.workspace import resolve_hadoop_path

LOADED = "loaded"
NO_SHEET = "no_sheet"
UNREADABLE = "unreadable"

# Keep tasks small: a few megabytes of workbooks take minutes to parse.
BYTES_PER_TASK = 2**23


class StorageReadError(Exception):
    """A storage read failed. This does not mean the workbook is corrupt, so the task is retried."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises ``StorageReadError`` so that I/O errors are not mistaken for corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return (
                self._file.readinto(buffer)
                if self._file.tell() < self._file.size()
                else 0
            )
        except OSError as error:
            raise StorageReadError(str(error)) from error


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files under ``<data_dir>/workbooks``, or read the binary input table if that directory is missing.

    Workbooks are identified by content only, never by file name or size.
    """
    directory = f"{data_dir}/workbooks"
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        list_files_recursive(spark, directory)
        if fs.exists(hadoop_path)
        else read_table(spark, data_dir, "workbooks")
    )


@contextmanager
def _open_workbook(workbook: dict) -> Iterator[BinaryIO]:
    """Open a row's ``content``, or else its file for on-demand reads. A missing file yields an empty stream."""
    try:
        file = None if "content" in workbook else open_file(workbook["path"])
    except (FileNotFoundError, PermissionError):
        file = None
    if file is None:
        yield io.BytesIO(workbook.get("content"))
    else:
        with file:
            yield io.BufferedReader(_StoredFile(file), 2**20)


def _read_sheet(
    file: BinaryIO, sheet_name: str | None, source_columns: Sequence[str | int]
) -> tuple[str, list[int], list[list]]:
    """Return a workbook's load status, data row numbers and selected cells. A corrupt sheet returns no rows."""
    row_numbers, row_values = [], []
    positions = [
        column if isinstance(column, int) else None for column in source_columns
    ]
    try:
        rows = xlsx.read_sheet_rows(file, sheet_name)
        if rows is None:
            return NO_SHEET, [], []
        for row_number, cells in rows:
            if row_number == 1:
                first_index_by_header = {
                    header: index
                    for index, header in sorted(cells.items(), reverse=True)
                }
                positions = [
                    (
                        column
                        if isinstance(column, int)
                        else first_index_by_header.get(column)
                    )
                    for column in source_columns
                ]
            elif cells:
                row_numbers.append(row_number)
                row_values.append([cells.get(position) for position in positions])
    except xlsx.WORKBOOK_READ_ERRORS:
        return UNREADABLE, [], []
    return LOADED, row_numbers, row_values


def _spread(workbooks: DataFrame) -> DataFrame:
    spark = workbooks.sparkSession
    if "content" not in workbooks.columns:
        file_count, total_bytes = workbooks.agg(F.count("*"), F.sum("length")).first()
        num_tasks = max(get_parallelism(spark), (total_bytes or 0) // BYTES_PER_TASK)
        return workbooks.select("path").repartition(
            max(min(file_count, num_tasks), 1), "path"
        )
    files = workbooks.select("path", "content")
    return (
        files.repartition(spark.sparkContext.defaultParallelism, "path")
        if is_broadcastable(files)
        else files
    )


def scan_sheets(
    workbooks: DataFrame,
    columns: Mapping[str, str | int],
    sheet_name: str | None = None,
) -> DataFrame:
    """Read the named sheet, or the first sheet by default, from every workbook.

    ``workbooks`` must have ``path`` and either ``content`` or, for files opened on the executors, ``length``.
    ``columns`` maps each output name to a header in row 1 or to a 0-based position. The result has
    ``path``, ``status``, ``sheet_row`` and those columns. It contains one row per data row, plus one
    status row per workbook with a null ``sheet_row``, so that files without data are also reported.
    """
    source_columns = list(columns.values())
    spark_schema = StructType.fromDDL(
        "path string, status string, sheet_row int, cells array<string>"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook in batch.to_pylist():
                with _open_workbook(workbook) as file:
                    status, row_numbers, cells = _read_sheet(
                        file, sheet_name, source_columns
                    )
                path = workbook["path"]
                row_count = len(row_numbers) + 1
                yield pa.record_batch(
                    [
                        [path] * row_count,
                        [status] * row_count,
                        [None, *row_numbers],
                        [None, *cells],
                    ],
                    arrow_schema,
                )

    scanned_df = _spread(workbooks).mapInArrow(scan_partition, spark_schema)
    cell_columns = [
        F.col("cells")[index].alias(name) for index, name in enumerate(columns)
    ]
    return scanned_df.select("path", "status", "sheet_row", *cell_columns)
