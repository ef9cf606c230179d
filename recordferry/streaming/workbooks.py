"""Ingest dictionary workbooks as they arrive and record each file's load status in a ledger.

On every trigger, executors list the directory and treat files missing from the ledger as new, so the ledger tracks
the stream's progress. Unlike Spark's file source, this skips no file names and keeps no file list on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordferry.functions.keys import KEYS, entity_keys
from recordferry.plans.workbooks.sheets import get_data_rows, scan_by_header
from recordferry.sources.files import list_files_recursive
from recordferry.sources.keyed import KeyedStore
from recordferry.sources.workbooks import UNREADABLE
from recordferry.streaming.arrivals import Run, create_trigger_stream
from recordferry.workspace import materialize_with_metric, save

SHEET_ROWS = "sheet_rows"
LEDGER = "workbook_ledger"
FILE_STATE_COLUMNS = ["length", "modified_at"]


def find_pending_files(folder: str, store: KeyedStore) -> DataFrame:
    """Return files missing from the ledger, plus unreadable files that have since changed (e.g. completed uploads)."""
    files = list_files_recursive(store.spark, folder)
    if not store[LEDGER].exists():
        return files
    processed_files = (
        store[LEDGER]
        .read()
        .select("path", "status", F.struct(*FILE_STATE_COLUMNS).alias("state"))
    )
    should_retry = (F.col("status") == UNREADABLE) & (
        F.col("state") != F.struct(*FILE_STATE_COLUMNS)
    )
    return (
        files.join(processed_files, "path", "left")
        .filter(F.col("status").isNull() | should_retry)
        .select(files.columns)
    )


def apply_workbooks(files: DataFrame, store: KeyedStore) -> None:
    """Upsert the files' rows, then their ledger entries. Both are keyed by path, so replays are idempotent."""
    scanned_df = save(scan_by_header(files))
    path = F.col("path")
    store[SHEET_ROWS].apply(
        get_data_rows(scanned_df).select(*entity_keys(path, F.col("sheet_row")), "*")
    )
    ledger_entries = scanned_df.groupBy(path, "version_number", "status").agg(
        F.count("sheet_row").alias("row_count"),
        F.count_distinct("file").alias("file_count"),
    )
    store[LEDGER].apply(
        ledger_entries.join(files, "path").select(*entity_keys(path, F.lit("")), "*")
    )


def ingest_workbooks(
    folder: str, store: KeyedStore, stream_config: Run, files_per_batch: int = 100_000
) -> StreamingQuery:
    """Load each new workbook under ``folder`` once. Other files are recorded in the ledger without failing the stream.

    A backlog is written in batches of about ``files_per_batch``, so an interruption loses at most one batch of work.
    """

    def process_pending_files(_trigger_df: DataFrame) -> None:
        files, file_count = materialize_with_metric(
            save, find_pending_files(folder, store), F.count("*")
        )
        num_batches = math.ceil(file_count / files_per_batch) or int(
            not store[LEDGER].exists()
        )
        for batch_index in range(num_batches):
            apply_workbooks(
                files.filter(
                    F.pmod(F.xxhash64("path"), F.lit(num_batches)) == batch_index
                ),
                store,
            )

    return stream_config.start(
        create_trigger_stream(store.spark), process_pending_files
    )


def read_ledger(store: KeyedStore) -> DataFrame:
    """Return each processed workbook with its status, row count and file count."""
    return store[LEDGER].read().drop(*KEYS, *FILE_STATE_COLUMNS)
