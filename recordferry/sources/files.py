"""List, read and write files on executors using Arrow file systems.

Unlike Spark's file sources, these helpers neither list on the driver nor skip names starting with ``_`` or ``.``.
Arrow must be able to access the location from every executor: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordferry.operators.frames import (
    create_local_dataframe,
    get_parallelism,
    union_all,
)
from recordferry.workspace import materialize_with_metric, resolve_hadoop_path, save

FILE_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every executor."""
    filesystem, location = resolve_hadoop_path(spark, str(path))
    return filesystem.makeQualified(location).toString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path. Fail if it already exists."""
    filesystem, location = resolve_hadoop_path(spark, folder)
    if filesystem.exists(location):
        raise FileExistsError(f"{folder} already exists")
    filesystem.mkdirs(location)
    return qualify_path(spark, folder)


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, adding the percent-encoding that Arrow requires."""
    uri_prefix, raw_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?|)(.*)", path, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", uri_prefix or "file://") + quote(raw_path)
    )


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reading."""
    filesystem, location = _resolve_arrow_path(path)
    return filesystem.open_input_file(location)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, location = _resolve_arrow_path(path)
    temp_path = f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, location)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["path"].to_pylist():
            filesystem, location = _resolve_arrow_path(folder)
            entries = filesystem.get_file_info(
                fs.FileSelector(location, allow_not_found=True)
            )
            entries = [
                entry
                for entry in entries
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            columns = [
                [f"{folder.rstrip('/')}/{entry.base_name}" for entry in entries],
                [not entry.is_file for entry in entries],
                [entry.size for entry in entries],
                [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries],
            ]
            yield pa.record_batch(columns, FILE_ENTRY_SCHEMA)


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` (UTC) of all files under a folder, regardless of name or size.

    The traversal is breadth-first: executors list each level in parallel, and each level is saved as a table.
    The driver receives only the number of pending folders. A subfolder deleted mid-listing is treated as empty.
    """
    filesystem, location = resolve_hadoop_path(spark, str(folder))
    if not filesystem.isDirectory(location):
        raise NotADirectoryError(f"{folder} is not a folder")
    folders = create_local_dataframe(
        spark, [(qualify_path(spark, folder),)], "path string"
    )
    pending = 1
    levels = []
    while pending:
        partitioned_df = folders.repartition(
            min(pending, get_parallelism(spark)), "path"
        )
        listing_df = partitioned_df.mapInArrow(
            _list_folders,
            from_arrow_schema(FILE_ENTRY_SCHEMA, prefer_timestamp_ntz=True),
        )
        entries, pending = materialize_with_metric(
            save, listing_df, F.count_if("is_folder")
        )
        folders = entries.where("is_folder").select("path")
        levels.append(entries)
    return union_all(levels).where("NOT is_folder").drop("is_folder")
