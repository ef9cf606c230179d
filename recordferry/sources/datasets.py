"""Versioned Parquet datasets with atomic overwrites.

Overwriting a folder in place loses data if the job fails partway. Each write therefore goes to a new
subfolder and is then committed with a small pointer file. Readers get snapshot isolation: they see
either the old version or the new one, and a DataFrame keeps reading the version it was created from.
Nothing is ever deleted; ``unused_folders`` lists what a retention job can remove. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordferry.functions.columns import named
from recordferry.operators.frames import input_bytes
from recordferry.workspace import resolve_hadoop_path, scratch_path

BUCKET_COLUMN = "_bucket"
WRITE_ID_COLUMN = "_write"
BUCKET_BYTES = 2**29
MIN_BUCKETS, MAX_BUCKETS = 8, 4096


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate one bucket per ``BUCKET_BYTES`` of input files, clamped to the allowed range."""
    return min(max(input_bytes(rows) // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)


def bucket_for_key(key: Column, buckets: int) -> Column:
    """Return a key's hash bucket. For a literal key this is constant-folded, enabling partition pruning."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class Folder:
    """A folder on any Hadoop file system whose active subfolders are tracked by numbered pointer files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files, self._root = resolve_hadoop_path(spark, self.path)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an instance at a new path in the shared scratch folder."""
        return cls(spark, scratch_path(spark, label))

    def _pointer(self, number: int) -> JavaObject:
        return self._root.suffix(f"/_current/{number:010d}.json")

    def _last_number(self) -> int:
        """Return the latest commit number. Numbers have no gaps, so binary search avoids a directory listing."""
        low, high = 0, 1
        while self._files.exists(self._pointer(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high)
                if self._files.exists(self._pointer(middle))
                else (low, middle)
            )
        return low

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._files.exists(self._pointer(1))

    def current(self) -> dict[str, Any]:
        """Return the latest commit's ``number`` and metadata, such as its active ``folders``."""
        number = self._last_number()
        if not number:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        stream = self._files.open(self._pointer(number))
        try:
            return {**json.loads(bytes(stream.readAllBytes())), "number": number}
        finally:
            stream.close()

    def new_subfolder(self) -> str:
        """Return a unique subfolder name that sorts after those of all committed writes."""
        return (
            f"{WRITE_ID_COLUMN}={self._last_number() + 1:010d}-{uuid.uuid4().hex[:12]}"
        )

    def make_current(
        self, folders: Sequence[str], based_on: int | None = None, **metadata: Any
    ) -> None:
        """Commit ``folders`` as the current version. Fail if there is a commit newer than ``based_on``."""
        pointer = self._pointer(
            (self._last_number() if based_on is None else based_on) + 1
        )
        temp_path = self._root.suffix(f"/_current/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps({"folders": list(folders), **metadata}).encode())
        finally:
            stream.close()
        if self._files.exists(pointer) or not self._files.rename(temp_path, pointer):
            raise OSError(
                f"Could not complete the write to {self.path}; is another job writing there?"
            )

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read subfolders with an explicit schema. ``_write`` identifies each row's source subfolder."""
        read_schema = StructType([*schema.fields]).add(WRITE_ID_COLUMN, "string")
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def unused_folders(self) -> list[str]:
        """List paths from superseded or uncommitted writes. They are safe to delete while no job uses this location."""
        active_folders = set(self.current()["folders"]) if self.exists() else set()
        statuses = (
            self._files.globStatus(self._root.suffix(f"/{WRITE_ID_COLUMN}=*")) or []
        )
        all_folders = {status.getPath().getName() for status in statuses}
        return [f"{self.path}/{name}" for name in sorted(all_folders - active_folders)]


class Dataset(Folder):
    """A table that is fully overwritten on each run."""

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> DataFrame:
        """Overwrite the dataset with ``rows`` and return a DataFrame that reads the written files."""
        folder = self.new_subfolder()
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        self.make_current([folder], schema=rows.schema.jsonValue(), **metadata)
        return self.scan([folder], rows.schema).select(*map(named, rows.columns))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version, using its stored schema unless ``schema`` is given."""
        commit = self.current()
        schema = schema or StructType.fromJson(commit["schema"])
        return self.scan(commit["folders"], schema).select(*map(named, schema.names))
