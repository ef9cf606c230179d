"""Read tables from the input folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from recordferry.sources import schemas

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


class InputFolder(Tables):
    """A lazy mapping of a folder's table names to DataFrames. Jobs accept any mapping in its place."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.SCHEMAS_BY_TABLE)

    def __len__(self) -> int:
        return len(schemas.SCHEMAS_BY_TABLE)
