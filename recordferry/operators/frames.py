"""Helpers for creating, combining and estimating the size of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Class names in Spark's query plans for a data source leaf node and a file-based relation.
FILE_LEAF = "LogicalRelation"
FILES = "HadoopFsRelation"
# Approximate in-memory size of a key. Sorted keys compress so well that file size is a poor estimate.
KEY_BYTES = 128


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame as a local relation, so the planner knows its size and no Python worker is started."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a large stage: the greater of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which starts from file sizes, ignores filters and multiplies across joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the size of the DataFrame's largest file-based source, or 0 if it has none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [
        leaf.relation()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == FILE_LEAF
    ]
    return max(
        (
            relation.sizeInBytes()
            for relation in relations
            if relation.getClass().getSimpleName() == FILES
        ),
        default=0,
    )


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Return whether the estimated in-memory size of ``key_count`` keys is within the broadcast threshold."""
    return key_count * KEY_BYTES <= get_broadcast_threshold(spark)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame automatically."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)
