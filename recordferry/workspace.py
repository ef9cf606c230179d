"""Scratch directories and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_paths: ContextVar[list[str] | None] = ContextVar(
    "written_steps", default=None
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="recordferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and truncate their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame, **options: Any) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as a Parquet table written with ``options``.

    A checkpoint inherits the planner's size estimate, which every join multiplies. Parquet is sized from
    its files and supports column pruning, so prefer this for loops and join results.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.options(**options).parquet(path)
    if (saved_paths := _checkpoint_paths.get()) is not None:
        saved_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``save`` created in the block, so they do not accumulate in a stream."""
    saved_paths: list[str] = []
    token = _checkpoint_paths.set(saved_paths)
    try:
        yield
    finally:
        _checkpoint_paths.reset(token)
        for path in saved_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_metric(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` with ``checkpoint`` or ``save`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently. If one fails, its error is raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
