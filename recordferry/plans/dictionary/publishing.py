"""Publish, query and delete dictionary versions in the keyed store.

Every step is an idempotent write to one table, and the version index is rebuilt last from the stored
data. An interrupted run can therefore be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions.keys import (
    KEYS,
    PARTITION_KEY,
    ROW_KEY,
    SEPARATOR,
    key_version,
)
from recordferry.functions.names import HISTORY_SUFFIX
from recordferry.operators.frames import union_all
from recordferry.plans.dictionary import entities
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.dictionary.vocabulary import DEFAULT_ENVIRONMENT
from recordferry.sources.keyed import KeyedStore, LoadReport
from recordferry.workspace import run_concurrently

log = logging.getLogger(__name__)

TABLE_BUILDERS = {
    "sources": entities.sources,
    "stage_entities": entities.stage_entities,
    "stage_single_table": entities.single_table_entities,
    "dw_entities": entities.warehouse_entities,
    "dw_sources": entities.warehouse_sources,
}
# Versioned tables have row keys prefixed with the version. A standard release also includes sources.
VERSIONED_TABLES = ("stage_entities", "dw_entities", "dw_sources")
RELEASE_TABLES = ("sources", *VERSIONED_TABLES)
VERSION_INDEX = "versions"
DELETE_MODES = ("exact", "from")


def publish_tables(
    release: Release, store: KeyedStore, table_names: Sequence[str]
) -> list[LoadReport]:
    """Upsert the release into the given ``TABLE_BUILDERS`` tables. They are independent, so they load concurrently."""
    release, rows_read = release.prepared()
    if not rows_read:
        log.warning("The dictionary has no rows of version %s", release.version)
    return run_concurrently(
        store.spark,
        lambda name: store.load(name, TABLE_BUILDERS[name](release), rows_read),
        table_names,
    )


def publish(
    release: Release, store: KeyedStore, table_names: Sequence[str] = RELEASE_TABLES
) -> list[LoadReport]:
    """Publish a release in a single pass, however many versions it covers, and rebuild the version index."""
    reports = publish_tables(release, store, table_names)
    rebuild_version_index(store, release.environment)
    return reports


def publish_rules(
    rules: DataFrame, store: KeyedStore, environment: str = DEFAULT_ENVIRONMENT
) -> LoadReport:
    """Upsert the conversion rules, which are not versioned."""
    return store.load(
        "conversion_rules", entities.rule_entities(rules, environment), rules.count()
    )


def stored_versions(
    store: KeyedStore, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return each ``version_number`` that has stage entities in the store."""
    stage_entities = store["stage_entities"].read(environment)
    return (
        stage_entities.select(key_version(F.col(ROW_KEY)).alias("version_number"))
        .distinct()
        .dropna()
    )


def rebuild_version_index(
    store: KeyedStore, environment: str = DEFAULT_ENVIRONMENT
) -> None:
    """Overwrite the environment's index with the stored versions, so that readers can avoid a scan."""
    versions = stored_versions(store, environment).select(
        F.col("version_number").cast("string").alias(ROW_KEY)
    )
    store[VERSION_INDEX].replace_partition(environment, versions)


def highest_version(
    store: KeyedStore, environment: str = DEFAULT_ENVIRONMENT
) -> int | None:
    """Return the numerically highest indexed version, or None if there is none."""
    return (
        store[VERSION_INDEX]
        .read(environment)
        .agg(F.max(key_version(F.col(ROW_KEY))))
        .first()[0]
    )


def version_index(
    store: KeyedStore, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the full index, with ``is_highest`` marking the environment's highest version."""
    is_max_version = key_version(F.col(ROW_KEY)) == F.lit(
        highest_version(store, environment)
    )
    is_highest = F.coalesce(
        (F.col(PARTITION_KEY) == environment) & is_max_version, F.lit(False)
    )
    return store[VERSION_INDEX].read().withColumn("is_highest", is_highest)


def delete_version(
    store: KeyedStore, version: int, mode: str, environment: str = DEFAULT_ENVIRONMENT
) -> None:
    """Delete only this version (mode ``exact``), or it and all later ones (``from``), and rebuild the index."""
    if mode not in DELETE_MODES:
        raise ValueError(f"The mode must be one of {DELETE_MODES}, not {mode!r}")
    row_version = key_version(F.col(ROW_KEY))
    predicate = row_version == version if mode == "exact" else row_version >= version
    deleted_counts = run_concurrently(
        store.spark,
        lambda name: store[name].delete(environment, predicate),
        VERSIONED_TABLES,
    )
    log.info("Deleted entities: %s", dict(zip(VERSIONED_TABLES, deleted_counts)))
    rebuild_version_index(store, environment)


def entity_counts(
    store: KeyedStore,
    table_names: Sequence[str],
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Count entities by table and version."""

    def read_entity_versions(name: str) -> DataFrame:
        if name != "sources":
            return (
                store[name]
                .read(environment)
                .select(key_version(F.col(ROW_KEY)).alias("version_number"))
            )
        prefix = environment + SEPARATOR
        version = (
            F.substr(PARTITION_KEY, F.lit(len(prefix) + 1))
            .try_cast("int")
            .alias("version_number")
        )
        return (
            store[name]
            .read()
            .filter(F.col(PARTITION_KEY).startswith(prefix))
            .select(version)
            .dropna()
        )

    versions = union_all(
        read_entity_versions(name).withColumn("store_table", F.lit(name))
        for name in table_names
    )
    return versions.groupBy("store_table", "version_number").agg(
        F.count("*").alias("entity_count")
    )


def active_sources(
    store: KeyedStore,
    version: int,
    environment: str = DEFAULT_ENVIRONMENT,
    with_history_files: bool = True,
) -> DataFrame:
    """Return the ``file_source`` and ``rectype`` column of a version's active sources."""
    active = (
        store["sources"]
        .read(f"{environment}{SEPARATOR}{version}")
        .filter("is_active = 1")
    )
    files = active.select(F.col(ROW_KEY).alias("file_source"), "rectype")
    return (
        files
        if with_history_files
        else files.filter(~F.col("file_source").endswith(HISTORY_SUFFIX))
    )


def file_entities(
    store: KeyedStore,
    version: int,
    file_source: str,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Return the keys, table and column of one file's entities in the versioned tables, using row key range scans."""
    columns_by_table = {
        "stage_entities": ("stage_table_name", "stage_column_name"),
        "dw_entities": ("table_name", "column_name"),
        "dw_sources": ("table_name", F.lit(None).cast("string")),
    }
    matches = union_all(
        store[name]
        .read(environment, f"{version}{SEPARATOR}{file_source}")
        .select(F.lit(name), *KEYS, *columns_by_table[name])
        .toDF("store_table", *KEYS, "table_name", "column_name")
        for name in VERSIONED_TABLES
    )
    log.info("Version %d has %d entities for %s", version, matches.count(), file_source)
    return matches
