"""Dictionary jobs, each run on a folder of input tables with its default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.keys import KEYS, ROW_KEY
from recordferry.operators import dedupe
from recordferry.operators.frames import union_all
from recordferry.operators.sketches import range_boundaries
from recordferry.plans.dictionary import (
    audits,
    entities,
    evolution,
    publishing,
    type_suggestions,
)
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.dictionary.model import RecordModel
from recordferry.plans.dictionary.publishing import (
    RELEASE_TABLES,
    VERSION_INDEX,
    VERSIONED_TABLES,
)
from recordferry.plans.dictionary.vocabulary import (
    COLUMN,
    DEFAULT_VERSION,
    LEGACY_SOURCE,
    snapshot,
)
from recordferry.sources.datasets import Dataset, Folder
from recordferry.sources.inputs import InputFolder, read_table
from recordferry.sources.keyed import KeyedStore
from recordferry.workspace import scratch_path, run_concurrently


def dictionary_rows(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Read the data dictionary, optionally filtered to one version."""
    return snapshot(read_table(spark, data_dir, "data_dictionary"), version)


def create_published_store(
    spark: SparkSession, data_dir: str, version: int | None, *names: str
) -> KeyedStore:
    """Publish the named tables to a new scratch store, for one version or for all if ``version`` is None."""
    store = KeyedStore.scratch(spark)
    publishing.publish_tables(
        Release(InputFolder(spark, data_dir), version), store, names
    )
    return store


def create_published_model(
    spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
) -> RecordModel:
    """Publish a version to a new scratch store and load its record model from that store."""
    return RecordModel.from_store(
        create_published_store(spark, data_dir, version, "sources", "dw_entities"),
        version,
    )


def _publish_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return create_published_store(spark, data_dir, DEFAULT_VERSION, name)[name].read()


def publish_dictionary_version(
    spark: SparkSession,
    data_dir: str,
    versions: tuple[int, ...] = (99, DEFAULT_VERSION, DEFAULT_VERSION),
) -> DataFrame:
    """Publish versions in order and return entity counts per table. The default publishes one version twice."""
    store = KeyedStore.scratch(spark)
    for version in versions:
        publishing.publish(Release(InputFolder(spark, data_dir), version), store)
    counts = publishing.entity_counts(store, [*RELEASE_TABLES, VERSION_INDEX])
    return counts.withColumn(
        "highest_version", F.lit(publishing.highest_version(store)).cast("int")
    )


def backfill_dictionary_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all versions into a new store in one pass and list each entity with one representative property."""
    store = KeyedStore.scratch(spark)
    publishing.publish(Release(InputFolder(spark, data_dir), version=None), store)
    detail_columns = ("rectype", "sequence_number", "history_table_name", "table_name")
    return union_all(
        store[name]
        .read()
        .select(
            F.lit(name).alias("store_table"),
            *KEYS,
            F.col(detail_column).alias("detail"),
        )
        for name, detail_column in zip(RELEASE_TABLES, detail_columns, strict=True)
    )


def publish_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source file with its record type discriminator column."""
    return _publish_and_read(spark, data_dir, "sources")


def publish_stage_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct stage columns."""
    return _publish_and_read(spark, data_dir, "stage_entities")


def publish_stage_single_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stage columns as one table per record type."""
    return _publish_and_read(spark, data_dir, "stage_single_table")


def publish_dw_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mapping from stage columns to warehouse columns."""
    return _publish_and_read(spark, data_dir, "dw_entities")


def publish_dw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the target warehouse table for each file and record type value."""
    return _publish_and_read(spark, data_dir, "dw_sources")


def publish_conversion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conversion rules."""
    store = KeyedStore.scratch(spark)
    report = publishing.publish_rules(
        read_table(spark, data_dir, "conversion_rules"), store
    )
    return store[report.store_table].read()


def entity_delete_versions(
    spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
) -> DataFrame:
    """Delete a version from a fully populated store in each delete mode and count the remaining entities."""
    full_store = create_published_store(spark, data_dir, None, *VERSIONED_TABLES)
    stores = {
        "exact": full_store,
        "from": full_store.copy_to(KeyedStore.scratch(spark), VERSIONED_TABLES),
    }

    def delete_and_count(mode: str) -> DataFrame:
        store = stores[mode]
        publishing.delete_version(store, version, mode)
        counts = publishing.entity_counts(store, [*VERSIONED_TABLES, VERSION_INDEX])
        return counts.select(F.lit(mode).alias("mode"), "*")

    return union_all(run_concurrently(spark, delete_and_count, stores))


def entity_prefix_scan(
    spark: SparkSession,
    data_dir: str,
    version: int = DEFAULT_VERSION,
    file: str = "WAYBILL",
) -> DataFrame:
    """Publish all versions, then read the entities for one file and version with a row key range scan."""
    return publishing.file_entities(
        create_published_store(spark, data_dir, None, *VERSIONED_TABLES), version, file
    )


def preview_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two non-history sources and the first history source in the current snapshot."""
    return entities.preview_sources(InputFolder(spark, data_dir), ordinary=2, history=1)


def record_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full record model and return row counts per file and model part."""
    parts = create_published_model(spark, data_dir).write(scratch_path(spark, "model"))
    df = union_all(
        part.select("file_source", F.lit(name).alias("model_part"))
        for name, part in parts.items()
    )
    return df.groupBy("file_source", "model_part").agg(F.count("*").alias("row_count"))


def record_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's columns."""
    return Dataset.scratch(spark, "columns").replace(
        create_published_model(spark, data_dir).columns()
    )


def record_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's base tables."""
    return Dataset.scratch(spark, "tables").replace(
        create_published_model(spark, data_dir).tables()
    )


def record_model_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's distinct fields."""
    return Dataset.scratch(spark, "fields").replace(
        create_published_model(spark, data_dir).fields()
    )


def field_routing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from routing tag and column to target table."""
    return Dataset.scratch(spark, "routes").replace(
        create_published_model(spark, data_dir).routes()
    )


def widen_conflicting_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's field types before and after widening conflicting types to text."""
    return create_published_model(spark, data_dir).widened_types()


def map_runtime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's field accessors with their runtime types."""
    return create_published_model(spark, data_dir).accessors()


def append_missing(
    spark: SparkSession, data_dir: str, newer: int = 243, older: int = DEFAULT_VERSION
) -> DataFrame:
    """Return the newer version's columns plus those that exist only in the older version."""
    columns = dictionary_rows(spark, data_dir).select(
        *COLUMN, "version_number", "sql_type", "sequence_number"
    )
    return dedupe.append_missing(
        snapshot(columns, newer), snapshot(columns, older), COLUMN
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row keys shared by distinct candidates, of which publishing would keep only one."""
    return audits.key_collisions(Release(InputFolder(spark, data_dir)))


def history_twin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose history cannot be stored as declared."""
    return audits.history_gaps(dictionary_rows(spark, data_dir, DEFAULT_VERSION))


def conversion_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage of each conversion rule."""
    rules = read_table(spark, data_dir, "conversion_rules")
    return audits.rule_usage(dictionary_rows(spark, data_dir, DEFAULT_VERSION), rules)


def similar_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files with nearly identical fields."""
    return audits.similar_files(dictionary_rows(spark, data_dir, DEFAULT_VERSION))


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files with near-duplicate layouts, which are best migrated together."""
    return audits.cluster_similar_files(
        dictionary_rows(spark, data_dir, DEFAULT_VERSION)
    )


def dictionary_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema changes introduced by each version."""
    return evolution.version_differences(dictionary_rows(spark, data_dir))


def dictionary_column_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version ranges in which each column definition was valid."""
    return evolution.column_lifetimes(dictionary_rows(spark, data_dir))


def approx_row_key_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Estimate row key boundaries that split the warehouse entities' single partition into even ranges."""
    release = Release(InputFolder(spark, data_dir), version=None)
    return range_boundaries(
        release.rows(LEGACY_SOURCE).select(entities.warehouse_keys(release)),
        ROW_KEY,
        ranges,
    )


def suggest_column_types(
    spark: SparkSession,
    data_dir: str,
    learn_from: int = DEFAULT_VERSION,
    version: int = 260,
) -> DataFrame:
    """Train and save a type model on one version, then suggest types for the columns added since."""
    dictionary = dictionary_rows(spark, data_dir)
    trained_model = type_suggestions.train(
        type_suggestions.typed_columns(dictionary, learn_from)
    )
    model = Dataset.scratch(spark, "type-model").replace(trained_model)
    new_columns = type_suggestions.added_columns(dictionary, version, since=learn_from)
    return type_suggestions.suggest(new_columns, model).drop("stage_type")
