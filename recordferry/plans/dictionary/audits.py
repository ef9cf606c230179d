"""Checks to run on a dictionary version before publishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions.keys import ROW_KEY
from recordferry.functions.names import HISTORY_SUFFIX
from recordferry.operators.frames import union_all
from recordferry.operators.similarity import similar_pairs, cluster_by_similarity
from recordferry.operators.skew import join_lookup, salted_join
from recordferry.plans.dictionary import entities
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.dictionary.lookups import (
    HISTORY_JOIN_KEYS,
    history_lookup_rows,
    with_history_lookup_keys,
)
from recordferry.plans.dictionary.vocabulary import COLUMN, is_data_column
from recordferry.workspace import save

NEAR_DUPLICATE_THRESHOLD = 0.7

CANDIDATE_BUILDERS = {
    "sources": entities.source_candidates,
    "stage_entities": entities.stage_candidates,
    "stage_single_table": entities.single_table_candidates,
    "dw_sources": entities.warehouse_source_candidates,
}


def _count_warehouse_candidates(release: Release) -> DataFrame:
    """Count the ``candidates`` for each distinct warehouse column: history tables times program types.

    The cross product is counted without being materialized. Rows that differ only in how they represent a
    missing record type count as one column, with the history tables of all those representations.
    """
    df = with_history_lookup_keys(entities.warehouse_columns(release)).withColumn(
        "history_table_name", F.lit("")
    )
    group_keys = [
        *entities.warehouse_properties(release),
        "version_number",
        "history_file",
    ]
    columns = df.groupBy(*group_keys, F.size("program_types").alias("types")).agg(
        F.sort_array(F.collect_set("history_type")).alias("spellings")
    )
    join_keys = [name for name in HISTORY_JOIN_KEYS if name != "history_type"] + [
        "spellings"
    ]
    exploded_keys = (
        columns.select(join_keys)
        .dropna()
        .distinct()
        .withColumn("history_type", F.explode("spellings"))
    )
    history_tables = (
        history_lookup_rows(release.rows())
        .select(*HISTORY_JOIN_KEYS, "table_name")
        .distinct()
    )
    matches = (
        exploded_keys.join(history_tables, HISTORY_JOIN_KEYS, "left")
        .select(*join_keys, "table_name")
        .distinct()
    )
    joined = join_lookup(
        columns,
        matches.groupBy(join_keys).count(),
        join_keys,
        "left",
        spread_by=[ROW_KEY],
    )
    return joined.withColumn(
        "candidates", F.coalesce("count", F.lit(1)) * F.col("types")
    )


def key_collisions(release: Release) -> DataFrame:
    """Return row keys shared by multiple distinct candidates. Publishing keeps only one candidate per key."""
    candidates = {
        name: build(release).distinct().withColumn("candidates", F.lit(1))
        for name, build in CANDIDATE_BUILDERS.items()
    }
    candidates["dw_entities"] = _count_warehouse_candidates(release)
    all_candidates = union_all(
        df.select(F.lit(name).alias("store_table"), ROW_KEY, "candidates")
        for name, df in candidates.items()
    )
    key_counts = all_candidates.groupBy("store_table", ROW_KEY).agg(
        F.sum("candidates").alias("candidate_count")
    )
    return key_counts.filter("candidate_count > 1")


def history_gaps(df: DataFrame) -> DataFrame:
    """Return history-tracked columns that are missing from the history file or have no match of the same type."""
    typed = df.withColumn(
        "type",
        F.struct(F.lower("sql_type").alias("name"), "column_length", "decimal_places"),
    )
    history_types = (
        history_lookup_rows(typed)
        .groupBy(HISTORY_JOIN_KEYS)
        .agg(F.collect_set("type").alias("types"))
    )
    tracked_columns = with_history_lookup_keys(
        typed.filter(F.col("has_history_group") == "Y")
    )
    problem = F.when(F.col("types").isNull(), "no_counterpart").when(
        ~F.array_contains("types", F.col("type")), "type_differs"
    )
    joined = join_lookup(
        tracked_columns,
        history_types,
        HISTORY_JOIN_KEYS,
        "left",
        spread_by=["table_name"],
    )
    return (
        joined.select(*COLUMN, problem.alias("problem"))
        .dropna(subset="problem")
        .distinct()
    )


def rule_usage(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the columns and files that use each rule code, including unknown, inactive and unused codes."""
    references = (
        df.select(F.col("translation_rule").alias("rule_code"), *COLUMN)
        .dropna(subset="rule_code")
        .distinct()
    )
    counts_by_file = references.groupBy("rule_code", "file_source").count()
    usage = counts_by_file.groupBy("rule_code").agg(
        F.sum("count").alias("column_count"), F.count("*").alias("file_count")
    )
    known_rules = rules.select(
        F.col("conversion_rule").alias("rule_code"),
        F.when(F.col("is_active"), "active").otherwise("inactive").alias("status"),
        "function_name",
    )
    return known_rules.join(usage, "rule_code", "full").fillna(
        {"status": "unknown", "column_count": 0, "file_count": 0}
    )


def _file_fields(df: DataFrame) -> DataFrame:
    fields = df.filter(
        is_data_column(F.col("legacy_column_name"))
        & ~F.col("file_source").endswith(HISTORY_SUFFIX)
    )
    return fields.select(
        F.col("file_source").alias("item"), F.col("legacy_column_name").alias("token")
    )


def similar_files(
    df: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all pairs of files with near-identical sets of field names, which could share a mapping."""
    return similar_pairs(_file_fields(df), threshold).toDF(
        "file_a", "file_b", "shared_fields", "similarity"
    )


def cluster_similar_files(
    df: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate files, returning each file with its cluster's label (minimum file name) and size."""
    clusters = save(cluster_by_similarity(_file_fields(df), threshold))
    cluster_sizes = clusters.groupBy("family").agg(F.count("*").alias("family_size"))
    joined = salted_join(clusters, cluster_sizes, ["family"], "inner", ["item"])
    return joined.select(F.col("item").alias("file_source"), "family", "family_size")
