"""Enrich dictionary rows for publishing, using lookup tables and self-joins.

Every step accepts rows from any number of versions and joins within a version. Each lookup is reduced
to its distinct keys before the join, so duplicates never cause fan-out. When chaining steps, pass the
original input as ``keys_from`` so that hot key detection does not recompute earlier steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.conversions import NO_RULE
from recordferry.functions.names import (
    HISTORY_SUFFIX,
    or_default,
    add_suffix,
    strip_history_suffix,
)
from recordferry.operators.dedupe import window_over
from recordferry.operators.skew import join_lookup
from recordferry.plans.dictionary.vocabulary import NO_RECTYPE, RECTYPE_COLUMN

FILE_VERSION_KEY = ["version_number", "file_source"]
HISTORY_JOIN_KEYS = [
    "version_number",
    "history_file",
    "column_name",
    "occurrence_flag",
    "history_type",
]
# Columns that vary among the rows of a file.
FILE_COLUMN_KEY = ["table_name", "column_name"]


def yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, otherwise ``N``."""
    return F.when(condition, "Y").otherwise("N")


def with_function_name(
    df: DataFrame, rules: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the ``function_name`` of each row's rule, even if inactive, defaulting to ``No Rule``."""
    rule_lookup = rules.select(
        F.col("conversion_rule").alias("translation_rule"), "function_name"
    )
    joined = join_lookup(
        df,
        rule_lookup,
        ["translation_rule"],
        "left",
        spread_by=FILE_COLUMN_KEY,
        keys_from=keys_from,
    )
    return joined.withColumn(
        "function_name", F.coalesce("function_name", F.lit(NO_RULE))
    )


def with_program_type(
    df: DataFrame, overrides: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``java_data_type``: the column's override if it has one, else its declared type, in upper case.

    Overrides can conflict. ``program_types`` lists the distinct resulting types, and the maximum is used.
    """
    join_keys = ["file_source", "column_name"]
    declared_type = F.upper("sql_type")
    override_lookup = overrides.groupBy(join_keys).agg(
        F.collect_set(F.struct(F.upper("data_type").alias("name"))).alias("_choices")
    )
    override_types = F.array_distinct(
        F.transform("_choices.name", lambda name: F.coalesce(name, declared_type))
    )
    joined = join_lookup(
        df,
        override_lookup,
        join_keys,
        "left",
        spread_by=FILE_COLUMN_KEY,
        keys_from=keys_from,
    )
    typed = joined.withColumn(
        "program_types", F.coalesce(override_types, F.array(declared_type))
    ).drop("_choices")
    return typed.withColumn("java_data_type", F.array_max("program_types"))


def _with_history_join_keys(df: DataFrame, history_file: Column) -> DataFrame:
    # This is the only place where null and empty record types are treated as distinct.
    return df.withColumns(
        {
            "history_file": history_file,
            "history_type": F.coalesce("record_type", F.lit("blank")),
        }
    )


def with_history_lookup_keys(df: DataFrame) -> DataFrame:
    """Add the ``HISTORY_JOIN_KEYS`` of each row's history counterpart. Rows without history tracking never match."""
    history_file = add_suffix(F.col("file_source"), HISTORY_SUFFIX)
    return _with_history_join_keys(
        df, F.when(F.col("has_history_group") == "Y", history_file)
    )


def history_lookup_rows(df: DataFrame) -> DataFrame:
    """Return the rows of history tables with their ``HISTORY_JOIN_KEYS``."""
    return _with_history_join_keys(
        df.filter(F.col("is_history_table") == "Y"), F.col("file_source")
    )


def with_history_table(
    df: DataFrame, among: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``history_table_name``: the maximum name of the tables in ``among`` that store the column's history."""
    history_tables = (
        history_lookup_rows(among)
        .groupBy(HISTORY_JOIN_KEYS)
        .agg(F.max("table_name").alias("history_table_name"))
    )
    key_source = with_history_lookup_keys(df if keys_from is None else keys_from)
    salt_columns = ["file_source", "table_name"]
    history_tables = history_tables.withColumn(
        "file_source", strip_history_suffix(F.col("history_file"))
    )
    join_keys = ["file_source", *HISTORY_JOIN_KEYS]
    joined = join_lookup(
        with_history_lookup_keys(df),
        history_tables,
        join_keys,
        "left",
        spread_by=salt_columns,
        keys_from=key_source,
    )
    return joined.drop("history_file", "history_type")


def with_repeating_flag(df: DataFrame) -> DataFrame:
    """Return non-repeating rows, with ``dw_rectype_reoccur`` set to 1 if their record type has repeating columns."""
    join_keys = [*FILE_VERSION_KEY, "record_type"]
    normalized = df.withColumn(
        "record_type", or_default(F.col("record_type"), NO_RECTYPE)
    )
    repeating = (
        normalized.filter("occurrence_flag = 1")
        .select(*join_keys, F.lit(1).alias("dw_rectype_reoccur"))
        .distinct()
    )
    joined = join_lookup(
        normalized.filter("occurrence_flag = 0"),
        repeating,
        join_keys,
        "left",
        spread_by=["table_name"],
    )
    return joined.fillna({"dw_rectype_reoccur": 0})


def with_group_flags(df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
    """Add ``Y``/``N`` flags that describe each row's record type and file.

    ``rectype_reoccur_yn`` and ``is_memory_optimized`` are per raw record type, ``stage_reoccur_yn`` per
    file. They are aggregated and joined back, because a window over the rows would send a large file to one task.
    """
    keyed = df.withColumn("_raw_type", F.struct("record_type"))
    flag_source = (
        keyed
        if keys_from is None
        else keys_from.withColumn("_raw_type", F.struct("record_type"))
    )
    rectype_flags = flag_source.groupBy(*FILE_VERSION_KEY, "_raw_type").agg(
        yes_no(F.bool_or(F.col("table_name").endswith("REOCCUR"))).alias(
            "rectype_reoccur_yn"
        ),
        yes_no(F.bool_or(F.col("is_memory_optimized") == 1)).alias(
            "is_memory_optimized"
        ),
        F.bool_or(F.col("legacy_table_name").endswith("REOCCUR")).alias(
            "stage_reoccur_yn"
        ),
    )
    file_flag = yes_no(
        F.bool_or("stage_reoccur_yn").over(window_over(FILE_VERSION_KEY))
    )
    flags = rectype_flags.withColumn("stage_reoccur_yn", file_flag)
    join_keys = [*FILE_VERSION_KEY, "_raw_type"]
    return join_lookup(
        keyed.drop("is_memory_optimized"), flags, join_keys, spread_by=FILE_COLUMN_KEY
    ).drop("_raw_type")


def registered_rectype_columns(df: DataFrame, stage_tables: DataFrame) -> DataFrame:
    """For each file with non-history tables, return the ``rectype`` columns registered for its stage tables."""
    registered = stage_tables.select(
        F.col("table_name").alias("legacy_table_name"),
        F.explode_outer("rectype_columns").alias("rectype"),
    )
    non_history_files = (
        df.filter(F.col("is_history_table") == "N").select(FILE_VERSION_KEY).distinct()
    )
    file_tables = df.select(*FILE_VERSION_KEY, "legacy_table_name").distinct()
    joined = file_tables.join(
        registered.fillna({"rectype": NO_RECTYPE}).distinct(), "legacy_table_name"
    )
    return (
        joined.select(*FILE_VERSION_KEY, "rectype")
        .distinct()
        .join(non_history_files, FILE_VERSION_KEY, "left_semi")
    )


def history_rectype_columns(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each history file's ``rectype`` column, or ``NO_RECTYPE`` if it has no record type in any version."""
    is_history = F.col("is_history_table") == "Y"
    rectype_rows = dictionary.filter(is_history & F.col("record_type").isNotNull())
    rectypes = rectype_rows.select(
        "file_source", F.lit(RECTYPE_COLUMN).alias("rectype")
    ).distinct()
    files = df.filter(is_history).select(FILE_VERSION_KEY).distinct()
    return (
        files.join(rectypes, "file_source", "left")
        .fillna({"rectype": NO_RECTYPE})
        .select(*FILE_VERSION_KEY, "rectype")
    )


def rectype_columns(
    df: DataFrame, dictionary: DataFrame, stage_tables: DataFrame
) -> DataFrame:
    """Union the record type columns of non-history files (``branch`` N) and history files (``branch`` Y)."""
    non_history = registered_rectype_columns(df, stage_tables).withColumn(
        "branch", F.lit("N")
    )
    return non_history.unionByName(
        history_rectype_columns(df, dictionary).withColumn("branch", F.lit("Y"))
    )
