"""Entry points that run the catalog jobs on a directory of input tables with default settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions import names
from recordferry.functions.type_maps import catalog_contract_type
from recordferry.plans.catalog import analysis, contract
from recordferry.plans.catalog.contract import TABLE
from recordferry.plans.dictionary.vocabulary import DEFAULT_VERSION, snapshot
from recordferry.sources.datasets import Dataset, Folder
from recordferry.sources.inputs import read_table
from recordferry.workspace import save


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_columns")


def catalog_contract(
    spark: SparkSession, data_dir: str, databases: Sequence[str] | None = None
) -> DataFrame:
    """Write the schema contract for the given databases (default: all)."""
    return contract.write_contract(
        _read_catalog(spark, data_dir), Dataset.scratch(spark, "contract"), databases
    )


def catalog_load_rules(
    spark: SparkSession, data_dir: str, databases: Sequence[str] | None = None
) -> DataFrame:
    """Write contracts for validating and loading tables, and return their keys, identity settings, limits and defaults."""
    target = Dataset.scratch(spark, "rules")
    rules_df = contract.write_contract(
        _read_catalog(spark, data_dir), target, databases, contract.load_rules
    )
    return rules_df.drop(
        "data_type", "length", "precision", "scale", "default_value", "required"
    )


def catalog_schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one schema text file per database, and return the exported items."""
    items_df = save(
        contract.render_item_schemas(
            contract.catalog_contract(_read_catalog(spark, data_dir))
        )
    )
    contract.export_schemas(items_df, Folder.scratch(spark, "schemas"))
    return items_df


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables covered by the contract, sorted by name."""
    return (
        contract.table_columns(_read_catalog(spark, data_dir))
        .select(TABLE)
        .distinct()
        .orderBy(TABLE)
    )


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned column metadata of the tables covered by the contract."""
    return contract.table_columns(_read_catalog(spark, data_dir)).drop("temporal_type")


def map_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column's catalog type to its contract type."""
    data_type = catalog_contract_type(F.col("type_name")).alias("data_type")
    return contract.clean_catalog(_read_catalog(spark, data_dir)).select(
        *TABLE, "ordinal_position", "type_name", data_type
    )


def identifier_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each column name to the identifier formats used in generated code."""
    return analysis.identifiers(_read_catalog(spark, data_dir))


def reserved_name_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column name with reserved words escaped, along with its unescaped accessor name."""
    escaped = names.escape_reserved(F.col("column_name"))
    accessor = names.accessor_name(escaped, names.pascal_case(escaped))
    columns_df = contract.clean_catalog(_read_catalog(spark, data_dir))
    return columns_df.select(
        *TABLE,
        "ordinal_position",
        escaped.alias("escaped_name"),
        accessor.alias("accessor_name"),
    )


def catalog_dictionary_drift(
    spark: SparkSession, data_dir: str, database: str = "WAREHOUSE"
) -> DataFrame:
    """Detect schema drift between the deployed warehouse and the data dictionary."""
    dictionary_df = snapshot(
        read_table(spark, data_dir, "data_dictionary"), DEFAULT_VERSION
    )
    return analysis.detect_schema_drift(
        _read_catalog(spark, data_dir), database, dictionary_df
    )


def catalog_hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dependency order for loading each database's tables."""
    return analysis.load_levels(_read_catalog(spark, data_dir))
