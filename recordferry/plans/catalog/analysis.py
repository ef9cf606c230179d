"""Catalog analysis: code identifiers, schema drift against the data dictionary, and table load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions import names
from recordferry.operators.compare import ComparisonSide, diff_by_key
from recordferry.operators.graphs import dependency_depths
from recordferry.operators.skew import salted_join
from recordferry.plans.catalog.contract import TABLE, clean_catalog, table_columns
from recordferry.workspace import save


def identifiers(catalog: DataFrame) -> DataFrame:
    """Convert each column name to the identifier formats used in generated code and schemas."""
    name = F.col("column_name")
    return (
        clean_catalog(catalog)
        .withColumn("pascal_name", names.pascal_case(name))
        .select(
            *TABLE,
            "ordinal_position",
            "pascal_name",
            names.lower_first(F.col("pascal_name")).alias("camel_name"),
            names.capitalized(name).alias("capitalized_name"),
            names.escape_reserved(name).alias("escaped_name"),
        )
    )


def detect_schema_drift(
    catalog: DataFrame, database: str, dictionary_df: DataFrame
) -> DataFrame:
    """Compare a database with the data dictionary and return missing, undeclared and type-mismatched columns."""
    declared_df = dictionary_df.withColumn(
        "schema_name", F.coalesce("mfd_schema_name", F.lit(""))
    )
    deployed_df = catalog.filter(F.col("database_name") == database).withColumn(
        "column_name", F.rtrim("column_name")
    )
    return diff_by_key(
        ComparisonSide(
            declared_df, F.lower("sql_type"), "declared_type", only_here="not_deployed"
        ),
        ComparisonSide(
            deployed_df,
            F.lower(F.rtrim("type_name")),
            "deployed_type",
            only_here="not_declared",
        ),
        ["schema_name", "table_name", "column_name"],
        differs="type_differs",
    )


def _tables_by_kind(catalog: DataFrame) -> DataFrame:
    """Return each table's key and non-key column names. Tables of the same ``kind`` are interchangeable as parents."""
    name = F.col("column_name")
    is_key = F.col("type_name").endswith("IDENTITY")
    tables_df = (
        table_columns(catalog)
        .groupBy(TABLE)
        .agg(
            F.sort_array(F.collect_set(F.when(is_key, name))).alias("keys"),
            F.collect_set(F.when(~is_key, name)).alias("others"),
        )
    )
    key_signature = F.to_json(
        F.struct("keys", F.arrays_overlap("keys", "others").alias("names_own_key"))
    )
    return tables_df.withColumns(
        {
            "node": F.to_json(F.struct("schema_name", "table_name")),
            "kind": key_signature,
        }
    )


def load_levels(catalog: DataFrame) -> DataFrame:
    """Return each table's parent count and ``load_level``, which is null for tables in or downstream of a cycle.

    A parent is another table in the same database whose identity column has the same name as a non-identity column
    of this table. Edges run from a table to a parent ``kind`` and then to the tables of that kind, so a key name shared
    by thousands of tables produces thousands of edges rather than millions. Each level spans two such edges.
    Sort-merge joins are hinted because names compress so well that the planner would broadcast an entire large catalog.
    """
    tables_df = save(_tables_by_kind(catalog))
    kinds_df = tables_df.groupBy(
        "database_name", F.col("kind").alias("parent_kind"), "keys"
    ).count()
    parent_keys_df = kinds_df.withColumn("name", F.explode("keys")).drop("keys")
    child_columns_df = tables_df.select(
        "database_name", "node", "kind", F.explode("others").alias("name")
    )
    num_parents = F.col("count") - (F.col("kind") == F.col("parent_kind")).cast("int")
    dependencies_df = save(
        salted_join(
            child_columns_df,
            parent_keys_df.hint("merge"),
            ["database_name", "name"],
            "inner",
            ["node"],
        )
        .select("database_name", "node", "parent_kind", num_parents.alias("parents"))
        .filter("parents > 0")
        .distinct()
    )
    memberships_df = tables_df.filter(F.size("keys") > 0).select(
        "database_name", "kind", "node"
    )
    edges_df = (
        dependencies_df.drop("parents")
        .union(memberships_df)
        .toDF("graph", "child", "parent")
    )
    depths_df = dependency_depths(edges_df).withColumnRenamed("graph", "database_name")
    join_keys = ["database_name", "node"]
    counts_df = dependencies_df.groupBy(join_keys).agg(
        F.sum("parents").cast("int").alias("parent_count")
    )
    level = F.when(F.col("parent_count").isNull(), 0).otherwise(
        (F.col("depth") / 2).cast("int")
    )
    joined_df = tables_df.join(counts_df.hint("merge"), join_keys, "left").join(
        depths_df.hint("merge"), join_keys, "left"
    )
    return joined_df.select(*TABLE, "parent_count", level.alias("load_level")).fillna(
        {"parent_count": 0}
    )
