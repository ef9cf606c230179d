"""Convert a column catalog to a vendor-neutral schema contract, in tabular or text form."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.type_maps import catalog_contract_type
from recordferry.operators.contracts import RUN_TIME_DEFAULTS
from recordferry.operators.dedupe import window_over
from recordferry.operators.ordering import number_rows
from recordferry.operators.skew import join_lookup
from recordferry.sources.datasets import Dataset, Folder
from recordferry.sources.exports import export_documents

TABLE = ["database_name", "schema_name", "table_name"]
ITEM_KEY = ["datastore", "schema_name", "item"]
LAST_POSITION = 2**31 - 1
QUOTED_PATTERN = r"(?s)\AN?'(.*)'\z"


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Trim trailing spaces, uppercase types and defaults, and replace the default ``NONE`` with null."""
    default = F.upper(F.rtrim("column_default"))
    return catalog.withColumns(
        {
            "column_name": F.rtrim("column_name"),
            "type_name": F.upper(F.rtrim("type_name")),
            "column_default": F.when(default != "NONE", default),
            "is_nullable": F.rtrim("is_nullable"),
        }
    )


def table_columns(catalog: DataFrame) -> DataFrame:
    """Return the cleaned columns of base tables, excluding history tables and views (which have no temporal type)."""
    return clean_catalog(catalog.filter(F.col("temporal_type") != "HISTORY_TABLE"))


def catalog_contract(catalog: DataFrame, *further: Column | str) -> DataFrame:
    """Build one contract row per table column, appending any ``further`` columns from the cleaned catalog."""
    return table_columns(catalog).select(
        F.col("database_name").alias("datastore"),
        "schema_name",
        F.col("table_name").alias("item"),
        F.col("ordinal_position").alias("ordinal"),
        F.col("column_name").alias("attribute"),
        catalog_contract_type(F.col("type_name")).alias("data_type"),
        F.col("column_length").alias("length"),
        F.col("column_precision").alias("precision"),
        F.col("column_scale").alias("scale"),
        F.col("column_default").alias("default_value"),
        F.col("is_nullable").eqNullSafe("NO").alias("required"),
        *further,
    )


def _strip_outer_parentheses(text: Column) -> Column:
    """Remove enclosing pairs of parentheses from the text."""
    num_pairs = F.length(text) - F.greatest(
        F.length(F.ltrim(text, F.lit("("))), F.length(F.rtrim(text, F.lit(")")))
    )
    return F.substring(text, num_pairs + 1, F.length(text) - 2 * num_pairs)


def load_rules(catalog: DataFrame) -> DataFrame:
    """Build the contract with table load rules: identity columns as the key, and defaults in their original case."""
    with_defaults_df = catalog.withColumn(
        "written", _strip_outer_parentheses(F.rtrim("column_default"))
    )
    contract_df = catalog_contract(
        with_defaults_df,
        "written",
        F.col("type_name").endswith("IDENTITY").alias("is_identity"),
    )
    default = F.upper("written")
    is_identity = F.col("is_identity")
    max_length = F.coalesce("precision", "length")
    default_kind = (
        F.when(default.isin(*RUN_TIME_DEFAULTS), "run_time")
        .when(default == "NEWID()", "new_id")
        .when(default.startswith("NEXT VALUE FOR"), "sequence")
        .when(~default.isin("", "NONE"), "literal")
    )
    unquoted = F.replace(
        F.regexp_extract("written", QUOTED_PATTERN, 1), F.lit("''"), F.lit("'")
    )
    literal = F.when(F.col("written").rlike(QUOTED_PATTERN), unquoted).otherwise(
        F.col("written")
    )
    running_identity_count = F.count_if(is_identity).over(
        window_over(ITEM_KEY).orderBy("ordinal")
    )
    rules = {
        "default_value": F.when(default_kind.isNotNull(), F.col("written")),
        "key_position": F.when(is_identity, running_identity_count.cast("int")),
        **dict.fromkeys(
            ["identity_seed", "identity_step"], F.when(is_identity, 1).cast("bigint")
        ),
        "max_characters": F.when(
            F.col("data_type").isin("String", "Character") & (max_length > 0),
            max_length,
        ),
        "default_kind": default_kind,
        "default_literal": F.when(default_kind == "literal", literal),
    }
    return contract_df.withColumns(rules).drop("written", "is_identity")


def write_contract(
    catalog: DataFrame,
    target: Dataset,
    databases: Sequence[str] | None = None,
    build_contract: Callable[[DataFrame], DataFrame] = catalog_contract,
) -> DataFrame:
    """Overwrite the stored contracts of the given databases (default: all in the catalog), preserving the rest."""
    selected_df = (
        catalog
        if databases is None
        else catalog.filter(F.col("database_name").isin(list(databases)))
    )
    contract_df = build_contract(selected_df)
    if target.exists():
        datastores_df = selected_df.select(
            F.col("database_name").alias("datastore")
        ).distinct()
        unmatched_df = join_lookup(
            target.read(), datastores_df, ["datastore"], "left_anti", spread_by=["item"]
        )
        contract_df = contract_df.unionByName(
            unmatched_df.filter(~F.col("datastore").isin(list(databases or ())))
        )
    return target.replace(contract_df)


def _attribute_line() -> Column:
    def format_clause(prefix: str, value: Column | str, suffix: str = "") -> Column:
        return F.concat(F.lit(prefix), value, F.lit(suffix))

    return F.concat_ws(
        " ",
        "attribute",
        "data_type",
        format_clause("(", "length", ")"),
        format_clause("PRECISION ", "precision"),
        format_clause("SCALE ", "scale"),
        format_clause("DEFAULT ", F.nullif("default_value", F.lit(""))),
        F.when(F.col("required"), '{"Req": True}'),
    )


def render_item_schemas(contract_df: DataFrame) -> DataFrame:
    """Render each item as schema text, with its ``position`` within its datastore."""
    lines = F.sort_array(
        F.collect_list(F.struct("ordinal", _attribute_line().alias("line")))
    )["line"]
    header = F.format_string('item %s {"Schema": "%s"}', "item", "schema_name")
    rendered_df = contract_df.groupBy(ITEM_KEY).agg(
        F.concat_ws("\n", header, lines, F.lit("end_item")).alias("item_text")
    )
    numbered_df = number_rows(
        rendered_df, ["schema_name", "item"], within=["datastore"]
    )
    return numbered_df.select(*ITEM_KEY, F.col("position").cast("int"), "item_text")


def export_schemas(items_df: DataFrame, target: Folder) -> str:
    """Write the output of ``render_item_schemas`` as one file per datastore, and return the output directory."""
    header_footer = F.array(
        F.struct(
            F.lit(0).alias("position"),
            F.concat(F.lit("BEGIN\ndatastore "), "datastore").alias("text"),
        ),
        F.struct(
            F.lit(LAST_POSITION).alias("position"),
            F.lit("end_datastore\nEND").alias("text"),
        ),
    )
    header_footer_df = (
        items_df.select("datastore")
        .distinct()
        .select("datastore", F.inline(header_footer))
    )
    body_df = items_df.select("datastore", "position", F.col("item_text").alias("text"))
    return export_documents(body_df.unionByName(header_footer_df), "datastore", target)
