"""The record model: the tables, fields and routes of every active source file, read from the keyed store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions import names
from recordferry.functions.keys import ROW_KEY
from recordferry.functions.type_maps import runtime_type
from recordferry.operators.skew import join_lookup
from recordferry.plans.dictionary.lookups import yes_no
from recordferry.plans.dictionary.publishing import active_sources
from recordferry.plans.dictionary.vocabulary import (
    DEFAULT_ENVIRONMENT,
    NO_RECTYPE,
    RECTYPE_COLUMN,
    record_type_tag,
    without_system_columns,
)
from recordferry.sources.datasets import Dataset
from recordferry.sources.keyed import KeyedStore
from recordferry.workspace import run_concurrently

TABLE = ["file_source", "table_name"]
FIELD_KEY = ["file_source", "column_name"]


def _first_use(*columns: str) -> Column:
    """Return a struct of ``columns`` from the group's row with the minimum row key, preserving nulls."""
    return F.min_by(F.struct(*columns), ROW_KEY).alias("first")


def _base_table() -> Column:
    return F.regexp_replace("table_name", rf"{names.CHILD_SUFFIX}\z", "")


@dataclass(frozen=True)
class RecordModel:
    """Views over ``uses``, which has one row per mapping of a field to a warehouse column."""

    uses: DataFrame

    @classmethod
    def from_store(
        cls,
        store: KeyedStore,
        version: int,
        environment: str = DEFAULT_ENVIRONMENT,
        exclude: Sequence[str] = (),
    ) -> RecordModel:
        """Load the model for a published version's active files, except history files and those in ``exclude``."""
        files = active_sources(
            store, version, environment, with_history_files=False
        ).select("file_source")
        files = files.filter(~F.col("file_source").isin(list(exclude)))
        columns = without_system_columns(
            store["dw_entities"].read(environment, str(version)), "record_model"
        )
        derived = {
            "rectype": names.or_default(
                record_type_tag(F.col("record_type")), NO_RECTYPE
            ),
            "occurs": yes_no(F.col("occurrence_flag") == 1),
        }
        return cls(
            join_lookup(
                columns, files, ["file_source"], "left_semi", spread_by=[ROW_KEY]
            ).withColumns(derived)
        )

    def columns(self) -> DataFrame:
        """Return every column with its Java name and declared type."""
        return self.uses.select(
            ROW_KEY,
            *TABLE,
            "rectype",
            "column_name",
            names.pascal_case(F.col("column_name")).alias("java_name"),
            F.col("sql_type").alias("data_type"),
            "column_length",
            "decimal_places",
            "occurs",
        )

    def base_tables(self) -> DataFrame:
        """Return each base table with the record type and history flag of its first row in row key order."""
        base_columns = self.uses.filter(~F.col("table_name").endswith("REOCCUR"))
        first_rows = base_columns.groupBy(TABLE).agg(
            _first_use(ROW_KEY, "rectype", "has_history_group")
        )
        return first_rows.select(*TABLE, "first.*").toDF(
            *TABLE, "first_row_key", "rectype", "has_history"
        )

    def tables(self) -> DataFrame:
        """Return the base tables with their Java names and flags for a child table, tag and record type field."""
        column_name = F.col("column_name")
        file_flags = self.uses.groupBy("file_source").agg(
            yes_no(
                F.bool_or(column_name == names.add_suffix(F.col("file_source"), "_TAG"))
            ).alias("has_tag_column"),
            yes_no(F.bool_or(column_name == RECTYPE_COLUMN)).alias(
                "has_rectype_as_field"
            ),
        )
        parents = (
            self.uses.filter(F.col("table_name").endswith(names.CHILD_SUFFIX))
            .select(
                "file_source",
                _base_table().alias("table_name"),
                F.lit(True).alias("is_parent"),
            )
            .distinct()
        )
        tables = self.base_tables().join(parents, TABLE, "left")
        java_name = names.pascal_case(F.col("table_name"))
        return join_lookup(
            tables, file_flags, ["file_source"], spread_by=["table_name"]
        ).select(
            *TABLE,
            java_name.alias("java_name"),
            names.lower_first(java_name).alias("model_name"),
            "rectype",
            "has_history",
            yes_no(F.col("is_parent")).alias("has_reoccurs"),
            "has_tag_column",
            "has_rectype_as_field",
        )

    def _fields(self) -> DataFrame:
        aggregated = self.uses.groupBy(FIELD_KEY).agg(
            _first_use("java_data_type", "column_length", "decimal_places"),
            F.max("occurs").alias("occurs"),
            F.bool_or(F.col("sql_type") == "VARCHAR").alias("is_text_somewhere"),
        )
        first_type = F.col("first.java_data_type")
        needs_widening = first_type.isin("DATE", "TIME", "CHAR") & F.col(
            "is_text_somewhere"
        )
        return aggregated.select(
            *FIELD_KEY,
            names.pascal_case(F.col("column_name")).alias("java_name"),
            first_type.alias("data_type"),
            "first.column_length",
            "first.decimal_places",
            "occurs",
            F.when(needs_widening, "VARCHAR")
            .otherwise(first_type)
            .alias("widened_type"),
        )

    def fields(self) -> DataFrame:
        """Return each file's distinct fields, typed by their first mapping and repeating if any mapping repeats."""
        return self._fields().drop("widened_type")

    def widened_types(self) -> DataFrame:
        """Return each field's first type, widening DATE, TIME or CHAR to VARCHAR if any of its mappings is VARCHAR."""
        return self._fields().select(
            *FIELD_KEY, F.col("data_type").alias("first_type"), "widened_type"
        )

    def accessors(self) -> DataFrame:
        """Return each field's accessor name and runtime type, and whether the accessor takes an index."""
        return self.fields().select(
            *FIELD_KEY,
            names.accessor_name(F.col("column_name"), F.col("java_name")).alias(
                "accessor_name"
            ),
            runtime_type(
                F.col("data_type"), F.col("column_length"), F.col("decimal_places")
            ).alias("runtime_type"),
            (F.col("occurs") == "Y").alias("is_indexed"),
        )

    def routes(self) -> DataFrame:
        """Return the target table (base, child or history) for each routing tag and column."""
        base_tables = self.base_tables().select(
            "file_source", F.col("table_name").alias("base_table"), "has_history"
        )
        mappings = self.uses.withColumn("base_table", _base_table())
        history_flags = F.when(
            F.col("has_history") == "Y", F.lit([False, True])
        ).otherwise(F.lit([False]))
        joined = join_lookup(
            mappings, base_tables, ["file_source", "base_table"], spread_by=[ROW_KEY]
        )
        table_name = F.col("table_name")
        is_history = F.col("is_history")
        routes = joined.withColumn("is_history", F.explode(history_flags)).select(
            "file_source",
            names.routing_tag(record_type_tag(F.col("rectype")), is_history).alias(
                "routing_tag"
            ),
            "column_name",
            F.when(is_history, names.history_twin(table_name))
            .otherwise(table_name)
            .alias("table_name"),
            table_name.endswith(names.CHILD_SUFFIX).alias("is_child"),
        )
        return routes.distinct()

    def write(self, path: str) -> dict[str, DataFrame]:
        """Write the model as four datasets under ``path`` and return the DataFrames read back from them."""
        spark = self.uses.sparkSession
        builders = {
            "columns": self.columns,
            "tables": self.tables,
            "fields": self.fields,
            "routes": self.routes,
        }
        saved_dfs = run_concurrently(
            spark,
            lambda name: Dataset(spark, f"{path}/{name}").replace(builders[name]()),
            builders,
        )
        return dict(zip(builders, saved_dfs))
