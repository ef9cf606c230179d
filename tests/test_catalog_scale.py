"""Verify that the catalog columns table is never broadcast, regardless of its size on disk."""

from recordferry.plans.catalog import analysis
from tests.support import assert_rows, get_physical_plan, table


def test_load_levels_avoids_broadcast_joins(spark, monkeypatch):
    plans, original_save = [], analysis.save
    monkeypatch.setattr(
        analysis,
        "save",
        lambda df: plans.append(get_physical_plan(df)) or original_save(df),
    )
    common_fields = {
        "database_name": "D",
        "schema_name": "S",
        "temporal_type": "NON_TEMPORAL_TABLE",
    }
    columns = [
        ("A", "AID", "int identity"),
        ("B", "AID", "int"),
        ("B", "BID", "int identity"),
        ("C", "BID", "int"),
    ]
    rows = [
        common_fields | dict(zip(("table_name", "column_name", "type_name"), column))
        for column in columns
    ]
    levels_df = analysis.load_levels(table(spark, "catalog_columns", rows))
    assert "Broadcast" not in "".join([*plans, get_physical_plan(levels_df)])
    assert_rows(
        levels_df.drop("database_name", "schema_name"),
        [("A", 0, 0), ("B", 1, 1), ("C", 1, 2)],
    )
