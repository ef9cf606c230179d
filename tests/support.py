"""Test data builders and result comparison helpers. All generated rows are synthetic."""

import inspect
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from recordferry.operators.frames import create_local_dataframe
from recordferry.sources import schemas
from recordferry.sql_checks import get_sql_path, load_query_sql


def table(spark, name, rows=()):
    """Build a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name])
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_input_tables(spark, **rows):
    """Build all input tables, keyed by name. Unspecified tables are empty."""
    return {
        name: table(spark, name, rows.get(name, ()))
        for name in schemas.SCHEMAS_BY_TABLE
    }


def make_dictionary_row(name, table_name="T", **overrides):
    """Build a data dictionary row for the named column."""
    return {
        "version_number": 242,
        "source_environment": "LEGACY",
        "file_source": "F",
        "legacy_table_name": table_name,
        "legacy_column_name": name,
        "table_name": table_name,
        "column_name": name,
        "sequence_number": 1,
        "sql_type": "varchar",
        "occurrence_flag": int(table_name.endswith("_REOCCUR")),
        "has_history_group": "N",
        "is_history_table": "N",
        **overrides,
    }


def make_change_row(change_id, record_key, *field_pairs, **overrides):
    """Build a change feed row. Each field pair is a (name, value) tuple or None."""
    return {
        "change_id": change_id,
        "file_source": "F",
        "record_key": Decimal(record_key),
        "is_history": False,
        "modification_count": 1,
        "source_deleted": False,
        "modify_ts": datetime(2024, 1, 1),
        "field_pairs": [
            pair and {"name": pair[0], "value": pair[1]} for pair in field_pairs
        ],
        **overrides,
    }


def make_message_body(content="", **overrides):
    """Build the XML body of a queued change message."""
    flags = {"is_history": "false", "source_deleted": "false"}
    header = {
        "file_source": "F",
        "record_key": 7,
        "modification_count": 1,
        "modify_ts": datetime(2024, 1, 1),
        **flags,
    }
    attributes = " ".join(
        f'{name}="{value}"' for name, value in (header | overrides).items()
    )
    return f"<change {attributes}>{content}</change>"


def order(order_id, customer_id, day, **overrides):
    """Build an order row last edited on the given day of January 2024."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "last_edited_when": datetime(2024, 1, day),
        **overrides,
    }


def make_order_line(line_id, order_id, day, **overrides):
    """Build an order line row last edited on the given day of January 2024."""
    return {
        "order_line_id": line_id,
        "order_id": order_id,
        "last_edited_when": datetime(2024, 1, day),
        **overrides,
    }


def _hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list to a multiset of rows for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(_hashable, rows))


def assert_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (unexpected, missing) == ([], [])


def get_physical_plan(rows):
    """Return the DataFrame's formatted physical plan."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(rows):
    """Return the names of all columns shuffled in the physical plan."""
    return set(
        re.findall(
            r"(\w+)#",
            "".join(re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(rows))),
        )
    )


def count_shuffled_rows(rows):
    """Run the query and return the total shuffle records written, including by subqueries."""

    def seq_to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def count_shuffle_records(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return count_shuffle_records(
                node.plan() if name.endswith("QueryStageExec") else node.executedPlan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            map(
                count_shuffle_records,
                seq_to_list(node.children()) + seq_to_list(node.subqueries()),
            )
        )

    rows.toArrow()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def find_queries_with_sql(*modules):
    """Return the query functions defined in these modules that have a reference SQL file."""
    functions = [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
    ]
    module_names = {module.__name__ for module in modules}
    return [
        function
        for function in functions
        if function.__module__ in module_names and get_sql_path(function).exists()
    ]


def assert_query_matches_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        for name in (*schemas.SCHEMAS_BY_TABLE, "nation", "supplier", "customer"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        expected = connection.sql(load_query_sql(query)).to_arrow_table()
    actual = query(spark, str(data_dir))
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows(actual, expected)
