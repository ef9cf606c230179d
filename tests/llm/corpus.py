"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from recordferry.operators.frames import create_local_dataframe
from recordferry.sql_checks import load_query_sql
from tests.support import assert_rows

SYLLABLES = "ka lo mi ne su ta ré ßo 語 vi".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "text_key",
    "label",
    "size",
    "rank",
    "bucket",
    "row",
    "key",
    "position",
    "first",
    "_salt",
    "a.b`c",
]


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def read_sample_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        for table_name in (
            "documents",
            "embeddings",
            "pages",
            "conversations",
            "benchmark",
            "labels",
        ):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{Path(data_dir) / table_name}.parquet'"
            )
        expected = connection.sql(load_query_sql(query)).to_arrow_table()
    actual = query(spark, str(data_dir))
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows(actual, expected)
