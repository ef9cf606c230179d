"""Incremental updates scan only a fraction of the stored data, and large inputs are not rescanned repeatedly."""

import pytest

from recordferry.operators.frames import create_local_dataframe
from recordferry.plans.dictionary import publishing
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.records.feed import exclude_deletes
from recordferry.plans.records.layouts import (
    destinations,
    layout_columns,
    layout_tables,
)
from recordferry.plans.records.mapping import raw_rows, route_records
from recordferry.sources import datasets
from recordferry.streaming.records import StreamedTables
from tests.support import (
    assert_rows,
    make_change_row,
    make_dictionary_row,
    make_input_tables,
    table,
)

STORED_ROW_COUNT = 80_000


def count_scanned_rows(df):
    """Run the query and return the number of rows its Parquet scans output before downstream filters."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookups_use_data_skipping(spark, store, fixed_plans):
    lines_table = store.table("lines", searchable=["parent"])
    key_exprs = ["string(id % 999) AS partition_key", "string(id) AS row_key"]
    lines_table.apply(
        spark.range(STORED_ROW_COUNT).selectExpr(*key_exprs, "id * 3 AS parent")
    )
    lines_table.apply(spark.range(5000, 5001).selectExpr(*key_exprs, "-1L AS parent"))

    by_keys_df = lines_table.lookup(spark.range(5001, 5002).selectExpr(*key_exprs))
    by_row_key_df = lines_table.find(
        create_local_dataframe(spark, [("5001",)], "row_key string")
    )
    by_property_df = lines_table.find(
        create_local_dataframe(spark, [(15_000,), (15_003,)], "parent bigint")
    )
    for result_df in (by_keys_df, by_row_key_df, by_property_df):
        assert 0 < count_scanned_rows(result_df) < STORED_ROW_COUNT / 3
        assert_rows(result_df, [("6", "5001", 15_003)])
    assert lines_table.lookup(by_keys_df.filter("false")).isEmpty()


def test_replacing_streamed_record_does_not_scan_stored_rows(spark, store, monkeypatch):
    dictionary_df = table(
        spark,
        "data_dictionary",
        [make_dictionary_row("A"), make_dictionary_row("N", "T_REOCCUR")],
    )
    destinations_df = destinations(layout_tables(layout_columns(dictionary_df, 242)))
    streamed_tables = StreamedTables(store)

    def apply_changes(*changes):
        streamed_tables.apply(
            table(spark, "legacy_records", changes),
            lambda changes_df: raw_rows(
                route_records(exclude_deletes(changes_df), destinations_df)
            ),
        )

    apply_changes(make_change_row(1, 1, ("N", "a"), ("N", "b")), make_change_row(2, 2))
    scanned_paths = set()
    original_scan = datasets.Folder.scan
    monkeypatch.setattr(
        datasets.Folder,
        "scan",
        lambda folder, *args: scanned_paths.add(folder.path)
        or original_scan(folder, *args),
    )
    apply_changes(make_change_row(3, 1, ("N", "c")))
    assert scanned_paths == {f"{store.path}/warehouse_progress"}
    assert_rows(
        streamed_tables.rows().select("change_id", "table_name"),
        [(2, "T"), (3, "T"), (3, "T_REOCCUR")],
    )


def test_backfill_reads_dictionary_at_most_twice(spark, store, large_inputs):
    tables = make_input_tables(
        spark,
        data_dictionary=[
            make_dictionary_row(f"C{n}", sequence_number=n) for n in range(20)
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)
    dictionary_df = tables["data_dictionary"]

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables["data_dictionary"] = dictionary_df.mapInArrow(
        count_batch_rows, dictionary_df.schema
    )
    reports = publishing.publish(Release(tables, version=None), store)
    assert ("dw_entities", 20, 20) in reports
    assert 20 <= rows_read.value <= 40


def test_bucket_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    spark.range(50_000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(datasets, "BUCKET_BYTES", 1000)
    (parquet_file,) = (tmp_path / "rows").glob("*.parquet")
    assert (
        datasets.estimate_bucket_count(
            spark.read.parquet(str(parquet_file)).filter("id > 0")
        )
        == parquet_file.stat().st_size // 1000
    )
    assert datasets.estimate_bucket_count(spark.range(1)) == datasets.MIN_BUCKETS
