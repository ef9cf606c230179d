"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import time
import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recordferry.functions.conversions import STANDARD_CONVERSIONS, PythonConversion
from recordferry.plans.records.layouts import layout_columns
from recordferry.plans.workbooks.sheets import SHEET_NAME
from recordferry.sources.datasets import Folder
from recordferry.streaming import messages, orders, records, workbooks
from recordferry.streaming.arrivals import Run, read_table_stream
from tests.support import (
    assert_rows,
    make_change_row,
    make_dictionary_row,
    make_order_line,
    make_message_body,
    order,
    table,
)
from tests.workbook_files import build_workbook

DICTIONARY = [
    make_dictionary_row("A", sql_type="int"),
    make_dictionary_row("N", "T_REOCCUR"),
    make_dictionary_row("A", "U", record_type="U"),
]
CONVERSIONS = {
    **STANDARD_CONVERSIONS,
    "FromHex": PythonConversion(lambda text: str(int(text, 16))),
}


class LandingFolder:
    """A landing folder that serves as the streaming source for one input table."""

    def __init__(self, spark, root, name):
        self.spark = spark
        self.name = name
        self.folder = root / name
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), name)

    def receive(self, *rows):
        pq.write_table(
            table(self.spark, self.name, rows).toArrow(),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def run(tmp_path):
    return Run(tmp_path / "progress")


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Fail a query after it commits to a table but before the micro-batch completes, then restart it."""

    def fail_and_restart(start_query, table_name):
        original_commit = Folder.make_current

        def commit_and_fail(folder, *args, **kwargs):
            original_commit(folder, *args, **kwargs)
            if folder.path.endswith(table_name):
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Folder, "make_current", commit_and_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def test_late_and_duplicate_updates_do_not_overwrite_newer_orders(
    spark, tmp_path, store, run, stop_and_resume
):
    source = LandingFolder(spark, tmp_path, "trade_orders")

    def start_query():
        return orders.upsert_orders(source.stream, store["orders"], run)

    source.receive(
        order(1, 1, 5, comments="newest"), order(2, 1, 5, comments="dropped")
    )
    start_query().awaitTermination()
    source.receive(
        order(1, 1, 4, comments="late"), order(2, 1, 6), order(2, 1, 6), order(1, 2, 1)
    )
    stop_and_resume(start_query, "orders")
    stored_df = store["orders"].read().select("customer_id", "order_id", "comments")
    assert_rows(stored_df, [(1, 1, "newest"), (1, 2, None), (2, 1, None)])


def test_lines_match_late_orders_and_reflect_updates(
    spark, any_size, tmp_path, store, run, stop_and_resume
):
    order_source = LandingFolder(spark, tmp_path, "trade_orders")
    line_source = LandingFolder(spark, tmp_path, "trade_order_lines")

    def start_query():
        return orders.match_order_lines(
            order_source.stream, line_source.stream, store, run
        )

    def read_matches():
        return orders.read_matched_lines(store).select(
            "order_line_id", "order_id", "status", "customer_id"
        )

    line_source.receive(
        make_order_line(1, 10, 5), make_order_line(2, 20, 5), make_order_line(3, 20, 5)
    )
    order_source.receive(order(20, 1, 5))
    start_query().awaitTermination()
    assert_rows(
        read_matches(),
        [(1, 10, "waiting", None), (2, 20, "matched", 1), (3, 20, "matched", 1)],
    )
    line_source.receive(make_order_line(3, 30, 6), make_order_line(2, 10, 4))
    order_source.receive(order(10, 7, 1), order(20, 2, 6), order(20, 3, 4))
    stop_and_resume(start_query, "known_orders")
    assert_rows(
        read_matches(),
        [(1, 10, "matched", 7), (2, 20, "matched", 2), (3, 30, "waiting", None)],
    )


@pytest.fixture
def layouts_and_rules(spark):
    dictionary = [
        make_dictionary_row("A", sql_type="int", translation_rule="FromHex"),
        make_dictionary_row(
            "N", "T_REOCCUR", translation_rule="UpperCase", is_base64=1
        ),
    ]
    rules = [
        {"conversion_rule": name, "function_name": name}
        for name in ("FromHex", "UpperCase")
    ]
    return layout_columns(table(spark, "data_dictionary", dictionary), 242), table(
        spark, "conversion_rules", rules
    )


def test_daily_counts_ignore_duplicates_and_include_late_data(
    spark, tmp_path, store, run, stop_and_resume
):
    source = LandingFolder(spark, tmp_path, "legacy_records")
    year_end_ts = datetime(2024, 12, 31, 23, 59)

    def start_query():
        return records.count_changes(source.stream, store["days"], run)

    source.receive(
        make_change_row(1, 1),
        make_change_row(1, 1),
        make_change_row(2, 1, modify_ts=year_end_ts),
    )
    start_query().awaitTermination()
    source.receive(make_change_row(1, 1), make_change_row(3, 1, source_deleted=True))
    stop_and_resume(start_query, "days")
    counts_df = records.read_daily_counts(store["days"]).select(
        "day", "change_count", "delete_count"
    )
    assert_rows(counts_df, [(date(2024, 1, 1), 2, 1), (year_end_ts.date(), 1, 0)])
    state_df = spark.read.format("statestore").load(str(run.checkpoint))
    assert_rows(state_df.select("key.*"), [(1,), (2,), (3,)])


def test_workbooks_are_ingested_exactly_once(
    spark, tmp_path, store, run, stop_and_resume
):
    folder = tmp_path / "landing"
    folder.mkdir()

    def start_query():
        return workbooks.ingest_workbooks(str(folder), store, run)

    content = build_workbook(
        {SHEET_NAME: {1: ["FILE"], 2: ["A"], 3: ["A"], 4: [None, "x"]}}
    )
    (folder / "v1.xlsx").write_bytes(content)
    # Truncate the workbook to simulate a corrupt file.
    (folder / "v2.xlsx").write_bytes(content[:99])
    start_query().awaitTermination()
    (folder / "v3.xlsx").write_bytes(content)
    os.utime(folder / "v3.xlsx", (0, 0))
    (folder / "other.xlsx").write_bytes(build_workbook({"Other": {}}))
    stop_and_resume(start_query, workbooks.SHEET_ROWS)
    (folder / "empty4.xlsx").touch()
    (folder / "notes5.txt").write_text("plain text")
    start_query().awaitTermination()
    (folder / "_draft6.xlsx").write_bytes(content)
    start_query().awaitTermination()
    expected = [
        (1, "loaded", 3, 1),
        (2, "unreadable", 0, 0),
        (3, "loaded", 3, 1),
        (None, "no_sheet", 0, 0),
    ]
    expected += [(4, "unreadable", 0, 0), (5, "unreadable", 0, 0), (6, "loaded", 3, 1)]
    assert_rows(workbooks.read_ledger(store).drop("path"), expected)
    assert store[workbooks.SHEET_ROWS].read().count() == 9


def test_running_stream_batches_backlog_and_reprocesses_completed_upload(
    tmp_path, store
):
    folder = tmp_path / "landing" / "_incoming"
    content = build_workbook({SHEET_NAME: {1: ["FILE"], 2: ["A"]}})
    folder.mkdir(parents=True)
    for version, size in enumerate([99, None, None]):
        (folder / f".v{version}").write_bytes(content[:size])
    query = workbooks.ingest_workbooks(
        str(folder.parent), store, Run(tmp_path / "progress", "1 second"), 2
    )

    def wait_for_statuses(statuses):
        deadline = time.monotonic() + 180
        while time.monotonic() < deadline and not query.awaitTermination(1):
            entries = (
                workbooks.read_ledger(store).orderBy("path").collect()
                if store[workbooks.LEDGER].exists()
                else []
            )
            if [entry.status for entry in entries] == statuses:
                return
        pytest.fail(f"The ledger never showed {statuses}")

    try:
        wait_for_statuses(["unreadable", "loaded", "loaded"])
        assert store[workbooks.LEDGER].folder.current()["number"] <= 2
        (folder / ".v0").write_bytes(content)
        wait_for_statuses(["loaded"] * 3)
    finally:
        query.stop()
    assert store[workbooks.SHEET_ROWS].read().count() == 3


def test_valid_messages_are_shredded_and_invalid_ones_dead_lettered(
    spark, tmp_path, store, run, stop_and_resume
):
    source = LandingFolder(spark, tmp_path, "stage_messages")
    dictionary_df = table(spark, "data_dictionary", DICTIONARY)

    def start_query():
        return messages.shred_messages(
            source.stream, dictionary_df, 242, store, run, packed_attribute="base64"
        )

    fragments = ["> a&amp;&#10;b ", ">", ' null="true">', ' base64="AQ==">', ">null"]
    valid_body = make_message_body(
        "".join(f'<field name="N"{fragment}</field>' for fragment in fragments)
    )
    # Synthetic invalid messages covering different failure modes.
    errors_by_body = {
        "not xml": "malformed",
        valid_body[:-4]: "malformed",
        '<change record_key="2"/>': "unusable",
        make_message_body(dts_dttmsp="soon"): "unusable",
        make_message_body('<field name="N" base64="?"/>'): "malformed",
    }
    source.receive(
        *[
            {"message_id": i, "body": body}
            for i, body in enumerate([valid_body, *errors_by_body])
        ]
        * 2
    )
    stop_and_resume(start_query, messages.DEAD_LETTERS)
    staged_df = (
        records.StreamedTables(store, records.STAGE)
        .rows("T_REOCCUR")
        .select("occurrence", "cells.N")
    )
    assert_rows(staged_df, enumerate([" a&\nb ", "", None, "\x01", "null"], 1))
    assert_rows(
        store[messages.DEAD_LETTERS].read().select("body", "fault"),
        errors_by_body.items(),
    )
