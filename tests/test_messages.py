"""Tests for parsing XML change messages. All bodies are synthetic, and many are deliberately invalid."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from recordferry.plans.records import queries
from recordferry.sources.messages import parse_messages
from tests.support import assert_rows, make_message_body, table


def parse_message_bodies(spark, bodies, **options):
    rows = [
        {"message_id": message_id, "body": body}
        for message_id, body in enumerate(bodies)
    ]
    return parse_messages(table(spark, "stage_messages", rows), **options)


def test_parsed_change_matches_feed_schema(spark):
    body = make_message_body(
        record_key=f" +0{'9' * 30} ",
        create_ts="2024-02-29 01:02:03.1234567",
        dts_dttmsp=" ",
        modify_id="",
    )
    changes_df = parse_message_bodies(
        spark, [f"<?xml version='1.0' encoding='UTF-16'?>\n<!-- sent -->{body}\n"]
    ).drop("fault", "body")
    assert changes_df.dtypes == table(spark, "legacy_records").dtypes
    timestamps = datetime(2024, 2, 29, 1, 2, 3, 123456), datetime(2024, 1, 1)
    assert_rows(
        changes_df,
        [(0, "F", Decimal("9" * 30), None, False, 1, False, None, *timestamps, "", [])],
    )


def test_extracts_full_text_of_top_level_fields(spark):
    expected_by_xml = {
        '<field name="A"> a&amp;&#10;é </field>': ("A", " a&\né "),
        "<field name='A'/>": ("A", ""),
        '<field name="A" null="true">ignored</field>': ("A", None),
        '<field name="A" null="TRUE" base64="AQ==">kept</field>': ("A", "kept"),
        '<field name="B">x<![CDATA[<&>]]><!-- no --><b>y</b>z</field>': ("B", "x<&>yz"),
        "<field>nameless</field>": (None, "nameless"),
    }
    ignored_xml = '<note><field name="C">nested</field></note><Field name="C"/><x:field name="C"/>'
    changes_df = parse_message_bodies(
        spark,
        [
            make_message_body(
                ignored_xml + "\n".join(expected_by_xml), xmlns="urn:example"
            )
        ],
    )
    assert_rows(
        changes_df.select("fault", "field_pairs"),
        [(None, list(expected_by_xml.values()))],
    )


def test_invalid_messages_retain_body_and_report_fault(spark):
    valid_body = make_message_body()
    malformed = [
        None,
        "",
        "not xml",
        valid_body[:-4],
        valid_body * 2,
        make_message_body("a & b"),
        make_message_body("\x01"),
        f"<!DOCTYPE x>{valid_body}",
    ]
    unusable = [
        valid_body.replace("change", "Change"),
        "<change/>",
        make_message_body(is_history="True"),
        make_message_body(record_key="1" * 31),
        make_message_body(record_key="1.5"),
        make_message_body(modification_count=" "),
        make_message_body(dts_dttmsp="soon"),
        make_message_body(create_ts="2024-02-30 00:00:00"),
    ]
    expected = [("malformed", body) for body in malformed] + [
        ("unusable", body) for body in unusable
    ]
    assert_rows(
        parse_message_bodies(spark, [valid_body, *malformed, *unusable]).select(
            "fault", "body"
        ),
        [(None, None), *expected],
    )


def test_parsed_queue_has_one_row_per_message_and_matches_dom_parser(spark, data_dir):
    def count_fields(body):
        try:
            document = minidom.parseString(body or "")
        except ExpatError:
            return None
        fields = [
            node
            for node in document.documentElement.childNodes
            if node.nodeName == "field"
        ]
        return None if document.doctype else len(fields)

    messages = pq.read_table(Path(data_dir) / "stage_messages.parquet").to_pylist()
    field_counts = {row["message_id"]: count_fields(row["body"]) for row in messages}
    changes_df = queries.stage_message_changes(spark, data_dir)
    actual_df = changes_df.selectExpr(
        "change_id", "array_size(field_pairs)", "fault <=> 'malformed'"
    )
    assert_rows(
        actual_df,
        [
            (message_id, count, count is None)
            for message_id, count in field_counts.items()
        ],
    )


def test_unsupported_xml_version_is_malformed(spark):
    bodies = [
        f'<?xml version="{version}"?>{make_message_body()}' for version in ("1.0", "9")
    ]
    messages_df = table(
        spark,
        "stage_messages",
        [
            {"message_id": message_id, "body": body}
            for message_id, body in enumerate(bodies)
        ],
    )
    assert_rows(
        parse_messages(messages_df).select("change_id", "fault"),
        [(0, None), (1, "malformed")],
    )
