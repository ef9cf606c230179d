"""Tests that publishing a large dictionary colocates rows by file source and version."""

import re

from recordferry.plans.dictionary import entities
from recordferry.session import overridden
from tests.support import (
    assert_rows,
    make_dictionary_row,
    make_input_tables,
    get_physical_plan,
)


def test_prepared_release_writes_each_small_file_source_to_one_part_file(
    spark, large_inputs
):
    rows = [
        make_dictionary_row(name, file_source=f"F{i}")
        for i in range(600)
        for name in "AAB"
    ]
    release, rows_read = entities.Release(
        make_input_tables(spark, data_dictionary=rows)
    ).prepared()
    assert (rows_read, release.rows().count()) == (1800, 1200)
    assert (
        release.saved_rows.select("file_source", "_metadata.file_name")
        .distinct()
        .count()
        == 600
    )


def test_warehouse_entities_join_flags_and_history_in_one_shuffle(spark):
    rows = [
        make_dictionary_row(f"C{i}", has_history_group="Y", sequence_number=i)
        for i in range(40)
    ]
    rows += [
        make_dictionary_row(f"C{i}", "OLD", file_source="F_HIST", is_history_table="Y")
        for i in range(39)
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        release, _ = entities.Release(
            make_input_tables(spark, data_dictionary=rows)
        ).prepared()
        entities_df = entities.warehouse_entities(release)
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*mfd_easy_data_type#",
                    get_physical_plan(entities_df),
                )
            )
            == 1
        )
        assert_rows(
            entities_df.filter("file_source = 'F'").select("history_table_name"),
            [("OLD",)] * 39 + [(None,)],
        )
