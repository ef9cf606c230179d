"""Large sets of deleted keys are not collected to the driver or broadcast, even when their files are small."""

from pyspark.sql import functions as F

from recordferry.session import overridden
from tests.support import assert_rows, get_physical_plan

BROADCAST_LIMIT_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "100k"}


def entities(ids_df):
    return ids_df.selectExpr(
        "string(id % 2) AS partition_key",
        "string(id) AS row_key",
        "nullif(id % 5, 0) AS a",
    )


def test_many_changed_keys_in_small_files_are_not_broadcast(spark, store):
    with overridden(spark, BROADCAST_LIMIT_SETTINGS):
        store["t"].apply(entities(spark.range(4000)))
        store["t"].apply(deleted=entities(spark.range(3000)))
        assert "Broadcast" not in get_physical_plan(
            store["t"].read()
        ) + get_physical_plan(store["t"].read("1", "3001"))
        assert_rows(store["t"].read(), entities(spark.range(3000, 4000)))


def test_bulk_delete_preserves_other_entities_and_needs_no_join_on_read(spark, store):
    with overridden(spark, BROADCAST_LIMIT_SETTINGS):
        store["t"].apply(entities(spark.range(4000)))
        assert [store["t"].delete("1", F.col("a") > 1) for _ in range(2)] == [1200, 0]
        assert "Join" not in get_physical_plan(store["t"].read())
        assert_rows(
            store["t"].read(),
            entities(spark.range(4000).filter("id % 2 = 0 OR id % 5 <= 1")),
        )
