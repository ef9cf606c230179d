import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordferry.functions.keys import KEYS
from recordferry.operators.frames import create_local_dataframe
from recordferry.sources import keyed
from recordferry.sources.batches import write_batches, dry_run
from recordferry.sources.datasets import Dataset, Folder
from recordferry.sources.exports import export_in_order
from recordferry.workspace import (
    CHECKPOINT_SETTING,
    save,
    scratch_path,
    shared_folder,
    temporary_steps,
)
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def entities(spark):
    def make_entities(*rows, properties="a int"):
        return create_local_dataframe(
            spark, rows, f"partition_key string, row_key string, {properties}"
        )

    return make_entities


def test_upsert_replaces_entire_entity_and_evolves_schema(store, entities):
    table = store["t"]
    table.upsert(entities(("p", "1", 1), ("p", "2", 2)))
    table.upsert(
        entities(
            ("p", "1", 9, 1),
            ("p", "1", 3, 2),
            ("007", "1", 4, 1),
            properties="b int, at int",
        ),
        ["at"],
    )
    assert_rows(
        table.read(),
        [("p", "1", None, 3, 2), ("p", "2", 2, None, None), ("007", "1", None, 4, 1)],
    )


def test_empty_upserts_create_table_and_evolve_schema(store, entities):
    table = store["t"]
    table.upsert(entities())
    table.upsert(entities(properties="b int"))
    assert (table.read().columns, table.read().count(), table.largest_partition()) == (
        [*KEYS, "a", "b"],
        0,
        None,
    )


def test_random_writes_match_dict_model(store, entities, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 2)
    rng, table, expected = random.Random(5), store["t"], {}
    for step, action in enumerate(["upsert", "upsert", "delete", "replace"] * 3):
        partition = rng.choice("pq")
        rows = {(partition, str(rng.randrange(12))): step for _ in range(4)}
        if step == 0:
            rows |= {("untouched", str(i)): 0 for i in range(12)}
        input_df = entities(*[(*key, value) for key, value in rows.items()])
        if action == "upsert":
            table.upsert(input_df)
            expected |= rows
        elif action == "delete":
            table.delete(partition, F.col("row_key") >= "5")
            expected = {
                key: value
                for key, value in expected.items()
                if key[0] != partition or key[1] < "5"
            }
        else:
            table.replace_partition(partition, input_df)
            expected = {
                key: value for key, value in expected.items() if key[0] != partition
            } | rows
        assert_rows(table.read(), [(*key, value) for key, value in expected.items()])
        assert len(table.folder.current()["folders"]) <= 3


def test_compaction_triggered_by_empty_write_preserves_changes(
    store, entities, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 1)
    for rows in ([("p", "1", 1), ("p", "2", 2)], [("p", "2", 3)], []):
        store["t"].upsert(entities(*rows))
    assert_rows(store["t"].read(), [("p", "1", 1), ("p", "2", 3)])


def test_conflicting_commit_fails_without_overwriting_current_version(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.make_current(["winner"], based_on=0)
    with pytest.raises(OSError, match="another job"):
        folder.make_current(["loser"], based_on=0)
    assert folder.current()["folders"] == ["winner"]


def test_failed_or_uncommitted_write_leaves_table_unchanged(
    store, entities, monkeypatch
):
    table = store["t"]
    table.upsert(entities(("p", "1", 1)))
    with pytest.raises(Exception, match="null row_key"):
        table.upsert(entities(("p", "1", 2), ("p", None, 2)))
    with pytest.raises(TypeError):
        table.upsert(entities(("p", "1", "text"), properties="a string"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "make_current")
        table.upsert(entities(("p", "1", 3)))
    assert_rows(table.read(), [("p", "1", 1)])
    table.upsert(entities(("p", "2", 4)))
    assert_rows(table.read(), [("p", "1", 1), ("p", "2", 4)])


def test_scans_match_keys_exactly_and_push_down_filters(store, entities):
    table = store["t"]
    rows = [
        (partition, key, 0)
        for partition in ("1", "10", "01", *"abcdef")
        for key in ("7-A-x", "7-AB-x", "8-A-x")
    ]
    table.upsert(entities(*rows))
    assert_rows(table.read("1"), rows[:3])
    assert table.read("unknown").count() == 0
    prefix_scan_df = table.read("1", prefix="7-A")
    assert_rows(prefix_scan_df, rows[:1])
    for predicate in (
        "PartitionFilters: [isnotnull(_bucket",
        "GreaterThanOrEqual(row_key,7-A)",
        "LessThan(row_key,7-A.)",
    ):
        assert predicate in get_physical_plan(prefix_scan_df)


def test_insert_never_overwrites_existing_rows(
    spark, any_size, store, entities, tmp_path
):
    table = store["t"]
    conflicts = Dataset(spark, tmp_path / "conflicts")
    table.insert(entities(("p", "old", 0)), conflicts)
    input_df = entities(
        ("p", "old", 5), ("p", "new", 1), ("p", "new", 2), ("p", "new", 2)
    )
    rejected_rows = [
        ("p", "old", 5, "exists"),
        ("p", "new", 1, "repeated"),
        ("p", "new", 2, "repeated"),
    ]
    assert_rows(
        table.insert(input_df, conflicts, ["a"]),
        [*rejected_rows, ("p", "new", 2, "accepted")],
    )
    assert_rows(conflicts.read(), rejected_rows)
    assert {
        row.status for row in table.insert(input_df, conflicts, ["a"]).collect()
    } == {"exists"}
    assert_rows(table.read(), [("p", "old", 0), ("p", "new", 2)])


def test_dataset_replace_preserves_reader_snapshots_and_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    dataset = Dataset(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        dataset.read()
    snapshot_df = dataset.replace(spark.range(2))
    dataset.replace(spark.range(5))
    assert (
        snapshot_df.count(),
        dataset.read().count(),
        len(dataset.unused_folders()),
    ) == (2, 5, 1)
    assert (tmp_path / "notes.txt").exists()


def test_batches_contain_each_entity_once_and_never_span_partitions(
    any_size, entities, tmp_path
):
    def write_json_batch(partition, batch_number, batch):
        with open(tmp_path / f"{partition}-{batch_number}.json", "x") as file:
            json.dump(batch.to_pylist(), file)

    keys = sorted(map(str, range(201)))
    receipts = write_batches(
        entities(("q", "1", 1), *[("p", key, int(key)) for key in reversed(keys)]),
        write_json_batch,
    )
    batches = {
        ("p", 0): keys[:100],
        ("p", 1): keys[100:200],
        ("p", 2): keys[200:],
        ("q", 0): ["1"],
    }
    assert_rows(
        receipts,
        [
            (*batch_id, len(row_keys), row_keys[0], row_keys[-1])
            for batch_id, row_keys in batches.items()
        ],
    )
    for (partition, batch_number), row_keys in batches.items():
        written_rows = json.loads(
            (tmp_path / f"{partition}-{batch_number}.json").read_text()
        )
        assert written_rows == [{"row_key": key, "a": int(key)} for key in row_keys]


def test_write_batches_raises_on_rejected_batch(entities):
    with pytest.raises(Exception, match="would be refused"):
        write_batches(entities(("p", "1", 1), ("p", "1", 2)), dry_run)


def test_export_is_globally_sorted_in_file_name_order(
    spark, large_inputs, entities, tmp_path
):
    rows = [(str(i % 12), str(i), i) for i in range(500)]
    export_in_order(entities(*rows), KEYS, Dataset(spark, tmp_path))
    files = sorted(Path(tmp_path).rglob("*.parquet"))
    exported = [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1
    assert exported == [
        (position, *row) for position, row in enumerate(sorted(rows), 1)
    ]


def test_scratch_paths_are_unique_and_under_configured_folder(spark):
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)
    assert scratch_path(spark, "a").startswith(folder)
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_temporary_steps_removes_only_data_saved_in_its_scope(spark):
    def get_output_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    persistent_dir = get_output_dir(save(spark.range(1)))
    with temporary_steps(spark):
        temp_dir = get_output_dir(save(spark.range(1)))
    assert (persistent_dir.exists(), temp_dir.exists()) == (True, False)
