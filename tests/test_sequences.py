import pytest

from recordferry.cli import main
from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.sequence_loads import ALLOCATION_RUN_COLUMN, SequencedStore
from recordferry.sources.datasets import Dataset, Folder
from recordferry.sources.sequences import SequenceSpec, Sequences
from tests.support import assert_rows

NEXT_VALUE_DEFAULT = "(NEXT VALUE FOR [Sequences].[TransactionID])"


@pytest.fixture
def contract(spark):
    attribute_pairs = [
        (
            Attribute(table_name, 1, "id", "", key_position=1),
            Attribute(
                table_name, 2, "serial", "Integer", 8, default_value=NEXT_VALUE_DEFAULT
            ),
        )
        for table_name in "AB"
    ]
    return create_local_dataframe(
        spark,
        [attribute for pair in attribute_pairs for attribute in pair],
        CONTRACT_SCHEMA,
    )


@pytest.fixture
def edits(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "id int, edit int, note string"
    )


def read_stored_rows(store, table_name):
    return store.read(table_name).select("id", "note", "serial", ALLOCATION_RUN_COLUMN)


@pytest.mark.parametrize(
    "default, name",
    [
        (NEXT_VALUE_DEFAULT, "TRANSACTIONID"),
        ("next value for db.dbo.n", "N"),
        ('NEXT VALUE FOR "s"."a.b"', "A.B"),
        ("NEXT VALUE FOR [a.b]", "A.B"),
        ("'NEXT VALUE FOR x'", None),
    ],
)
def test_parses_sequence_name_from_column_default(default, name):
    assert Attribute("T", 1, "id", "Integer", default_value=default).sequence() == name


def test_range_is_reused_only_for_same_run_consumer_and_rows(spark, tmp_path):
    def reserve_range_start(sequence_name, run_id, consumer, df, *spec_args):
        return (
            Sequences(spark, tmp_path)
            .reserve(sequence_name, run_id, consumer, df, SequenceSpec(*spec_args))
            .first
        )

    keys_df = spark.range(3)
    assert [
        reserve_range_start("S", *reservation)
        for reservation in [
            ("1", "a", keys_df),
            ("1", "b", keys_df),
            ("2", "a", keys_df),
        ]
    ] == [1, 4, 7]
    assert (
        reserve_range_start("S", "1", "b", keys_df.orderBy(-keys_df.id).repartition(2))
        == 4
    )
    assert reserve_range_start("S", "1", "b", spark.range(1, 4)) == 10
    assert [
        reserve_range_start("down", run_id, "a", keys_df, 0, -5) for run_id in "12"
    ] == [0, -15]
    with pytest.raises(ValueError, match="steps by -5"):
        reserve_range_start("down", "3", "a", keys_df)


def test_concurrent_reservation_fails_instead_of_overlapping(
    spark, tmp_path, monkeypatch
):
    sequence_store = Sequences(spark, tmp_path)
    original_new_subfolder = Folder.new_subfolder

    def inject_concurrent_reservation(folder):
        monkeypatch.undo()
        Sequences(spark, tmp_path).reserve("S", "quick", "a", spark.range(2))
        return original_new_subfolder(folder)

    monkeypatch.setattr(Folder, "new_subfolder", inject_concurrent_reservation)
    with pytest.raises(OSError, match="another job"):
        sequence_store.reserve("S", "slow", "a", spark.range(2))
    assert sequence_store.reserve("S", "slow", "a", spark.range(2)).first == 3


def test_sequence_values_are_allocated_once_per_key_and_preserved_on_update(
    any_size, store, contract, edits
):
    store = SequencedStore(store)
    first_batch = {
        "A": edits((10, 1, "old"), (9, 5, "kept"), (9, 5, "kept"), (None, 1, "no key")),
        "B": edits((1, 2, "b"), (1, 1, "a")),
    }
    second_batch = {
        "A": edits((10, 2, "edited"), (9, 4, "late"), (2, 1, "new")),
        "B": edits(),
    }
    for run_id, tables in [("1", first_batch), ("2", second_batch), ("1", first_batch)]:
        store.load(tables, contract, run_id, ["edit"])
    assert_rows(
        read_stored_rows(store, "A"),
        [(9, "kept", 1, "1"), (10, "edited", 2, "1"), (2, "new", 4, "2")],
    )
    assert_rows(read_stored_rows(store, "B"), [(1, "b", 3, "1")])
    assert_rows(store.keyless("A", "1").read(), [(None, 1, "no key")])
    assert store.sequences.ranges().count() == 3


@pytest.mark.parametrize("completed_writes", [1, 2, 3])
def test_retry_of_interrupted_run_allocates_same_values(
    store, contract, edits, monkeypatch, completed_writes
):
    store = SequencedStore(store)
    original_make_current = Folder.make_current
    remaining_commits = iter(range(completed_writes))
    tables = {"A": edits((2, 1, "y"), (1, 1, "x")), "B": edits((1, 1, "z"))}

    def commit_or_fail(*args, **kwargs):
        if next(remaining_commits, None) is None:
            raise RuntimeError("stopped by the test")
        original_make_current(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Folder, "make_current", commit_or_fail)
        store.load(tables, contract, "7")
    store.load(tables, contract, "7")
    assert_rows(
        read_stored_rows(store, "A").union(read_stored_rows(store, "B")),
        [(1, "x", 1, "7"), (2, "y", 2, "7"), (1, "z", 3, "7")],
    )


def test_cli_loads_composite_keys_and_advances_sequence_past_explicit_values(
    spark, store, tmp_path
):
    attributes = [
        Attribute("T", position, name, "", key_position=position)
        for position, name in enumerate("ab", 1)
    ]
    attributes.append(
        Attribute("T", 3, "serial", "Integer", 4, identity_seed=10, identity_step=10)
    )
    Dataset(spark, tmp_path / "contract").replace(
        create_local_dataframe(spark, attributes, CONTRACT_SCHEMA)
    )
    rows_by_run = {"1": [("x,", "y", 25)], "2": [("x", ",y", None), ("x,", "y", None)]}
    for run_id, rows in rows_by_run.items():
        create_local_dataframe(
            spark, rows, "a string, b string, serial int"
        ).write.parquet(f"{tmp_path}/{run_id}/T.parquet")
        options = f"--items T --contract {tmp_path}/contract --store {store.path} --run-id {run_id}"
        main(f"merge-tables --input {tmp_path}/{run_id} {options}".split())
    assert_rows(
        SequencedStore(store).read("T"), [("x,", "y", 25, "1"), ("x", ",y", 30, "2")]
    )
