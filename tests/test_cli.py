import pytest
from pyspark.sql import functions as F

from recordferry.cli import main
from recordferry.plans.dictionary.publishing import highest_version
from recordferry.sources.datasets import Dataset

EXTRA_CONVERSIONS = {"UnpackZoned": F.trim}


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run_command(command):
        main(
            [
                arg.format(input=data_root / "sf0.001", out=tmp_path)
                for arg in command.split()
            ]
        )

    return run_command


def test_publishes_dictionary_builds_model_and_deletes_version(
    spark, run, store, tmp_path, capsys
):
    run(
        "publish-dictionary --input {input} --store {out}/store --all-versions --environment QA"
    )
    run(
        "build-model --store {out}/store --output {out}/model --environment QA --exclude WAYBILL"
    )
    file_sources = {
        row.file_source
        for row in Dataset(spark, tmp_path / "model" / "routes").read().collect()
    }
    assert file_sources and "WAYBILL" not in file_sources
    run("delete-version --store {out}/store --version 242 --mode from --environment QA")
    assert highest_version(store, "QA") == 241
    run("list-versions --store {out}/store --environment QA")
    assert capsys.readouterr().out.split() == ["99", "241"]


def test_load_sales_runs_only_selected_loads(run, store):
    run("load-sales --input {input} --store {out}/store --loads customers")
    assert (store["customers"].exists(), store["orders"].exists()) == (True, False)


def test_report_writes_query_results(spark, run, tmp_path):
    run("report --query records.record_feed_audit --input {input} --output {out}")
    assert Dataset(spark, tmp_path).read().count() > 0


@pytest.mark.parametrize("options", ["--mode exact", "--version 242"])
def test_delete_version_requires_version_and_mode(run, options):
    with pytest.raises(SystemExit):
        run("delete-version --store {out} " + options)
