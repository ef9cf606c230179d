import inspect

import pytest
from pyspark.errors import AnalysisException

from recordferry.llm import cli
from tests.llm.corpus import documents
from tests.support import assert_rows


@pytest.mark.parametrize(
    "operator", cli.OPERATORS, ids=lambda operator: operator.__name__
)
def test_required_parameters_have_cli_options(operator):
    parameters = inspect.signature(operator).parameters.values()
    required_names = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    required_options = [f"--{name.replace('_', '-')}=1" for name in required_names]
    args = cli.build_parser().parse_args(
        [operator.__name__.replace("_", "-"), "--output=result", *required_options]
    )
    assert args.operator is operator


def test_command_applies_options_and_does_not_overwrite_output(spark, tmp_path):
    input_path = str(tmp_path / "docs")
    output_path = str(tmp_path / "result")
    documents(spark, [(1, "a\nb"), (2, "a\nb\nc")]).write.parquet(input_path)
    cli.main(
        [
            "remove-repeated-lines",
            "--docs",
            input_path,
            "--width",
            "2",
            "--output",
            output_path,
        ]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(
            [
                "assign-shards",
                "--rows",
                input_path,
                "--key",
                "doc_id",
                "--shards",
                "2",
                "--output",
                output_path,
            ]
        )
    assert_rows(spark.read.parquet(output_path), [(1, "a\nb", []), (2, "c", [0, 1])])
