"""Run a corpus operator on Parquet tables and write the result to a new Parquet directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from recordferry.llm import (
    bpe,
    chat,
    filter_audit,
    jaccard,
    language,
    lexical,
    lines,
    sharding,
    signatures,
    suffixes,
    tiling,
    token_files,
    topk,
    warc,
)
from recordferry.llm.jaccard import JoinSettings
from recordferry.llm.vocabulary import Vocabulary
from recordferry.session import build_session

Operator = Callable[..., DataFrame]


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = JoinSettings.threshold,
    width: int = JoinSettings.width,
) -> DataFrame:
    """Label each document with the smallest id in its group of near duplicates."""
    return jaccard.group_near_duplicates(docs, JoinSettings(threshold, width))


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each document's language with a model trained on labelled texts."""
    return language.identify_language(docs, language.train_language_model(labelled))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add each document's token ids using a byte-level BPE vocabulary file."""
    return bpe.encode_documents(docs, Vocabulary.load(vocabulary))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode token ids back into text."""
    return bpe.decode_documents(encoded, Vocabulary.load(vocabulary))


def read_token_files(folder: str) -> DataFrame:
    """Read each document's token ids from a directory of token files."""
    return token_files.read_token_files(
        token_files.read_block_index(SparkSession.active(), folder)
    )


OPERATORS: tuple[Operator, ...] = (
    identify_language,
    lines.remove_repeated_lines,
    suffixes.remove_repeated_passages,
    group_near_duplicates,
    tiling.flag_contaminated,
    encode_documents,
    decode_documents,
    sharding.assign_shards,
    chat.format_conversations,
    topk.top_k,
    warc.write_archives,
    warc.normalise_archives,
    signatures.index_documents,
    lexical.search_index,
    lexical.rank_documents,
    token_files.write_token_files,
    read_token_files,
    filter_audit.audit_filters,
)
# ``add_argument`` kwargs for each supported parameter type. Parameters of other types keep their defaults.
OPTION_KWARGS_BY_TYPE = {
    DataFrame: {"metavar": "PATH", "help": "Parquet table"},
    bool: {"action": argparse.BooleanOptionalAction},
    **{param_type: {"type": param_type} for param_type in (int, float, str)},
}


def _option_parameters(operator: Operator) -> list[inspect.Parameter]:
    parameters = inspect.signature(operator, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in OPTION_KWARGS_BY_TYPE
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator, exposing the operator's parameters as options."""
    parser = argparse.ArgumentParser(prog="recordferry.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for operator in OPERATORS:
        description = inspect.getdoc(operator).replace("``", "")
        subparser = subparsers.add_parser(
            operator.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="new folder for the result"
        )
        for option in _option_parameters(operator):
            default_kwargs = {"default": option.default, "help": "default: %(default)s"}
            kwargs = (
                {"required": True} if option.default is option.empty else default_kwargs
            )
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                **OPTION_KWARGS_BY_TYPE[option.annotation] | kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output folder that already exists is an error, and is left as it is."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"recordferry {args.operator.__name__}"
    )
    operator_kwargs = {}
    for option in _option_parameters(args.operator):
        value = getattr(args, option.name)
        operator_kwargs[option.name] = (
            spark.read.parquet(value) if option.annotation is DataFrame else value
        )
    args.operator(**operator_kwargs).write.parquet(args.output)
