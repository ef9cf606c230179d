"""Corpus preprocessing pipeline: language identification, deduplication, benchmark decontamination and tokenization.

Each stage takes the previous stage's output and the input table directory. Only ``doc_id`` and ``text`` are
required. Every stage except the last preserves its input columns, regardless of their names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.columns import row_hash
from recordferry.llm import bpe, jaccard, language, lines, tiling
from recordferry.llm.documents import DOCUMENT_KEY
from recordferry.llm.parcels import SHUFFLE_CLEANUP_CONF
from recordferry.llm.queries import read_table
from recordferry.llm.vocabulary import Vocabulary
from recordferry.session import overridden
from recordferry.sources.datasets import Dataset
from recordferry.workspace import save, scratch_path, temporary_steps


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest each row in a ``row`` struct, so outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, drop the documents it rejects and fill missing labels.

    Texts that are null, empty or contain no letters are always rejected; if no document has a ``lang``, all are.
    Texts are never truncated, ties resolve to the language that sorts first, and duplicate rows get the same result.
    Empty input produces empty output.
    """
    has_labels = "lang" in docs.columns
    model = language.train_language_model(
        docs if has_labels else docs.selectExpr("text", "string(NULL) AS lang")
    )
    row = (
        F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
        if has_labels
        else F.col("row")
    )
    # Avoid a filter here: predicate pushdown would evaluate the prediction twice.
    return language.identify_language(_wrap_input_rows(docs), model).select(
        F.inline(F.when(~F.col("rejected"), F.array(row)))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars`` if present and drop documents that become blank.

    Rows with null or empty text or a null id are unchanged. Texts are never truncated. Each window is retained in
    the document with the smallest id, and duplicate rows get the same result. Empty input produces empty output.
    """
    cleaned_df = lines.remove_repeated_lines(_wrap_input_rows(docs))
    has_removed_lines = F.size("removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(has_removed_lines, length).otherwise(F.col("row.n_chars"))
        )
    return (
        cleaned_df.filter(
            ~has_removed_lines | F.col("text").rlike(lines.NON_BLANK_PATTERN)
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. The similarity threshold is inclusive.

    Rows with null text, no words or a null id are retained without clustering. The previous stage's output texts
    are compared without truncation. Identical rows are deduplicated. Empty input produces empty output.
    """
    duplicate_keys_df = save(
        jaccard.component_labels(docs).filter("doc_id != label").select(DOCUMENT_KEY)
    )
    keyed_df = docs.select(
        "doc_id",
        F.hash("text").alias("text_key"),
        row_hash(docs).alias("content"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_df.join(duplicate_keys_df, DOCUMENT_KEY, "left_anti")
        .dropDuplicates([*DOCUMENT_KEY, "content"])
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``.

    Rows with null or empty text or a null id are retained. Texts are never truncated, and duplicate rows get the
    same result. An empty benchmark drops nothing, and empty input produces empty output.
    """
    flagged_df = tiling.flag_contaminated(
        _wrap_input_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return its ``doc_id``, ``n_tokens`` and ``token_ids``.

    Null and empty texts produce no tokens, and texts are never truncated. Rows are encoded independently, so null
    and duplicate document ids pass through. Empty input produces empty output.
    """
    encoded_df = bpe.encode_documents(docs, Vocabulary.load())
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output`` and reading it back.

    A stage's intermediate tables are deleted once its result is written. Stages with existing results are skipped,
    so an interrupted run resumes when given the same ``output``. The default is a new shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        checkpoint = Dataset(spark, f"{output}/{name}")
        if not checkpoint.exists():
            with temporary_steps(spark):
                stage_df = stage(spark, docs, sf_dir)
                with overridden(spark, SHUFFLE_CLEANUP_CONF):
                    checkpoint.replace(stage_df, source=str(sf_dir))
        if (source := checkpoint.current()["source"]) != str(sf_dir):
            raise ValueError(f"{output} holds a run over {source}")
        docs = checkpoint.read()
    return docs
