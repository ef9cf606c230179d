"""Helpers for keying documents and joining operator results back to them.

A document table has an integer ``doc_id``, a ``text`` column and any number of other columns. Operators
return one row per input row and preserve its columns; a result column replaces an input column of the same
name. Results are keyed by the id and a hash of the text, so duplicate rows get the same results, while
rows with the same id but different text each get their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_id", "text_key"]

ResultColumnsFn = Callable[[Column], dict[str, Column]]


def select_valid_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``text`` for rows whose id and text are both non-null."""
    valid_docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("text_key"), "text"
    )


def valid_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _temp_column_name() -> str:
    return f"found_{uuid.uuid4().hex}"


def with_derived_columns(
    df: DataFrame, value: Column, columns_fn: ResultColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``columns_fn`` derives from it."""
    temp_name = _temp_column_name()
    return (
        df.withColumn(temp_name, value)
        .withColumns(columns_fn(F.col(temp_name)))
        .drop(temp_name)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, columns_fn: ResultColumnsFn
) -> DataFrame:
    """Left join ``results`` on the document key and add the columns derived by ``columns_fn``.

    ``columns_fn`` receives the matching row as a struct, which is null for unmatched documents.
    Text is hashed before the join, so it is only shuffled if it is needed downstream.
    """
    result_name = _temp_column_name()
    key_name = _temp_column_name()
    result = F.col(result_name)
    keyed_docs = docs.withColumn(key_name, F.hash("text"))
    join_condition = (F.col("doc_id") == result["doc_id"]) & (
        F.col(key_name) == result["text_key"]
    )
    return (
        keyed_docs.join(
            results.select(F.struct("*").alias(result_name)), join_condition, "left"
        )
        .withColumns(columns_fn(result))
        .drop(result_name, key_name)
    )
