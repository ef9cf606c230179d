"""Deduplicate runs of consecutive lines using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.lists import let
from recordferry.llm.documents import (
    DOCUMENT_KEY,
    select_valid_documents,
    join_document_results,
)
from recordferry.operators.skew import salted_join
from recordferry.workspace import save

NON_BLANK_PATTERN = r"\S"


def _array_indices(values: Column, drop_last: int = 0) -> Column:
    """Return the 0-based indices of an array, excluding the last ``drop_last``."""
    return F.slice(
        F.sequence(F.lit(0), F.size(values)),
        1,
        F.greatest(F.size(values) - drop_last, F.lit(0)),
    )


def _hash_line_windows(lines: Column, width: int) -> Column:
    """Return a 128-bit hash and the first and last line numbers for each window of ``width`` non-blank lines."""

    def hash_window(line_numbers: Column) -> Column:
        texts = [lines[line_numbers[i]] for i in range(width)]
        hashes = F.xxhash64(*texts).alias("hash"), F.xxhash64(
            F.lit(width), *texts
        ).alias("second_hash")
        return F.struct(
            *hashes,
            line_numbers[0].alias("first"),
            line_numbers[width - 1].alias("last"),
        )

    def hash_all_windows(non_blank: Column) -> Column:
        return F.transform(
            _array_indices(non_blank, width - 1),
            lambda i: let(F.slice(non_blank, i + 1, width), hash_window),
        )

    return let(
        F.filter(_array_indices(lines), lambda i: lines[i].rlike(NON_BLANK_PATTERN)),
        hash_all_windows,
    )


def _find_repeated_lines(docs: DataFrame, width: int) -> DataFrame:
    """Return the line numbers ``covered`` by duplicate windows, for each document that has any."""
    window_hashes = F.inline(
        let(F.split("text", "\n"), lambda lines: _hash_line_windows(lines, width))
    )
    windows_df = save(select_valid_documents(docs).select(*DOCUMENT_KEY, window_hashes))
    join_keys = ["hash", "second_hash"]
    position = F.struct(*DOCUMENT_KEY, "first")
    repeated_df = (
        windows_df.groupBy(*join_keys)
        .agg(F.min(position).alias("original"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    duplicates_df = salted_join(
        windows_df, repeated_df, join_keys, "inner", ["doc_id", "first"]
    ).filter(position > F.col("original"))
    covered_lines = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first", "last")))
    )
    return duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(covered_lines).alias("covered")
    )


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Keep only the first occurrence of every window of ``width`` consecutive lines in the corpus.

    Windows overlap, are computed on the original text, and are ordered by document id and then line number, so
    duplicates within a document also count. A line is removed if any later occurrence covers it. ``text`` is
    replaced with the remaining lines, and ``removed_lines`` lists the 0-based numbers of the removed ones.

    Lines are split on line feeds and compared exactly. Blank lines are skipped when building windows and are
    removed only from inside a removed window. Null, empty or short texts and rows without an id are left
    unchanged. Duplicate rows count once; rows that share only their id are ordered by text hash.
    Runtime is linear in text length. Empty input gives empty output, and other columns are preserved
    as described in ``documents``.
    """
    if width < 1:
        raise ValueError("A window needs at least one line")

    def build_output_columns(result: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = F.array_except(_array_indices(lines), result["covered"])
            return F.array_join(
                F.transform(remaining_indices, lambda i: lines[i]), "\n"
            )

        text = F.when(result.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), join_remaining_lines)
        )
        return {"text": text, "removed_lines": F.coalesce(result["covered"], F.array())}

    return join_document_results(
        docs, _find_repeated_lines(docs, width), build_output_columns
    )
