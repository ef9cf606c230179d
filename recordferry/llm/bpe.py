"""Encoding and decoding documents with a byte-level BPE vocabulary.

A few words make up most of any corpus. They are counted, merged once and compiled into a ``lexicon`` that
executors map into memory. Only the remaining words are merged as they come, with the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.llm.arrays import (
    SLICE_BYTES,
    bytes_to_texts,
    lengths_to_offsets,
    ranges,
    row_slices,
    split_batches,
    texts_to_bytes,
    text_slices,
)
from recordferry.llm.documents import valid_text, with_derived_columns
from recordferry.llm.lexicon import Lexicon, compile_lexicon
from recordferry.llm.merges import BpeMerger
from recordferry.llm.parcels import save_and_clean_shuffle
from recordferry.llm.vocabulary import Vocabulary
from recordferry.workspace import resolve_hadoop_path, scratch_path

LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 48


def _frequent_words(docs: DataFrame, vocabulary: Vocabulary, most: int) -> DataFrame:
    """The repeated words above the lowest count that leaves at ``most`` that many, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = vocabulary.splitter()
        for batch in split_batches(batches, 4 * SLICE_BYTES):
            words, uses = split(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "uses": uses})

    partial_counts = docs.select(valid_text().alias("text")).mapInArrow(
        count, "word binary, uses bigint"
    )
    short = partial_counts.filter(F.length("word") <= MAX_LEXICON_WORD_LENGTH)
    counts = save_and_clean_shuffle(
        short.groupBy("word").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    too_few_uses = 0
    for uses, words in (
        counts.groupBy("uses").count().orderBy(F.desc("uses")).limit(most + 1).collect()
    ):
        if (most := most - words) < 0:
            too_few_uses = uses
            break
    return counts.filter(F.col("uses") > too_few_uses).select("word")


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, words: int = LEXICON_WORDS
) -> str:
    """Compile at most so many of the most frequent ``words`` into a file in the shared folder, and return its path."""

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = BpeMerger(vocabulary)
        for batch in batches:
            ids, lengths = merge(batch["word"])
            yield batch.append_column(
                "ids",
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths).astype(np.int32), ids
                ),
            )

    entries = (
        _frequent_words(docs, vocabulary, words)
        .mapInArrow(merge_all, "word binary, ids array<int>")
        .toArrow()
    )
    cells = compile_lexicon(
        dict(zip(entries["word"].to_pylist(), entries["ids"].to_pylist()))
    )
    path = scratch_path(docs.sparkSession, "lexicon")
    files, location = resolve_hadoop_path(docs.sparkSession, path)
    stream = files.create(location, False)
    try:
        stream.write(cells.tobytes())
    finally:
        stream.close()
    return files.makeQualified(location).toUri().toString()


class Encoder:
    """Texts to ids inside a task."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.split = vocabulary.splitter()
        self.merge = BpeMerger(vocabulary)
        self.lexicon = lexicon

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self.split(texts)
        words = words.dictionary_encode()
        known_ids, lengths = self.lexicon.lookup(words.dictionary)
        starts = lengths_to_offsets(lengths)[:-1]
        unseen = np.flatnonzero(lengths == 0)
        merged_ids, lengths[unseen] = self.merge(words.dictionary.take(unseen))
        starts[unseen] = len(known_ids) + lengths_to_offsets(lengths[unseen])[:-1]
        ids = np.concatenate([known_ids.astype(np.int32), merged_ids])

        uses = words.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[uses])[text_offsets].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ids[ranges(starts[uses], lengths[uses])]
        )


def _make_encoder_factory(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None
) -> Callable[[], Encoder]:
    """Have every executor fetch the lexicon once, and return what a task calls to map it."""
    lexicon_path = lexicon_path or build_lexicon(docs, vocabulary)
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    return lambda: Encoder(
        vocabulary, Lexicon.map_file(SparkFiles.get(lexicon_path.rpartition("/")[2]))
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Add ``token_ids``, equal to what the tokenizers library gives without added special tokens.

    A lexicon from ``build_lexicon`` serves any corpus with the same vocabulary; by default one is built from
    ``docs``. The string of a special token in a text becomes that token.

    A null or empty text gives no ids, and bytes that are not UTF-8 count as U+FFFD. Nothing is truncated or
    padded, however long a text or word. Each row is encoded alone, so ids, repeats and order do not matter.
    An empty table gives an empty table, and other columns are kept as ``documents`` describes.
    """
    open_encoder = _make_encoder_factory(docs, vocabulary, lexicon_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = open_encoder()
        for texts in batches:
            yield from (encoder(texts[rows]) for rows in text_slices(texts))

    return docs.withColumn("token_ids", encode(valid_text()))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """``encode_documents`` and then ``decode_documents``, in one Python worker per task instead of two."""
    open_encoder = _make_encoder_factory(docs, vocabulary, lexicon_path)
    names = ["token_ids", "decoded"]

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = open_encoder()
        for texts in batches:
            for rows in text_slices(texts):
                id_lists = encoder(texts[rows])
                yield pa.StructArray.from_arrays(
                    [id_lists, _decode_id_lists(id_lists, vocabulary.tokens)], names
                )

    return with_derived_columns(
        docs,
        round_trip(valid_text()),
        lambda found: {name: found[name] for name in names},
    )


def _decode_id_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, token_offsets = texts_to_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    texts = bytes_to_texts(
        data, token_offsets[lengths_to_offsets(pc.list_value_length(id_lists))]
    )
    return pa.array(
        [text.decode(errors="replace").encode() for text in texts.to_pylist()],
        pa.string(),
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, special tokens included.

    A null list gives an empty text, null and unknown ids are skipped, and bytes that do not form UTF-8
    become U+FFFD. Rows and other columns are treated as in ``encode_documents``.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = row_slices(lengths_to_offsets(pc.list_value_length(id_lists)))
        return pa.concat_arrays(
            [_decode_id_lists(id_lists[rows], tokens) for rows in slices]
        )

    return encoded.withColumn("decoded", decode(F.coalesce("token_ids", F.array())))
