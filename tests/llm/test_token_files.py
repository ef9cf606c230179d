import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordferry.llm import queries
from recordferry.llm.mixing import INTERVAL_BITS, MAX_ID_BITS, ContextMixture
from recordferry.llm.range_coder import decode_ids, encode_ids
from recordferry.llm.token_files import (
    read_block_index,
    read_token_files,
    unpack_block,
    write_token_files,
)
from recordferry.llm.tokenizing import DEFAULT_FILE, TokenizerFile
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

END = 2
# Synthetic fragments that could be tokenized incorrectly when a text is split and encoded piece by piece.
FRAGMENTS = [
    *"aZ9.,'|<> \t\n\x0b\x1c\x85\xa0 ́\x00éÉßÿ×ªİΣ語📦½",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


def tokenizer_path(name=DEFAULT_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    tokenizer_file = TokenizerFile()
    assert tokenizer_file.is_wordwise
    encoder = tokenizer_file.encoder()
    return lambda texts: [
        ids
        for batch in encoder(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encode, texts):
    assert encode(texts) == list(map(library, texts))


def test_latin1_tokens_match_reference_next_to_each_character_class(library, encode):
    texts = [
        f"{neighbor}{chr(code_point)}{chr(code_point)}{neighbor}"
        for code_point in range(256)
        for neighbor in ("", "a", "7", "!")
    ]
    assert encode(texts) == list(map(library, texts))


def test_context_intervals_cover_range_and_map_back_to_ids():
    training_ids = np.random.default_rng(0).zipf(1.3, (6, 3000)) % 1024
    all_ids = np.arange(1024)
    model = ContextMixture(training_ids, 10)
    for context in model.ranks[training_ids[:2, :256]].T:
        predictions = model.predict(*np.repeat(context[:, None], len(all_ids), axis=1))
        starts, widths = model.intervals(predictions, all_ids, model.ranks)
        assert widths.min() > 0 and [*sorted(starts), 2**INTERVAL_BITS] == [
            0,
            *np.cumsum(widths[np.argsort(starts)]),
        ]
        for endpoints in (starts, starts + widths - 1):
            assert np.array_equal(model.find(predictions, endpoints), all_ids)


@pytest.mark.parametrize("id_bits", [1, 7, 16, 18, MAX_ID_BITS])
@pytest.mark.parametrize("count", [0, 1, 257, 40_000])
def test_range_coder_round_trips_token_ids(id_bits, count):
    rng = np.random.default_rng(count)
    max_id = 2**id_bits - 1
    for ids in (
        rng.integers(0, max_id + 1, count),
        np.full(count, max_id),
        max_id - rng.zipf(1.5, count) % max_id,
    ):
        assert np.array_equal(decode_ids(encode_ids(ids, id_bits), count, id_bits), ids)


@pytest.mark.parametrize("ids", [[-1], [2**16]])
def test_rejects_out_of_vocabulary_ids(ids):
    with pytest.raises(ValueError):
        encode_ids(np.array(ids), 16)


@pytest.mark.parametrize("order, most_bits", [(0, 4.6), (1, 1.6), (2, 1.6)])
def test_each_context_order_meets_compression_target(order, most_bits):
    # There are 16 distinct IDs. The previous ``order`` IDs narrow the next to two; a shorter context allows all 16.
    rng, ids = np.random.default_rng(order), [0, 0]
    for choice in rng.integers(0, 2 if order else 16, 300_000).tolist():
        ids.append((sum(ids[len(ids) - order :]) + choice) % 16)
    assert 8 * len(encode_ids(np.array(ids) * 1000, 16)) / len(ids) < most_bits


def test_edge_case_rows_round_trip_in_order(spark, large_inputs, library, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), None),
        (1, ""),
        (2, " \n"),
        (3, generate_text(0, 60_000)),
        *[(4, "same <|endoftext|>")] * 40,
    ]
    rows += [(n, generate_text(n, 30)) for n in range(5, 90)]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1])).selectExpr(
        "*", "1 AS source", "2 AS start"
    )
    index_df = write_token_files(
        docs_df, str(tmp_path / "token files"), END, block_ids=2000
    )
    token_sequences = [[*library(text), END] for _, text in rows]
    starts = accumulate(map(len, token_sequences), initial=0)
    assert_rows(
        read_token_files(index_df),
        [
            (row[0], start, len(ids), ids)
            for row, start, ids in zip(rows, starts, token_sequences)
        ],
    )

    blocks = index_df.orderBy("file", "offset").collect()
    stream = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "token files").glob("*.bin"))
    )
    ends = list(accumulate(block.length for block in blocks))
    assert len({block.file for block in blocks}) > 1 and ends[-1] == len(stream)
    decoded = [
        unpack_block(stream[end - block.length : end])[1]
        for block, end in zip(blocks, ends)
    ]
    assert np.concatenate(decoded).tolist() == [
        token_id for ids in token_sequences for token_id in ids
    ]


def test_duplicate_id_ordering_is_independent_of_partitioning(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(n, 5)) for n in range(20)])
    first_index_df, second_index_df = (
        write_token_files(docs_df.repartition(n), str(tmp_path / str(n)), END)
        for n in (1, 5)
    )
    assert_rows(read_token_files(first_index_df), read_token_files(second_index_df))


def test_corruption_is_detected_and_isolated_to_one_block(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    index_df = write_token_files(
        documents(spark, [(n, generate_text(n, 20)) for n in range(3)]),
        output_dir,
        END,
        block_ids=1,
    )
    block = index_df.filter("first_doc_id = 1").first()
    path = Path(block.file.removeprefix("file:"))
    content = bytearray(path.read_bytes())
    # Flip one bit to simulate corruption.
    content[block.offset + block.length // 2] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match=f"block at {block.offset} of .* is damaged"):
        read_token_files(index_df).collect()
    assert_rows(
        read_token_files(
            read_block_index(spark, output_dir).filter("first_doc_id != 1")
        ).select("doc_id"),
        [(0,), (2,)],
    )


def test_whitespace_sensitive_tokenizer_encodes_full_text(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\n and Case"
    index_df = write_token_files(
        documents(spark, [(1, text)]), str(tmp_path / "tokens"), 70_000, path
    )
    assert read_token_files(index_df).first().token_ids == [
        *Tokenizer.from_file(path).encode(text).ids,
        70_000,
    ]


def test_accepts_empty_input_and_rejects_nonempty_output_dir(spark, tmp_path):
    assert (
        read_token_files(
            write_token_files(documents(spark, []), str(tmp_path / "tokens"), END)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), END)


def test_round_trip_query_matches_reference_tokenizer(spark, data_dir, library):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*library(text), END], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_file_round_trip(spark, data_dir), expected)
