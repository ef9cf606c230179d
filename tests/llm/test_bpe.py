import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordferry.llm import bpe, queries
from recordferry.llm.lexicon import Lexicon, compile_lexicon
from recordferry.llm.merges import BpeMerger
from recordferry.llm.vocabulary import DEFAULT_FILE, Vocabulary
from recordferry.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

# Synthetic fragments that exercise pre-tokenization boundaries.
FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85\xa0　​\0stdmS1²!é語📦́",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|end",
    " the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


WORDS = st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=5).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    st.lists(WORDS),
)
def test_lexicon_lookup_matches_source_mapping(ids_by_word, extra_words):
    words = [*extra_words, *ids_by_word]
    ids, lengths = Lexicon(compile_lexicon(ids_by_word)).lookup(
        pa.array(words, pa.binary())
    )
    assert lengths.tolist() == [len(ids_by_word.get(word, [])) for word in words]
    assert ids.tolist() == [
        token_id for word in words for token_id in ids_by_word.get(word, [])
    ]


def test_lexicon_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    compile_lexicon(
        {a + b: [stems[a], suffixes[b]] for a in stems for b in suffixes}
    ).tofile(tmp_path / "lexicon")
    lexicon = Lexicon.map_file(str(tmp_path / "lexicon"))
    assert len(lexicon.keys) - 1 == len("wtj" + "alk" + "ump" + "ing" + "ed") + 1
    assert lexicon.lookup(pa.array([b"talked", b"talk"]))[0].tolist() == [2, 8]
    assert not lexicon.keys.flags.writeable


def test_encoding_random_texts_matches_reference_tokenizer(vocabulary, library):
    rng = random.Random(0)
    merger = BpeMerger(vocabulary)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [
        f"{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0xE000, 0x33500, 7)
    ]
    texts += [pattern * n for pattern in ("a", "=", "the", "01") for n in range(80)]
    texts += ["a" * 50_001, " " * 999, "".join(rng.choices("abcde", k=100_000))]
    lexicon_words = [b" the", b"'s", b"\n", "語".encode()]
    lexicon = Lexicon(
        compile_lexicon(
            {word: merger(pa.array([word]))[0].tolist() for word in lexicon_words}
        )
    )
    assert bpe.Encoder(vocabulary, lexicon)(
        pa.array(texts)
    ).to_pylist() == encode_with_library(library, texts)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's <|endoftext|> 📦"),
        (3, "same"),
        (3, "same"),
        (4, generate_text(0, 400_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    lexicon_path = bpe.build_lexicon(docs, vocabulary, words=200)
    result = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary, lexicon_path), vocabulary
    ).collect()
    assert [row.token_ids for row in result] == encode_with_library(
        library, [row.text for row in result]
    )
    assert_rows(
        [(row.doc_id, row.decoded) for row in result],
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_conflicting_columns_preserved(result)


def test_lexicon_selects_most_frequent_words_within_size_limit(spark, vocabulary):
    docs = documents(spark, [(1, " a a a a b b b"), (2, " c c d d e")])
    assert_rows(bpe._frequent_words(docs, vocabulary, 3), [(b" a",), (b" b",)])


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    id_lists = np.random.default_rng(0).integers(300, size=(300, 6)).tolist() + [
        [50256, 60_000, 64]
    ]
    cases = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ] + [(None, ""), ([None, -1], "")]
    encoded_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "token_ids array<int>"
    )
    assert_rows(bpe.decode_documents(encoded_df, vocabulary), cases)


def test_handles_invalid_utf8_and_empty_input(spark, vocabulary):
    # The text deliberately contains an invalid UTF-8 byte.
    encoded_df = bpe.encode_documents(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), vocabulary
    )
    assert bpe.decode_documents(encoded_df, vocabulary).first().decoded == "a�"
    assert bpe.encode_documents(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, data_dir, library):
    doc_ids, texts = zip(*read_sample_rows(data_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, ids in zip(doc_ids, encode_with_library(library, texts)):
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs],
            )
        )
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)
