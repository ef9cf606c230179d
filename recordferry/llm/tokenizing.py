"""Batch tokenization with the tokenizers library, encoding each distinct word only once.

This fast path applies to tokenizers that are guaranteed to encode whitespace-delimited pieces independently.
Other tokenizers fall back to encoding full texts. Both paths produce the same token ids as the library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

from recordferry.llm.arrays import (
    lengths_to_offsets,
    row_slices,
    texts_to_bytes,
    text_slices,
)
from recordferry.llm.vocabulary import PRINTABLE_BYTES
from recordferry.llm.words import split_words

DEFAULT_FILE = "word_bpe_49k.json"
ID_LIST_TYPE = pa.list_(pa.int32())
# Limit the bytes or words per call, since the library uses on the order of a hundred bytes per token.
CALL_BYTES, CALL_WORDS = 2**14, 64
PIECES_PER_RESULT = 2**15

# Normalizers and pre-tokenizers of a lowercasing tokenizer with end-of-word suffixes. None uses context across whitespace.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_END = "</w>"
# Latin-1 letters and printable ASCII except ' and |. The steps above only lowercase these pieces and split by character class.
SIMPLE_PIECE_PATTERN = "^[!-&(-{}~À-ÖØ-öø-ÿ]+$"


def _byte_code_points() -> np.ndarray:
    """Return the code point that represents each byte in a byte-level vocabulary."""
    code_points = np.arange(256, dtype="<u2")
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    code_points[non_printable] = 256 + np.arange(len(non_printable))
    return code_points


def _is_wordwise(config: dict) -> bool:
    def is_standalone(token: dict) -> bool:
        depends_on_context = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not (
            depends_on_context
            or re.search(rf"\s|{SIMPLE_PIECE_PATTERN}", token["content"])
        )

    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORDWISE_SPLITTERS
        and model.get("end_of_word_suffix") == WORD_END
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            chr(code_point) + WORD_END in model["vocab"]
            for code_point in _byte_code_points()
        )
        and all(map(is_standalone, config["added_tokens"]))
    )


def _encode_batches(tokenizer: Tokenizer, batches: Iterable[list[str]]) -> pa.Array:
    encoded_batches = (
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for texts in batches
    )
    chunks = [
        pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
        for encodings in encoded_batches
    ]
    return pa.chunked_array(chunks, ID_LIST_TYPE).combine_chunks()


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return _encode_batches(
        tokenizer, (texts[rows].to_pylist() for rows in text_slices(texts, CALL_BYTES))
    )


def _concat_id_lists(
    id_lists: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the id lists selected by ``indices`` into one list per pair of consecutive offsets."""
    selected = id_lists.take(indices[offsets[0] : offsets[-1]])
    return pa.ListArray.from_arrays(
        selected.offsets.take(offsets - offsets[0]), selected.values
    )


class _WordwiseEncoder:
    """Encode texts on an executor. Simple pieces bypass the normalizer and pre-tokenizer, which dominate the runtime."""

    def __init__(self, tokenizer: Tokenizer, ends_word: np.ndarray):
        self.whole = tokenizer
        self.bare = Tokenizer(tokenizer.model)
        self.ends_word = ends_word
        self.bare.pre_tokenizer, self.spellings = (
            CharDelimiterSplit(" "),
            _byte_code_points(),
        )
        self.spellings[ord(" ")] = ord(" ")

    def _words(self, words: pa.Array) -> pa.Array:
        data, offsets = texts_to_bytes(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
        )
        byte_level_text = self.spellings[data].tobytes().decode("utf-16-le")
        batch_offsets = [*offsets[::CALL_WORDS], len(data)]
        ids = _encode_batches(
            self.bare,
            ([byte_level_text[start:stop]] for start, stop in pairwise(batch_offsets)),
        ).flatten()
        word_ends = np.flatnonzero(self.ends_word[ids.to_numpy()]) + 1
        return pa.ListArray.from_arrays(np.append(0, word_ends).astype(np.int32), ids)

    def _simple_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = texts_to_bytes(pc.utf8_lower(pieces))
        is_letter = (data - ord("a") < 26) | (data >= 0x80)
        is_digit = data - ord("0") < 10
        boundaries = (
            np.flatnonzero(
                (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
            )
            + 1
        )
        words, offsets = split_words(
            data, offsets, np.ones(len(data), bool), boundaries
        )
        words = words.dictionary_encode()
        return _concat_id_lists(self._words(words.dictionary), words.indices, offsets)

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(pieces, SIMPLE_PIECE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        simple_ids = self._simple_pieces(pieces.filter(is_simple))
        fallback_pieces = pieces.filter(~is_simple)
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), len(simple_ids) + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays(
            [simple_ids, _encode_full_texts(self.whole, fallback_pieces)]
        ).take(indices)

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        pieces = pc.ascii_split_whitespace(texts)
        offsets = lengths_to_offsets(pc.list_value_length(pieces))
        pieces = pieces.flatten().dictionary_encode()
        id_lists = self._pieces(pieces.dictionary)
        for rows in row_slices(offsets, PIECES_PER_RESULT):
            yield _concat_id_lists(
                id_lists, pieces.indices, offsets[rows.start : rows.stop + 1]
            )


class TokenizerFile:
    """A tokenizer definition in the tokenizers JSON format. Defaults to ``DEFAULT_FILE`` in ``TOKENIZER_DIR``.

    The contents are serialized with each task, so executors do not need access to the file.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        vocab = Tokenizer.from_buffer(self._definition).get_vocab()
        self.largest_id, self.is_wordwise = max(vocab.values()), _is_wordwise(
            json.loads(self._definition)
        )
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(WORD_END)]
        ] = True

    def encoder(self) -> Callable[[pa.Array], Iterator[pa.Array]]:
        """Return a function that encodes non-null texts in batches, without special tokens, padding or truncation."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # Disable the BPE word cache: it outlives its tokenizer and would grow with every task a worker runs.
            tokenizer.model._resize_cache(0)
        if self.is_wordwise:
            return _WordwiseEncoder(tokenizer, self._ends_word)
        return lambda texts: (
            _encode_full_texts(tokenizer, texts[rows]) for rows in text_slices(texts)
        )
