"""Byte-level BPE vocabulary loading, and pre-tokenization of text into the words that merges apply to."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from recordferry.llm.arrays import bytes_to_texts, texts_to_bytes
from recordferry.llm.words import LETTER, NUMBER, OTHER, SPACE, classify_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that vocabulary files map to the same code point. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: id to bytes, byte to id, ranked merges as (left, right, result), and special token ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]

    @staticmethod
    def load(path: str | os.PathLike | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + n): byte
            for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
        }
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in special_ids.items()}
        tokens |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in tokens
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return Vocabulary(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.large_binary(),
            ),
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                np.int32,
            ),
            special_ids,
        )

    def splitter(self) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
        """Return a pre-tokenizer that maps texts to a flat array of words and each text's offset into it."""
        classify_char = cache(_classify_character)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
            data, offsets = texts_to_bytes(texts)
            bounds = zip(offsets.tolist(), offsets[1:].tolist())
            spans = [
                match.span()
                for start, end in bounds
                for match in special_pattern.finditer(data.data, start, end)
            ]
            is_start = _word_starts(
                data,
                classify_bytes(data, classify_char),
                np.append(offsets, np.array(spans, np.int64)),
            )
            for start, end in spans:
                is_start[start + 1 : end] = False
            starts = np.flatnonzero(is_start)
            return bytes_to_texts(data, starts), np.searchsorted(starts, offsets)

        return split


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", SPACE: "\n"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        OTHER,
    )


def _word_starts(
    data: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, with one entry per byte plus one for the end. Words never cross ``boundaries``.

    A word is a run of one character class. The last whitespace character before a word is split off, and is
    prepended to that word if it is a plain space. A contraction is a separate word if its apostrophe starts one.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes == SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
