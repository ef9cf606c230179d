"""Tokenize batches of text and hash their words and n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordferry.llm.arrays import (
    GOLDEN_RATIO_64,
    bytes_to_texts,
    uint64_windows,
    lengths_to_offsets,
    ranges,
    run_sums,
    mix64,
    texts_to_bytes,
)

LETTER, MARK, NUMBER, SPACE, OTHER = range(5)

# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x0F00),
    range(0x1000, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0xF900, 0xFB00),
    range(0x20000, 0x40000),
)
SINGLE_CHAR_WORD = OTHER + 1

# A flat array of word hashes, and each text's offset into it.
WordHashes = tuple[np.ndarray, np.ndarray]


def unicode_kind(character: str) -> int:
    """Classify a character by its Unicode general category."""
    char_classes = {"L": LETTER, "M": MARK, "N": NUMBER}
    return (
        SPACE
        if character.isspace()
        else char_classes.get(unicodedata.category(character)[0], OTHER)
    )


def classify_bytes(
    data: np.ndarray, classify_char: Callable[[str], int] = unicode_kind
) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. ``data`` must be valid UTF-8."""
    char_classes = np.array(
        [classify_char(chr(byte % 128)) for byte in range(256)], np.uint8
    ).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    distinct_classes = np.array(
        [classify_char(chr(code_point)) for code_point in distinct], np.uint8
    )
    char_classes[non_ascii] = distinct_classes[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def _word_spans(
    in_word: np.ndarray, *boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of ``in_word`` bytes, also splitting runs at ``boundaries``."""
    is_split = np.zeros(len(in_word) + 1, bool)
    is_split[1:-1] = in_word[1:] != in_word[:-1]
    for positions in boundaries:
        is_split[positions] = True
    split_points = np.flatnonzero(is_split)
    word_idx = np.flatnonzero(in_word[split_points[:-1]])
    return split_points[word_idx], np.diff(split_points)[word_idx]


def split_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, *boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of unhashed words and each text's offset into it."""
    starts, lengths = _word_spans(in_word, offsets, *boundaries)
    return bytes_to_texts(data[in_word], lengths_to_offsets(lengths)), np.searchsorted(
        starts, offsets
    )


def _hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, *boundaries: np.ndarray
) -> WordHashes:
    starts, lengths = _word_spans(in_word, offsets, *boundaries)
    windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash chunks of up to 8 bytes with their distance from the word's end, so their sum is order-sensitive."""
        chunks = windows[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )
        return mix64(chunks + mix64(remaining.view(np.uint64)))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * ranges(1, extra_chunks)
    hashes[long_words] += run_sums(
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
        lengths_to_offsets(extra_chunks),
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_whitespace_words(texts: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data, offsets = texts_to_bytes(pc.ascii_lower(texts))
    return _hash_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def _classify_word_char(character: str) -> int:
    char_class = unicode_kind(character)
    return (
        SINGLE_CHAR_WORD
        if char_class <= NUMBER
        and any(ord(character) in script for script in UNSPACED_SCRIPT_RANGES)
        else char_class
    )


def hash_alphanumeric_words(texts: pa.Array) -> WordHashes:
    """Hash lowercased runs of letters, marks and digits, ignoring differences in punctuation and whitespace.

    Within ``UNSPACED_SCRIPT_RANGES``, each such character is a separate word.
    """
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    char_classes = classify_bytes(data, _classify_word_char)
    in_word = char_classes <= NUMBER
    unspaced_idx = np.flatnonzero(char_classes == SINGLE_CHAR_WORD)
    in_word[unspaced_idx] = True
    char_starts = unspaced_idx[data[unspaced_idx] >= 0xC0]
    return _hash_words(
        data,
        offsets,
        in_word,
        char_starts,
        char_starts + np.where(data[char_starts] >= 0xF0, 4, 3),
    )


def hash_ngrams(words: WordHashes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``width`` words, and the number of n-grams in each text."""
    hashes, offsets = words
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    ngram_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[position : position + len(ngram_hashes)]
    return ngram_hashes[ranges(offsets[:-1], counts)], counts
