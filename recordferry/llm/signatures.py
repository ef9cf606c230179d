"""An index of bit-sliced Bloom signatures (Goodwin et al., "BitFunnel", 2017).

A document's *signature* is a Bloom filter of its terms. The signatures in a *block* of documents are stored
transposed: a *slice* holds one bit position across all of them. ANDing a few slices gives every document in
the block that may contain a term, with no false negatives. A frequent term is inserted once for each
frequency tier it reaches, which also gives an upper bound on its frequency in the document.

Documents in a block have similar lengths so that they can share one signature size. Each block also stores its
vocabulary and the exact term frequencies per document. Blocks are independent and built without a shuffle, so
the index of a corpus is the union of the indexes of its parts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordferry.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    row_slices,
    mix64,
    texts_to_bytes,
)
from recordferry.llm.words import split_words, hash_whitespace_words

BLOCK_BYTES, BLOCK_DOCUMENTS = 2**20, 2**10
BITS_PER_KEY, PROBES = 16, 6
# Minimum term frequency for each tier.
TIERS = (1, 2, 3, 5, 9, 17)
# Terms are runs of ASCII letters, digits and any non-ASCII characters.
IS_TERM_BYTE = np.array(
    [
        byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)

# Dtypes of the block arrays that are serialized as raw bytes.
PACKED_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i8",
    "slices": "u1",
    "postings": "<u4",
    "counts": "<u4",
}
BLOCK_SCHEMA = pa.schema(
    {
        "n_documents": pa.int64(),
        "n_terms": pa.int64(),
        "terms": pa.list_(pa.binary()),
        "holders": pa.list_(pa.int32()),
    }
    | dict.fromkeys(PACKED_DTYPES, pa.binary())
)


def tokenize_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, lowercasing ASCII only, and return the terms and each text's start offset."""
    data, offsets = texts_to_bytes(pc.ascii_lower(texts))
    terms, offsets = split_words(data, offsets, IS_TERM_BYTE.take(data))
    return terms.cast(pa.binary()).dictionary_encode(), offsets


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Return the term hashes used to select slices."""
    return hash_whitespace_words(terms.view(pa.string()))[0]


def _slice_indices(
    hashes: np.ndarray, tier: int, n_slices: int
) -> Iterator[np.ndarray]:
    """Yield each term's slice index in the given tier, one array per probe."""
    keys = mix64(hashes + np.uint64(tier))
    for probe in range(PROBES):
        yield (
            (keys + np.uint64(probe) * (keys >> 32) & 0xFFFFFFFF) * np.uint64(n_slices)
            >> 32
        ).view(np.int64)


@dataclass(frozen=True)
class SignatureBlock:
    """A block of indexed documents.

    ``lengths`` are measured in terms. ``postings`` are sorted, and each packs a document index and a term index
    into one integer.
    """

    terms: pa.Array
    doc_ids: np.ndarray
    lengths: np.ndarray
    slices: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of_texts(
        doc_ids: np.ndarray, texts: pa.Array, bits_per_key: float = BITS_PER_KEY
    ) -> SignatureBlock | None:
        """Build a block from the texts that have at least one term, or return None if there are none."""
        terms, offsets = tokenize_terms(texts)
        if not len(terms):
            return None
        lengths = np.diff(offsets)
        vocab_size = len(terms.dictionary)
        doc_ids = doc_ids[lengths > 0]
        lengths = lengths[lengths > 0]
        doc_term_keys = (
            offsets_to_run_ids(lengths_to_offsets(lengths)) * vocab_size
            + terms.indices.to_numpy()
        )
        postings, counts = np.unique(
            doc_term_keys.astype(np.uint32), return_counts=True
        )
        doc_indices = postings // vocab_size
        hashes = term_hashes(terms.dictionary)[postings % vocab_size]

        keys_per_doc = np.bincount(doc_indices, np.searchsorted(TIERS, counts, "right"))
        bits = np.zeros(
            (len(doc_ids), int(bits_per_key * keys_per_doc.max()) + 1), bool
        )
        for tier, min_count in enumerate(TIERS):
            in_tier = np.flatnonzero(counts >= min_count)
            for slice_indices in _slice_indices(hashes[in_tier], tier, bits.shape[1]):
                bits[doc_indices[in_tier], slice_indices] = True
        return SignatureBlock(
            terms.dictionary,
            doc_ids,
            lengths,
            np.packbits(bits, axis=0).T.ravel(),
            postings,
            counts,
        )

    @staticmethod
    def of_row(batch: pa.RecordBatch, row: int) -> SignatureBlock:
        """Deserialize a block from an index row."""
        arrays = {
            name: np.frombuffer(batch[name][row].as_py(), dtype)
            for name, dtype in PACKED_DTYPES.items()
        }
        return SignatureBlock(batch["terms"][row].values, **arrays)

    def as_row(self) -> pa.RecordBatch:
        """Serialize the block to an index row, with each term's document frequency in ``holders``."""
        offsets = [0, len(self.terms)]
        doc_freqs = np.bincount(self.postings % len(self.terms)).astype(np.int32)
        list_cols = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.terms, doc_freqs)
        ]
        binary_cols = [
            [getattr(self, name).astype(dtype).tobytes()]
            for name, dtype in PACKED_DTYPES.items()
        ]
        return pa.record_batch(
            [[len(self.doc_ids)], [self.lengths.sum()], *list_cols, *binary_cols],
            BLOCK_SCHEMA,
        )

    def tiers_reached(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of ``TIERS`` reached, indexed by term and document."""
        slices = self.slices.reshape(-1, (len(self.doc_ids) + 7) // 8)
        tier_counts = np.zeros((len(hashes), len(self.doc_ids)), np.uint8)
        match_mask = np.uint8(0xFF)
        for tier in range(len(TIERS)):
            for slice_indices in _slice_indices(hashes, tier, len(slices)):
                match_mask = match_mask & slices[slice_indices]
            tier_counts += np.unpackbits(match_mask, axis=1, count=len(self.doc_ids))
        return tier_counts

    def most_occurrences(self) -> np.ndarray:
        """Return the maximum possible term frequency, indexed by number of tiers reached and document."""
        return np.minimum(np.array([*TIERS, 2**62])[:, None] - 1, self.lengths)

    def places_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's index in the block's vocabulary, or -1 if absent. ``terms`` must be distinct."""
        query_indices = pc.index_in(self.terms, terms).fill_null(-1).to_numpy()
        term_indices = np.full(len(terms), -1)
        term_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        return term_indices

    def occurrences(
        self, doc_indices: np.ndarray, term_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact term frequency for each (document index, term index) pair."""
        keys = (doc_indices * len(self.terms) + term_indices).astype(np.uint32)
        pos = np.searchsorted(self.postings, keys, "right") - 1
        return np.where(
            (term_indices >= 0) & (self.postings[pos] == keys), self.counts[pos], 0
        ).astype(np.int64)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], bits_per_key: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        size_buckets = np.frexp(sizes)[1] // 2
        for bucket in np.unique(size_buckets):
            bucket_rows = np.flatnonzero(size_buckets == bucket)
            # A minimum size per document caps the documents per block, which keeps postings within 32 bits.
            effective_sizes = np.maximum(
                sizes[bucket_rows], BLOCK_BYTES // BLOCK_DOCUMENTS
            )
            for rows in row_slices(lengths_to_offsets(effective_sizes), BLOCK_BYTES):
                block_docs = batch.take(bucket_rows[rows])
                if block := SignatureBlock.of_texts(
                    block_docs["doc_id"].to_numpy(), block_docs["text"], bits_per_key
                ):
                    yield block.as_row()


def index_documents(docs: DataFrame, bits_per_key: float = BITS_PER_KEY) -> DataFrame:
    """Build the signature index of a corpus, one row per block, for ``lexical.search_index``.

    Lowering ``bits_per_key`` shrinks the index and slows searches, but does not affect results. Rows with no id
    or no terms, such as null and empty texts, are dropped. Texts are never truncated, and duplicate rows are
    indexed as separate documents. Other columns are ignored, and empty input produces no blocks.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    return texts.mapInArrow(
        partial(_build_blocks, bits_per_key=bits_per_key),
        from_arrow_schema(BLOCK_SCHEMA),
    )
