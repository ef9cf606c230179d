import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recordferry.llm import queries
from recordferry.llm.arrays import lengths_to_offsets
from recordferry.llm.lexical import BM25Scorer, TopKSearch, rank_documents, search_index
from recordferry.llm.signatures import SignatureBlock, index_documents, term_hashes
from recordferry.operators.frames import create_local_dataframe
from recordferry.workspace import save
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def weights(doc_term_counts):
    doc_freqs = Counter(term for counts in doc_term_counts for term in counts)
    return Counter(
        {
            term: math.floor(
                1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq + 1))
            )
            for term, doc_freq in doc_freqs.items()
        }
    )


def brute_force(docs, query_rows, k, k1=12, b=25):
    doc_term_counts = [
        (doc_id, terms(text))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    idf = weights([counts for _, counts in doc_term_counts])
    for item_id, text in query_rows:
        query_terms, scores = terms(text), []
        for doc_id, counts in doc_term_counts:
            length_norm = (
                100 - b + b * counts.total() * len(doc_term_counts) // total_terms
            )
            matches = [
                (query_terms[term] * idf[term], counts[term])
                for term in query_terms.keys() & counts.keys()
            ]
            scores.append(
                (
                    -sum(
                        weight * (10**9 * tf // (1000 * tf + k1 * length_norm))
                        for weight, tf in matches
                    ),
                    doc_id,
                )
            )
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
            if score
        )


@pytest.mark.parametrize("bits_per_key", [0.5, 8])
def test_signatures_never_underestimate_term_frequency(bits_per_key):
    texts = [generate_text(n, n * n + 1) for n in range(30)]
    block = SignatureBlock.of_texts(np.arange(30), pa.array(texts), bits_per_key)
    upper_bounds = np.take_along_axis(
        block.most_occurrences(), block.tiers_reached(term_hashes(block.terms)), axis=0
    )
    exact_counts = np.array(
        [
            [counts[term] for term in block.terms.to_pylist()]
            for counts in map(terms, texts)
        ]
    ).T
    assert (upper_bounds >= exact_counts).all()
    assert ((upper_bounds > 0) & (exact_counts == 0)).mean() < (
        0.01 if bits_per_key == 8 else 1
    )


def test_score_bounds_prune_most_documents():
    docs = [(n, generate_text(n, 100)) for n in range(4000)]
    query_rows = [(n, generate_text(-n - 5000, 15)) for n in range(20)]
    idf = weights([terms(text) for _, text in docs])
    query_term_counts = [terms(text) for _, text in query_rows]
    weighted_terms = [
        (term, idf[term] * tf)
        for counts in query_term_counts
        for term, tf in counts.items()
    ]
    query_terms, term_weights = zip(*weighted_terms)
    offsets = lengths_to_offsets(list(map(len, query_term_counts)))
    scorer = BM25Scorer(4000, 400_000, 12, 25)
    search = TopKSearch(
        pa.array(query_terms).dictionary_encode(),
        np.array(term_weights),
        offsets,
        scorer,
        10,
    )
    for start in range(0, len(docs), 500):
        ids, texts = zip(*docs[start : start + 500])
        search.visit(SignatureBlock.of_texts(np.array(ids), pa.array(texts)))
    assert list(zip(search.doc_ids.ravel(), search.scores.ravel())) == [
        hit[2:] for hit in brute_force(docs, query_rows, 10)
    ]
    assert search.rescored_pairs < 0.05 * len(docs) * len(query_rows)


@pytest.mark.parametrize(
    "bits_per_key, k1, b", [(8, 12, 25), (0.1, 20, 100), (8, 0, 0)]
)
def test_multi_pass_search_of_merged_index_with_many_duplicates_matches_brute_force(
    spark, large_inputs, bits_per_key, k1, b
):
    docs = [
        (n, generate_text(0, 40) if n % 3 == 0 else generate_text(n, n))
        for n in range(300)
    ]
    query_rows = [
        (0, generate_text(0, 40)),
        *[(n, generate_text(-n - 500, n)) for n in range(1, 25)],
    ]
    first_index, second_index = (
        index_documents(documents(spark, batch), bits_per_key)
        for batch in (docs[150:], docs[:150])
    )
    hits_df = search_index(
        save(first_index.union(second_index)),
        items(spark, query_rows),
        7,
        k1=k1,
        b=b,
        pass_bytes=2000,
    )
    assert_rows(hits_df, brute_force(docs, query_rows, 7, k1, b))


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (None, "Rare"),
        (4, "RARE é_É"),
        (4, "RARE é_É"),
        (4, "É"),
        (-5, "rare É é"),
    ]
    docs += [
        (6, f"{generate_text(0, 400_000)} needle"),
        (7, "x" * 3_000_000),
        (8, "ka " * 100_000),
    ]
    query_rows = [
        (1, "rare, Rare"),
        (2, "É"),
        (3, None),
        (4, "..."),
        (5, "unheard"),
        (6, "needle"),
        (7, generate_text(1, 50_000)),
    ]
    queries_df = items(
        spark, [*query_rows, query_rows[0], (1, "a lesser text"), (None, "rare")]
    )
    hits_df = rank_documents(
        with_conflicting_columns(documents(spark, docs)),
        with_conflicting_columns(queries_df),
        2,
    )
    assert_rows(hits_df, brute_force(docs, query_rows, 2))


def test_zero_idf_term_returns_no_hits(spark):
    assert rank_documents(
        documents(spark, [(n, "everywhere") for n in range(600)]),
        items(spark, [(1, "everywhere")]),
    ).isEmpty()


def test_handles_empty_inputs(spark):
    assert (
        rank_documents(documents(spark, []), items(spark, [(1, "a")])).collect() == []
    )
    assert (
        rank_documents(documents(spark, [(1, "a")]), items(spark, [])).collect() == []
    )


def test_indexing_does_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        index_documents(queries.read_table(spark, data_dir, "documents"))
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(spark, queries.signature_search, data_dir)
