import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator
from topicloom.llm.kernels.ball_tree import BallTree, TopKScores, Query, SparseVectors
from topicloom.llm.lexical_search import LexicalSearch

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_bm25_ranking(documents, items, top_k=10, k1_tenths=8, b_percent=90):
    term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in documents
        if (terms := extract_terms(text))
    ]
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)

    def score_term(term, counts):
        idf = math.floor(
            1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = (
            100
            - b_percent
            + b_percent * counts.total() * len(term_counts) // total_terms
        )
        return idf * (
            10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm)
        )

    for item_id, text in set(items):
        query_terms = set(extract_terms(text))
        scores = [
            (
                sum(score_term(term, counts) for term in query_terms & set(counts)),
                doc_id,
            )
            for doc_id, counts in term_counts
        ]
        scores.sort(key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0))
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(scores[:top_k], 1)
            if score
        )


def build_ball_tree(matrix, leaf_size):
    rows, cols = np.nonzero(matrix)
    return BallTree(
        SparseVectors(np.bincount(rows), cols, matrix[rows, cols]),
        list(range(len(matrix))),
        leaf_size,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 4, 10**6]),
    st.integers(1, 5),
    st.integers(1, 4),
)
def test_ball_tree_finds_top_k_inner_products_with_ties(
    seed, upper_bound, leaf_size, k
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(upper_bound, size=(40, 6)) * (rng.random((40, 6)) < 0.4)
    matrix[np.arange(40), rng.integers(6, size=40)] += 1
    weights = rng.integers(upper_bound, size=8)
    top_scores = TopKScores(k)
    build_ball_tree(matrix, leaf_size).search(Query(np.arange(8), weights), top_scores)
    expected = sorted(
        (-score, row)
        for row, score in enumerate((matrix @ weights[:6]).tolist())
        if score
    )
    assert top_scores.ranked() == [(-neg_score, row) for neg_score, row in expected[:k]]


def test_ball_tree_prunes_nodes_that_cannot_reach_top_k():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 30, size=(1024, 16)) + 1000 * np.eye(16, dtype=int).repeat(
        64, axis=0
    )
    query = Query(np.arange(16), np.array([100] + [1] * 15))
    assert build_ball_tree(matrix, 16).search(query, TopKScores(5)) <= 256


@pytest.mark.parametrize(
    "search",
    [
        LexicalSearch(),
        LexicalSearch(3, 12, 75, leaf_size=3, shard_entries=1, block_bytes=600),
    ],
)
def test_ranking_matches_brute_force_bm25(table, configure, search):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    text_gen = TextGenerator(syllables="ba ce di É")
    texts = [text_gen.text(text_gen.random.randint(1, 120)) for _ in range(200)]
    documents = list(enumerate(texts + [texts[0]] * 100 + [text_gen.text(60_000)]))[
        ::-1
    ]
    items = list(
        enumerate(
            [
                texts[0][:80],
                *(text_gen.text(text_gen.random.randint(1, 12)) for _ in range(12)),
            ]
        )
    )
    expected = reference_bm25_ranking(
        documents, items, search.top, search.k1_tenths, search.b_percent
    )
    assert_rows_equal(
        search.rank(table(documents), table(items, BENCHMARK_SCHEMA)), expected
    )


def test_handles_nulls_duplicates_and_edge_case_texts(table):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "One x"),
        (20, "one, X"),
        (20, "one, X"),
        (-(2**63), "ÉTÉ a_b\x00c ONE"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x x x"),
        (30, "été"),
        (31, "ÉtÉ b"),
        (31, "ÉtÉ b"),
        (31, "y"),
        (32, "none"),
    ]
    ranked_df = LexicalSearch().rank(table(documents), table(items, BENCHMARK_SCHEMA))
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(ranked_df, reference_bm25_ranking(documents, items))


def test_term_in_nearly_all_documents_scores_zero(table):
    documents = [(doc_id, "common") for doc_id in range(600)] + [(600, "common rare")]
    ranked_df = LexicalSearch().rank(
        table(documents), table([(1, "common"), (2, "common rare")], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(ranked_df.drop("score"), [(2, 1, 600)])


def test_empty_corpus_or_benchmark_returns_no_rows(table):
    assert (
        LexicalSearch().rank(table([]), table([(1, "one")], BENCHMARK_SCHEMA)).collect()
        == []
    )
    assert (
        LexicalSearch().rank(table([(1, "one")]), table([], BENCHMARK_SCHEMA)).collect()
        == []
    )
