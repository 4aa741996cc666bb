import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from topicloom.kernels.terms import FrequentTerms
from topicloom.operators import ranking
from topicloom.operators.terms import Tokenizer
from topicloom.operators.training import build_corpus
from topicloom.operators.vocabulary import (
    ALL_TERMS,
    check_vocabulary,
    estimate_distinct_terms,
    estimate_term_counts,
    summarize_corpus,
)


@pytest.fixture
def documents(spark):
    texts = ["可可 牛奶 可可 的 我们", "牛奶 咖啡 茶", "可可 咖啡 蒸菜", "的 茶", None]
    return spark.createDataFrame(enumerate(texts), "doc_id long, text string")


@pytest.fixture
def tokenizer(spark):
    return Tokenizer(spark.createDataFrame([("我们",), ("的",)], "word string"))


@pytest.mark.usefixtures("either_plan")
def test_build_corpus_breaks_ties_by_code_point_and_keeps_empty_documents(
    documents, tokenizer
):
    corpus = build_corpus(documents, tokenizer, vocabulary_size=3)
    assert_rows_equal(
        corpus.vocabulary, [(0, "可可", 3), (1, "咖啡", 2), (2, "牛奶", 2)]
    )
    expected_vectors = [
        (0, [0, 2], [2, 1]),
        (1, [1, 2], [1, 1]),
        (2, [0, 1], [1, 1]),
        (3, [], []),
        (4, [], []),
    ]
    assert_rows_equal(corpus.vectors, expected_vectors)
    assert (corpus.document_count, corpus.vocabulary_size, corpus.token_count) == (
        5,
        3,
        7,
    )


@pytest.mark.parametrize(
    ("rows", "size", "expected"),
    [(5, 3, (5, 4, 3, 7)), (5, ALL_TERMS, (5, 4, 4, 8)), (0, 3, (0, 0, 0, 0))],
)
def test_summarize_corpus(documents, tokenizer, rows, size, expected):
    documents = documents.filter(documents.doc_id < rows)
    assert_rows_equal(
        summarize_corpus(documents, tokenizer.count_terms(documents), size), [expected]
    )


@pytest.mark.parametrize(
    "entries",
    [
        [(0, "aa"), (2, "bb")],
        [(0, "aa"), (0, "bb")],
        [(0, "aa"), (1, "aa")],
        [(-1, "aa"), (1, "bb")],
    ],
    ids=["gap", "shared id", "repeated term", "negative id"],
)
def test_rejects_inconsistent_vocabulary(spark, entries):
    with pytest.raises(ValueError, match="one to one"):
        check_vocabulary(spark.createDataFrame(entries, "term_id int, term string"))


@pytest.mark.parametrize("keep", [1, 300])
def test_estimated_counts_drop_rare_terms_within_error_bound(spark, keep):
    rng = random.Random(1)
    lines = [[f"w{int(rng.paretovariate(0.4))}" for _ in range(50)] for _ in range(400)]
    exact_counts = Counter(term for line in lines for term in line)
    tokenized_df = spark.createDataFrame(
        [(line,) for line in [*lines, []]], "terms array<string>"
    )
    estimates = dict(
        estimate_term_counts(
            tokenized_df.repartition(4), keep, error_share=0.001
        ).collect()
    )
    assert keep <= len(estimates) < len(exact_counts)
    assert all(
        0 <= count - estimates.get(term, 0) <= exact_counts.total() * 0.001
        for term, count in exact_counts.items()
    )


@pytest.mark.parametrize("order", [list, sorted], ids=["mixed", "in runs"])
@pytest.mark.parametrize("common", [0, 10_000])
def test_frequent_terms_sketch_has_bounded_size_and_error(order, common):
    rng = random.Random(1)
    terms = [f"w{int(rng.paretovariate(0.7))}" for _ in range(common)] + [
        f"rare{i}" for i in range(30_000)
    ]
    terms, sketch = order(rng.sample(terms, len(terms))), FrequentTerms(
        keep=50, error_share=0.005
    )
    for start in range(0, len(terms), 130):
        sketch.add(pa.array(terms[start : start + 130]))
        assert len(sketch) <= 400
    estimates = dict(zip(*sketch.counts().to_pydict().values()))
    assert len(estimates) >= 50 and min(estimates.values()) >= 1
    assert all(
        0 <= count - estimates.get(term, 0) <= len(terms) * 0.005
        for term, count in Counter(terms).items()
    )


@pytest.mark.parametrize("size", [1, 20, 25, 500])
def test_histogram_cutoff_returns_exact_top_k(spark, monkeypatch, size):
    monkeypatch.setattr(ranking, "_MAX_MERGED_ROWS", 0)
    rows = [(f"w{i:03d}", i % 10) for i in range(100)]
    top_k_df = ranking.most_frequent(
        spark.createDataFrame(rows, ["word", "uses"]), "word", "uses", size
    )
    assert top_k_df.collect() == sorted(rows, key=lambda row: -row[1])[:size]


@pytest.mark.usefixtures("many_partitions")
def test_row_index_is_contiguous_and_skewed_leading_key_is_split(spark):
    rows = [("hot" if i % 3 else f"file{i % 7}", i) for i in range(900)]
    indexed_df = ranking.with_row_index(
        spark.createDataFrame(rows, ["name", "pos"]), "place", "name", "pos"
    )
    assert_rows_equal(
        indexed_df, [(*row, index) for index, row in enumerate(sorted(rows))]
    )
    assert max(indexed_df.rdd.glom().map(len).collect()) < 250


def test_distinct_term_estimate_returns_overall_row_for_empty_corpus(spark):
    empty_df = spark.createDataFrame([], "file_name string, terms array<string>")
    assert_rows_equal(estimate_distinct_terms(empty_df, "file_name"), [(None, 0, 0, 0)])
