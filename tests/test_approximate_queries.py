"""Tests that approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal
from topicloom.limits import CELL_ROWS
from topicloom.plans import mixtures, neighbors, quality, terms, text, zorder


def test_approx_distinct_terms_are_within_five_percent(spark, folder, tables):
    line_counts = Counter()
    term_counts = defaultdict(Counter)
    for (file_name, _), line in tables.corpus.items():
        for key in (file_name, None):
            line_counts[key] += 1
            term_counts[key].update(tables.terms(line))
    rows = terms.approx_distinct_terms(spark, folder).collect()
    assert Counter(row.file_name for row in rows) == Counter(line_counts.keys())
    for file_name, document_count, token_count, estimate in rows:
        assert (document_count, token_count) == (
            line_counts[file_name],
            term_counts[file_name].total(),
        )
        assert estimate == pytest.approx(len(term_counts[file_name]), rel=0.05)


def test_approx_vocabulary_is_exact_for_small_corpus(spark, folder, tables):
    rows = terms.build_approx_vocabulary(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(tables.rows(terms.TOP_VOCABULARY_SQL))


def test_approx_vocabulary_stays_within_error_bound_when_terms_are_evicted(
    spark, tmp_path, configure
):
    rng, counts = np.random.default_rng(0), Counter()
    (tmp_path / "corpus_lines.parquet").mkdir()
    for part in range(spark.sparkContext.defaultParallelism + 1):
        words = [f"w{word_id}" for word_id in rng.integers(40_000, size=30_000)] + [
            "filler"
        ] * 500_000
        counts.update(words)
        lines = {
            "file_name": [f"{part}.txt"],
            "line_pos": [0],
            "line": [" ".join(words)],
        }
        pq.write_table(
            pa.table(lines), tmp_path / "corpus_lines.parquet" / f"{part}.parquet"
        )
    pq.write_table(pa.table({"line": ["the"]}), tmp_path / "stopword_lines.parquet")
    configure("spark.sql.files.openCostInBytes", 128 << 20)

    estimates = {
        row.term: row.estimated_count
        for row in terms.build_approx_vocabulary(spark, str(tmp_path)).collect()
    }
    max_error = 1 + counts.total() / 500_000
    assert len(estimates) == 10_000
    assert (
        0
        < max(abs(counts[term] - estimate) for term, estimate in estimates.items())
        <= max_error
    )
    assert (
        max(counts[term] for term in counts.keys() - estimates)
        <= min(map(counts.get, estimates)) + 2 * max_error
    )


def assert_close_to_exact(result, exact, queries, archive):
    rows = sorted(map(tuple, result))
    assert [row[:2] for row in rows] == sorted(row[:2] for row in exact)
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    assert len({(key, neighbor) for key, _, neighbor, _ in rows}) == len(rows)
    true_distances = [
        brute_force.distance(queries[key], archive[neighbor])
        for key, _, neighbor, _ in rows
    ]
    assert [row[3] for row in rows] == pytest.approx(true_distances)
    kth_distances = {key: distance for key, _, _, distance in sorted(exact)}
    assert sum(
        distance <= kth_distances[key] for key, _, _, distance in rows
    ) >= 0.85 * len(rows)
    assert sum(true_distances) <= 1.06 * sum(row[3] for row in exact)


@pytest.fixture
def in_any_key_ranges(spark, folder, tables, configure):
    """Run a query with one and with five key ranges per ordering, assert the rows match, and return them."""

    def run(query):
        single_range_rows = query(spark, folder).collect()
        configure(CELL_ROWS.key, len(tables.archive) // 5)
        assert_rows_equal(query(spark, folder), single_range_rows)
        return single_range_rows

    return run


def test_zorder_knn_join_is_close_to_exact(tables, in_any_key_ranges):
    queries = dict(
        tables.rows(f"SELECT query_id, theta FROM ({mixtures.VALID_QUERIES_SQL})")
    )
    exact = tables.rows(neighbors.EXACT_NEIGHBORS_SQL)
    assert_close_to_exact(
        in_any_key_ranges(zorder.knn_join_zorder), exact, queries, tables.archive
    )


def test_zorder_knn_self_join_is_close_to_exact(tables, in_any_key_ranges):
    rows = in_any_key_ranges(zorder.knn_whole_archive_approx)
    assert all(row.articleid != row.neighbor_id for row in rows)
    assert_close_to_exact(
        rows, tables.rows(neighbors.RELATED_ARCHIVE_SQL), tables.archive, tables.archive
    )


def test_recall_report_compares_approx_and_exact_search(spark, folder, tables):
    exact = defaultdict(dict)
    approx = defaultdict(dict)
    for key, _, neighbor, distance in tables.rows(neighbors.EXACT_NEIGHBORS_SQL):
        exact[key][neighbor] = distance
    for key, _, neighbor, distance in zorder.knn_join_zorder(spark, folder).collect():
        approx[key][neighbor] = distance
    overlap_counts = {key: len(exact[key].keys() & approx[key].keys()) for key in exact}
    expected = [
        (key, count, count / 5, max(exact[key].values()), max(approx[key].values()))
        for key, count in overlap_counts.items()
    ]
    assert_rows_equal(
        quality.evaluate_approximate_search_recall(spark, folder), expected
    )


def test_learned_boundaries_beat_longest_match_on_held_out_text(spark, folder, tables):
    vocabulary = {word for line in tables.corpus.values() for word in line.split(" ")}
    lengths = sorted({len(word) for word in vocabulary} - {0}, reverse=True)

    def segment_longest_match(remaining):
        while remaining:
            yield (
                word := next(
                    (remaining[:n] for n in lengths if remaining[:n] in vocabulary),
                    remaining[0],
                )
            )
            remaining = remaining[len(word) :]

    def get_boundaries(words_by_line):
        return {
            (line, end)
            for line, words in words_by_line.items()
            for end in list(accumulate(len(word) for word in words if word))[:-1]
        }

    def compute_f1(words_by_line):
        predicted = get_boundaries(words_by_line)
        return 2 * len(predicted & ground_truth) / (len(predicted) + len(ground_truth))

    ground_truth = get_boundaries(
        {line: segmented.split(" ") for line, (_, segmented) in tables.history.items()}
    )
    rows = {
        (row.file_name, row.line_pos): row
        for row in text.learn_word_boundaries(spark, folder).collect()
    }
    assert rows.keys() == tables.history.keys()
    for line, row in rows.items():
        assert (
            row.words.replace(" ", "")
            == row.unspaced
            == tables.history[line][1].replace(" ", "")
        )
        assert row.words == " ".join(filter(None, row.words.split(" ")))
    model_f1 = compute_f1({line: row.words.split(" ") for line, row in rows.items()})
    assert model_f1 > max(
        0.97,
        compute_f1(
            {line: segment_longest_match(row.unspaced) for line, row in rows.items()}
        ),
    )


def test_pretrained_segmenter_only_adds_spaces_and_mostly_matches_lexicon(
    spark, folder, tables
):
    rows = text.segment_with_pretrained_model(spark, folder).collect()
    texts = {
        key: plain_text.replace(" ", "")
        for key, plain_text in tables.rows(text.ARTICLE_TEXT_SQL)
    }
    assert len(rows) == len(texts)
    assert {row.articleid: row.words.replace(" ", "") for row in rows} == texts

    model_counts, lexicon_counts = (
        Counter(
            (key, word)
            for key, segmented, _ in result
            for word in segmented.split(" ")
            if word
        )
        for result in (rows, tables.rows(text.ARTICLE_WORDS_SQL))
    )
    assert model_counts.total() == sum(row.word_count for row in rows)
    assert (model_counts & lexicon_counts).total() > 0.6 * model_counts.total()
