from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, plain_words
from topicloom.llm.decontamination import SpacedSeedMatcher
from topicloom.llm.kernels.spaced_seeds import iter_seed_hashes

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("width", "substitutions"), [(13, 2), (16, 3), (8, 1), (8, 0), (1, 0)]
)
def test_at_least_one_seed_matches_after_allowed_substitutions(width, substitutions):
    tokens = np.random.default_rng(0).integers(1 << 63, size=width, dtype=np.uint64)
    seeds = np.concatenate(list(iter_seed_hashes(tokens, width, substitutions)))
    for positions in combinations(range(width), substitutions):
        mutated = tokens + np.isin(np.arange(width), positions)
        assert (
            np.concatenate(list(iter_seed_hashes(mutated, width, substitutions)))
            == seeds
        ).any()


def reference_overlaps(document, item):
    """Yield overlaps by checking every alignment and merging 13-word windows with at most two mismatches."""
    match_matrix = np.array(plain_words(document), str)[:, None] == np.array(
        plain_words(item), str
    )
    for diagonal in range(-len(match_matrix), match_matrix.shape[1]):
        matches, spans = match_matrix.diagonal(diagonal), []
        for start in range(len(matches) - 12 if matches.sum() > 10 else 0):
            if matches[start : start + 13].sum() >= 11:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + 13,
                    )
                )
        yield from (
            (start + max(-diagonal, 0), start + max(diagonal, 0), end - start)
            for start, end in spans
        )


def test_overlaps_match_sliding_window_reference(table):
    gen = TextGenerator()
    items = [gen.text(gen.random.randint(13, 60)) for _ in range(8)]
    texts = [gen.text(100) for _ in range(5)]
    texts += [
        f"{gen.text(8000)} {items[0]}",
        f"“{items[1].upper().replace(' ', ', ')}”",
    ]
    for _ in range(40):
        words = gen.random.choice(items).split()[gen.random.randrange(8) :]
        positions = gen.random.sample(
            range(len(words)), len(words) // gen.random.randint(2, 12)
        )
        leaked_text = gen.changed(" ".join(words), positions)
        texts.append(
            " ".join(
                [
                    *gen.words(gen.random.randrange(9)),
                    leaked_text,
                    *gen.words(gen.random.randrange(9)),
                ]
            )
        )
    # A match split across adjacent documents must not count as an overlap.
    texts += [" ".join(items[2].split()[:7]), " ".join(items[2].split()[7:14])]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    ]
    assert 20 < len({doc_id for doc_id, *_ in expected}) < 42
    assert_rows_equal(
        SpacedSeedMatcher().overlaps(
            table(enumerate(texts)), table(enumerate(items), BENCHMARK_SCHEMA)
        ),
        expected,
    )


@pytest.mark.usefixtures("nothing_fits")
def test_handles_short_items_nulls_and_duplicates(table):
    gen = TextGenerator()
    long = gen.text(20)
    short = gen.text(9)
    tiny = gen.text(7)
    benchmark_df = table(
        [(1, long), (1, long), (None, short), (3, tiny), (4, None), (5, "")],
        BENCHMARK_SCHEMA,
    )
    contaminated_rows = [
        (None, long),
        (1, f"{short} and {long}"),
        (2, short),
        (2, short),
    ]
    clean_rows = [
        (1, tiny),
        (3, gen.changed(short, [2, 4])),
        *((4, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = table(contaminated_rows + clean_rows)
    expected = [
        (None, True, 1, 20, 1),
        (1, True, 2, 20, 1),
        (2, True, 1, 9, None),
        (2, True, 1, 9, None),
    ]
    expected = [(*row, 0) for row in expected]
    expected += [
        (doc_id, False, 0, 0, None, int(text == tiny)) for doc_id, text in clean_rows
    ]
    assert_rows_equal(SpacedSeedMatcher().report(docs_df, benchmark_df), expected)
    decontaminated_df = SpacedSeedMatcher().decontaminate(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_allowed_substitutions_scale_with_item_length_and_single_words_match(table):
    gen = TextGenerator()
    item = gen.text(10)
    texts = [f"{gen.text(5)} {gen.changed(item, [pos])}" for pos in range(10)]
    docs_df = table(enumerate([*texts, gen.changed(item, [2, 7]), "so, yes!"]))
    overlaps_df = SpacedSeedMatcher().overlaps(
        docs_df, table([(1, item), (2, "Yes")], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        overlaps_df,
        [*((doc_id, 1, 5, 0, 10) for doc_id in range(10)), (11, 2, 1, 0, 1)],
    )


def test_handles_empty_documents_or_benchmark(table):
    rows = [(1, TextGenerator().text(30))]
    assert (
        SpacedSeedMatcher()
        .decontaminate(table(rows), table([], BENCHMARK_SCHEMA))
        .count()
        == 1
    )
    assert (
        SpacedSeedMatcher().report(table([]), table(rows, BENCHMARK_SCHEMA)).collect()
        == []
    )
