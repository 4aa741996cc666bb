from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_column
from tests.llm.made_up import (
    TextGenerator,
    edit_distance,
    reference_components,
    plain_words,
    is_similar,
)
from topicloom.llm.kernels.alignment import are_similar, banded_distance
from topicloom.llm.kernels.order_minhash import WordHashes, labelled_shingles, sketch
from topicloom.llm.kernels.texts import to_string_array
from topicloom.llm.near_duplicates import OrderMinHash

sequences = st.lists(st.integers(0, 3), max_size=40)


def build_word_hashes(*texts):
    return WordHashes.of(to_string_array(pa.array(texts, pa.string())))


@settings(deadline=None, max_examples=300)
@given(sequences, sequences, st.integers(0, 40), st.integers(1, 9))
def test_banded_distance_is_exact_within_band_and_never_underestimates(
    left, right, band, strip_size
):
    actual = banded_distance(*sorted((left, right), key=len), band, strip_size)
    expected = edit_distance(left, right)
    assert actual == expected if expected <= band else actual >= expected


@settings(deadline=None, max_examples=300)
@given(sequences, sequences, sequences)
def test_similarity_matches_full_alignment(shared, left, right):
    left = shared + left[:6] + shared
    right = shared + right[:6] + shared[1:]
    assert are_similar(np.array(left), np.array(right), 0.8) == is_similar(left, right)


def test_band_widens_for_large_offset():
    words = np.arange(6000)
    assert are_similar(words[:5000], words[500:5500], 0.8)
    assert not are_similar(words[:5000], words[501:5501], 0.8)


def test_repeated_shingles_get_distinct_labels_within_each_text():
    counts, shingles = labelled_shingles(
        build_word_hashes("a " * 9, "a " * 7, "a b"), 5
    )
    assert counts.tolist() == [5, 3, 1]
    assert len(set(shingles[:5])) == 5 and list(shingles[5:8]) == list(shingles[:3])


def test_sketches_are_order_sensitive_and_batch_independent():
    text_gen = TextGenerator()
    parts = [text_gen.text(300) for _ in range(6)]
    text = " ".join(parts)
    variants = build_word_hashes(
        text, text_gen.changed(text, range(0, 1800, 360)), " ".join(parts[::-1])
    )
    original, edited, reordered = sketch(variants, 5, 3, 200)
    assert (original == edited).mean() > 0.8 and (original == reordered).mean() < 0.15
    assert (
        sketch(build_word_hashes(None, "other words", text), 5, 3, 200)[2] == original
    ).all()


def test_classes_match_all_pairs_alignment(table):
    text_gen = TextGenerator()
    texts = [text_gen.text(text_gen.random.randint(1, 300)) for _ in range(30)]
    frequent_text = text_gen.text(200)
    prefix = text_gen.text(100)
    long_text = text_gen.text(6000)
    texts += [
        text_gen.changed(frequent_text, [text_gen.random.randrange(200)])
        for _ in range(25)
    ] + [frequent_text.upper()] * 30
    texts += [
        long_text,
        text_gen.changed(long_text, range(0, 6000, 100)),
        " ".join(long_text.split()[::-1]),
    ]
    # The common prefix puts these in shared LSH buckets, but each matches only its own near-duplicate.
    prefixed_texts = [f"{prefix} {text_gen.text(30)}" for _ in range(30)]
    texts += prefixed_texts + [
        text_gen.changed(text, [-1]) for text in prefixed_texts[::2]
    ]
    chain_words = text_gen.words(260)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 61, 12)]
    text_gen.random.shuffle(texts)

    words = list(map(plain_words, texts))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(words[a], words[b])
    )
    class_ids = reference_components(range(len(texts)), pairs)
    sizes = Counter(class_ids.values())
    assert sorted(sizes.values())[-18:] == [2] * 16 + [6, 55]
    expected = [
        (doc_id, class_id, sizes[class_id], doc_id == class_id)
        for doc_id, class_id in class_ids.items()
    ]
    assert_rows_equal(
        OrderMinHash(block_rows=8).classes(table(enumerate(texts))), expected
    )
    assert_rows_equal(OrderMinHash().classes(table(enumerate(texts))), expected)


def test_pair_sharing_one_small_bucket_is_linked_regardless_of_pivot(table):
    text_gen, texts = TextGenerator(), []
    for _ in range(100):
        text = text_gen.text(100)
        # The prefix-only text is in every bucket that the other two share, but matches neither.
        texts += [
            text,
            text_gen.changed(text, range(40, 100, 5)),
            " ".join(text.split()[:40]),
        ]
    sketches = sketch(
        build_word_hashes(*texts), 5, OrderMinHash.minima, OrderMinHash.tables
    )
    expected = {
        start + 1
        for start in range(0, len(texts), 3)
        if (sketches[start] == sketches[start + 1]).any()
    }
    assert len(expected) > 20
    assert (
        set(
            collect_column(
                OrderMinHash().classes(table(enumerate(texts))).filter("not kept"),
                "doc_id",
            )
        )
        == expected
    )


def test_recall_is_at_least_90_percent_for_random_edits_within_threshold(table):
    text_gen, texts, edit_percents = TextGenerator(), [], (2, 5, 10, 15, 20)
    for num_words in (100, 200, 400) * 100:
        for percent in edit_percents:
            text = text_gen.text(num_words)
            texts += [
                text,
                text_gen.changed(
                    text,
                    text_gen.random.sample(
                        range(num_words), num_words * percent // 100
                    ),
                ),
            ]
    dropped_ids = set(
        collect_column(
            OrderMinHash().classes(table(enumerate(texts))).filter("not kept"), "doc_id"
        )
    )
    assert all(
        is_similar(plain_words(texts[doc_id - 1]), plain_words(texts[doc_id]))
        for doc_id in sorted(dropped_ids)[::20]
    )
    recall = {
        percent: len(dropped_ids & set(range(2 * i + 1, len(texts), 10))) / 300
        for i, percent in enumerate(edit_percents)
    }
    assert (
        all(doc_id % 2 for doc_id in dropped_ids)
        and recall.pop(20) >= 0.9
        and min(recall.values()) >= 0.99
    )


def test_non_matching_texts_in_hot_buckets_do_not_hide_duplicates(table):
    text_gen, texts = TextGenerator(), []
    prefix = text_gen.text(70)
    for _ in range(60):
        text = f"{prefix} {text_gen.text(30)}"
        # Every shingle after the prefix differs, so the pair collides only in the common prefix's hot buckets.
        texts += [text, text_gen.changed(text, range(70, 100, 3))]
    texts += [f"{prefix} {text_gen.text(30)}" for _ in range(3000)]
    classes_df = OrderMinHash(block_rows=64).classes(table(enumerate(texts)))
    assert_rows_equal(
        classes_df.filter("not kept").select("doc_id", "class_id"),
        [(i + 1, i) for i in range(0, 120, 2)],
    )


def test_original_text_is_also_compared_only_when_lines_were_removed(table):
    text_gen = TextGenerator()
    first, second, third, suffix = (
        text_gen.text(num_words) for num_words in (200, 100, 100, 20)
    )
    original_rows = [
        (1, first),
        (2, f"{first}\n{suffix}"),
        (3, second),
        (4, f"{first}\n{second}"),
        (5, first),
        (6, first),
    ]
    original_rows += [(7, third), (8, f"{third}\n---"), (9, f"{first}\n---")]
    cleaned_rows = [
        (1, first),
        (2, suffix),
        (3, second),
        (4, second),
        (5, text_gen.text(50)),
        (7, third),
        (8, "---"),
        (9, "---"),
    ]
    assert sorted(
        collect_column(
            OrderMinHash().deduplicate(table(cleaned_rows), table(original_rows)),
            "doc_id",
        )
    ) == [1, 3, 5, 7]


def test_keeps_one_row_per_class_with_nulls_and_duplicates(table, nothing_fits):
    text_gen = TextGenerator()
    first, second, third = (text_gen.text(100) for _ in range(3))
    rows = [
        (None, first),
        (5, text_gen.changed(first, [50])),
        (None, second),
        (None, second),
        (7, third),
        (7, third),
    ]
    documents_df = table(
        [*rows, (7, "a b"), (8, "A, b!"), (9, "a c"), (10, None), (11, ""), (12, "?!")]
    )
    deduplicated_df = OrderMinHash().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(collect_column(deduplicated_df, "doc_id")) == {
        5: 1,
        None: 1,
        7: 2,
        9: 1,
        10: 1,
        12: 1,
    }


def test_empty_input_returns_no_classes(table):
    assert OrderMinHash().classes(table([])).collect() == []
