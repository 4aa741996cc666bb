import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, physical_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator
from topicloom.llm import substrings
from topicloom.llm.substrings import estimate_counts, remove_repeated_passages

COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def reference_substring_dedup(rows, width):
    words_by_doc = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    windows_by_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for (doc_id, _), words, windows in zip(rows, words_by_doc, windows_by_doc):
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, cleaned_text, len(words), len(removed_positions)


def corpus():
    text_gen = TextGenerator()
    passage = text_gen.words(60)
    long_doc = text_gen.words(40_000)
    rng = text_gen.random
    texts = [
        " ".join(text_gen.words(rng.randrange(50)) + passage[: rng.randint(30, 60)])
        for _ in range(60)
    ]
    texts += [
        " ".join(long_doc),
        "\t\r\n\x0b\x0c".join(long_doc[-35:]),
        " ".join(long_doc[:34]),
        "\xa0".join(long_doc[100:200]),
    ]
    texts += [
        f"{' '.join(passage).upper()} end",
        "la " * 36,
        "lu " * 35,
        *EDGE_CASE_TEXTS,
    ]
    return list(enumerate(texts))


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    rng = np.random.default_rng(0)
    hashes = rng.integers(200_000, size=50_000).astype(np.uint32)
    increments = np.ones(50_000, np.uint32)
    exact_counts = np.bincount(hashes)[hashes]
    assert (estimate_counts(hashes, increments, 1000) >= exact_counts).all()
    estimates = estimate_counts(hashes, increments, 200_000)
    assert (estimates >= exact_counts).all() and 0 < (
        estimates[exact_counts == 1] > 1
    ).mean() < 0.02


def test_dedup_matches_reference_and_shuffles_texts_once(table):
    cleaned_df = remove_repeated_passages(table(corpus()), part_bytes=30_000)
    assert_rows_equal(cleaned_df, reference_substring_dedup(corpus(), 35))
    assert (
        cleaned_df.columns == COLUMNS
        and physical_plan(cleaned_df).count("ReusedExchange") == 2
    )


@pytest.mark.parametrize("width", [1, 35])
def test_handles_sketch_collisions_null_ids_and_duplicate_rows(
    table, monkeypatch, width
):
    monkeypatch.setattr(substrings, "_COUNTERS_PER_WINDOW", 1)
    rows = [(doc_id % 4 or None, text) for doc_id, text in corpus()]
    rows += [(None, TextGenerator(1).text(40))] * 30 + [(1, "a b")] * 2
    assert_rows_equal(
        remove_repeated_passages(table(rows), width, part_bytes=100_000),
        reference_substring_dedup(rows, width),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_with_no_full_window(table, rows):
    assert_rows_equal(
        remove_repeated_passages(table(rows)), reference_substring_dedup(rows, 35)
    )
