import math
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal
from topicloom.kernels.words import MaxScoreSplitter, LongestMatchSplitter
from topicloom.operators.preparation import extract_text, drop_null_content
from topicloom.operators.segmentation import (
    CandidateWordFilter,
    fit_word_model,
    lexicon_segmenter,
    pretrained_segmenter,
    custom_segmenter,
)
from topicloom.plans.inputs import InputCatalog


def table(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def assert_segmentation(spark, segmenter, cases):
    df = spark.createDataFrame(
        [(text, text) for text in cases], "source string, text string"
    )
    assert_rows_equal(segmenter(df), cases.items())


@pytest.mark.usefixtures("either_plan")
def test_lexicon_segmenter_selects_longest_match_within_han_runs(spark):
    lexicon_df = table(
        spark,
        "word",
        ["巧克", "巧克力", "力和", "牛奶", "牛奶", "奶1", "𠀀𠀁", "热 巧", "", None],
    )
    cases = {
        "热巧克力和牛奶": "热 巧克力 和 牛奶",
        "牛奶1号，ok 巧克": "牛奶 1 号 ，ok 巧克",
        "𠀀𠀁𠀀　牛 奶": "𠀀𠀁 𠀀 　 牛 奶",
        "牛奶" * 5000: " ".join(["牛奶"] * 5000),
        "": "",
        None: None,
    }
    assert_segmentation(spark, lexicon_segmenter(lexicon_df), cases)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("words", [[], ["咖啡"]])
def test_unmatched_han_characters_become_separate_tokens(spark, words):
    assert_segmentation(
        spark, lexicon_segmenter(table(spark, "word", words)), {"牛奶ab": "牛 奶 ab"}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("甲乙𠀀a，", max_size=30), min_size=1),
    st.sets(st.text("甲乙𠀀", min_size=2, max_size=5)),
)
def test_longest_match_splitter_matches_brute_force(texts, words):
    splitter = LongestMatchSplitter(pa.table({"word": pa.array(words, pa.string())}))
    assert splitter(pa.array(texts)).to_pylist() == [
        brute_force.segment_longest_match(text, words) for text in texts
    ]


def test_large_batch_matches_per_row_segmentation():
    texts = ["甲乙丙" * (1 + row * 997 % 5000) for row in range(120)]
    segmented = LongestMatchSplitter(pa.table({"word": ["甲乙"]}))(
        pa.array(texts)
    ).to_pylist()
    assert segmented == [" ".join(["甲乙 丙"] * (len(text) // 3)) for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=12), min_size=1),
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.floats(-20, -1), min_size=1
    ),
)
def test_max_score_splitter_finds_optimal_segmentation(texts, scores):
    def score_word(word):
        return max(
            scores.get(word, -math.inf), {1: -8, 2: -13}.get(len(word), -math.inf)
        )

    @cache
    def compute_max_score(text):
        return max(
            (
                score_word(text[:n]) + compute_max_score(text[n:])
                for n in range(1, len(text) + 1)
            ),
            default=0,
        )

    entries = {
        "word": [*scores],
        "word_score": [*scores.values()],
        "char_score": [-3.0] * len(scores),
    }
    splitter = MaxScoreSplitter(pa.table(entries), [-5, -7], -3.0)
    for text, segmented in zip(texts, splitter(pa.array(texts)).to_pylist()):
        assert segmented.replace(" ", "") == text
        assert sum(map(score_word, segmented.split())) == pytest.approx(
            compute_max_score(text)
        )


@pytest.mark.usefixtures("either_plan")
def test_fitted_model_prefers_frequent_words_and_merges_unknown_characters(spark):
    corpus_df = table(spark, "text", ["研究 生命  起源"] * 20 + ["研究生 命", "", None])
    cases = {
        "研究生命起源": "研究 生命 起源",
        "研究咖啡起源": "研究 咖啡 起源",
        "": "",
        None: None,
    }
    assert_segmentation(spark, fit_word_model(corpus_df).segmenter(), cases)


def test_fitted_model_does_not_truncate_large_vocabulary(spark):
    corpus_df = spark.range(450_000).selectExpr("concat('w', id) AS text")
    assert (
        fit_word_model(corpus_df).entries.filter("word_score IS NOT NULL").count()
        == 450_000
    )


@pytest.mark.usefixtures("either_plan")
def test_pretrained_model_selects_minimum_cost_segmentation_of_han_runs(spark):
    costs = [
        ("研究", 9),
        ("研究", 3),
        ("生命", 3),
        ("研究生", 2),
        ("命", 5),
        ("起", 2),
        ("源", 2),
        ("起源", 4),
    ]
    costs += [("咖啡", None), ("ab", 0), (None, 1), (" 咖", 0)]
    cases = {
        "研究生命起源": "研究 生命 起源",
        "研究生abab咖啡。": "研究生 abab 咖 啡 。",
        "": "",
        None: None,
    }
    assert_segmentation(
        spark,
        pretrained_segmenter(spark.createDataFrame(costs, "word string, cost long")),
        cases,
    )


def test_default_cost_applies_only_to_unknown_characters(spark):
    costs = [
        ("甲乙", 40_006),
        ("甲", 5),
        ("丙丁", 40_005),
        ("丙", 5),
        ("戊己", 45_000),
        ("戊", 5),
        ("己", 50_000),
    ]
    cases = {"甲乙丙丁戊己": "甲 乙 丙丁 戊己"}
    assert_segmentation(
        spark,
        pretrained_segmenter(spark.createDataFrame(costs, "word string, cost long")),
        cases,
    )


def test_prefix_filter_has_no_false_negatives_and_few_false_positives(spark, generated):
    inputs = InputCatalog(spark, generated)
    lexicon_df = inputs.read("lexicon").filter(F.col("word").rlike(r"\A\S{2,}\z"))
    words = {word for (word,) in lexicon_df.collect()}
    candidates_df = extract_text(drop_null_content(inputs.read("articles"))).select(
        "text", CandidateWordFilter(lexicon_df)(F.col("text"))
    )
    word_lengths = set(map(len, words))
    substring_count = 0
    candidate_count = 0
    match_count = 0
    for text, candidates in candidates_df.collect():
        substrings = {
            text[start : start + length]
            for length in word_lengths
            for start in range(len(text) - length + 1)
        }
        assert substrings & words <= set(candidates)
        substring_count = substring_count + len(substrings)
        candidate_count = candidate_count + len(set(candidates))
        match_count = match_count + len(substrings & words)
    assert (
        candidate_count < 1.1 * match_count and candidate_count < substring_count / 20
    )


def test_custom_model_is_loaded_once_per_task(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda texts: [" ".join(text) for text in texts]

    df = table(spark, "text", ["ab", None] * 10).repartition(2)
    assert_rows_equal(custom_segmenter(load_model)(df), [("a b",), (None,)] * 10)
    assert load_count.value == 2
