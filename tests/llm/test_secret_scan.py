"""All passwords, keys and tokens in this module are synthetic test data."""

import base64
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import physical_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator
from topicloom.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *"=: \"'\n😀é.",
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "AKIA",
    "MADEUP",
    "0123456789abcdef",
    "token=",
]


def pattern_spans(text, with_names=False):
    matches = [
        (match.start(0 if with_names else group), pattern_index, kind, match.end(group))
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    text_gen = TextGenerator(
        0, "the in er an re on at en nd ti es or te of ed is it al ar st"
    )
    rows = [*enumerate(text_gen.text(40) for _ in range(150)), (None, None)]
    return RandomnessModel.fit(
        generate_labelled_samples(
            spark.createDataFrame(rows, "doc_id long, text string")
        )
    )


def test_pattern_spans_match_reference_regex_scan(table, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=80)) for _ in range(200)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "token=token = madeupvalue",
        f"😀 secret: '{'ab' * 16}'",
        "😀 passwd=made-up-value " * 3000,
        "f" * 100_000,
    ]
    documents_df = table(
        [(None, text, "old") for text in texts],
        "doc_id long, text string, secrets string",
    )
    scanned_df = find_secrets(documents_df, model)
    assert scanned_df.columns == documents_df.columns and not re.search(
        "Python|Exchange", physical_plan(scanned_df)
    )
    actual = [
        [tuple(span) for span in row.secrets if span.kind != "random"]
        for row in scanned_df.collect()
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {kind for spans in actual[:200] for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_with_names_includes_key_name_in_assignment_span(table, model):
    documents_df = table([(1, f"😀 Api_Key = '{'ab' * 16}' token=short")])
    spans = find_secrets(documents_df, model, with_names=True).first().secrets
    assert [tuple(span) for span in spans if span.kind != "random"] == [
        ("assign", 2, 45),
        ("hex", 13, 45),
    ]


def test_model_detects_unseen_keys_and_ignores_identifiers(table, model):
    rng = random.Random(1)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(50)
    ]
    identifiers = (
        "AbstractSingletonProxyFactoryBean maximum_retry_attempts_2024 internationalization getElementsByClassName "
        "src/main/resources/templates DEFAULT_CONNECTION_TIMEOUT state-of-the-art-language-modelling"
    ).split()
    rows = find_secrets(
        table((0, f"😀 {word}.") for word in keys + identifiers), model
    ).collect()
    detected = [
        ("random", 2, len(row.text) - 1) in map(tuple, row.secrets) for row in rows
    ]
    assert sum(detected[:200]) >= 195 and not any(detected[200:])


def test_random_spans_match_reference_markov_chain_scoring(table, model):
    def score_token(token):
        log_ratios = [
            model.log_ratios[128 * ord(prev) + ord(curr)]
            for prev, curr in zip(token, token[1:])
        ]
        return sum(log_ratios) / len(log_ratios)

    rng = random.Random(2)
    parts = [base64.b64encode(rng.randbytes(6)).decode() for _ in range(20)]
    parts += ["request_", "Handler", "-table", " ", "😀", "."] * 4
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(100)]
    candidates = [
        [
            (match, score_token(match[0]))
            for match in re.finditer(r"[A-Za-z0-9+/_-]{20,}", text)
        ]
        for text in texts
    ]
    assert {
        score > 0.5 for doc_candidates in candidates for _, score in doc_candidates
    } == {True, False}
    rows = find_secrets(table(enumerate(texts)), model).collect()
    actual = [
        [(span.start, span.end) for span in row.secrets if span.kind == "random"]
        for row in rows
    ]
    assert actual == [
        [match.span() for match, score in doc_candidates if score > 0.5]
        for doc_candidates in candidates
    ]


def test_samples_are_capped_and_drawn_from_entire_text(table):
    samples = generate_labelled_samples(
        table([(1, "early " * 500 + "zzlate " * 500)]), max_samples=400
    ).collect()
    assert (
        len(samples) == 400
        and 70 < sum("zzlate" in row.sample.lower() for row in samples) < 130
    )


def test_score_is_mean_log_likelihood_ratio(spark):
    samples = [("abab", True), ("aa b", False), (None, True), ("ab", None)]
    model = RandomnessModel.fit(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    expected = (
        math.log((2.5 / 35) / (0.5 / 34)) + math.log((1.5 / 34) / (0.5 / 33))
    ) / 2
    assert spark.range(1).select(model.score(F.lit("aba"))).first()[0] == pytest.approx(
        expected, rel=1e-3
    )


def test_fit_and_scan_handle_empty_input(table):
    assert (
        find_secrets(
            table([]), RandomnessModel.fit(generate_labelled_samples(table([])))
        ).collect()
        == []
    )
