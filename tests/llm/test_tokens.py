import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, physical_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator
from topicloom.llm.kernels import encoder
from topicloom.llm.kernels.encoder import Encoder
from topicloom.llm.kernels.texts import to_string_array
from topicloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from topicloom.llm.tokens import (
    count_tokens,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r.,'1aZéàßΣİ中😀\x1f\x85\xa0́  　",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b",
    TextGenerator().text(5000),
    "repeated",
    "repeated",
]


@cache
def both(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(tokenizer, splitting_encoder, texts):
    counts, ids = splitting_encoder.encode(
        to_string_array(pa.array(texts, pa.string()))
    )
    expected = [reference_encode(tokenizer, text) for text in texts]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
        expected, []
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_splitting_preserves_token_ids(name, texts):
    assert_same_ids(*both(name), texts)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_encoder_splits_texts_and_handles_cache_collisions(name, monkeypatch):
    monkeypatch.setattr(encoder, "_SLOT_BITS", 6)
    tokenizer, _ = both(name)
    splitting_encoder = Encoder(tokenizer.to_str())
    for seed in range(6):
        similar_words = f"a a\0 {'a' * 14} {'a' * 15} {'a' * 15}{seed}"
        assert_same_ids(
            tokenizer,
            splitting_encoder,
            [similar_words, TextGenerator(seed, "ba ce di").text(60)],
        )
    assert np.count_nonzero(splitting_encoder._cached_counts) > 40


def test_skips_splitting_for_context_dependent_tokenizer():
    tokenizer_config = json.loads(both(COUNTING_TOKENIZER)[0].to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Tokenizer.from_str(json.dumps(tokenizer_config)),
        Encoder(json.dumps(tokenizer_config)),
        ["one.\ntwo, three"],
    )


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_token_counts_match_reference_tokenizer(table, texts):
    documents_df = table(
        [(None, text, -1) for text in texts], "doc_id long, text string, n_tokens int"
    )
    counts_df = count_tokens(
        documents_df, resolve_tokenizer_path(COUNTING_TOKENIZER), batch_bytes=1000
    )
    assert (
        counts_df.columns == documents_df.columns
        and "Exchange" not in physical_plan(counts_df)
    )
    tokenizer, _ = both(COUNTING_TOKENIZER)
    assert_rows_equal(
        counts_df.select("text", "n_tokens"),
        [(text, len(reference_encode(tokenizer, text))) for text in texts],
    )


@pytest.mark.parametrize("texts", [[*TEXTS, "a " * 63, "a " * 64], []])
def test_appends_eos_token_and_splits_into_max_length_pieces(table, texts):
    rows = [(i % 5 or None, text) for i, text in enumerate(texts)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*reference_encode(both(PACKING_TOKENIZER)[0], text), 7], "<u4")
        pieces = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, i, 64 * i, len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]
    assert_rows_equal(
        tokenize_into_pieces(
            table(rows), resolve_tokenizer_path(PACKING_TOKENIZER), 64, 7
        ),
        expected,
    )
