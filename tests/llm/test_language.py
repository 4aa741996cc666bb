import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_column, physical_plan
from tests.llm.made_up import TextGenerator
from topicloom.llm.kernels.byte_network import (
    FILTER_WIDTHS,
    FILTERS_PER_WIDTH,
    WINDOW,
    ByteNetwork,
    split_into_windows,
)
from topicloom.llm.kernels.texts import to_string_array
from topicloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The first two use the same letters, so only character order distinguishes them.
SYLLABLES = {"aa": "bra sti klo nem", "bb": "bar sit kol men", "cc": "zü qué ño xy"}


def texts(lang, n_texts, n_words, seed):
    gen = TextGenerator(seed, SYLLABLES[lang])
    return [gen.text(n_words) for _ in range(n_texts)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, text, lang)
        for lang, count in zip(SYLLABLES, (600, 60, 30))
        for text in texts(lang, count, 60, 0)
    ]
    rows += [(0, None, "aa"), (0, "123 !", "digits"), (0, "bra bra", None)]
    return fit_language_model(
        spark.createDataFrame(rows, SCHEMA), max_samples=150, steps=120
    )


def test_gradients_match_finite_differences():
    windows, labels, _ = split_into_windows(
        to_string_array(pa.array([TextGenerator(seed).text(25) for seed in range(3)]))
    )
    initial_network = ByteNetwork.random(3, np.random.default_rng(0))
    network = ByteNetwork(
        *(array.astype(float) for array in vars(initial_network).values())
    )

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(labels)), labels]
        ).mean()

    for weights, gradients in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        max_grad_idx = np.abs(gradients).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_idx] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients.flat[max_grad_idx], rel=1e-3
        )


def test_probabilities_match_reference_forward_pass():
    windows, _, _ = split_into_windows(
        to_string_array(pa.array([TextGenerator().text(25)]))
    )
    network = ByteNetwork.fit(windows, np.arange(len(windows)), steps=3, seed=0)
    for window, actual in zip(windows, network.probabilities(windows)):
        features, offsets = [], range(WINDOW - max(FILTER_WIDTHS) + 1)
        for filter_idx, width in enumerate(np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)):
            patches = (
                network.embeddings[window[offset : offset + width]].ravel()
                for offset in offsets
            )
            max_pooled = max(
                patch @ network.filters[: len(patch), filter_idx] for patch in patches
            )
            features.append(max(max_pooled + network.filter_bias[filter_idx], 0))
        exp_logits = np.exp(features @ network.output + network.output_bias)
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_training_samples_from_all_parts_of_long_text(table):
    (prefix,), (suffix,), (other,) = (texts(lang, 1, 1500, 4) for lang in SYLLABLES)
    model = fit_language_model(
        table([(1, f"{prefix} {suffix}", "both"), (2, other, "other")], SCHEMA),
        80,
        steps=120,
    )
    unseen = to_string_array(pa.array([texts(lang, 1, 20, 5)[0] for lang in SYLLABLES]))
    predictions = model.predict(unseen).to_pylist()
    assert [row["language"] for row in predictions if row["score"] > 0.99] == [
        "both",
        "both",
        "other",
    ]


def test_predicts_language_of_unseen_texts_ignoring_existing_labels(table, model):
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (lang_idx, text, "wrong")
        for lang_idx, lang in enumerate(SYLLABLES)
        for text in texts(lang, 50, 6, 1)
    ]
    predictions = identify_languages(table(rows, SCHEMA), model).collect()
    assert (
        np.mean([row.lang_pred == model.languages[row.doc_id] for row in predictions])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(model):
    (prefix,), (suffix,) = texts("aa", 1, 8000, 2), texts("bb", 1, 24_000, 2)
    (prediction,) = model.predict(
        to_string_array(pa.array([f"{prefix} {suffix}"]))
    ).to_pylist()
    assert prediction == {"language": "bb", "score": pytest.approx(0.75, abs=0.03)}


def test_texts_without_letters_are_undetermined_and_mixed_language_texts_are_dropped(
    table, model
):
    mixed = " ".join(texts(lang, 1, 300, 3)[0] for lang in SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, mixed),
        (None, "züqué ñoxy"),
        (None, "züqué ñoxy"),
    ]
    docs_df = table(
        [(*row, -1.0) for row in rows], "doc_id long, text string, score double"
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()][:3] == [
        ("und", 0.0)
    ] * 3
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.collect() == docs_df.collect()[4:]
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    table,
):
    docs_df = table([(1, "words", None), (2, "12", "aa")], SCHEMA)
    model = fit_language_model(docs_df)
    assert collect_column(identify_languages(docs_df, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_column(filter_by_language_score(docs_df, model), "doc_id") == [1]
    assert (
        identify_languages(
            table([], SCHEMA), fit_language_model(table([], SCHEMA))
        ).collect()
        == []
    )
