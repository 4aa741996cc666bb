"""Tests for word lookup tables that are too large to broadcast."""

import random

from tests.traffic import measure_io_bytes
from topicloom.limits import BROADCAST_ROWS
from topicloom.operators import lookup
from topicloom.operators.segmentation import fit_word_model


def test_batched_lookup_matches_broadcast_segmentation_with_bounded_io(
    spark, configure, monkeypatch
):
    rng = random.Random(0)
    words = [chr(0x4E00 + i) + chr(0x5E00 + i) for i in range(100)]
    segmented_texts = [" ".join(rng.choices(words, k=60)) for _ in range(2000)]
    model = fit_word_model(spark.createDataFrame(zip(segmented_texts), "text string"))
    texts = [text.replace(" ", "") for text in segmented_texts] + ["", "unlisted", None]
    df = spark.createDataFrame(
        [*enumerate(texts), (0, texts[0]), (None, None)], "id int, text string"
    ).coalesce(2)
    expected = model.segmenter()(df).collect()
    actual = []

    configure(BROADCAST_ROWS.key, 0)
    monkeypatch.setattr(lookup, "_PORTION_BYTES", 150_000, raising=False)
    io_bytes = measure_io_bytes(
        spark, lambda: actual.extend(model.segmenter()(df).collect())
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert io_bytes < 1.5 * len("".join(filter(None, texts)).encode())
