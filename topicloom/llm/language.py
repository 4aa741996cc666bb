"""Document-level language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, share
from topicloom.functions.once import with_column_once
from topicloom.llm.documents import limit_text_batches, packed, unpack_columns
from topicloom.llm.kernels.byte_network import ByteNetwork, split_into_windows
from topicloom.llm.kernels.texts import to_string_array, batch_by_bytes
from topicloom.llm.ranks import hash_to_unit_interval

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its labels. ``network`` is None when ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over all bytes of the text."""
        weighted_probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.network:
            windows, text_indices, window_sizes = split_into_windows(texts)
            np.add.at(
                weighted_probs[:, 1:],
                text_indices,
                self.network.probabilities(windows) * window_sizes[:, None],
            )
            weighted_probs *= pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )[:, None]
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            weighted_probs.argmax(axis=1)
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_samples: int = 20_000,
    sample_characters: int = 360,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Texts are split into labelled passages of ``sample_characters`` characters. At most ``max_samples`` passages
    are sampled, stratified equally by language where there is enough data. Within a language, sampling is
    uniform regardless of a passage's position in its text. For a given seed, the sample depends only on the texts.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    passage_starts = F.sequence(F.lit(1), F.length("text"), F.lit(sample_characters))
    counts = broadcast_if_small(
        valid_df.groupBy("lang").agg(F.sum(F.size(passage_starts)).alias("count"))
    )
    texts = with_column_once(
        valid_df.select("lang", "text").join(counts, "lang"),
        "key",
        F.xxhash64(F.lit(seed), "text"),
    )
    sample = (
        texts.withColumn("start", F.explode(passage_starts))
        .withColumn(
            "turn", hash_to_unit_interval(F.xxhash64("key", "start")) * F.col("count")
        )
        .filter(F.col("turn") * counts.count() < max_samples)
        .select(
            "turn",
            "lang",
            F.substring("text", F.col("start"), sample_characters).alias("text"),
        )
        .filter(F.col("text").rlike(_LETTER))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_samples)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices, _ = split_into_windows(to_string_array(sample["text"]))
    return LanguageModel(
        tuple(languages), ByteNetwork.fit(windows, labels[text_indices], steps, seed)
    )


def _with_prediction(documents: DataFrame, model: LanguageModel) -> DataFrame:
    limit_text_batches(documents.sparkSession)
    broadcast_model = share(documents.sparkSession, model)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(batch)
                for _, batch in batch_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and run inference twice.
    return packed(documents, prediction=predict.asNondeterministic()("text"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], predicted from the full text alone and without a shuffle.

    A multilingual text scores roughly the proportion of its dominant language. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model had no training data. Ties are broken by
    language name. Ids and duplicate rows do not affect predictions, and empty input gives empty output.
    Existing columns with the output names are overwritten. Time and memory are linear in text length.
    """
    prediction = F.col("prediction")
    predicted_df = _with_prediction(documents, model)
    return unpack_columns(
        predicted_df, lang_pred=prediction["language"], score=prediction["score"]
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows pass.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER))
    meets_threshold = (F.col("prediction.language") != UNDETERMINED) & (
        F.col("prediction.score") >= min_score
    )
    return unpack_columns(_with_prediction(documents, model).filter(meets_threshold))
