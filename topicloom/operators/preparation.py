"""Preprocess raw articles into segmented, cleaned text for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.html import html_to_text
from topicloom.functions.text import clean_text
from topicloom.model import AnyModel
from topicloom.operators.segmentation import Segmenter


def drop_null_content(articles: DataFrame) -> DataFrame:
    """Drop articles whose ``content`` is null. Empty strings are kept."""
    return articles.filter(F.col("content").isNotNull())


def extract_text(articles: DataFrame) -> DataFrame:
    """Replace ``content``, which may be HTML or plain text, with a plain ``text`` column."""
    return articles.withColumn("text", html_to_text(F.col("content"))).drop("content")


def preprocess(
    articles: DataFrame, segmenter: Segmenter | None, keep_letters: bool = False
) -> DataFrame:
    """Replace ``content`` with extracted, segmented and cleaned ``text``. Nulls are preserved.

    Space-delimited languages need no segmenter. No step shuffles, so jobs deduplicate
    afterwards, when the rows are smallest.
    """
    texts = extract_text(articles)
    segmented = texts if segmenter is None else segmenter(texts)
    return segmented.withColumn("text", clean_text(F.col("text"), keep_letters))


def preprocess_for_model(
    model: AnyModel, articles: DataFrame, segmenter: Segmenter | None
) -> DataFrame:
    """Run :func:`preprocess` with the model's settings. Han models need a segmenter, or no terms would match."""
    if segmenter is None and model.needs_segmenter:
        raise ValueError(
            "this model needs segmented text: give a lexicon, or say that the text is segmented"
        )
    return preprocess(articles, segmenter, model.keep_letters)
