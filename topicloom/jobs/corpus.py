"""Jobs that write the text inputs for training and indexing. Corpus jobs return the committed output path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.formats import (
    format_corpus_line,
    format_keyed_line,
    format_vocabulary_line,
)
from topicloom.operators.preparation import preprocess, drop_null_content
from topicloom.operators.segmentation import Segmenter
from topicloom.operators.terms import Tokenizer
from topicloom.operators.vocabulary import DEFAULT_VOCABULARY_SIZE, choose_vocabulary
from topicloom.sources.lines import write_lines


def write_training_corpus(
    articles: DataFrame,
    segmenter: Segmenter | None,
    folder: str,
    keep_letters: bool = False,
    label: str = "",
) -> str:
    """Write one preprocessed line per row with non-null ``content``, even if the resulting text is empty."""
    preprocessed = preprocess(
        drop_null_content(articles.select("content")), segmenter, keep_letters
    )
    return write_lines(preprocessed, format_corpus_line(F.col("text")), folder, label)


def write_keyed_corpus(
    articles: DataFrame,
    segmenter: Segmenter | None,
    folder: str,
    keep_letters: bool = False,
    label: str = "",
) -> str:
    """Write one ``articleid,text`` line per article with non-null ``content``."""
    preprocessed = preprocess(
        drop_null_content(articles.select("articleid", "content")),
        segmenter,
        keep_letters,
    )
    line = format_keyed_line(F.col("articleid"), F.col("text"))
    return write_lines(preprocessed.dropDuplicates(["articleid"]), line, folder, label)


def write_vocabulary(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    size: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Write the most frequent terms as ``(term,id)`` lines, and return them with their counts."""
    vocabulary = choose_vocabulary(tokenizer.count_terms(documents), size)
    write_lines(
        vocabulary, format_vocabulary_line(F.col("term"), F.col("term_id")), folder
    )
    return vocabulary
