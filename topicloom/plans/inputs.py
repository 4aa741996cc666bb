"""Shared query inputs, parsed from the tables in a data folder."""

from pyspark.sql import Column, DataFrame

from topicloom.functions.text import TermRule
from topicloom.jobs.indexing import build_search_index
from topicloom.model import TopicModel
from topicloom.operators.archive import archive_from_lines
from topicloom.operators.inference import Scorer
from topicloom.operators.mixtures import filter_valid_mixtures
from topicloom.operators.neighbors import as_points
from topicloom.operators.recommendation import Recommender
from topicloom.operators.segmentation import Segmenter, lexicon_segmenter
from topicloom.operators.stored_index import SearchIndex
from topicloom.operators.terms import Tokenizer
from topicloom.sources.catalog import Catalog
from topicloom.sources.files import create_scratch_folder
from topicloom.sources.lines import (
    parse_keyed_lines,
    parse_stopwords,
    parse_vocabulary,
    filter_valid_lines,
)
from topicloom.sources.tables import FolderTable

# Number of topics in the stored model and mixtures.
TOPIC_COUNT = 20


class InputCatalog(Catalog):
    """A :class:`Catalog` with accessors for parsed tables and the components built from them."""

    def corpus(self) -> DataFrame:
        """Return the segmented training documents as ``(file_name, line_pos, text)``."""
        return self.read_spread("corpus_lines").withColumnRenamed("line", "text")

    def history(self) -> DataFrame:
        """Return the segmented archived articles as ``(file_name, line_pos, articleid, text)``."""
        return filter_valid_lines(parse_keyed_lines(self.read_spread("history_lines")))

    def archive(self) -> DataFrame:
        """Return one searchable ``(articleid, appid, theta)`` row per stored article."""
        return archive_from_lines(self.read_spread("mixture_lines"), TOPIC_COUNT)

    def queries(self) -> DataFrame:
        """Return the newly scored articles that have a valid topic mixture."""
        return filter_valid_mixtures(self.read_spread("query_points"), TOPIC_COUNT)

    def archive_points(self, group: Column | None = None) -> DataFrame:
        return as_points(self.archive(), "articleid", "theta", group)

    def query_points(self, group: Column | None = None) -> DataFrame:
        return as_points(self.queries(), "query_id", "theta", group)

    def segmenter(self) -> Segmenter:
        return lexicon_segmenter(self.read("lexicon"))

    def stopwords(self) -> DataFrame:
        return parse_stopwords(self.read("stopword_lines"))

    def tokenizer(self, rule: TermRule = TermRule.CHARACTERS) -> Tokenizer:
        return Tokenizer(self.stopwords(), rule)

    def vocabulary(self) -> DataFrame:
        return parse_vocabulary(self.read("vocab_lines"))

    def model(self) -> TopicModel:
        return TopicModel(
            self.read("model_topics"), self.vocabulary(), self.tokenizer()
        )

    def scorer(self) -> Scorer:
        return Scorer(self.model())

    def recommender(self) -> Recommender:
        return Recommender(self.segmenter(), self.scorer(), self.archive())

    def search_index(self) -> SearchIndex:
        """Build a temporary search index of the archive, scoped to the Spark application."""
        index = SearchIndex(
            self.spark, create_scratch_folder(self.spark, "search-index")
        )
        build_search_index(self.read_spread("mixture_lines"), TOPIC_COUNT, index)
        return index

    def scratch_table(self, purpose: str) -> FolderTable:
        """Create an empty temporary table scoped to the Spark application."""
        return FolderTable(self.spark, create_scratch_folder(self.spark, purpose))
