"""Command-line options and helpers that resolve them to tables, files and models."""

import argparse
import json
from dataclasses import dataclass, fields
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import TermRule
from topicloom.model import AnyModel, PartitionedModel, TopicModel
from topicloom.operators.archive import archive_from_lines
from topicloom.operators.inference import Scorer
from topicloom.operators.recommendation import NUM_RELATED_ARTICLES, Recommender
from topicloom.operators.segmentation import (
    Segmenter,
    already_segmented,
    lexicon_segmenter,
)
from topicloom.operators.stored_index import SearchIndex
from topicloom.operators.terms import Tokenizer
from topicloom.operators.training import TrainingOptions
from topicloom.operators.zorder import KEY_ORDERS
from topicloom.sources.files import HadoopPath, VersionedFolder
from topicloom.sources.jdbc import JdbcTable
from topicloom.sources.lines import (
    read_documents,
    read_lines,
    read_mixture_files,
    read_stopword_file,
    read_vocabulary_file,
)
from topicloom.sources.models import load_model, read_mllib_topics
from topicloom.sources.tables import FolderTable, Table
from topicloom.streaming.requests import RequestStream, read_requests

_TABLE = "a Parquet folder, or jdbc:URL#table"

OPTIONS = {
    "articles": {"help": f"articles with a content column: {_TABLE}"},
    "training-articles": {"help": f"articles to train on: {_TABLE}"},
    "requests": {"help": f"submitted articles: {_TABLE}"},
    "articleid": {"type": int, "help": "the id of a single submitted article"},
    "appid": {"type": int, "help": "the app of a single submitted article"},
    "html": {"help": "the content of a single submitted article"},
    "corpus": {
        "nargs": "+",
        "help": "text files or folders of one segmented document per line",
    },
    "keyed-corpus": {"nargs": "+", "help": "text files or folders of id,text lines"},
    "mixtures": {"nargs": "+", "help": "text files or folders of (id,[weights]) lines"},
    "index": {"help": "the folder of a stored search index"},
    "key-index": {"help": "the folder of a stored z-order index"},
    "archive": {
        "help": "the folder of the archive table, which is kept in buckets by id"
    },
    "scored": {"help": f"rows of query_id, articleid, appid and theta: {_TABLE}"},
    "ids": {"help": f"rows with an articleid: {_TABLE}"},
    "releases": {
        "help": "the folder of the models that were rolled over to, each with its index and keywords"
    },
    "lexicon": {
        "help": "a text file of one word per line; leave out for spaced languages"
    },
    "segmented": {
        "action": "store_true",
        "help": "the Han text already has spaces between its words",
    },
    "stopwords": {"help": "a text file of one stopword per line"},
    "model": {"help": "the folder of a saved model"},
    "vocabulary": {
        "help": "(term,id) lines, if --model is a bare MLlib model or a Parquet table of topics"
    },
    "output": {"help": "the folder to write to"},
    "superseded": {
        "action": "store_true",
        "help": "list the replaced and stopped writes instead",
    },
    "report": {"help": "the folder to write the topic report to"},
    "table": {"help": f"the table to write to: {_TABLE}"},
    "terms-table": {"help": f"the table of weighted terms per topic: {_TABLE}"},
    "keywords-table": {"help": f"the table of keywords per topic: {_TABLE}"},
    "jdbc-properties": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as user and password",
    },
    "slices": {
        "type": int,
        "default": 10,
        "help": "parallel reads of a database table (default 10)",
    },
    "slice-column": {
        "default": "articleid",
        "help": "the integer column to slice by (default articleid)",
    },
    "neighbors": {
        "type": int,
        "default": NUM_RELATED_ARTICLES,
        "help": "related articles to find (default 5)",
    },
    "approximate": {
        "action": "store_true",
        "help": "search along z-order keys instead of exactly",
    },
    "key-orders": {
        "type": int,
        "default": KEY_ORDERS,
        "help": "orders of that search (default 10)",
    },
    "keep-letters": {
        "action": "store_true",
        "help": "keep ASCII letters when cleaning text",
    },
    "term-rule": {
        "choices": [rule.value for rule in TermRule],
        "default": TermRule.CHARACTERS.value,
        "help": "terms have two or more characters (default), or more than four bytes",
    },
    "topic-count": {
        "type": int,
        "default": TrainingOptions.topic_count,
        "help": "topics (default 20)",
    },
    "iterations": {"type": int, "help": "training iterations (default 10)"},
    "method": {"help": "em (default) or online"},
    "doc-concentration": {
        "type": float,
        "help": "prior of a topic in a document (default -1: automatic)",
    },
    "topic-concentration": {
        "type": float,
        "help": "prior of a term in a topic (default -1: automatic)",
    },
    "vocabulary-size": {
        "type": int,
        "help": "most frequent terms to keep (default 10000; -1: all)",
    },
    "seed": {"type": int, "help": "seed of the random start (default 42)"},
    "double-precision": {
        "action": "store_true",
        "help": "train by em in double precision, at twice the cost",
    },
    "checkpoint-folder": {
        "help": "where progress is recorded, so that a stopped job can go on"
    },
    "checkpoint-interval": {
        "type": int,
        "help": "iterations between checkpoints (default 10)",
    },
    "interval": {
        "help": "time between batches, such as '30 seconds'; leave out to end when up to date"
    },
    "patience": {
        "type": lambda text: pd.Timedelta(text).to_pytimedelta(),
        "help": "how long a request waits for earlier ones that are still on their way, such as '5 minutes'",
    },
}


@dataclass(frozen=True)
class Arguments:
    """Parsed arguments for a single command."""

    spark: SparkSession
    values: argparse.Namespace

    def table(self, name: str) -> Table:
        if not name.startswith("jdbc:"):
            return FolderTable(self.spark, name)
        url, _, table_name = name.rpartition("#")
        if not url:
            raise ValueError("name a database table as jdbc:URL#table")
        props_path = self.values.jdbc_properties
        return JdbcTable(
            self.spark,
            url,
            table_name,
            json.loads(props_path.read_text()) if props_path else {},
        )

    def rows(self, name: str) -> DataFrame:
        """Read a table, using a partitioned read for JDBC tables that have the slice column."""
        table = self.table(name)
        if not isinstance(table, JdbcTable):
            return table.read() if table.exists() else self.spark.read.parquet(name)
        df = table.read()
        columns = [column.lower() for column in df.columns]
        if self.values.slice_column.lower() in columns:
            df = table.read_in_slices(self.values.slice_column, self.values.slices)
        else:
            df = df.repartition(self.spark.sparkContext.defaultParallelism)
        return df.toDF(*columns)

    def documents(self) -> DataFrame:
        return read_documents(self.spark, *self.values.corpus)

    def lexicon(self) -> DataFrame | None:
        path = self.values.lexicon
        return read_lines(self.spark, path).selectExpr("line AS word") if path else None

    def segmenter(self) -> Segmenter | None:
        if self.values.lexicon:
            return lexicon_segmenter(self.lexicon())
        return already_segmented if getattr(self.values, "segmented", False) else None

    def tokenizer(self) -> Tokenizer:
        path = self.values.stopwords
        stopwords = read_stopword_file(self.spark, path) if path else None
        return Tokenizer(stopwords, TermRule(self.values.term_rule))

    def training_options(self) -> TrainingOptions:
        overrides = {
            field.name: getattr(self.values, field.name, None)
            for field in fields(TrainingOptions)
        }
        return TrainingOptions(
            **{name: value for name, value in overrides.items() if value is not None}
        )

    def model(self) -> AnyModel:
        path = self.values.model
        if not self.values.vocabulary:
            return load_model(VersionedFolder(self.spark, path))
        is_mllib_model = HadoopPath(self.spark, f"{path}/metadata").is_folder()
        topics = (
            read_mllib_topics(self.spark, path)
            if is_mllib_model
            else self.spark.read.parquet(path)
        )
        vocabulary = read_vocabulary_file(self.spark, self.values.vocabulary)
        return TopicModel(
            topics, vocabulary, self.tokenizer(), self.values.keep_letters
        )

    def whole_model(self) -> TopicModel:
        """Load the model unpartitioned, for jobs that need the full model in every task."""
        return (
            model.gathered()
            if isinstance(model := self.model(), PartitionedModel)
            else model
        )

    def scorer(self) -> Scorer:
        return Scorer(self.model())

    def archive(self, topic_count: int) -> DataFrame:
        return archive_from_lines(
            read_mixture_files(self.spark, *self.values.mixtures), topic_count
        )

    def index(self) -> SearchIndex:
        return SearchIndex(self.spark, self.values.index)

    def recommender(self) -> Recommender:
        if bool(self.values.index) == bool(self.values.mixtures):
            raise ValueError("give either --index or --mixtures")
        scorer = self.scorer()
        archive = (
            self.index().current()
            if self.values.index
            else self.archive(scorer.topic_count)
        )
        return Recommender(self.segmenter(), scorer, archive, self.values.neighbors)

    def stream(self) -> RequestStream:
        requests = read_requests(self.spark, self.values.requests)
        return RequestStream(
            requests, self.values.checkpoint_folder, self.values.interval
        )
