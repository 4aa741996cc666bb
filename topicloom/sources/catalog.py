"""Catalog of named input tables stored in a folder of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicloom.model import TOPICS_SCHEMA
from topicloom.sources.files import HadoopPath

_LINES_SCHEMA = "file_name string, line_pos bigint, line string"

SCHEMAS = {
    "articles": "articleid bigint, appid bigint, content string",
    "train_data": "content string",
    "article_requests": (
        "request_id bigint, articleid bigint, appid bigint, content string, "
        "sent_at timestamp, received_at timestamp"
    ),
    "corpus_lines": _LINES_SCHEMA,
    "history_lines": _LINES_SCHEMA,
    "mixture_lines": f"{_LINES_SCHEMA}, appid bigint",
    "query_points": "query_id bigint, articleid bigint, appid bigint, theta array<double>",
    "model_topics": TOPICS_SCHEMA,
    "vocab_lines": "line string",
    "topic_keywords": "id bigint, terms string",
    "lexicon": "word string",
    "segmenter_words": "word string, cost bigint",
    "stopword_lines": "line string",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Catalog:
    """Reads ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for CPU-heavy work.

        A table with only a few small files is repartitioned to avoid leaving cores idle. A table
        that is large or has many files is never shuffled here.
        """
        df = self.read(name)
        num_files, total_bytes = HadoopPath(
            self.spark, self.path(name)
        ).files_and_bytes()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(num_cores, total_bytes // _MIN_TASK_BYTES)
        return (
            df.repartition(num_tasks)
            if num_files < num_tasks and total_bytes < num_cores * _MAX_TASK_BYTES
            else df
        )
