"""Streaming jobs that update tables and models as requests arrive.

All results except the trained model are independent of batch boundaries: each batch produces a small
delta, and deltas are merged by summing or by keeping the latest version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.cluster import checkpoint
from topicloom.model import TopicModel
from topicloom.operators.archive import latest_per_key
from topicloom.operators.inference import Scorer
from topicloom.operators.mixtures import aggregate_topic_totals
from topicloom.operators.online import update_parameters
from topicloom.operators.preparation import (
    preprocess,
    preprocess_for_model,
    drop_null_content,
)
from topicloom.operators.recommendation import Recommender, score_articles
from topicloom.operators.segmentation import Segmenter
from topicloom.operators.terms import Tokenizer
from topicloom.sources.files import VersionedFolder
from topicloom.sources.models import load_model, save_model
from topicloom.sources.tables import MergeOnReadTable, Table
from topicloom.streaming.requests import RequestStream

_SECONDS_PER_DAY = 86_400


def open_index_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the output table of :func:`start_indexing`: each article's latest request and its ``theta``."""
    return MergeOnReadTable(spark, folder, _get_latest_versions)


def open_term_count_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the output table of :func:`start_counting_terms`: ``(term, is_known, term_count)``."""
    return MergeOnReadTable(spark, folder, lambda df: _sum_by(df, "term", "is_known"))


def open_trend_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the output table of :func:`start_tracking_topics`: topic totals by ``sent_day``."""
    return MergeOnReadTable(
        spark, folder, lambda df: _sum_by(df, "sent_day", "topic_id")
    )


def start_preparing(
    stream: RequestStream,
    segmenter: Segmenter | None,
    corpus: Table,
    keep_letters: bool = False,
) -> StreamingQuery:
    """Append ``(request_id, articleid, text)`` for every request with non-null content."""

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        preprocessed_df = preprocess(
            drop_null_content(batch_df), segmenter, keep_letters
        )
        corpus.append(
            preprocessed_df.select("request_id", "articleid", "text"), batch_name
        )

    return stream.once_each().for_each_batch(append_batch)


def start_indexing(
    stream: RequestStream, segmenter: Segmenter | None, scorer: Scorer, folder: str
) -> StreamingQuery:
    """Upsert each article's latest mixture. A late or duplicate request never overwrites a newer one."""
    index = open_index_table(stream.requests.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        versions = drop_null_content(batch_df).select(
            "articleid", "sent_at", "request_id", "content"
        )
        scored_df = score_articles(_get_latest_versions(versions), segmenter, scorer)
        index.append(scored_df.drop("known_tokens"), batch_name)

    return stream.for_each_batch(upsert_batch)


def start_recommending(
    stream: RequestStream, recommender: Recommender, keywords: DataFrame, answers: Table
) -> StreamingQuery:
    """Append ``(request_id, articleid, response)`` exactly once per request."""
    respond = recommender.responder(keywords)

    def append_responses(batch_df: DataFrame, batch_name: str) -> None:
        answers.append(
            respond(batch_df.select("request_id", "articleid", "content")), batch_name
        )

    return stream.once_each().for_each_batch(append_responses)


def start_counting_terms(
    stream: RequestStream,
    segmenter: Segmenter | None,
    tokenizer: Tokenizer,
    vocabulary: DataFrame,
    folder: str,
    keep_letters: bool = False,
) -> StreamingQuery:
    """Maintain running term counts and flag out-of-vocabulary terms."""
    count_table = open_term_count_table(stream.requests.sparkSession, folder)
    known_terms = checkpoint(vocabulary.select("term", F.lit(True).alias("is_known")))

    def append_term_counts(batch_df: DataFrame, batch_name: str) -> None:
        term_counts = tokenizer.count_terms(
            preprocess(batch_df, segmenter, keep_letters)
        )
        count_table.append(
            term_counts.join(known_terms, "term", "left").fillna({"is_known": False}),
            batch_name,
        )

    return stream.once_each().for_each_batch(append_term_counts)


def start_tracking_topics(
    stream: RequestStream, segmenter: Segmenter | None, scorer: Scorer, folder: str
) -> StreamingQuery:
    """Maintain topic totals by the UTC date each request was sent, regardless of how late it arrives."""
    trend_table = open_trend_table(stream.requests.sparkSession, folder)

    def append_topic_totals(batch_df: DataFrame, batch_name: str) -> None:
        dated_df = batch_df.select(
            _to_utc_date(F.col("sent_at")).alias("sent_day"), "content"
        ).dropna()
        scored_df = score_articles(dated_df, segmenter, scorer).filter(
            F.col("known_tokens") > 0
        )
        trend_table.append(aggregate_topic_totals(scored_df, "sent_day"), batch_name)

    return stream.once_each().for_each_batch(append_topic_totals)


def start_learning(
    stream: RequestStream,
    segmenter: Segmenter | None,
    initial: TopicModel,
    model_folder: str,
) -> StreamingQuery:
    """Train a model online, saving a new version after each batch.

    Topic and term ids remain stable. After a restart, training resumes from the latest version.
    """
    versions = VersionedFolder(initial.spark, model_folder)
    model = load_model(versions) if versions.has() else initial
    parameters = model.parameters()
    vectorize = model.tokenizer.vectorizer(model.vocabulary)

    def train_on_batch(batch_df: DataFrame, batch_name: str) -> None:
        nonlocal parameters
        if not versions.has(batch_name):
            parameters = update_parameters(
                parameters, vectorize(preprocess_for_model(model, batch_df, segmenter))
            )
            save_model(model.with_parameters(parameters), versions, batch_name)

    return stream.once_each().for_each_batch(train_on_batch)


def _get_latest_versions(requests: DataFrame) -> DataFrame:
    return latest_per_key(requests, "articleid", "sent_at", "request_id")


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def _to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
