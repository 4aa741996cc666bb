"""Queries that run a streaming job over all available requests and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.mixtures import explode_weights, compute_topic_shares
from topicloom.operators.topics import term_weights
from topicloom.plans.inputs import InputCatalog
from topicloom.plans.reading import STORED_VOCABULARY_SQL
from topicloom.plans.terms import TOKENS_SQL
from topicloom.plans.text import PREPARED_REQUESTS_SQL
from topicloom.sources.files import VersionedFolder, create_scratch_folder
from topicloom.sources.models import load_model
from topicloom.streaming import jobs
from topicloom.streaming.growing import IncrementalRecommender
from topicloom.streaming.requests import RequestStream, read_requests


def stream_prepare_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess incoming articles and append each to the segmented corpus exactly once."""
    inputs = InputCatalog(spark, folder)
    corpus = inputs.scratch_table("prepared-requests")
    jobs.start_preparing(
        _requests(inputs), inputs.segmenter(), corpus
    ).awaitTermination()
    return corpus.read()


def stream_index_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest mixture per article from a stream of inserts and updates, including late data."""
    inputs = InputCatalog(spark, folder)
    output_folder = create_scratch_folder(spark, "index")
    jobs.start_indexing(
        _requests(inputs), inputs.segmenter(), inputs.scorer(), output_folder
    ).awaitTermination()
    return explode_weights(
        jobs.open_index_table(spark, output_folder).read().drop("sent_at"), "articleid"
    )


def stream_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Respond to each request exactly once with five related articles and keywords."""
    inputs = InputCatalog(spark, folder)
    keywords = inputs.read("topic_keywords")
    responses = inputs.scratch_table("responses")
    jobs.start_recommending(
        _requests(inputs), inputs.recommender(), keywords, responses
    ).awaitTermination()
    return responses.read()


def stream_recommend_and_index(spark: SparkSession, folder: str) -> DataFrame:
    """Respond to requests in arrival order, indexing each article so later requests can retrieve it."""
    inputs = InputCatalog(spark, folder)
    keywords = inputs.read("topic_keywords")
    responses = inputs.scratch_table("responses")
    recommender = IncrementalRecommender(
        inputs.segmenter(), inputs.scorer(), keywords, inputs.search_index(), responses
    )
    recommender.run(_requests(inputs))
    return responses.read()


REQUEST_TERM_COUNTS_SQL = f"""
WITH texts AS ({PREPARED_REQUESTS_SQL}), {TOKENS_SQL}
SELECT term, term_count, term IN (SELECT term FROM ({STORED_VOCABULARY_SQL})) AS is_known
FROM ranked
"""


def stream_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running term counts over submitted articles, flagging out-of-vocabulary terms."""
    inputs = InputCatalog(spark, folder)
    output_folder = create_scratch_folder(spark, "term-counts")
    query = jobs.start_counting_terms(
        _requests(inputs),
        inputs.segmenter(),
        inputs.tokenizer(),
        inputs.vocabulary(),
        output_folder,
    )
    query.awaitTermination()
    return (
        jobs.open_term_count_table(spark, output_folder)
        .read()
        .select("term", "term_count", "is_known")
    )


def stream_topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily topic shares by event time, so late requests count toward the day they were sent."""
    inputs = InputCatalog(spark, folder)
    output_folder = create_scratch_folder(spark, "trends")
    query = jobs.start_tracking_topics(
        _requests(inputs), inputs.segmenter(), inputs.scorer(), output_folder
    )
    query.awaitTermination()
    return compute_topic_shares(
        jobs.open_trend_table(spark, output_folder).read(), "request_count"
    )


def stream_train_online(spark: SparkSession, folder: str) -> DataFrame:
    """Train the stored model online on submitted articles and return the latest saved topic-term weights."""
    inputs = InputCatalog(spark, folder)
    output_folder = create_scratch_folder(spark, "model")
    jobs.start_learning(
        _requests(inputs), inputs.segmenter(), inputs.model(), output_folder
    ).awaitTermination()
    return term_weights(load_model(VersionedFolder(spark, output_folder)))


def _requests(inputs: InputCatalog) -> RequestStream:
    requests = read_requests(inputs.spark, inputs.path("article_requests"))
    return RequestStream(
        requests, create_scratch_folder(inputs.spark, "stream-progress")
    )
