"""Queries that generate recommendations from raw request content."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.rebuild import RebuildPipeline
from topicloom.jobs.recommending import recommend_for_requests
from topicloom.jobs.rollover import roll_over
from topicloom.operators.recommendation import Recommender
from topicloom.plans.inputs import InputCatalog
from topicloom.plans.training import RESUME_EM_OPTIONS, FULL_ONLINE_OPTIONS
from topicloom.sources.files import create_scratch_folder


def find_related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archive, then find and store each submitted article's five nearest neighbors by topic."""
    inputs = InputCatalog(spark, folder)
    recommender = Recommender(
        inputs.segmenter(), inputs.scorer(), inputs.search_index().current()
    )
    return recommend_for_requests(
        inputs.read_spread("article_requests"),
        recommender,
        inputs.scratch_table("recommendations"),
    )


def recommend_with_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return five related articles for each request, along with the keywords of its top two topics."""
    inputs = InputCatalog(spark, folder)
    requests = inputs.read_spread("article_requests").drop("sent_at", "received_at")
    return inputs.recommender().responses(requests, inputs.read("topic_keywords"))


def rebuild_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw articles: preprocess, train, index and recommend."""
    inputs = InputCatalog(spark, folder)
    return RebuildPipeline(
        training_articles=inputs.read_spread("train_data"),
        articles=inputs.read_spread("articles"),
        requests=inputs.read_spread("article_requests"),
        lexicon=inputs.read("lexicon"),
        tokenizer=inputs.tokenizer(),
        options=FULL_ONLINE_OPTIONS,
        folder=create_scratch_folder(spark, "rebuild"),
    ).run()


def roll_over_model(spark: SparkSession, folder: str) -> DataFrame:
    """Switch to a retrained model with its own index and keywords, and report how related articles change."""
    inputs = InputCatalog(spark, folder)
    return roll_over(
        inputs.model(),
        inputs.corpus(),
        inputs.history(),
        RESUME_EM_OPTIONS,
        create_scratch_folder(spark, "releases"),
    )
