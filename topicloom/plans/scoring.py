"""Queries that score articles with the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.jobs.indexing import index_missing, score_to_table, write_mixture_lines
from topicloom.jobs.publishing import decode_mixtures
from topicloom.operators.archive import parse_latest_mixtures
from topicloom.operators.mixtures import explode_weights
from topicloom.plans.inputs import TOPIC_COUNT, InputCatalog
from topicloom.sources.files import create_scratch_folder


def index_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write a mixture line for each archived document, keyed by article ID, and return the topic weights."""
    inputs = InputCatalog(spark, folder)
    scored = checkpoint(inputs.scorer().with_mixtures(inputs.history()))
    write_mixture_lines(scored, create_scratch_folder(spark, "mixtures"))
    return explode_weights(scored.drop("known_tokens"), "file_name", "line_pos")


def evaluate_stored_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archived document's per-token log-likelihood. Low values suggest topics the model lacks."""
    inputs = InputCatalog(spark, folder)
    fit_metrics = inputs.scorer().with_fit(inputs.history())
    log_likelihood_per_token = F.try_divide("log_likelihood", "known_tokens")
    return fit_metrics.withColumn(
        "log_likelihood_per_token", log_likelihood_per_token
    ).drop("log_likelihood")


def score_articles_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score the raw articles, publish their mixtures to a table, and return the stored topic weights."""
    inputs = InputCatalog(spark, folder)
    table = inputs.scratch_table("article-topics")
    score_to_table(
        inputs.read_spread("articles"), inputs.segmenter(), inputs.scorer(), table
    )
    return explode_weights(decode_mixtures(table.read()), "articleid")


def index_missing_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill articles without a stored mixture into a copy of the index and return their topic weights."""
    inputs = InputCatalog(spark, folder)
    index = inputs.scratch_table("index")
    index.replace(
        parse_latest_mixtures(inputs.read_spread("mixture_lines"), TOPIC_COUNT)
    )
    new_mixtures = index_missing(
        inputs.read_spread("articles"), inputs.segmenter(), inputs.scorer(), index
    )
    return explode_weights(new_mixtures, "articleid")
