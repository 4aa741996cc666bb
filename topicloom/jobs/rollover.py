"""Atomic rollover of the serving model and its derived artifacts."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.vectors import argmax
from topicloom.model import Parameters, TopicModel
from topicloom.operators.archive import latest_per_key
from topicloom.operators.exact_search import exact_index
from topicloom.operators.inference import Scorer
from topicloom.operators.neighbors import as_points, knn_self_join
from topicloom.operators.recommendation import NUM_RELATED_ARTICLES, Recommender
from topicloom.operators.segmentation import Segmenter
from topicloom.operators.stored_index import SearchIndex
from topicloom.operators.topics import NUM_KEYWORDS, format_keyword_lists, top_terms
from topicloom.operators.training import (
    TrainingOptions,
    build_corpus_for_model,
    fit_model,
)
from topicloom.sources.files import VersionedFolder
from topicloom.sources.models import load_model, save_model
from topicloom.sources.tables import FolderTable


@dataclass(frozen=True)
class Release:
    """A model with its mixtures and keywords, stored in a single version of an output folder."""

    spark: SparkSession
    path: str

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "Release":
        """Return the latest committed release, as a snapshot unaffected by later commits."""
        return cls(spark, *VersionedFolder(spark, folder).current_paths())

    @property
    def model_folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/model")

    @property
    def index(self) -> SearchIndex:
        return SearchIndex(self.spark, f"{self.path}/index")

    @property
    def keywords(self) -> FolderTable:
        return FolderTable(self.spark, f"{self.path}/keywords")

    def responses(self, requests: DataFrame, segmenter: Segmenter | None) -> DataFrame:
        """Return related articles and keywords for raw requests, using only this release."""
        recommender = Recommender(
            segmenter, Scorer(load_model(self.model_folder)), self.index.current()
        )
        return recommender.responses(requests, self.keywords.read())


def roll_over(
    base_model: TopicModel,
    documents: DataFrame,
    keyed_lines: DataFrame,
    options: TrainingOptions,
    folder: str,
) -> DataFrame:
    """Retrain from ``base_model``, reindex the archive with the new model, and commit both as a :class:`Release`.

    ``keyed_lines`` has columns ``(file_name, line_pos, articleid, text)``. Each article's latest line is used, and
    the article is dropped if that line has no known terms. A single commit marker switches the model, index and
    keywords atomically, so an interrupted run leaves the previous release current. ``base_model`` is not modified.

    Returns each article's dominant topic and related articles under the old and new models,
    plus ``shared_count``, the number of related articles common to both.
    """
    spark = documents.sparkSession
    retrained_model = _retrain(base_model, documents, options)
    articles = checkpoint(
        latest_per_key(keyed_lines, "articleid", "file_name", "line_pos"),
        "articleid",
        "text",
    )
    old_mixtures, new_mixtures = (
        checkpoint(
            Scorer(model).with_mixtures(articles).filter("known_tokens > 0"),
            "articleid",
            "theta",
        )
        for model in (base_model, retrained_model)
    )
    with VersionedFolder(spark, folder).new_version() as path:
        release = Release(spark, path)
        save_model(retrained_model, release.model_folder)
        release.index.build(
            new_mixtures.withColumn("appid", F.lit(None)), base_model.topics.count()
        )
        release.keywords.replace(
            format_keyword_lists(top_terms(retrained_model, NUM_KEYWORDS))
        )
    comparison = _find_related_articles(old_mixtures, "old").join(
        _find_related_articles(new_mixtures, "new"), "articleid"
    )
    shared_count = F.size(F.array_intersect("old_neighbors", "new_neighbors")).alias(
        "shared_count"
    )
    return comparison.select(
        "articleid",
        "old_topic",
        "new_topic",
        "old_neighbors",
        "new_neighbors",
        shared_count,
    )


def _retrain(
    base_model: TopicModel, documents: DataFrame, options: TrainingOptions
) -> TopicModel:
    """Warm-start training from ``base_model``, keeping its vocabulary and priors.

    Expectation-maximization returns unsmoothed expected counts. Its smoothing is added to them so that
    terms missing from the current corpus can still be scored.
    """
    initial_weights, alpha = base_model.parameters()
    trained_model = fit_model(
        build_corpus_for_model(documents, base_model),
        replace(options, topic_count=len(alpha)),
        initial_weights,
    ).model
    smoothing = options.concentrations[1] - 1 if options.uses_em else 0
    return base_model.with_parameters(
        Parameters(trained_model.parameters().weights + smoothing, alpha)
    )


def _find_related_articles(mixtures: DataFrame, prefix: str) -> DataFrame:
    return knn_self_join(
        as_points(mixtures, "articleid", "theta"), NUM_RELATED_ARTICLES, exact_index
    ).select(
        "articleid",
        argmax(F.col("theta")).alias(f"{prefix}_topic"),
        F.col("neighbors.neighbor_id").alias(f"{prefix}_neighbors"),
    )
