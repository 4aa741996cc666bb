"""End-to-end pipeline from raw articles to recommendations. Completed stages are skipped on restart."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from topicloom.jobs.corpus import write_keyed_corpus, write_training_corpus
from topicloom.jobs.publishing import publish_topics
from topicloom.jobs.training import train
from topicloom.model import TopicModel
from topicloom.operators.archive import filter_searchable
from topicloom.operators.inference import Scorer
from topicloom.operators.neighbors import explode_neighbors
from topicloom.operators.recommendation import Recommender
from topicloom.operators.segmentation import (
    Segmenter,
    already_segmented,
    lexicon_segmenter,
)
from topicloom.operators.terms import Tokenizer
from topicloom.operators.training import TrainingOptions
from topicloom.sources.checkpoints import compute_fingerprint
from topicloom.sources.files import VersionedFolder
from topicloom.sources.lines import read_documents, read_keyed_documents
from topicloom.sources.models import load_model, save_model
from topicloom.sources.tables import FolderTable


@dataclass(frozen=True)
class RebuildPipeline:
    """Rebuilds the recommender in ``folder``. Rerun it to resume after an interruption.

    Each stage is labelled with a fingerprint of its inputs and options, and is recomputed only when
    that changes. Model-dependent outputs are also stored under the model's fingerprint, so readers
    never see mixed results from two models. Pre-segmented text needs no ``lexicon``.
    """

    training_articles: DataFrame
    articles: DataFrame
    requests: DataFrame
    lexicon: DataFrame | None
    tokenizer: Tokenizer
    options: TrainingOptions
    folder: str

    def run(self) -> DataFrame:
        """Run any incomplete or stale stages and return the ranked neighbours of each scorable request."""
        model, model_fingerprint = self._model()
        terms, keywords, mixtures, recommendations = (
            FolderTable(
                model.spark, f"{self.folder}/by_model/{model_fingerprint}/{name}"
            )
            for name in ("topic_terms", "topic_keywords", "mixtures", "recommendations")
        )
        if not (terms.exists() and keywords.exists()):
            publish_topics(model, terms, keywords)

        scorer = Scorer(model)
        articles, articles_fingerprint = self._keyed_corpus()
        if not mixtures.holds(articles_fingerprint):
            mixtures.replace(
                scorer.with_mixtures(articles).select("articleid", "theta"),
                articles_fingerprint,
            )

        requests = self.requests.select("request_id", "content")
        if not recommendations.holds(
            fingerprint := compute_fingerprint(articles_fingerprint, requests)
        ):
            recommender = Recommender(
                self._segmenter, scorer, filter_searchable(mixtures.read())
            )
            recommendations.replace(
                explode_neighbors(recommender.with_neighbors(requests), "request_id"),
                fingerprint,
            )
        return recommendations.read()

    @cached_property
    def _segmenter(self) -> Segmenter:
        return (
            already_segmented
            if self.lexicon is None
            else lexicon_segmenter(self.lexicon)
        )

    @cached_property
    def _preparation_label(self) -> str:
        return compute_fingerprint(self.lexicon, self.options.keep_letters)

    def _stage(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.articles.sparkSession, f"{self.folder}/{name}")

    def _training_corpus(self) -> tuple[DataFrame, str]:
        stage = self._stage("training_corpus")
        articles = self.training_articles.select("content")
        if not stage.holds(
            fingerprint := compute_fingerprint(self._preparation_label, articles)
        ):
            write_training_corpus(
                articles,
                self._segmenter,
                stage.path,
                self.options.keep_letters,
                fingerprint,
            )
        return read_documents(stage.spark, stage.path), fingerprint

    def _keyed_corpus(self) -> tuple[DataFrame, str]:
        stage = self._stage("keyed_corpus")
        articles = self.articles.select("articleid", "content")
        if not stage.holds(
            fingerprint := compute_fingerprint(self._preparation_label, articles)
        ):
            write_keyed_corpus(
                articles,
                self._segmenter,
                stage.path,
                self.options.keep_letters,
                fingerprint,
            )
        return read_keyed_documents(stage.spark, stage.path), fingerprint

    def _model(self) -> tuple[TopicModel, str]:
        stage, (documents, corpus_fingerprint) = (
            self._stage("model"),
            self._training_corpus(),
        )
        normalized_options = replace(
            self.options, checkpoint_folder=None, checkpoint_interval=1
        )
        fingerprint = compute_fingerprint(
            corpus_fingerprint,
            self.tokenizer.stopwords,
            self.tokenizer.rule,
            normalized_options,
        )
        if not stage.holds(fingerprint):
            save_model(
                train(documents, self.tokenizer, self.options).model, stage, fingerprint
            )
        return load_model(stage), fingerprint
