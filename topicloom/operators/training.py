"""Build a corpus of count vectors from documents and train a topic model on it."""

import logging
import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.kernels.arrays import from_matrix
from topicloom.limits import TRAINING_WEIGHTS
from topicloom.model import (
    AnyModel,
    Parameters,
    PartitionedModel,
    TopicModel,
    check_model_size,
    is_broadcastable,
)
from topicloom.operators.count_buckets import CountBuckets
from topicloom.operators.em import ExpectationMaximization, FitResult
from topicloom.operators.online import OnlineVariational
from topicloom.operators.partitioned_em import fit_partitioned
from topicloom.operators.partitioned_online import fit_partitioned_online
from topicloom.operators.terms import Tokenizer
from topicloom.operators.vocabulary import (
    ALL_TERMS,
    DEFAULT_VOCABULARY_SIZE,
    choose_vocabulary,
)

logger = logging.getLogger(__name__)

AUTOMATIC = -1

_BATCH_FRACTION = 0.05

# Initial weights are sampled in chunks of about this size, so parallel tasks can reproduce the same initialization.
_WEIGHTS_PER_DRAW = 1 << 21


@dataclass(frozen=True)
class TrainingOptions:
    """Training options for latent Dirichlet allocation. ``method`` is ``em`` or ``online`` (case-insensitive).

    ``keep_letters`` records how the corpus was cleaned, so new articles get the same preprocessing.
    Without ``double_precision``, randomly initialized expectation-maximization takes half the time, and
    the rounding error is far smaller than the variation between seeds.
    """

    topic_count: int = 20
    iterations: int = 10
    method: str = "em"
    doc_concentration: float = AUTOMATIC
    topic_concentration: float = AUTOMATIC
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE
    keep_letters: bool = False
    seed: int = 42
    checkpoint_folder: str | None = None
    checkpoint_interval: int = 10
    double_precision: bool = False

    def __post_init__(self):
        if self.method.lower() not in ("em", "online"):
            raise ValueError(f"method must be em or online, not {self.method!r}")
        if min(self.topic_count - 1, self.iterations, self.checkpoint_interval) < 1:
            raise ValueError(
                "training needs two or more topics and positive iteration counts"
            )
        if self.vocabulary_size < 1 and self.vocabulary_size != ALL_TERMS:
            raise ValueError(
                f"vocabulary_size must be positive, or {ALL_TERMS} for all terms"
            )
        lower_bound = 1 if self.uses_em else 0
        if not all(lower_bound < value < math.inf for value in self.concentrations):
            raise ValueError(
                f"concentrations must exceed {lower_bound}, or be {AUTOMATIC} for automatic"
            )

    @property
    def uses_em(self) -> bool:
        return self.method.lower() == "em"

    @property
    def concentrations(self) -> tuple[float, float]:
        """The document and topic concentrations, with ``AUTOMATIC`` resolved to the method's defaults."""
        k = self.topic_count
        doc_default, topic_default = (
            (50 / k + 1, 1.1) if self.uses_em else (1 / k, 1 / k)
        )
        return (
            (
                doc_default
                if self.doc_concentration == AUTOMATIC
                else float(self.doc_concentration)
            ),
            (
                topic_default
                if self.topic_concentration == AUTOMATIC
                else float(self.topic_concentration)
            ),
        )


@dataclass(frozen=True)
class Corpus:
    """Training input: ``vectors`` has ``term_ids`` and ``term_counts`` for every document.

    Models trained on the same corpus can share one ``packed`` copy of the vectors.
    """

    vectors: DataFrame
    vocabulary: DataFrame
    tokenizer: Tokenizer
    document_count: int
    vocabulary_size: int
    token_count: int
    seconds: float
    packed: CountBuckets | None = None


@dataclass(frozen=True)
class TrainingSummary:
    """Corpus statistics, timings and fit metrics for a training run.

    ``avg_log_likelihoods`` are per-document averages. Expectation-maximization reports one per iteration.
    """

    document_count: int
    vocabulary_size: int
    token_count: int
    preparing_seconds: float
    training_seconds: float
    avg_log_likelihoods: tuple[float, ...]


@dataclass(frozen=True)
class Training:
    """The result of a training job. ``mixtures`` is set only when requested with ``keep_mixtures``."""

    model: AnyModel
    term_counts: DataFrame
    summary: TrainingSummary
    mixtures: DataFrame | None = None


def build_corpus(
    documents: DataFrame,
    tokenizer: Tokenizer,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> Corpus:
    """Build a vocabulary from the most frequent terms and vectorize the documents with it."""
    start_time = time.monotonic()
    vocabulary = choose_vocabulary(tokenizer.count_terms(documents), vocabulary_size)
    return _vectorize_corpus(documents, tokenizer, vocabulary, start_time)


def build_corpus_for_model(documents: DataFrame, model: AnyModel) -> Corpus:
    """Vectorize documents using the vocabulary of an existing model."""
    start_time = time.monotonic()
    counts = model.tokenizer.count_terms(documents)
    vocabulary = checkpoint(model.vocabulary.join(counts, "term", "left"))
    return _vectorize_corpus(documents, model.tokenizer, vocabulary, start_time)


def _vectorize_corpus(
    documents: DataFrame, tokenizer: Tokenizer, vocabulary: DataFrame, start_time: float
) -> Corpus:
    vocabulary_size, token_count = vocabulary.agg(
        F.count("*"), F.sum("term_count")
    ).first()
    vectors = tokenizer.vectorizer(vocabulary)(documents)
    stats = documents.count(), vocabulary_size, token_count or 0
    corpus = Corpus(
        vectors, vocabulary, tokenizer, *stats, time.monotonic() - start_time
    )
    logger.info(
        "corpus: %d documents, %d vocabulary terms, %d tokens",
        corpus.document_count,
        corpus.vocabulary_size,
        corpus.token_count,
    )
    return corpus


@contextmanager
def shared_corpus(corpus: Corpus, options: TrainingOptions) -> Iterator[Corpus]:
    """Materialize the corpus once for reuse by several models trained with similar options.

    A resumable run stores its own packed counts alongside its checkpoints, so it shares only the vectors.
    """
    if options.uses_em and options.checkpoint_folder is None:
        with CountBuckets(corpus.vectors) as packed:
            yield replace(corpus, packed=packed)
    else:
        yield replace(corpus, vectors=checkpoint(corpus.vectors))


def fit_model(
    corpus: Corpus,
    options: TrainingOptions,
    init: np.ndarray | DataFrame | None = None,
    keep_mixtures: bool = False,
) -> Training:
    """Fit a topic model, initialized with seeded random weights or the terms-by-topics weights in ``init``.

    Only expectation-maximization tracks per-document topic mixtures, so ``keep_mixtures`` requires it.
    Both methods return a :class:`PartitionedModel` if the model is too large for one task, or if ``init``
    is a DataFrame of ``(term_id, topic_masses)``.
    """
    if keep_mixtures and not options.uses_em:
        raise ValueError("online training holds no mixtures; infer them with a Scorer")
    if not corpus.vocabulary_size or not corpus.document_count:
        raise ValueError("cannot train with an empty vocabulary or corpus")
    spark = corpus.vectors.sparkSession
    start_time = time.monotonic()
    optimizer = _create_optimizer(options, corpus.document_count)
    shape = (options.topic_count, corpus.vocabulary_size)
    alpha = (optimizer.doc_concentration,) * options.topic_count
    text_settings = (corpus.tokenizer, options.keep_letters)
    vectors = corpus.vectors
    vocabulary = corpus.vocabulary.select("term_id", "term")
    initializer = _RandomInitializer(options.seed, *shape)
    em_args = (keep_mixtures, corpus.packed)
    too_large = not is_broadcastable(spark, *shape) or (
        options.uses_em and math.prod(shape) > TRAINING_WEIGHTS.of(spark)
    )
    if isinstance(init, DataFrame) or (init is None and too_large):
        args = optimizer, vectors, initializer.table(spark) if init is None else init
        fitted = (
            fit_partitioned(*args, *em_args)
            if options.uses_em
            else FitResult(fit_partitioned_online(*args))
        )
        model = PartitionedModel(
            checkpoint(vocabulary.join(fitted.weights, "term_id")),
            alpha,
            *text_settings,
        )
    else:
        check_model_size(spark, *shape)
        if init is None:
            init = initializer.matrix().astype(
                float if options.double_precision else np.float32
            )
        fitted = (
            optimizer.fit(vectors, init, *em_args)
            if options.uses_em
            else FitResult(optimizer.fit(vectors, init))
        )
        topics = Parameters(fitted.weights.astype(float), np.array(alpha)).to_table(
            spark
        )
        model = TopicModel(topics, vocabulary, *text_settings)
    summary = TrainingSummary(
        corpus.document_count,
        corpus.vocabulary_size,
        corpus.token_count,
        preparing_seconds=corpus.seconds,
        training_seconds=time.monotonic() - start_time,
        avg_log_likelihoods=tuple(
            total / corpus.document_count for total in fitted.log_likelihoods
        ),
    )
    return Training(
        model,
        corpus.vocabulary.select("term_id", "term_count"),
        summary,
        fitted.mixtures,
    )


class _RandomInitializer:
    """Samples seeded initial weights close to 1. Local and distributed sampling give identical values."""

    def __init__(self, seed: int, topic_count: int, term_count: int):
        self._seed = seed
        self._topic_count = topic_count
        self._term_count = term_count
        self._firsts = range(0, term_count, _WEIGHTS_PER_DRAW // topic_count + 1)

    def matrix(self) -> np.ndarray:
        return np.vstack(
            [self._draw(chunk_id) for chunk_id in range(len(self._firsts))]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        def sample_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk_id in (
                chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
            ):
                masses = self._draw(chunk_id).astype(float)
                term_ids = self._firsts[chunk_id] + np.arange(
                    len(masses), dtype=np.int32
                )
                yield pa.record_batch(
                    {"term_id": term_ids, "topic_masses": from_matrix(masses)}
                )

        chunk_ids = spark.range(len(self._firsts), numPartitions=len(self._firsts))
        return chunk_ids.mapInArrow(
            sample_chunks, "term_id int, topic_masses array<double>"
        )

    def _draw(self, chunk_id: int) -> np.ndarray:
        shape = (
            min(self._firsts.step, self._term_count - self._firsts[chunk_id]),
            self._topic_count,
        )
        return (
            np.random.default_rng([self._seed, chunk_id])
            .gamma(100, 1 / 100, shape)
            .astype(np.float32)
        )


def _create_optimizer(
    options: TrainingOptions, document_count: int
) -> ExpectationMaximization | OnlineVariational:
    hyperparams = options.iterations, *options.concentrations
    checkpoint_args = options.checkpoint_interval, options.checkpoint_folder
    if options.uses_em:
        return ExpectationMaximization(*hyperparams, *checkpoint_args)
    # Add one document to the expected batch size to avoid empty mini-batches on a tiny corpus.
    batch_fraction = min(1.0, _BATCH_FRACTION + 1 / document_count)
    return OnlineVariational(
        *hyperparams, batch_fraction, options.seed, *checkpoint_args
    )
