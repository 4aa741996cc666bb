"""Queries that train topic models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.text import TermRule, clean_text, controls_to_spaces
from topicloom.jobs import training
from topicloom.operators.inference import Scorer
from topicloom.operators.mixtures import explode_weights
from topicloom.operators.terms import Tokenizer
from topicloom.operators.topics import (
    NUM_PUBLISHED_TERMS,
    NUM_REPORT_TERMS,
    term_masses,
    term_weights,
    top_terms,
)
from topicloom.operators.training import Training, TrainingOptions
from topicloom.operators.vocabulary import ALL_TERMS
from topicloom.plans.inputs import InputCatalog
from topicloom.sources.files import VersionedFolder, create_scratch_folder
from topicloom.sources.models import load_model, save_model

# Run enough iterations for the topics to separate; the default of 10 is too few.
FULL_EM_OPTIONS = TrainingOptions(method="em", iterations=50)
FULL_ONLINE_OPTIONS = TrainingOptions(method="online", iterations=50)

# Options for resuming training from a stored model.
RESUME_EM_OPTIONS = TrainingOptions(method="em", iterations=20)

CANDIDATE_TOPIC_COUNTS = (10, 20, 50, 100)


def train_topics_em(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model with expectation-maximization (EM) and return its full topic-term matrix."""
    inputs = InputCatalog(spark, folder)
    model = training.train(inputs.corpus(), inputs.tokenizer(), FULL_EM_OPTIONS).model
    return term_weights(model).drop("term_id")


def train_topics_online(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on random mini-batches and return its full topic-term matrix."""
    inputs = InputCatalog(spark, folder)
    model = training.train(
        inputs.corpus(), inputs.tokenizer(), FULL_ONLINE_OPTIONS
    ).model
    return term_weights(model).drop("term_id")


def train_on_spaced_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic-term matrix for space-delimited text, keeping letters and using ``TermRule.BYTES``."""
    documents = (
        InputCatalog(spark, folder).read_spread("documents").dropna(subset="text")
    )
    text = clean_text(controls_to_spaces(F.col("text")), keep_letters=True)
    options = TrainingOptions(iterations=FULL_EM_OPTIONS.iterations, keep_letters=True)
    cleaned = checkpoint(documents.select(text.alias("text")))
    model = training.train(cleaned, Tokenizer(rule=TermRule.BYTES), options).model
    return term_weights(model).drop("term_id")


def compute_training_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and return its training log-likelihood, in total and averaged per document."""
    inputs = InputCatalog(spark, folder)
    summary = training.train(
        inputs.corpus(), inputs.tokenizer(), FULL_EM_OPTIONS
    ).summary
    doc_count = summary.document_count
    avg_loglik = summary.avg_log_likelihoods[-1]
    schema = "document_count bigint, token_count bigint, log_likelihood double, avg_log_likelihood double"
    return spark.createDataFrame(
        [(doc_count, summary.token_count, avg_loglik * doc_count, avg_loglik)], schema
    )


def infer_training_doc_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and return the topic mixture of each training document."""
    inputs = InputCatalog(spark, folder)
    result = training.train(
        inputs.corpus(), inputs.tokenizer(), FULL_EM_OPTIONS, keep_mixtures=True
    )
    return explode_weights(result.mixtures, "file_name", "line_pos")


def compare_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models with different topic counts by their fit on held-out archived texts."""
    inputs = InputCatalog(spark, folder)
    return training.compare_topic_counts(
        inputs.corpus(),
        inputs.history(),
        inputs.tokenizer(),
        FULL_EM_OPTIONS,
        CANDIDATE_TOPIC_COUNTS,
    )


def score_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score the archived texts with a model before and after a save/load round trip."""
    inputs = InputCatalog(spark, folder)
    model = training.train(inputs.corpus(), inputs.tokenizer(), TrainingOptions()).model
    model_folder = VersionedFolder(spark, create_scratch_folder(spark, "model"))
    save_model(model, model_folder)
    scores_before = Scorer(model).with_mixtures(
        inputs.history().withColumn("again", F.col("text"))
    )
    scores_before = scores_before.drop("known_tokens").withColumnsRenamed(
        {"theta": "before", "again": "text"}
    )
    rescored = explode_weights(
        Scorer(load_model(model_folder)).with_mixtures(scores_before)
    )
    return rescored.select(
        "file_name",
        "line_pos",
        "topic_id",
        "known_tokens",
        F.col("before")[F.col("topic_id")].alias("weight_before"),
        F.col("weight").alias("weight_after"),
    )


def resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the stored model on the current corpus for 20 more iterations, preserving its ids."""
    return term_weights(_continue_em_training(InputCatalog(spark, folder)).model)


def report_training_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return corpus size and log-likelihood for each iteration of resumed training, to check convergence."""
    summary = _continue_em_training(InputCatalog(spark, folder)).summary
    corpus_stats = summary.document_count, summary.vocabulary_size, summary.token_count
    return spark.createDataFrame(
        [
            (iteration, *corpus_stats, avg_loglik)
            for iteration, avg_loglik in enumerate(summary.avg_log_likelihoods, start=1)
        ],
        "iteration int, document_count long, vocabulary_size long, token_count long, avg_log_likelihood double",
    )


def get_em_document_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document-topic mixtures from the final state of resumed EM training."""
    mixtures = _continue_em_training(
        InputCatalog(spark, folder), keep_mixtures=True
    ).mixtures
    return explode_weights(mixtures, "file_name", "line_pos")


def train_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train with the default options, write the topic report, and return the terms it lists."""
    inputs = InputCatalog(spark, folder)
    report_folder = create_scratch_folder(spark, "report")
    model = training.train_and_report(
        inputs.corpus(), inputs.tokenizer(), TrainingOptions(), report_folder
    ).model
    return top_terms(model, NUM_REPORT_TERMS).drop("term_id")


def train_on_full_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a full-vocabulary model, write its report, and read back each term's topic masses."""
    inputs = InputCatalog(spark, folder)
    model_folder = create_scratch_folder(spark, "model")
    report_folder = create_scratch_folder(spark, "report")
    options = replace(FULL_EM_OPTIONS, vocabulary_size=ALL_TERMS, double_precision=True)
    result = training.train_and_save(
        inputs.corpus(), inputs.tokenizer(), options, model_folder, report_folder
    )
    term_stats = term_masses(load_model(VersionedFolder(spark, model_folder))).join(
        result.term_counts, "term_id"
    )
    return term_stats.select(
        F.col("term_id").cast("long"), "term", "term_count", "topic_masses"
    )


def train_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Train with a large vocabulary, save and publish the model, and return the published terms and keywords."""
    inputs = InputCatalog(spark, folder)
    options = TrainingOptions(method="online", vocabulary_size=100_000)
    terms_table = inputs.scratch_table("topic-terms")
    keywords_table = inputs.scratch_table("topic-keywords")
    model = training.train_and_publish(
        inputs.corpus(),
        inputs.tokenizer(),
        options,
        create_scratch_folder(spark, "model"),
        terms_table,
        keywords_table,
    ).model
    published_terms = top_terms(model, NUM_PUBLISHED_TERMS).drop("term_id")
    return published_terms.join(
        keywords_table.read().toDF("topic_id", "keywords"), "topic_id"
    )


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the corpus, score the archived texts, then save and return their topic mixtures."""
    inputs = InputCatalog(spark, folder)
    mixtures = training.train_and_score(
        inputs.corpus(),
        inputs.history(),
        inputs.tokenizer(TermRule.BYTES),
        TrainingOptions(method="online"),
        model_folder=create_scratch_folder(spark, "model"),
        mixture_folder=create_scratch_folder(spark, "mixtures"),
        report_folder=create_scratch_folder(spark, "report"),
        keep_mixtures=True,
    ).mixtures
    return explode_weights(mixtures, "file_name", "line_pos")


def _continue_em_training(
    inputs: InputCatalog, keep_mixtures: bool = False
) -> Training:
    options = replace(
        RESUME_EM_OPTIONS,
        checkpoint_folder=create_scratch_folder(inputs.spark, "checkpoints"),
    )
    model_folder = create_scratch_folder(inputs.spark, "model")
    return training.continue_training(
        inputs.corpus(), inputs.model(), options, model_folder, keep_mixtures
    )
