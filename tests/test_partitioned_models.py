"""Tests that partitioned models, used when a model is too large for one task, match unpartitioned ones."""

from dataclasses import replace
from itertools import islice

import numpy as np
import pytest

from tests import brute_force
from tests.compare import collect_column
from tests.test_topic_models import COUNTS, SPARSE_ROWS, START, fail_on_fourth_call
from topicloom.operators import partitioned_em, partitioned_online, training
from topicloom.operators.em import ExpectationMaximization
from topicloom.operators.online import OnlineVariational
from topicloom.operators.vocabulary import ALL_TERMS

OPTIONS = training.TrainingOptions(
    topic_count=4, iterations=2, vocabulary_size=ALL_TERMS, double_precision=True
)


def collect_topic_matrix(weights_df):
    return np.array(collect_column(weights_df.orderBy("term_id"), "topic_masses"))


def test_partitioned_em_resumes_from_checkpoint_and_matches_dense_reference(
    spark, output, monkeypatch, configure
):
    # Every tenth document is empty, so a batch size of 1 produces some blocks with no terms.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    rows = [(doc_index, *vector) for doc_index, vector in enumerate(SPARSE_ROWS)]
    vectors_df = spark.createDataFrame(
        rows, "number int, term_ids array<int>, term_counts array<bigint>"
    ).coalesce(3)
    weights_with_unused_term = np.vstack([START, np.ones(3)])
    initial_df = spark.createDataFrame(
        enumerate(weights_with_unused_term.tolist()),
        "term_id int, topic_masses array<double>",
    )
    optimizer = ExpectationMaximization(
        4, 3.5, 1.1, checkpoint_interval=3, checkpoint_folder=output
    )
    calls = fail_on_fourth_call(monkeypatch, partitioned_em, "_iterate")
    with pytest.raises(KeyboardInterrupt):
        partitioned_em.fit_partitioned(
            optimizer, vectors_df, initial_df, keep_mixtures=True
        )
    fitted = partitioned_em.fit_partitioned(
        optimizer, vectors_df.repartition(5), initial_df, keep_mixtures=True
    )

    expected_steps = list(
        islice(
            brute_force.em_iterations(
                np.pad(COUNTS, [(0, 0), (0, 1)]), weights_with_unused_term
            ),
            4,
        )
    )
    assert len(calls) == 4 + 2
    assert collect_topic_matrix(fitted.weights) == pytest.approx(
        expected_steps[-1][0], rel=1e-9
    )
    assert fitted.log_likelihoods == pytest.approx(
        [likelihood for *_, likelihood in expected_steps]
    )
    mixtures = np.array(collect_column(fitted.mixtures.orderBy("number"), "theta"))
    assert mixtures == pytest.approx(
        expected_steps[-1][1] / np.maximum(COUNTS.sum(axis=1, keepdims=True), 1)
    )


def test_partitioned_online_resumes_from_checkpoint_and_matches_broadcast_training(
    spark, output, monkeypatch
):
    monkeypatch.setattr(partitioned_online, "_BLOCK_WEIGHTS", 90)
    rows = [*SPARSE_ROWS, *[SPARSE_ROWS[1]] * len(SPARSE_ROWS)]
    vectors_df = spark.createDataFrame(
        rows, "term_ids array<int>, term_counts array<bigint>"
    )
    weights_with_unused_term = np.vstack([START, np.ones(3)])
    initial_df = spark.createDataFrame(
        enumerate(weights_with_unused_term.tolist()),
        "term_id int, topic_masses array<double>",
    )
    optimizer = OnlineVariational(5, 0.3, 0.3, batch_fraction=0.5, seed=7)
    checkpointing_optimizer = replace(
        optimizer, checkpoint_interval=3, checkpoint_folder=output
    )
    calls = fail_on_fourth_call(monkeypatch, partitioned_online, "_learn")
    with pytest.raises(KeyboardInterrupt):
        partitioned_online.fit_partitioned_online(
            checkpointing_optimizer, vectors_df, initial_df
        )
    weights_df = partitioned_online.fit_partitioned_online(
        checkpointing_optimizer, vectors_df.repartition(5), initial_df
    )

    assert len(calls) == 4 + 2
    assert collect_topic_matrix(weights_df) == pytest.approx(
        optimizer.fit(vectors_df, weights_with_unused_term), rel=1e-5
    )


def test_online_batches_without_terms_leave_topics_unchanged(spark):
    vectors_df = spark.createDataFrame(
        [([0, 2], [3, 1]), ([], [])], "term_ids array<int>, term_counts array<bigint>"
    )
    initial_df = spark.createDataFrame(
        enumerate(START.tolist()), "term_id int, topic_masses array<double>"
    )
    optimizer = OnlineVariational(4, 0.3, 0.3, batch_fraction=0.25, seed=7)
    weights_df = partitioned_online.fit_partitioned_online(
        optimizer, vectors_df, initial_df
    )
    assert collect_topic_matrix(weights_df) == pytest.approx(
        optimizer.fit(vectors_df, START), rel=1e-5
    )
