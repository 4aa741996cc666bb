"""Check that extra training iterations add no shuffle or disk I/O for document-topic masses."""

from itertools import islice

import numpy as np
import pytest

from tests import brute_force
from tests.compare import collect_column
from tests.test_topic_models import COUNTS, SPARSE_ROWS, START, dense_result
from tests.traffic import measure_io_bytes
from topicloom.operators import count_buckets
from topicloom.operators.em import ExpectationMaximization
from topicloom.operators.training import TrainingOptions


@pytest.fixture
def vectors(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [(doc_id, *vector) for doc_id, vector in enumerate(SPARSE_ROWS)]
    return spark.createDataFrame(
        rows, "number int, term_ids array<int>, term_counts array<bigint>"
    ).coalesce(3)


@pytest.mark.usefixtures("nothing_fits")
def test_extra_iterations_do_not_shuffle_or_write_document_masses(spark, vectors):
    initial_weights = np.random.default_rng(0).gamma(1, 1, (len(START), 100))
    short_run_bytes, long_run_bytes = (
        measure_io_bytes(
            spark,
            lambda: ExpectationMaximization(iterations, 3.5, 1.1).fit(
                vectors, initial_weights
            ),
        )
        for iterations in (2, 6)
    )
    assert (
        short_run_bytes > 0
        and long_run_bytes - short_run_bytes
        < len(COUNTS) * initial_weights[0].nbytes / 10
    )


def test_run_with_intermediate_checkpoints_matches_dense_reference(spark, vectors):
    fitted = ExpectationMaximization(12, 3.5, 1.1).fit(
        vectors, START, keep_mixtures=True
    )
    reference_steps = list(islice(brute_force.em_iterations(COUNTS, START), 12))
    assert fitted.weights == pytest.approx(reference_steps[-1][0], rel=1e-9)
    assert fitted.log_likelihoods == pytest.approx(
        [likelihood for *_, likelihood in reference_steps]
    )
    mixtures = np.array(collect_column(fitted.mixtures.orderBy("number"), "theta"))
    assert mixtures == pytest.approx(
        reference_steps[-1][1] / np.maximum(COUNTS.sum(axis=1, keepdims=True), 1)
    )
    assert (
        fitted.mixtures.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_partial_sums_and_final_state_are_not_checkpointed(vectors, monkeypatch):
    checkpointed_columns = []

    def checkpoint_spy(df, checkpoint=count_buckets.checkpoint):
        checkpointed_columns.append(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(count_buckets, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(count_buckets, "_MAX_LINEAGE", 2)
    fitted = ExpectationMaximization(4, 3.5, 1.1).fit(vectors, START)
    assert checkpointed_columns == [["block", "masses", "fits"]]
    assert fitted.weights == dense_result(4)


@pytest.fixture
def documents(spark):
    word_ids = np.random.default_rng(0).integers(0, 200, (4000, 60))
    return spark.createDataFrame(
        [(" ".join(f"w{word_id}" for word_id in row),) for row in word_ids],
        "text string",
    ).coalesce(2)
