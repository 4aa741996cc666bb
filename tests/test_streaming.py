"""Check that streaming results are unaffected by micro-batch boundaries, input order, and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from topicloom.operators.mixtures import explode_weights, compute_topic_shares
from topicloom.plans import streams
from topicloom.sources.files import VersionedFolder
from topicloom.sources.models import load_model
from topicloom.sources.tables import FolderTable
from topicloom.streaming import jobs
from topicloom.streaming.requests import RequestStream, read_requests


class FailAfterSecondBatch(RequestStream):
    """Fail after the second batch is written to the sink but before it is committed to the checkpoint."""

    def for_each_batch(self, handler):
        def process_then_fail(batch_df, batch_name):
            handler(batch_df, batch_name)
            if batch_name.endswith(".1"):
                raise RuntimeError("made-up stop")

        return super().for_each_batch(process_then_fail)


@pytest.fixture
def requests(spark, inputs, tmp_path):
    """Stream the sample requests in random order from three files, repeating some rows of the first in the last."""
    table = pq.read_table(inputs.path("article_requests"))
    order = random.Random(2).sample(range(len(table)), len(table))
    (tmp_path / "arrivals").mkdir()
    for file_index, row_indices in enumerate(
        [order[:12], order[12:24], order[24:] + order[:6]]
    ):
        pq.write_table(
            table.take(row_indices), tmp_path / "arrivals" / f"{file_index}.parquet"
        )
    return read_requests(spark, str(tmp_path / "arrivals"), files_per_batch=1)


@pytest.fixture
def run_with_a_stop(requests, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_restart(start_job, *job_args):
        checkpoint_dir = str(tmp_path / "progress")
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            start_job(
                FailAfterSecondBatch(requests, checkpoint_dir), *job_args
            ).awaitTermination()
        start_job(RequestStream(requests, checkpoint_dir), *job_args).awaitTermination()

    return run_with_restart


def test_batch_is_deduplicated_before_reaching_state_store(
    spark, inputs, output, tmp_path
):
    duplicate_requests = pq.read_table(inputs.path("article_requests")).take(
        [0, 0, 1] * 1000
    )
    pq.write_table(duplicate_requests, tmp_path / "storm.parquet")
    stream = RequestStream(
        read_requests(spark, str(tmp_path / "storm.parquet")),
        str(tmp_path / "progress"),
    )
    query = jobs.start_preparing(stream, None, FolderTable(spark, output))
    query.awaitTermination()
    assert_rows_equal(
        FolderTable(spark, output).read().select("request_id"), [(0,), (1,)]
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_indexing_recovers_after_restart(spark, inputs, run_with_a_stop, output):
    run_with_a_stop(jobs.start_indexing, inputs.segmenter(), inputs.scorer(), output)
    index_df = explode_weights(
        jobs.open_index_table(spark, output).read().drop("sent_at"), "articleid"
    )
    assert_rows_equal(
        index_df, streams.stream_index_updates(spark, inputs.folder).collect()
    )


@pytest.mark.usefixtures("either_plan")
def test_recommendations_recover_after_restart(spark, inputs, run_with_a_stop, output):
    response_table = FolderTable(spark, output)
    run_with_a_stop(
        jobs.start_recommending,
        inputs.recommender(),
        inputs.read("topic_keywords"),
        response_table,
    )
    assert_rows_equal(
        response_table.read(),
        streams.stream_recommendations(spark, inputs.folder).collect(),
    )


def test_term_counting_recovers_after_restart(spark, inputs, run_with_a_stop, output):
    job_args = inputs.segmenter(), inputs.tokenizer(), inputs.vocabulary()
    run_with_a_stop(jobs.start_counting_terms, *job_args, output)
    counts_df = (
        jobs.open_term_count_table(spark, output)
        .read()
        .select("term", "term_count", "is_known")
    )
    assert_rows_equal(
        counts_df, streams.stream_term_counts(spark, inputs.folder).collect()
    )


def test_topic_tracking_recovers_after_restart(spark, inputs, run_with_a_stop, output):
    run_with_a_stop(
        jobs.start_tracking_topics, inputs.segmenter(), inputs.scorer(), output
    )
    trends_df = compute_topic_shares(
        jobs.open_trend_table(spark, output).read(), "request_count"
    )
    assert_rows_equal(
        trends_df, streams.stream_topic_trends(spark, inputs.folder).collect()
    )


def test_online_learning_saves_one_model_version_per_batch(
    spark, inputs, requests, run_with_a_stop, output, tmp_path
):
    job_args = inputs.segmenter(), inputs.model()
    run_with_a_stop(jobs.start_learning, *job_args, output)
    uninterrupted_stream = RequestStream(requests, str(tmp_path / "unbroken-progress"))
    jobs.start_learning(
        uninterrupted_stream, *job_args, str(tmp_path / "unbroken")
    ).awaitTermination()
    versions = VersionedFolder(spark, output)
    assert len(list(versions.newest_first())) == 3
    expected = (
        load_model(VersionedFolder(spark, str(tmp_path / "unbroken")))
        .parameters()
        .weights
    )
    assert load_model(versions).parameters().weights == pytest.approx(expected)
