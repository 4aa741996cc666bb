"""Tests that requests are processed in arrival order, regardless of how they are split into files and batches."""

import os
import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import load_reference_tables
from tests.compare import assert_rows_equal, collect_column
from tests.sample import START
from tests.test_streaming import FailAfterSecondBatch
from topicloom.limits import CELL_ROWS
from topicloom.operators.stored_index import SearchIndex
from topicloom.sources.tables import FolderTable
from topicloom.streaming.growing import IncrementalRecommender
from topicloom.streaming.requests import RequestStream, read_requests
from topicloom.streaming.turns import ArrivalOrderQueue


@pytest.fixture
def recommender(spark, inputs, configure, output):
    configure("spark.sql.shuffle.partitions", 2)
    configure(CELL_ROWS.key, 20)
    components = (
        inputs.segmenter(),
        inputs.scorer(),
        inputs.read("topic_keywords"),
        inputs.search_index(),
    )
    return IncrementalRecommender(*components, FolderTable(spark, output))


@pytest.fixture
def deliver(inputs, tmp_path):
    """Return a function that writes the selected sample requests to a new file in the stream's source directory."""
    requests = pq.read_table(inputs.path("article_requests"))
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def write_requests(row_indices):
        file_number = len(list(source_dir.iterdir())) + 1
        pq.write_table(
            requests.take(row_indices) if row_indices else requests[:0],
            path := source_dir / f"{file_number}.parquet",
        )
        os.utime(path, (file_number, file_number))

    return write_requests


@pytest.fixture
def stream(spark, deliver, tmp_path):
    return RequestStream(
        read_requests(spark, str(tmp_path / "arrivals"), files_per_batch=1),
        str(tmp_path / "progress"),
    )


def test_out_of_order_single_file_batches_match_reference_across_restarts(
    sample, recommender, deliver, stream, monkeypatch
):
    shuffled = random.Random(2).sample(
        range(count := len(sample.tables["article_requests"])), count
    )
    for row_indices in (shuffled[:12], shuffled[12:24], shuffled[24:] + shuffled[:6]):
        deliver(row_indices)
    recommender = replace(recommender, turn_rows=17)
    original_merge = SearchIndex.merge
    merge_calls = []

    def fail_on_second_merge(index, *args):
        merge_calls.append(None)
        if len(merge_calls) == 2:
            raise KeyboardInterrupt
        original_merge(index, *args)

    monkeypatch.setattr(SearchIndex, "merge", fail_on_second_merge)
    monkeypatch.delattr(SearchIndex, "build")
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        recommender.run(FailAfterSecondBatch(stream.requests, stream.checkpoint_folder))
    assert not recommender.answers.exists()
    with pytest.raises(KeyboardInterrupt):
        recommender.run(stream)
    for _ in range(2):
        recommender.run(stream)

    expected, archive = load_reference_tables(sample.folder).responses_in_turn()
    assert_rows_equal(recommender.answers.read(), expected)
    indexed_df = (
        recommender.index.current().articles().selectExpr("articleid", "theta[0]")
    )
    assert_rows_equal(indexed_df, [(key, theta[0]) for key, theta in archive.items()])
    assert len(merge_calls) == 3


def test_buffers_requests_within_allowed_lateness_and_processes_late_arrivals_next(
    sample, recommender, deliver, stream, caplog
):
    deliver([])
    recommender.run(stream)
    assert recommender.answers.read().isEmpty()

    # Request n was received n minutes after the first.
    deliver([0, 1, 3, 4, 12, 13])
    allowed_lateness = datetime.now(UTC) - (START + timedelta(days=2, minutes=5))
    replace(recommender, patience=allowed_lateness).run(stream)
    assert sorted(collect_column(recommender.answers.read(), "request_id")) == [
        0,
        1,
        3,
        4,
    ]

    deliver([10, 2])
    recommender.run(stream)
    assert "1 requests turned up after later ones" in caplog.text
    assert_rows_equal(
        recommender.answers.read(),
        load_reference_tables(sample.folder).responses_in_turn(
            [0, 1, 3, 4, 2, 10, 12, 13]
        )[0],
    )


def test_queue_batches_are_contiguous_ranges_with_tied_timestamps(
    spark, output, many_partitions
):
    queue = ArrivalOrderQueue(
        spark, output, "request_id bigint, received_at timestamp", turn_rows=40
    )
    requests_df = spark.range(100).selectExpr(
        "id AS request_id", "timestamp_seconds(if(id < 10, 9, 5)) AS received_at"
    )
    for remainder in (1, 0, 0):
        queue.add(
            requests_df.filter(f"request_id % 2 = {remainder}"), f"batch{remainder}"
        )
    ids_by_batch = {
        name: sorted(collect_column(batch_df, "request_id"))
        for batch_df, name in queue.turns()
    }
    assert list(ids_by_batch.values()) == [
        [*range(10, 50)],
        [*range(50, 90)],
        [*range(10), *range(90, 100)],
    ]
    assert [name for _, name in queue.turns()] == list(ids_by_batch)
