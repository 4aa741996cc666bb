"""Streaming recommendations from an index that is updated with each processed request."""

import time
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame

from topicloom.operators.archive import latest_per_key
from topicloom.operators.inference import Scorer
from topicloom.operators.mixtures import keywords_by_topic
from topicloom.operators.recommendation import responses_in_turn, score_articles
from topicloom.operators.segmentation import Segmenter
from topicloom.operators.stored_index import SearchIndex
from topicloom.sources.tables import Table
from topicloom.streaming.requests import RequestStream
from topicloom.streaming.turns import ARRIVAL_ORDER_COLUMNS, ArrivalOrderQueue

_REQUEST_SCHEMA = "request_id bigint, articleid bigint, appid bigint"
_SCORED_REQUEST_SCHEMA = f"{_REQUEST_SCHEMA}, received_at timestamp, known_tokens bigint, theta array<double>"


@dataclass(frozen=True)
class IncrementalRecommender:
    """Appends ``(request_id, articleid, appid, response)`` to ``answers``, then indexes the request's mixture.

    Each request is processed exactly once, against the ``index`` as updated by all preceding requests, ordered
    by ``received_at`` and then id. Responses are written only after all available files have been ingested,
    so they do not depend on file order, micro-batch size or chunk size (``turn_rows``).

    ``patience`` is the allowed lateness: each request is buffered for that long after its ``received_at`` so
    that earlier requests can still arrive. A request that arrives even later is not dropped and changes no
    earlier response. It is processed and indexed next, as if just received, and a warning is logged.
    """

    segmenter: Segmenter | None
    scorer: Scorer
    keywords: DataFrame
    index: SearchIndex
    answers: Table
    patience: timedelta | None = None
    turn_rows: int = 1_000_000

    def run(self, stream: RequestStream) -> None:
        """Process all available requests. If the stream has an interval, keep polling until stopped."""
        self.catch_up(stream)
        while stream.interval:
            time.sleep(pd.Timedelta(stream.interval).total_seconds())
            self.catch_up(stream)

    def catch_up(self, stream: RequestStream) -> None:
        """Score all new requests and respond to those that are due, resuming any interrupted run."""
        spark = stream.requests.sparkSession
        cutoff = None if self.patience is None else datetime.now(UTC) - self.patience
        queue = ArrivalOrderQueue(
            spark,
            f"{stream.checkpoint_folder}/turns",
            _SCORED_REQUEST_SCHEMA,
            self.turn_rows,
        )

        def enqueue_batch(batch_df: DataFrame, batch_name: str) -> None:
            queue.add(score_articles(batch_df, self.segmenter, self.scorer), batch_name)

        stream.until_caught_up().once_each().for_each_batch(
            enqueue_batch
        ).awaitTermination()
        for requests, chunk_name in queue.turns(cutoff):
            if not self.index.has(chunk_name):
                self._take_turn(requests, chunk_name)
        if not self.answers.exists():
            self.answers.append(
                spark.createDataFrame([], f"{_REQUEST_SCHEMA}, response string")
            )

    def _take_turn(self, requests: DataFrame, chunk_name: str) -> None:
        # Write responses first, so that on replay either they are already committed or the index is unchanged.
        self.answers.append(
            responses_in_turn(
                requests, self.index.current(), self._keywords, *ARRIVAL_ORDER_COLUMNS
            ),
            chunk_name,
        )
        self.index.merge(
            latest_per_key(
                requests.where("known_tokens > 0"), "articleid", *ARRIVAL_ORDER_COLUMNS
            ),
            chunk_name,
        )

    @cached_property
    def _keywords(self) -> DataFrame:
        return keywords_by_topic(self.keywords, self.scorer.topic_count)
