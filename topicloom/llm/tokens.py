"""Count tokens and split documents into chunks of token ids."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import share
from topicloom.kernels.arrays import run_ids, positions_in_runs
from topicloom.limits import BROADCAST_BYTES
from topicloom.llm.documents import limit_text_batches
from topicloom.llm.kernels.encoder import Encoder
from topicloom.llm.kernels.texts import batch_by_bytes

BATCH_BYTES = 1 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass
class _TokenizerDefinition:
    """The contents of a tokenizer file. Each worker builds its encoder lazily and caches it across tasks."""

    text: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.text)


def _broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Broadcast[_TokenizerDefinition]:
    if Path(path).stat().st_size > BROADCAST_BYTES.of(spark):
        raise ValueError(f"{path} is larger than {BROADCAST_BYTES.key}")
    limit_text_batches(spark)
    return share(spark, _TokenizerDefinition(Path(path).read_text(encoding="utf-8")))


def _release_freed_memory() -> None:
    """Release memory that a reused worker's allocators retain from earlier tasks, to make room for the encoder."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, using a ``tokenizers`` JSON file.

    Tasks process batches of about ``batch_bytes``, regardless of row count, and return only the counts.
    There is no shuffle, and the file only needs to exist on the driver. No special tokens are added,
    but a special token that appears in the text counts as one token.

    Null and empty texts have 0 tokens. Rows are counted independently, so ids and duplicates have no effect,
    and empty input gives empty output. An existing ``n_tokens`` column is overwritten. Very long texts are
    split at safe token boundaries; a span without whitespace, periods or commas is encoded unsplit.
    """
    tokenizer_bc = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_counts(texts: pa.Array) -> pa.Array:
        counts = [
            tokenizer_bc.value.encoder.encode(batch)[0]
            for _, batch in batch_by_bytes(texts, batch_bytes)
        ]
        return pa.array(np.concatenate(counts), pa.int64())

    return documents.withColumn("n_tokens", token_counts("text"))


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (packed little-endian uint32). Other columns are dropped. Null or
    empty text produces only the EOS token, and duplicate rows produce duplicate chunks.
    """
    tokenizer_bc = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        for batch in batches:
            for rows, texts in batch_by_bytes(batch["text"], BATCH_BYTES):
                counts, token_ids = tokenizer_bc.value.encoder.encode(texts)
                token_ids = np.insert(token_ids, np.cumsum(counts), eos_id).astype(
                    "<u4", copy=False
                )
                chunk_counts = counts // max_tokens + 1
                row_index = run_ids(chunk_counts)
                chunk_index = positions_in_runs(chunk_counts)
                lengths = np.minimum(
                    counts[row_index] + 1 - chunk_index * max_tokens, max_tokens
                )
                byte_offsets = 4 * np.append(0, np.cumsum(lengths))
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(row_index),
                        "piece": chunk_index.astype(np.int32),
                        "start": chunk_index * max_tokens,
                        "length": lengths,
                        "token_ids": pa.Array.from_buffers(
                            pa.large_binary(), len(row_index), buffers
                        ).cast("binary"),
                    }
                )
        _release_freed_memory()

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, schema
    )
