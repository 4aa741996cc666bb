from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import TextGenerator
from topicloom.llm.queries import PACKING_TOKENIZER
from topicloom.llm.tokens import resolve_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
        "row": "string",
        "n_removed": "string",
    }
)


def write_tables(data_dir, rows, benchmark_text):
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or ""), "extra", None)))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a pipeline runner that takes (doc_id, text, lang) rows and returns each stage's input and the result."""
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, documents_df, data_dir):
            assert (
                documents_df.dtypes
                == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
            )
            stage_inputs.append(documents_df.collect())
            return stage(spark, documents_df, data_dir)

        return wrapper

    def run_pipeline(rows, benchmark_text):
        write_tables(tmp_path, rows, benchmark_text)
        return stage_inputs, corpus_pipeline.run(spark, str(tmp_path)).collect()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run):
    text_gen = TextGenerator()
    first, second, benchmark_text, footer, duplicate_text = (
        text_gen.text(num_words) for num_words in (200, 80, 30, 8, 50)
    )
    rows = [
        (1, f"{first}\n{footer}", "aa"),
        (2, f"{second}\n{footer}", None),
        (None, text_gen.text(3000), "aa"),
    ]
    rows += [
        (3, duplicate_text, "aa"),
        (3, duplicate_text, "aa"),
        (10, None, "aa"),
        (11, "", "aa"),
        (12, "12 34", "aa"),
    ]
    rows += [
        (20, second, "aa"),
        (30, first.replace(" ", "\n", 1)[:700] + "\n" + first[700:], "aa"),
    ]
    rows += [
        (
            40,
            f"{text_gen.text(50)} {text_gen.changed(benchmark_text, [7, 15, 22])}",
            "aa",
        )
    ]
    rows += [(50, f"{first}\n{text_gen.text(8)}", "aa")]
    stage_inputs, pieces = run(rows, benchmark_text)

    ids = [sorted(row.doc_id or 0 for row in docs) for docs in stage_inputs]
    assert ids[1:] == [
        [0, 1, 2, 3, 3, 20, 30, 40, 50],
        [0, 1, 2, 3, 3, 30, 40, 50],
        [0, 1, 2, 3, 40],
        [0, 1, 2, 3],
    ]
    assert (2, second, None, len(second), "extra", None) in stage_inputs[-1]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for row in stage_inputs[-1]:
        doc_pieces = sorted(
            (piece.piece, piece.token_ids)
            for piece in pieces
            if piece.doc_id == row.doc_id
        )
        ids = np.frombuffer(
            b"".join(token_bytes for _, token_bytes in doc_pieces), "<u4"
        ).tolist()
        assert ids == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
    assert len({piece.sequence_id for piece in pieces}) == -(
        -sum(piece.length for piece in pieces) // 2048
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 3, 4, 4]),
        ("line_dedup", [None, 1, 2, 3, 4, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 4, 4]),
        ("packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name, expected
):
    text_gen = TextGenerator()
    rows = [
        (None, text_gen.text(20), None),
        (1, None, "aa"),
        (2, "", "aa"),
        (3, text_gen.text(50_000), "aa"),
    ]
    write_tables(tmp_path, rows + [(4, text_gen.text(30), "aa")] * 2, text_gen.text(30))
    documents_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, str(tmp_path))
    output_rows = (
        result_df.filter("piece = 0") if name == "packing" else result_df
    ).collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(expected)
    assert name == "packing" or set(output_rows) <= set(documents_df.collect())


def test_empty_input_returns_no_sequences(run):
    assert run([], TextGenerator().text(30)) == ([[]] * 5, [])
