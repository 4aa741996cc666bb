from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS
from topicloom.llm.ranks import hash_to_unit_interval, row_hash
from topicloom.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 1200 + ["mid"] * 450 + [None] * 200 + ["rare"] * 23
ROWS = [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(SOURCES)]
ROWS += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
    (3, "repeated", "hot")
] * 300


def count_assignments(sharded_df):
    return Counter(
        map(
            tuple,
            sharded_df.select("doc_id", "text", "source", "shard", "slot").collect(),
        )
    )


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_balanced_contiguous_and_stratified_by_source(table):
    rows = list(count_assignments(assign_shards(table(ROWS, SCHEMA), 7)))
    assert Counter(row[:3] for row in rows) == Counter(ROWS)
    sizes = Counter(shard for *_, shard, _ in rows)
    assert (
        sorted(sizes) == list(range(7))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {row[3:] for row in rows} == {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    source_shard_counts = Counter(row[2:4] for row in rows)
    for source, total in Counter(source for *_, source in ROWS).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 7) < 2.5 for shard in sizes
        )


def test_assignments_match_reference_sort(table):
    documents_df = table(ROWS, SCHEMA)
    random_cols = (
        hash_to_unit_interval(F.xxhash64(F.lit(0), key))
        for key in (row_hash(documents_df), F.struct("source"))
    )
    hashed_rows = documents_df.select(
        *random_cols, "doc_id", "text", "source"
    ).collect()
    keyed_rows = []
    for source in {row.source for row in hashed_rows}:
        source_rows = sorted(
            (row for row in hashed_rows if row.source == source), key=lambda row: row[0]
        )
        keyed_rows += [
            ((rank + row[1]) / len(source_rows), row[2:])
            for rank, row in enumerate(source_rows)
        ]
    expected, shard_sizes = Counter(), Counter()
    for rank, (_, row) in enumerate(sorted(keyed_rows)):
        shard = rank * 7 // len(ROWS)
        expected[*row, shard, shard_sizes[shard]] += 1
        shard_sizes[shard] += 1
    assert count_assignments(assign_shards(documents_df, 7)) == expected


def test_assignments_depend_on_seed_but_not_partitioning(table, configure):
    baseline = count_assignments(assign_shards(table(ROWS, SCHEMA), 7))
    configure("spark.sql.shuffle.partitions", 5)
    assert (
        count_assignments(assign_shards(table(ROWS[::-1], SCHEMA, partitions=1), 7))
        == baseline
    )
    assert (
        len(count_assignments(assign_shards(table(ROWS, SCHEMA), 7, seed=1)) & baseline)
        < len(ROWS) / 5
    )


def test_writes_shards_in_slot_order_and_overwrites_existing_output_columns(
    table, tmp_path
):
    documents_df = table(
        [(*row, "old") for row in ROWS[::40]], f"{SCHEMA}, slot string"
    )
    sharded_df = assign_shards(documents_df, 3)
    assert sharded_df.columns == [*documents_df.columns, "shard"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(18))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards_leave_shards_empty(table, count):
    rows = assign_shards(table(ROWS[:count], SCHEMA), 40).collect()
    assert len({row.shard for row in rows}) == count and all(
        row.slot == 0 for row in rows
    )
