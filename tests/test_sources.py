"""Tests for file and table I/O. The malformed lines and failing rows are synthetic test data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_column
from topicloom.cluster import get_shared_folder
from topicloom.functions.formats import format_corpus_line, format_mixture_line
from topicloom.sources.files import VersionedFolder, create_scratch_folder
from topicloom.sources.lines import (
    parse_mixture_lines,
    read_keyed_documents,
    read_lines,
    read_mixture_files,
    read_stopword_file,
    filter_valid_lines,
    write_lines,
)
from topicloom.sources.tables import FolderTable, MergeOnReadTable

EDGE_CASE_ROWS = [
    (1, 'it\'s "quoted"; -- \\'),
    (5_000_000_000, "𠀀😀" * 40_000),
    (3, ""),
    (None, None),
]


def make_names_df(spark, rows):
    return spark.createDataFrame(rows, "id long, name string")


def make_failing_df(spark):
    name = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise("ok")
    return spark.range(100, numPartitions=4).withColumn("name", name)


class TestTextFiles:
    def test_preserves_line_order_across_file_splits(self, spark, tmp_path, configure):
        configure("spark.sql.files.maxPartitionBytes", 200)
        configure("spark.sql.files.openCostInBytes", 1)
        long_file = [""] * 450 + [f"词 {i}" for i in range(150)]
        files = {"a/1.txt": long_file, "a/2.txt": ["x"], "b.txt": ["y", "z"]}
        (tmp_path / "a").mkdir()
        for name, lines in files.items():
            (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        lines = read_lines(spark, str(tmp_path / "a"), str(tmp_path / "b.txt"))
        assert collect_column(lines.orderBy("file_name", "line_pos"), "line") == sum(
            files.values(), []
        )
        assert lines.select("file_name", "line_pos").distinct().count() == 603

    def test_read_tolerates_malformed_lines_and_invalid_bytes(self, spark, tmp_path):
        (tmp_path / "keyed").write_bytes(b"7,aa bb,\r\n\xff\xfe\n7,\nnull,aa\n")
        (tmp_path / "mixtures").write_bytes(b"(8,[0.5,1e999])\n(9,[+.5,5E-1])\n")
        assert_rows_equal(
            read_keyed_documents(spark, str(tmp_path)).select("articleid", "text"),
            [(7, "aa bb")],
        )
        mixtures_df = filter_valid_lines(
            parse_mixture_lines(read_lines(spark, str(tmp_path)), topic_count=2)
        )
        assert_rows_equal(mixtures_df.select("articleid", "theta"), [(9, [0.5, 0.5])])

    def test_mixture_app_id_is_parsed_from_folder_name(self, spark, tmp_path):
        for name, line in {"app-31": "(1,[0.5])", "other": "(2,[0.5])"}.items():
            (tmp_path / name).mkdir()
            (tmp_path / name / "0.txt").write_text(line)
        mixtures_df = parse_mixture_lines(
            read_mixture_files(spark, str(tmp_path)), topic_count=1
        )
        assert_rows_equal(
            mixtures_df.select("articleid", "appid"), [(1, 31), (2, None)]
        )

    def test_stopwords_are_trimmed_and_deduplicated(self, spark, tmp_path):
        (tmp_path / "words").write_text(
            " 我们\t\n\n我们\n　的\nA\na\n", encoding="utf-8"
        )
        assert_rows_equal(
            read_stopword_file(spark, str(tmp_path)),
            [("我们",), ("　的",), ("A",), ("a",)],
        )

    def test_mixtures_round_trip_without_precision_loss(self, spark, tmp_path):
        rows = [(-(2**63), [1 / 3, 5e-324, 1.7e-4]), (7, [0.0, 1.0, 0.1 + 0.2])]
        mixtures_df = spark.createDataFrame(rows, "id long, theta array<double>")
        write_lines(
            mixtures_df, format_mixture_line(F.col("id"), F.col("theta")), str(tmp_path)
        )
        parsed_df = parse_mixture_lines(read_lines(spark, str(tmp_path)), topic_count=3)
        assert_rows_equal(parsed_df.select("articleid", "theta"), rows)

    def test_rerun_supersedes_previous_output_without_deleting_files(
        self, spark, tmp_path
    ):
        (tmp_path / "notes.txt").write_text("not part of the output")
        for text in ("old", "two\r\nlines"):
            write_lines(
                make_names_df(spark, [(1, text)]),
                format_corpus_line(F.col("name")),
                str(tmp_path),
            )
        with pytest.raises(Exception, match="made-up failure"):
            write_lines(make_failing_df(spark), F.col("name"), str(tmp_path))
        assert collect_column(read_lines(spark, str(tmp_path)), "line") == ["two lines"]
        assert (tmp_path / "notes.txt").exists() and len(list(tmp_path.glob("v*"))) == 2

    def test_read_raises_when_no_version_is_committed(self, spark, tmp_path):
        uncommitted_path = str(tmp_path / "v000000001-full--0123456789ab")
        make_names_df(spark, [(1, "half")]).select("name").write.text(uncommitted_path)
        with pytest.raises(FileNotFoundError):
            read_lines(spark, str(tmp_path))

    @pytest.mark.parametrize(
        "pattern", ["mix/app-1", "mix", "", "mix/app-*", "mix/*/*", "*/*/v*/part-*"]
    )
    def test_reads_only_committed_lines_at_any_path_depth(
        self, spark, tmp_path, pattern
    ):
        root = tmp_path / "with space"
        write_lines(
            make_names_df(spark, [(1, "replaced")]), F.col("name"), f"{root}/mix/app-1"
        )
        for app in ("app-1", "app-2"):
            (
                uncommitted_path := root / "mix" / app / "v000000002-full--0123456789ab"
            ).mkdir(parents=True)
            (uncommitted_path / "part-0.txt").write_text("stopped")
        write_lines(
            make_names_df(spark, [(1, "current")]), F.col("name"), f"{root}/mix/app-1"
        )
        assert_rows_equal(
            read_mixture_files(spark, f"{root}/{pattern}").select("line", "appid"),
            [("current", 1)],
        )

    def test_returned_path_is_readable_by_spark_and_superseded_versions_are_retained(
        self, spark, tmp_path
    ):
        old_path, new_path = (
            write_lines(make_names_df(spark, [(1, text)]), F.col("name"), str(tmp_path))
            for text in "ab"
        )
        for name in ("vacation", "v000000003-full--0123456789ab"):
            (tmp_path / name).mkdir()
        assert_rows_equal(spark.read.text(new_path), [("b",)])
        assert VersionedFolder(spark, str(tmp_path)).superseded_paths() == [old_path]
        assert collect_column(read_lines(spark, old_path), "line") == ["a"]

    def test_round_trip_preserves_byte_order_mark_even_at_start_of_file(
        self, spark, output
    ):
        lines = ["\ufeffa", "\ufeff\ufeffb", "c", "\ufeff"]
        write_lines(
            make_names_df(spark, list(enumerate(lines))).coalesce(2),
            F.col("name"),
            output,
        )
        assert sorted(collect_column(read_lines(spark, output), "line")) == sorted(
            lines
        )


class TestFolderTables:
    def test_ignores_uncommitted_files(self, spark, tmp_path):
        table = FolderTable(spark, str(tmp_path))
        table.replace(make_names_df(spark, [(1, "kept")]))
        make_names_df(spark, [(2, "half")]).write.parquet(
            str(tmp_path / "v000000002-full--0123456789ab")
        )
        table.append(make_names_df(spark, [(3, "added")]))
        assert_rows_equal(
            FolderTable(spark, str(tmp_path)).read(), [(1, "kept"), (3, "added")]
        )

    def test_named_appends_remain_idempotent_after_compaction(self, spark, tmp_path):
        total = F.sum("n").alias("n")
        table = MergeOnReadTable(
            spark, str(tmp_path), lambda df: df.groupBy("id").agg(total), max_parts=2
        )
        for batch_id in [*range(7), 0, 4, 6]:
            table.append(
                spark.createDataFrame([(batch_id % 2, 1)], "id long, n long"),
                f"b{batch_id}",
            )
        assert_rows_equal(table.read(), [(0, 4), (1, 3)])
        assert len(list(tmp_path.glob("v*"))) <= 4


class TestSharedStorage:
    @staticmethod
    def session(master, settings):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=settings)

    def test_scratch_folders_are_unique_and_under_checkpoint_dir(self, spark):
        first = create_scratch_folder(spark, "test")
        second = create_scratch_folder(spark, "test")
        assert first != second and first.startswith(
            spark.sparkContext.getCheckpointDir()
        )

    def test_uses_configured_checkpoint_dir(self):
        assert (
            get_shared_folder(self.session("yarn", {"spark.checkpoint.dir": "/shared"}))
            == "/shared"
        )

    def test_falls_back_to_temporary_folder_only_in_local_mode(self):
        assert Path(get_shared_folder(self.session("local[2]", {}))).is_dir()
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(self.session("yarn", {}))
