from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tablewright.plans.manifest import Manifest
from tablewright.plans.runs import SaveFailed, export_files, save_to_run
from tablewright.plans.stores import DatasetRegistry, DictionaryStore, SpecCatalog
from tablewright.queries import load_reference_sql, sinks
from tablewright.sources import files
from tablewright.sources.datasets import count_stored_rows, save_dataset, save_text
from tablewright.sources.formats import LINE_ENDINGS, read_dataset
from tablewright.sources.publishing import publish
from tablewright.sources.single_file import read_numbered_lines, save_single_file
from tablewright.sources.stored import KeyedTable, AppendOnlyTable
from tablewright.sources.tables import read_table, create_small_df
from tests.support import assert_rows_equal, rows_of, run_sql, settings

VALUES = ["a,b", 'say "hi"', "", None, " pad ", "l1\nl2", "Zoë"]


def read_part_bytes(directory: Path) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))


def test_text_formats_write_expected_bytes(spark, tmp_path):
    df = create_small_df(spark, enumerate(VALUES, 1), "id int, v string").coalesce(1)
    lines = [
        "id,v",
        '1,"a,b"',
        '2,"say ""hi"""',
        '3,""',
        "4,",
        "5, pad ",
        '6,"l1',
        'l2"',
        "7,Zoë",
        "",
    ]
    for line_ending, separator in LINE_ENDINGS.items():
        save_single_file(df, f"{tmp_path}/t.csv", ["id"], "csv", line_ending)
        assert (tmp_path / "t.csv").read_bytes() == separator.join(lines).encode()
    save_dataset(df.where("id IN (4, 6)"), f"{tmp_path}/t.json", "json", "windows")
    assert (
        read_part_bytes(tmp_path / "t.json")
        == b'{"id":4,"v":null}\r\n{"id":6,"v":"l1\\nl2"}\r\n'
    )


@pytest.mark.parametrize("line_ending", LINE_ENDINGS)
@pytest.mark.parametrize("partitions", [1, 5])
def test_single_column_csv_preserves_null_rows(
    spark, tmp_path, line_ending, partitions
):
    df = create_small_df(spark, [(1,), (None,)], "`a.n` int").repartition(partitions)
    path = f"{tmp_path}/t.csv"
    save_dataset(df, path, "csv", line_ending)
    assert_rows_equal(
        read_dataset(spark, path, "csv", df.schema, line_ending), [(1,), (None,)]
    )
    datasets_df = create_small_df(
        spark, [(path, "csv")], "output_path string, file_format string"
    )
    assert_rows_equal(count_stored_rows(datasets_df), [(path, 2)])


@pytest.mark.parametrize(
    "arguments", [("csv", "unix"), ("xlsx", "unix"), ("json", "mac")]
)
def test_unsupported_writes_raise_and_leave_no_files(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        save_dataset(
            spark.range(1).selectExpr("array(id) AS nested"),
            f"{tmp_path}/t",
            *arguments,
        )
    assert not list(tmp_path.iterdir())


def test_failed_save_is_recorded_and_preserves_previous_dataset(spark, tmp_path):
    for num_rows in (5, 3):
        save_to_run(spark.range(num_rows), str(tmp_path), "r", "t", "parquet")
    with pytest.raises(SaveFailed, match="DIVIDE_BY_ZERO"):
        save_to_run(
            spark.range(9000).selectExpr("id div (id - 8000) AS id"),
            str(tmp_path),
            "r",
            "t",
            "parquet",
        )
    manifest = Manifest(spark, str(tmp_path))
    assert_rows_equal(manifest.read_dataset("r", "t", "parquet"), [(0,), (1,), (2,)])
    assert_rows_equal(
        manifest.read("r").select("status", "rows_written"),
        [("ok", 5), ("ok", 3), ("failed", None)],
    )
    assert manifest.read("another").isEmpty()


@pytest.mark.parametrize("moves_before_stop", range(9))
def test_publish_without_directory_rename_is_resumable_and_idempotent(
    tmp_path, monkeypatch, moves_before_stop
):
    for path in ("staged/new-1", "staged/new-2", "run/t/old-1", "run/t/_SUCCESS"):
        files.touch(f"{tmp_path}/{path}")
    monkeypatch.setattr(files, "renames_folders", lambda fs: False)
    original_move = files.move
    allowed_moves = iter(range(moves_before_stop))

    def flaky_move(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(source, target)

    for move_fn in (flaky_move, original_move, original_move):
        monkeypatch.setattr(files, "move", move_fn)
        try:
            publish(f"{tmp_path}/staged", f"{tmp_path}/run/t", "a1")
        except OSError:
            assert move_fn is flaky_move
    actual_files = {
        str(path.relative_to(tmp_path / "run"))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    backup_files = {"_replaced/a1/t/old-1", "_replaced/a1/t/_SUCCESS"}
    assert actual_files == {
        "t/new-1",
        "t/new-2",
        "t/_SUCCESS",
        "t/_attempt-a1",
        *backup_files,
    }


def inject_move_failures(monkeypatch, should_fail):
    """Patch `files.move` to raise OSError when `should_fail` returns True for the zero-based call index."""
    original_move, call_counter = files.move, count()

    def flaky_move(source, target):
        if should_fail(next(call_counter)):
            raise OSError("stopped")
        original_move(source, target)

    monkeypatch.setattr(files, "move", flaky_move)


@pytest.mark.parametrize("for_good", [False, True], ids=["one failure", "crash"])
@pytest.mark.parametrize(
    ("renames", "stop"), [(True, 0), (True, 1), *((False, stop) for stop in range(12))]
)
def test_publish_preserves_existing_rows_when_any_move_fails(
    spark, tmp_path, monkeypatch, renames, stop, for_good
):
    target = f"{tmp_path}/t.parquet"
    old_rows = [(0,), (1,)]
    save_dataset(spark.range(0, 2, 1, 2), target, "parquet")
    spark.range(5, 7, 1, 2).write.parquet(f"{tmp_path}/staged")
    old_files = set(Path(target).iterdir())
    monkeypatch.setattr(files, "renames_folders", lambda fs: renames)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failures(
            patch,
            lambda call_index: call_index >= stop if for_good else call_index == stop,
        )
        publish(f"{tmp_path}/staged", target, "a1")
    assert_rows_equal(read_dataset(spark, target, "parquet", "id bigint"), old_rows)
    if for_good:
        with pytest.raises(ValueError):
            save_dataset(spark.range(1), target, "no such format")
    assert set(Path(target).iterdir()) == old_files


def test_failed_overwrite_preserves_recorded_dataset_and_text_file(
    spark, tmp_path, monkeypatch
):
    save_to_run(spark.range(2), str(tmp_path), "r", "t")
    save_text(spark, "old", f"{tmp_path}/note.txt")
    with monkeypatch.context() as patch, pytest.raises(SaveFailed):
        inject_move_failures(patch, lambda call_index: call_index == 1)
        save_to_run(spark.range(9), str(tmp_path), "r", "t")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_move_failures(patch, lambda call_index: call_index == 1)
        save_text(spark, "new", f"{tmp_path}/note.txt")
    assert_rows_equal(
        Manifest(spark, str(tmp_path)).read_dataset("r", "t"), [(0,), (1,)]
    )
    assert (tmp_path / "note.txt").read_text() == "old"


def test_executors_move_part_files_when_directory_rename_is_unsupported(
    spark, tmp_path, monkeypatch
):
    original_move = files.move

    def move_parts_only_in_tasks(source, target):
        assert "/part-" not in source or TaskContext.get()
        original_move(source, target)

    monkeypatch.setattr(files, "renames_folders", lambda fs: False)
    monkeypatch.setattr(files, "move", move_parts_only_in_tasks)
    for num_rows in (9, 4):
        save_dataset(spark.range(num_rows), f"{tmp_path}/t", "parquet")
    assert_rows_equal(
        read_dataset(spark, f"{tmp_path}/t", "parquet", "id bigint"),
        [(n,) for n in range(4)],
    )


def test_parquet_export_writes_single_file_and_preserves_types(spark, data_dir):
    people_df = read_table(spark, data_dir, "people")
    exported_df = sinks.export_parquet_file(spark, data_dir)
    assert exported_df.dtypes == people_df.dtypes and [
        Path(f).name for f in exported_df.inputFiles()
    ] == ["people.parquet"]
    assert_rows_equal(exported_df, rows_of(people_df))


def test_export_overwrites_files_and_reports_skipped_datasets(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    df = spark.range(9).selectExpr("id", "timestamp_micros(id) AS at")

    def run_export():
        report_df = export_files(Manifest(spark, output_dir).read("r"), str(tmp_path))
        return dict(rows_of(report_df.select("spec_path", "problem")))

    for name in ("good", "torn"):
        save_to_run(df, output_dir, "r", name, "parquet")
    with pytest.raises(SaveFailed):
        save_to_run(
            df.selectExpr("1 div id AS id"), output_dir, "r", "failed", "parquet"
        )
    assert run_export() == {
        "good.parquet": None,
        "torn.parquet": None,
        "failed.parquet": "not saved: generation_failed",
    }
    # Simulate a corrupt part file.
    Path(output_dir, "r", "torn.parquet", "part-zzz").write_text("not Parquet")
    assert {name for name, error in run_export().items() if error} == {
        "torn.parquet",
        "failed.parquet",
    }
    for name in ("good", "torn"):
        assert pq.read_metadata(tmp_path / "r" / f"{name}.parquet").num_rows == 9
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/r/{name}.parquet"), rows_of(df)
        )


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k bigint, v bigint", ["k"])
    for step in range(2):
        table.upsert(spark.range(500).selectExpr("id AS k", f"id + {step} AS v"))
    matched_df = table.read(matching=create_small_df(spark, [(7,)], "k int"))
    assert rows_of(matched_df) == [(7, 8)]
    assert len(matched_df.inputFiles()) == 2 and len(table.read().inputFiles()) == 32


def test_compaction_limits_active_loads_and_keeps_appends_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", bucket_by="id")
    for load_index in (*range(9), 0):
        table.append(spark.range(load_index, load_index + 1), f"load{load_index}")
        table.compact(fan_in=2)
    assert_rows_equal(table.read(), [(load_index,) for load_index in range(9)])
    assert len(table.loads()) == len(list((tmp_path / "_loads").iterdir())) == 2


def test_compaction_skips_when_locked_and_adds_no_duplicates_on_failure(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for load_index in range(2):
        table.append(spark.range(load_index, load_index + 1))
    with files.staging_folder(f"{tmp_path}/_claims") as concurrent_lock_dir:
        files.touch(f"{concurrent_lock_dir}/claim")
        table.compact(fan_in=2)
    assert len(table.loads()) == 2
    inject_move_failures(monkeypatch, lambda call_index: call_index == 2)
    with pytest.raises(OSError):
        table.compact(fan_in=2)
    assert len(table.loads()) == 1
    assert_rows_equal(table.read(), [(0,), (1,)])


@pytest.mark.parametrize(
    "small_bytes", [0, 1 << 20], ids=["many writers", "one writer"]
)
def test_single_file_has_one_header_and_ordered_lines(
    spark, tmp_path, monkeypatch, as_if_large, small_bytes
):
    monkeypatch.setattr(
        "tablewright.sources.single_file.SMALL_DATASET_BYTES", small_bytes
    )
    target = tmp_path / "t.csv"
    save_single_file(spark.range(0), str(target), ["id"])
    assert target.read_bytes() == b"id\n"
    save_single_file(spark.range(5000).repartition(3), str(target), ["id"])
    lines = ["id", *map(str, range(5000))]
    assert target.read_text() == "\n".join(lines) + "\n"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_rows_equal(read_numbered_lines(spark, str(target)), enumerate(lines, 1))
    save_single_file(
        spark.range(9).selectExpr("id", "0 AS `two\nlines`"), str(target), ["id"]
    )
    assert target.read_text() == 'id,"two\nlines"\n' + "".join(
        f"{n},0\n" for n in range(9)
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "k int, v int", ["k"], snapshot_every=3),
        {},
    )
    assert table.read().isEmpty()
    history = [
        {1: 1, 2: 2, 9: None},
        {1: None},
        {3: 3},
        {2: None, 3: 4},
        {1: 5},
        {},
        {3: None},
    ]
    for version, changes in enumerate(history):
        for batch in (changes, {7: 7}):
            table.upsert(
                create_small_df(spark, batch.items(), "k int, v int"),
                deleted="v IS NULL",
                version=version,
            )
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert_rows_equal(table.read(), expected.items())


def test_failed_append_is_not_visible_to_readers(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(100).selectExpr("1 div (id - 99) AS id"), "first")
    table.append(spark.range(2), "first")
    assert_rows_equal(table.read(), [(0,), (1,)])


@pytest.mark.parametrize(
    ("store", "source", "result"),
    [
        (SpecCatalog, "spec_edits", "spec_catalog_merge"),
        (DictionaryStore, "dictionary_entries", "dictionary_merge"),
        (DatasetRegistry, "run_outcomes", "dataset_registry_upsert"),
    ],
)
def test_store_merges_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, store, source, result
):
    if store is SpecCatalog:
        store(spark, str(tmp_path)).start_from(
            read_table(spark, awkward_dir, "spec_files")
        )
    updates_df = read_table(spark, awkward_dir, source)
    for batch_index in (2, 0, 1, 0):
        store(spark, str(tmp_path)).merge(
            updates_df.where(f"_metadata.row_index % 3 = {batch_index}")
        )
    columns, rows = run_sql(awkward_dir, load_reference_sql(result))
    assert_rows_equal(store(spark, str(tmp_path)).read().select(columns), rows)
