from collections import Counter, defaultdict
from functools import cache

from pyspark.sql import DataFrameWriter

from tablewright.queries import saved
from tablewright.sources.tables import create_small_df
from tests.models.files import read_file
from tests.models.specs import parents_in, specs_in
from tests.support import assert_rows_equal, get_initial_plan, table


@cache
def files_in(data_dir):
    """Return a (file, valid spec or None, parsed content or None, cells) tuple for each dataset file.

    `cells` maps each column name to its (row_no, cell) pairs.
    """
    parsed_files = []
    for file in table(data_dir, "dataset_files"):
        spec = specs_in(data_dir).get(file.spec_path)
        content = read_file(file.output_path, file.body)
        cells = {}
        for row_no, record in enumerate(content[1] if content else []):
            for name, cell in record.items():
                cells.setdefault(name, []).append((row_no, cell))
        parsed_files.append(
            (file, spec if spec and spec.is_sound else None, content, cells)
        )
    return parsed_files


def test_loads_cells_from_readable_files(spark, data_dir):
    expected = [
        (file.output_path, row_no, name, cell)
        for file, _, _, cells in files_in(data_dir)
        for name, pairs in cells.items()
        for row_no, cell in pairs
    ]
    assert_rows_equal(saved.saved_files_load(spark, data_dir), expected)


def test_writes_cells_and_quarantine_without_sorting(spark, tmp_path, monkeypatch):
    # Synthetic files, two of which are intentionally malformed.
    bodies = [
        ("good.csv", "a,b\n1,\n"),
        ("ragged.csv", "a,b\n1\n"),
        ("none.json", None),
    ]
    create_small_df(spark, bodies, "output_path string, body string").write.parquet(
        f"{tmp_path}/dataset_files.parquet"
    )
    original_write = DataFrameWriter.parquet
    written_paths = []

    def assert_no_sort_and_write(writer, path, **options):
        # A partitioned write sorts all rows within each task.
        assert not options.get("partitionBy") and "Sort" not in get_initial_plan(
            writer._df
        )
        written_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", assert_no_sort_and_write)
    assert_rows_equal(
        saved.saved_files_load(spark, str(tmp_path)),
        [("good.csv", 0, "a", "1"), ("good.csv", 0, "b", None)],
    )
    [quarantine_path] = [path for path in written_paths if path.endswith("/quarantine")]
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        [("ragged.csv", "ragged_record"), ("none.json", "no_body")],
    )


def test_audit_reports_first_failed_check_per_file(spark, data_dir):
    expected = []
    for file, spec, content, _ in files_in(data_dir):
        first_line, line_feed, _ = (file.body or "").partition("\n")
        line_ending = (
            None
            if not line_feed
            else "windows" if first_line.endswith("\r") else "unix"
        )
        if not content or not spec:
            status = "no_spec" if content else "unreadable"
        elif len(content[1]) != spec.num_rows:
            status = "wrong_row_count"
        elif content[0] not in (None, {column.name for column in spec.columns}):
            status = "wrong_columns"
        else:
            status = (
                "ok" if line_ending in (None, spec.line_ending) else "wrong_line_ending"
            )
        expected.append(
            (
                file.output_path,
                content and len(content[1]),
                spec and spec.num_rows,
                line_ending,
                status,
            )
        )
    assert_rows_equal(saved.saved_files_audit(spark, data_dir), expected)


def test_validates_values_against_column_rules(spark, data_dir):
    expected = []
    for file, spec, _, cells in files_in(data_dir):
        for column in (
            c
            for c in (spec.columns if spec else [])
            if c.type != "expr" and c.name in cells
        ):
            pairs = cells[column.name]
            nulls = [row_no for row_no, cell in pairs if cell is None]
            invalid_nulls = [] if column.get("null_pct") else nulls
            invalid = [
                row_no
                for row_no, cell in pairs
                if cell is not None and not column.allows(cell, row_no)
            ]
            metrics = (
                len(pairs),
                len(nulls),
                len(invalid_nulls),
                len(invalid),
                min(invalid + invalid_nulls, default=None),
            )
            expected.append((file.output_path, column.name, column.type, *metrics))
    assert_rows_equal(saved.saved_values_check(spark, data_dir), expected)


def test_choice_fit_computes_chi_square_against_weights(spark, data_dir):
    observed, weights = defaultdict(Counter), {}
    for file, spec, _, cells in files_in(data_dir):
        for column in (c for c in (spec.columns if spec else []) if c.type == "choice"):
            weights[file.spec_path, column.name] = column.weights
            observed[file.spec_path, column.name].update(
                c for _, c in cells.get(column.name, []) if c is not None
            )
    expected = []
    for key, counts in ((key, counts) for key, counts in observed.items() if counts):
        n = sum(counts[value] for value in weights[key])
        expected_counts = {
            value: n * weight / sum(weights[key].values())
            for value, weight in weights[key].items()
        }
        chi_square = (
            sum((counts[value] - e) ** 2 / e for value, e in expected_counts.items())
            if n
            else None
        )
        expected.append(
            (*key, n, counts.total() - n, chi_square, len(expected_counts) - 1)
        )
    assert_rows_equal(saved.saved_choice_fit(spark, data_dir), expected)


def test_counts_orphan_foreign_keys_within_each_run(spark, data_dir):
    distinct_values = defaultdict(set)
    for file, _, _, cells in files_in(data_dir):
        for name, pairs in cells.items():
            distinct_values[file.run_id, file.spec_path, name] |= {
                cell for _, cell in pairs
            } - {None}
    expected = []
    for file, _, _, cells in files_in(data_dir):
        for name, parent in parents_in(data_dir).get(file.spec_path, {}).items():
            if parent and name in cells:
                column = next(
                    c
                    for c in specs_in(data_dir)[file.spec_path].columns
                    if c.name == name
                )
                parent_keys = distinct_values[file.run_id, parent, column.get("column")]
                non_null_keys = [cell for _, cell in cells[name] if cell is not None]
                orphan_keys = [
                    cell for cell in non_null_keys if cell not in parent_keys
                ]
                metrics = (
                    len(parent_keys),
                    len(non_null_keys),
                    len(orphan_keys),
                    len(set(orphan_keys)),
                )
                expected.append((file.output_path, name, parent, *metrics))
    assert_rows_equal(saved.saved_references_check(spark, data_dir), expected)
