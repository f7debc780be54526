import re
from pathlib import Path

from tablewright.queries import load_reference_sql, runs, specs
from tablewright.sources.spec_paths import save_spec_files, scan_spec_paths
from tests.models.specs import (
    ancestor_distances,
    build_level,
    load_edited_specs,
    is_valid_name,
    parents_in,
    specs_in,
)
from tests.support import assert_rows_equal, rows_of, run_sql, spec_files, table


def test_normalize_applies_defaults_or_reports_error(spark, data_dir):
    expected = [
        (
            path,
            s.name,
            s.num_rows,
            s.file_format,
            s.line_ending,
            None if s.error else len(s.columns),
            s.error,
        )
        for path, s in specs_in(data_dir).items()
    ]
    assert_rows_equal(specs.spec_normalize(spark, data_dir), expected)


def test_reports_first_validation_error_per_column(spark, data_dir):
    expected = [
        (path, ordinal, column.name, column.type, column.problem)
        for path, spec in specs_in(data_dir).items()
        for ordinal, column in enumerate(spec.columns, 1)
    ]
    assert_rows_equal(specs.spec_column_check(spark, data_dir), expected)


def test_computes_dependency_levels_and_detects_cycles(spark, data_dir):
    parents = parents_in(data_dir)
    expected = [
        (
            path,
            len(set(references.values()) - {None}),
            list(references.values()).count(None),
            path in ancestor_distances(parents, path),
            build_level(parents, path),
        )
        for path, references in parents.items()
    ]
    assert_rows_equal(specs.spec_dependency_levels(spark, data_dir), expected)


def test_change_impact_lists_all_descendants_with_shortest_distance(spark, data_dir):
    parents = parents_in(data_dir)
    edited_paths = {edit.spec_path for edit in table(data_dir, "spec_edits")}
    expected = [
        (origin, path, distance, specs_in(data_dir)[path].num_rows)
        for path in parents
        for origin, distance in (ancestor_distances(parents, path) | {path: 0}).items()
        if origin in edited_paths
    ]
    assert_rows_equal(specs.spec_change_impact(spark, data_dir), expected)


def test_schema_changes_compare_json_values(spark, data_dir):
    def index_columns_by_name(spec):
        named_columns = [
            (c.name, (i, c.type, c.element))
            for i, c in enumerate(spec.columns, 1)
            if c.name is not None
        ]
        return dict(reversed(named_columns))

    expected, missing = [], (None, None, None)
    for path, new_spec in load_edited_specs(data_dir).items():
        old_spec = specs_in(data_dir).get(path)
        if not old_spec or old_spec.error or new_spec.error:
            continue
        old_columns = index_columns_by_name(old_spec)
        new_columns = index_columns_by_name(new_spec)
        for name in old_columns | new_columns:
            old = old_columns.get(name, missing)
            new = new_columns.get(name, missing)
            differences = {
                "added": old is missing,
                "removed": new is missing,
                "retyped": old[1] != new[1],
            }
            differences |= {"reconfigured": old[2] != new[2], "moved": old[0] != new[0]}
            if change_type := next(
                (kind for kind, differs in differences.items() if differs), None
            ):
                expected.append(
                    (path, name, change_type, old[0], new[0], old[1], new[1])
                )
    assert_rows_equal(specs.spec_schema_changes(spark, data_dir), expected)


def test_run_requests_are_resolved_or_rejected(spark, data_dir):
    scan_results = {}
    for spec_arg, path, _, scan_error in run_sql(
        data_dir, load_reference_sql("spec_scan")
    )[1]:
        scan_results[spec_arg] = (
            scan_results.get(spec_arg, (0,))[0] + (path is not None),
            scan_error,
        )
    resolved = {
        row[0]: row for row in rows_of(runs.resolve_run_requests(spark, data_dir))
    }
    expected, generated_ids = [], []
    for request in table(data_dir, "run_requests"):
        id_source = (
            "argument"
            if request.run_id_arg
            else "environment" if request.run_id_env else "made"
        )
        run_id = id_prefix = (
            request.run_id_arg
            or request.run_id_env
            or f"{request.requested_at:%Y%m%d-%H%M%S}"
        )
        if id_source == "made":
            run_id = resolved[request.request_id][2]
            generated_ids.append(run_id)
            assert re.fullmatch(id_prefix + "-[0-9a-f]{8}", run_id)
        raw_concurrency = (
            "5" if request.concurrency_arg is None else request.concurrency_arg
        )
        concurrency = (
            int(raw_concurrency) or None
            if re.fullmatch("[0-9]{1,9}", raw_concurrency)
            else None
        )
        spec_count, error = scan_results.get(request.spec_arg, (0, None))
        if request.spec_arg is None or concurrency is None:
            error = "invalid_arguments"
        elif not is_valid_name(run_id):
            error = "invalid_run_id"
        output_dir = ".output" if request.output_arg is None else request.output_arg
        expected.append(
            (
                request.request_id,
                output_dir,
                run_id,
                id_prefix,
                id_source,
                concurrency,
                spec_count,
                error,
            )
        )
    assert_rows_equal(resolved.values(), expected)
    assert len(set(generated_ids)) == len(generated_ids)


def test_filesystem_scan_follows_spec_discovery_rules(spark, tmp_path):
    spec_dir = tmp_path / "specs [1] 100%"
    contents = {
        "a.json": b"{\n}",
        "empty.json": b"",
        "_u.json": b"1",
        "[x]*.json": b"2",
        "binary.json": b"\xff",
    }
    for name, content in (
        contents | dict.fromkeys([".h.json", "B.JSON", "sub/n.txt", "k=1/b.json"], b"3")
    ).items():
        (spec_dir / name).parent.mkdir(exist_ok=True, parents=True)
        (spec_dir / name).write_bytes(content)
    (spec_dir / "folder.json").mkdir()
    spec_args = [
        f"{spec_dir}//",
        *(f"{spec_dir}/{name}" for name in (".h.json", "sub", "a.json/", "nothing")),
        "",
    ]
    expected = [
        *(
            (
                spec_args[0],
                f"{spec_dir}/{name}",
                None if b"\xff" in body else body.decode(),
                None,
            )
            for name, body in contents.items()
        ),
        (spec_args[1], spec_args[1], "3", None),
        (spec_args[2], None, None, "no_specs"),
        *((spec_arg, None, None, "missing_path") for spec_arg in spec_args[3:]),
    ]
    assert_rows_equal(scan_spec_paths(spark, spec_args), expected)


def test_saved_spec_files_can_be_scanned(spark, tmp_path):
    spec_dir = str(tmp_path / "specs")
    save_spec_files(
        spec_files(spark, {"a.json": '{"name": "é"}', "refused.json": None}), spec_dir
    )
    assert_rows_equal(
        scan_spec_paths(spark, [spec_dir]),
        [(spec_dir, f"{spec_dir}/a.json", '{"name": "é"}', None)],
    )
    assert spark.read.parquet(f"{spec_dir}/index.parquet").count() == 2
    assert [path.name for path in Path(tmp_path).iterdir()] == ["specs"]
