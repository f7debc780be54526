import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tablewright import cli
from tablewright.functions.draws import Seed
from tablewright.operators.generation.blocks import text_rows
from tablewright.operators.generation.pools import Pools
from tablewright.plans import building
from tablewright.plans.batch import (
    BatchFailed,
    BatchOptions,
    assign_run_ids_by_folder,
    prepare_batch,
    run_batch,
    save_batch,
)
from tablewright.plans.maintenance import (
    add_columns,
    append_missing_rows,
    with_batch_no,
)
from tablewright.plans.manifest import Manifest
from tablewright.plans.rebuilding import DatasetTree
from tablewright.plans.runs import generate, save_to_run, table_of
from tablewright.queries import batches, load_reference_sql
from tablewright.queries.inputs import load_value_pools
from tablewright.sources import files
from tests.awkward import ALL_TYPE_COLUMNS, ID_COLUMN
from tests.models.files import read_file
from tests.models.specs import (
    batch_errors,
    build_level,
    load_edited_specs,
    folder,
    parents_in,
    specs_in,
)
from tests.support import (
    assert_count_near_expected,
    assert_rows_equal,
    column,
    get_initial_plan,
    rows_of,
    run_sql,
    settings,
    spec,
    spec_files,
    table,
    text_form,
    write_tables,
)

FAILING_COLUMN = column("boom", "expr", sql="1 / (id - 3)")


def read_dataset_rows(path: str) -> list[dict]:
    """Read a dataset's rows with values formatted as text, without using Spark."""
    rows = []
    for part_file in sorted(Path(path.removeprefix("file:")).glob("[!_.]*")):
        if part_file.suffix == ".parquet":
            rows += [
                {k: text_form(v) for k, v in row.items()}
                for row in pq.ParquetFile(part_file).read().to_pylist()
            ]
        else:
            rows += read_file(part_file.name, part_file.read_bytes().decode())[1]
    return rows


def run_spec_batch(spark, bodies, options, pools=None):
    outcomes_df = run_batch(
        assign_run_ids_by_folder(spec_files(spark, bodies)), pools, options
    )
    return {row.spec_path.removesuffix(".json"): row for row in outcomes_df.collect()}


def buildable_in(data_dir: str) -> set[str]:
    specs = specs_in(data_dir)
    parents = parents_in(data_dir)

    def is_buildable(path):
        problems = {c.problem for c in specs[path].columns} - {None, "empty_pool"}
        if (
            build_level(parents, path) is None
            or problems
            or specs[path].has_failing_sql
            or not specs[path].columns
        ):
            return False
        return all(
            is_buildable(p) and specs[p].num_rows for p in parents[path].values()
        )

    return set(filter(is_buildable, parents))


def test_batch_reports_outcome_for_every_spec(spark, data_dir):
    expected = []
    for path, error in batch_errors(specs_in(data_dir)).items():
        parsed_spec = specs_in(data_dir)[path]
        outcome = (
            (None, "failed", error) if error else (parsed_spec.num_rows, "ok", None)
        )
        expected.append(
            (
                path,
                folder(path),
                parsed_spec.name,
                parsed_spec.file_format,
                parsed_spec.num_rows,
                *outcome,
            )
        )
    assert_rows_equal(batches.generate_batch(spark, data_dir), expected)


@pytest.mark.parametrize("own_jobs", [False, True], ids=["shared job", "own jobs"])
def test_saved_files_match_generated_rows(
    spark, awkward_dir, tmp_path, monkeypatch, own_jobs
):
    if own_jobs:
        monkeypatch.setattr(building, "LARGEST_BLOCK_BYTES", 1)
    columns = (*ALL_TYPE_COLUMNS, column('say "x", y', "expr", sql="n * price"))
    layouts = [(f, e) for f in ("csv", "json") for e in ("unix", "windows")] + [
        ("parquet", "unix")
    ]
    bodies = {
        f"{f} {e}.json": spec(e, 3000, *columns, file_format=f, line_ending=e)
        for f, e in layouts
    }
    bodies["failing.json"] = spec("failing", 30_000, ID_COLUMN, FAILING_COLUMN)
    options = BatchOptions(str(tmp_path / "out [1]"))
    blueprints = prepare_batch(
        assign_run_ids_by_folder(spec_files(spark, bodies)),
        load_value_pools(spark, awkward_dir),
        options,
    )
    outcomes = {row.spec_path: row for row in save_batch(blueprints, options).collect()}
    failure = outcomes.pop("failing.json")
    assert (failure.status, failure.error_code, failure.output_path) == (
        "failed",
        "generation_failed",
        None,
    )
    generated_rows = rows_of(text_rows(blueprints))
    for path, outcome in outcomes.items():
        expected = [
            tuple(cells) for spec_path, _, cells in generated_rows if spec_path == path
        ]
        rows = read_dataset_rows(outcome.output_path)
        assert (
            list(rows[0]) == [c["name"] for c in columns]
            and outcome.rows_written == 3000
        )
        assert_rows_equal((tuple(row.values()) for row in rows), expected)
        typed_df = Manifest(spark, options.output).read_dataset(
            outcome.run_id, outcome.dataset_name, outcome.file_format
        )
        assert_rows_equal(
            (tuple(map(text_form, row)) for row in rows_of(typed_df)), expected
        )
        if outcome.file_format != "parquet":
            content = next(
                Path(outcome.output_path.removeprefix("file:")).glob("part-*")
            ).read_bytes()
            assert content.endswith(b"\n") and content.endswith(b"\r\n") == (
                outcome.line_ending == "windows"
            )
    assert sorted(path.name for path in Path(options.output).iterdir()) == [
        "_manifest",
        failure.run_id,
    ]
    assert len(list(Path(options.output, failure.run_id).iterdir())) == len(layouts)


def test_shared_and_separate_jobs_produce_same_status_and_output(
    spark, tmp_path, monkeypatch
):
    valid_columns = (
        ID_COLUMN,
        column("half", "expr", sql="id * 20000000 / 2"),
        column("cut", "decimal", min=2.6, max=2.6, data_type="int"),
        column("twice", "expr", sql="cut * 2"),
        column("tiny", "decimal", min=0, max=0, scale=9),
        column("wide", "decimal", min=0.5, max=0.5, data_type="DOUBLE"),
        column("d", "date", min="9999-12-31", max="9999-12-31"),
        column("next", "expr", sql="date_add(d, 1)"),
        column("#odd, é", "choice", values=['#a"\r\n', "", "\t"], null_pct=30),
        column(
            "pair",
            "expr",
            sql="map(id, array('a,b'))",
            data_type="map<int,array<string>>",
        ),
        column("never", "pattern", format="x", data_type="int", null_pct=100),
    )
    cases = {
        "fits": valid_columns,
        "overflows": (column("n", "sequence", start=126, data_type="tinyint"),),
        "misfits": (column("n", "uuid", data_type="date"),),
        "untyped": (column("n", "uuid", data_type="no such type"),),
    }
    formats = ("csv", "json", "parquet")
    bodies = {
        f"{name} {f}.json": spec(name, 5, *cases[name], file_format=f)
        for name in cases
        for f in formats
    }

    def save_and_read(output_dir):
        contents = {}
        for name, outcome in run_spec_batch(
            spark, bodies, BatchOptions(output_dir, extended=True)
        ).items():
            if outcome.status == "ok":
                stored_df = Manifest(spark, output_dir).read_dataset(
                    outcome.run_id, outcome.dataset_name, outcome.file_format
                )
                (part_file,) = Path(outcome.output_path.removeprefix("file:")).glob(
                    "part-*"
                )
                is_text = outcome.file_format != "parquet"
                contents[name] = (
                    part_file.read_bytes()
                    if is_text
                    else rows_of(stored_df.selectExpr("to_json(struct(*))"))
                )
        return contents

    shared_output = save_and_read(f"{tmp_path}/together")
    monkeypatch.setattr(building, "LARGEST_BLOCK_BYTES", 1)
    monkeypatch.setattr(building, "_OWN_JOB_SHARE", 0)
    monkeypatch.setattr(building, "_build_together", None)
    assert shared_output == save_and_read(
        f"{tmp_path}/alone"
    ) and shared_output.keys() == {f"fits {f}" for f in formats}
    assert (
        b"\n1,10000000.0000,2,4,0.000000000,0.5000,9999-12-31,+10000-01-01,"
        in shared_output["fits csv"]
    )


def test_exports_datasets_as_single_files(spark, awkward_dir):
    specs = specs_in(awkward_dir)
    saved_paths = [path for path, error in batch_errors(specs).items() if not error]
    expected = [
        (path, specs[path].name, specs[path].file_format, specs[path].num_rows)
        for path in saved_paths
    ]
    assert_rows_equal(
        batches.export_single_files(spark, awkward_dir).drop("size_bytes"), expected
    )


def test_rerun_overwrites_only_datasets_that_succeed(spark, tmp_path):
    options = BatchOptions(str(tmp_path))
    bodies = {f"{name}.json": spec(name, 5, ID_COLUMN) for name in "abc"} | {
        "long.json": spec("x" * 300, 1, ID_COLUMN)
    }
    first_outcomes = run_spec_batch(spark, bodies, options)
    assert first_outcomes["long"].error_code == "generation_failed"
    with pytest.raises(BatchFailed):
        run_spec_batch(
            spark,
            {
                "a.json": spec("a", 2, ID_COLUMN),
                "b.json": spec("b", 9, ID_COLUMN, FAILING_COLUMN),
            },
            replace(options, strict=True),
        )
    assert [
        len(read_dataset_rows(first_outcomes[name].output_path)) for name in "abc"
    ] == [2, 5, 5]
    assert len(read_dataset_rows(str(next(tmp_path.glob("*/_replaced/*/a.csv"))))) == 5
    assert Manifest(spark, options.output).read(first_outcomes["a"].run_id).count() == 6


def test_task_retry_after_file_move_is_idempotent(spark, tmp_path, monkeypatch):
    options = BatchOptions(str(tmp_path / "out"))
    original_move = files.move
    run_spec_batch(spark, {"a.json": spec("a", 5, ID_COLUMN)}, options)

    def move_and_fail_first_attempt(source, target):
        original_move(source, target)
        if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"died in stage {TaskContext.get().stageId()}").touch()
            raise RuntimeError("lost")

    monkeypatch.setattr(files, "move", move_and_fail_first_attempt)
    outcomes = run_spec_batch(
        spark,
        {f"{name}.json": spec(name, 100_000, ID_COLUMN) for name in "ab"},
        options,
    )
    assert len(list(tmp_path.glob("died in stage *"))) == 2
    for outcome in outcomes.values():
        assert [
            int(row["id"]) for row in read_dataset_rows(outcome.output_path)
        ] == list(range(1, 100_001))
        assert outcome.rows_written == 100_000


def test_edited_specs_rerun_under_same_run_id(spark, sample_dir):
    expected = {}
    for attempt, specs in enumerate(
        [specs_in(sample_dir), load_edited_specs(sample_dir)], 1
    ):
        for path in (path for path, error in batch_errors(specs).items() if not error):
            target = (folder(path), specs[path].name, specs[path].file_format)
            expected[target] = (attempt, path, specs[path].num_rows, target in expected)
    assert_rows_equal(
        batches.rerun_same_run_id(spark, sample_dir),
        [(*target, *rest) for target, rest in expected.items()],
    )


def test_resume_completes_interrupted_batch(spark, awkward_dir):
    specs = specs_in(awkward_dir)
    rows = rows_of(batches.resume_stopped_run(spark, awkward_dir))
    expected = [
        (
            (path, "failed", error, None, 0)
            if error
            else (path, "ok", None, specs[path].num_rows, 1)
        )
        for path, error in batch_errors(specs).items()
    ]
    assert_rows_equal((row[:5] for row in rows), expected)
    assert {(row[1], row[5]) for row in rows} == {
        ("ok", 1),
        ("ok", 2),
        ("failed", None),
    }


def test_resume_rebuilds_only_incomplete_or_changed_datasets(spark, tmp_path):
    options = BatchOptions(str(tmp_path), resume=True)
    bodies = {
        f"{name}.json": spec(name, 5, ID_COLUMN) for name in ("kept", "torn", "edited")
    }
    incomplete_dir = Path(
        run_spec_batch(spark, bodies, options)["torn"].output_path.removeprefix("file:")
    )
    (incomplete_dir / "_SUCCESS").rename(incomplete_dir / "part-stray.csv")
    bodies["edited.json"] = spec("edited", 6, ID_COLUMN)
    assert run_spec_batch(spark, bodies, options).keys() == {"torn", "edited"}
    assert len(read_dataset_rows(str(incomplete_dir))) == 5
    assert not run_spec_batch(spark, bodies, options)


def test_resume_after_parent_change_preserves_referential_integrity(spark, tmp_path):
    def make_related_specs(num_parent_rows):
        return {
            "top.json": spec("top", num_parent_rows, ID_COLUMN, column("code", "uuid")),
            "by_id.json": spec(
                "by_id", 200, column("id", "lookup", pool="top", column="id")
            ),
            "by_code.json": spec(
                "by_code", 200, column("code", "lookup", pool="top", column="code")
            ),
            "below.json": spec(
                "below", 200, column("id", "lookup", pool="by_id", column="id")
            ),
            "apart.json": spec("apart", 5, ID_COLUMN),
        }

    options = BatchOptions(str(tmp_path), related=True, resume=True)
    run_spec_batch(spark, make_related_specs(100), options)
    rebuilt = {
        name: read_dataset_rows(row.output_path)
        for name, row in run_spec_batch(spark, make_related_specs(10), options).items()
    }
    assert rebuilt.keys() == {"top", "by_id", "by_code", "below"}
    parent_cells = {cell for row in rebuilt["top"] for cell in row.items()}
    assert all(
        cell in parent_cells
        for rows in rebuilt.values()
        for row in rows
        for cell in row.items()
    )


def test_update_writes_only_datasets_affected_by_edits(spark, tmp_path):
    def make_child_spec(name, parent, **options):
        return spec(
            name,
            30,
            ID_COLUMN,
            column("up", "lookup", pool=parent, column="id"),
            **options,
        )

    columns = [c for c in ALL_TYPE_COLUMNS if c["type"] != "lookup"] + [
        column("third", "expr", sql="id / 3")
    ]
    before = {
        f"all {f}": spec("all", 20, *columns, file_format=f)
        for f in ("csv", "json", "parquet")
    } | {
        "top": spec("top", 50, ID_COLUMN),
        "mid": make_child_spec("mid", "top", file_format="json"),
        "low": make_child_spec("low", "mid", file_format="parquet"),
        "sparse": spec("sparse", 9, column("only", "uuid", null_pct=50)),
        "gone": spec("gone", 3, ID_COLUMN),
        "of_gone": make_child_spec("of_gone", "gone"),
        "broken": spec("broken", 2, ID_COLUMN),
    }
    after = before | {
        "top": spec("top", 4, ID_COLUMN),
        "broken": "{",
        "new": make_child_spec("new", "top"),
        "never": None,
    }
    del after["gone"]
    tree = DatasetTree(spark, BatchOptions(str(tmp_path)))

    def update(bodies):
        return dict(
            rows_of(
                tree.update(spec_files(spark, bodies)).select("spec_path", "action")
            )
        )

    def generate_rows(bodies):
        specs_df = spec_files(spark, bodies).selectExpr("*", "'' AS run_id")
        return rows_of(text_rows(prepare_batch(specs_df, None, tree.options)))

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("datasets/[!_]*/part-*")
        }

    assert set(update(before).values()) == {"created"}
    initial_mtimes = get_file_mtimes()
    expected = dict.fromkeys(before, "kept") | dict.fromkeys(
        ["top", "mid", "low"], "rebuilt"
    )
    expected |= dict.fromkeys(["gone", "of_gone", "broken"], "stale") | {
        "new": "created",
        "never": "refused",
    }
    assert update(after) == expected
    updated_mtimes = get_file_mtimes()
    assert len(updated_mtimes.items() - initial_mtimes.items()) == 4
    assert_rows_equal(
        tree.rows(),
        generate_rows(after)
        + [row for row in generate_rows(before) if expected[row[0]] == "stale"],
    )
    assert (
        set(update(after).values()) == {"kept", "stale", "refused"}
        and get_file_mtimes() == updated_mtimes
    )


def test_stored_rows_are_not_joined_after_read(spark, tmp_path):
    texts = {"plain": "é b", "awkward": 'a "b",\\\n'}
    columns = [column(name, "choice", values=[text]) for name, text in texts.items()]
    columns += [column("n", "sequence"), column("none", "uuid", null_pct=100)]
    cases = {
        f"{fmt}{count}": (fmt, count)
        for fmt in ("csv", "json", "parquet")
        for count in (0, 3, 30_000)
    }
    bodies = {
        name: spec(name, count, *columns, file_format=fmt)
        for name, (fmt, count) in cases.items()
    }
    tree = DatasetTree(spark, BatchOptions(str(tmp_path)))
    tree.update(spec_files(spark, bodies))
    assert "Join" not in get_initial_plan(tree.rows()).partition("MapInArrow")[0]
    row_keys = [(name, n) for name, (_, count) in cases.items() for n in range(count)]
    assert_rows_equal(
        tree.rows(),
        [(name, n, [*texts.values(), str(n + 1), None]) for name, n in row_keys],
    )


def test_small_pool_lookups_avoid_per_value_join(spark):
    pools = Pools.of(
        spark.range(90).selectExpr(
            "'p' pool_name", "string(id % 2) column_name", "string(id) entry"
        )
    )
    lookups = [
        column(f"c{pool_column}", "lookup", pool="p", column=pool_column, null_pct=20)
        for pool_column in "01"
    ]
    bodies = {
        "f/a.json": spec("a", 70, *lookups),
        "f/b.json": spec("b", 0, *lookups),
        "f/c.json": spec("c", 5, ID_COLUMN),
    }
    blueprints = prepare_batch(
        assign_run_ids_by_folder(spec_files(spark, bodies)), pools, BatchOptions()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_rows = rows_of(text_rows(blueprints))
    assert len(joined_rows) == 75 and "Join [entry_no#" not in get_initial_plan(
        text_rows(blueprints)
    )
    assert_rows_equal(text_rows(blueprints), joined_rows)


def test_sample_edits_rebuild_affected_datasets(spark, sample_dir, tmp_path):
    merge_sql = load_reference_sql("spec_catalog_merge")
    _, catalog = run_sql(
        sample_dir, f"SELECT spec_path, body, modified_at FROM ({merge_sql})"
    )
    pools = [vars(row) for row in table(sample_dir, "value_pools")]
    edited_dir = write_tables(
        tmp_path, sample_dir, {"spec_files": catalog, "value_pools": pools}
    )
    input_dirs = sample_dir, edited_dir
    before, after = map(buildable_in, input_dirs)
    old_bodies, new_bodies = (
        {row.spec_path: row.body for row in table(input_dir, "spec_files")}
        for input_dir in input_dirs
    )

    def get_action(path):
        if path not in after or path not in before:
            return "created" if path in after else "stale"
        old_parents, new_parents = (
            set(parents_in(input_dir)[path].values()) for input_dir in input_dirs
        )
        is_unchanged = (
            old_bodies[path] == new_bodies[path]
            and old_parents == new_parents
            and all(get_action(parent) == "kept" for parent in new_parents)
        )
        return "kept" if is_unchanged else "rebuilt"

    stored_specs = {
        path: specs_in(edited_dir if path in after else sample_dir)[path]
        for path in before | after
    }
    expected = [
        (path, n, get_action(path), len(s.columns))
        for path, s in stored_specs.items()
        for n in range(s.num_rows)
    ]
    rows = rows_of(batches.rebuild_after_edits(spark, sample_dir))
    assert_rows_equal((row[:4] for row in rows), expected)
    for path, row_no, _, _, cells in rows:
        generated_cells = [
            (c, cell)
            for c, cell in zip(stored_specs[path].columns, cells)
            if c.type != "expr" and not c.problem
        ]
        assert all(
            cell is None or c.allows(cell, row_no) for c, cell in generated_cells
        ), path


def test_parent_lookups_cover_all_buildable_specs(spark, data_dir):
    specs = specs_in(data_dir)
    parents = parents_in(data_dir)

    def get_parent_column(path, name):
        referenced_name = next(c for c in specs[path].columns if c.name == name).get(
            "column"
        )
        return next(
            c for c in specs[parents[path][name]].columns if c.name == referenced_name
        )

    rows = rows_of(batches.generate_related_datasets(spark, data_dir))
    expected = [
        (path, name, row_no, parent)
        for path in buildable_in(data_dir)
        for name, parent in parents[path].items()
        for row_no in range(specs[path].num_rows)
    ]
    assert_rows_equal((row[:4] for row in rows), expected)
    for path, name, _, parent, cell in (row for row in rows if row[4] is not None):
        assert any(
            get_parent_column(path, name).allows(cell, row_no)
            for row_no in range(specs[parent].num_rows)
        )


def test_child_datasets_reference_only_saved_parent_values(spark, tmp_path):
    def make_lookup(name, pool, pool_column):
        return column(name, "lookup", pool=pool, column=pool_column)

    skewed_column = column(
        "kind", "choice", values=["a", "b"], weights=[9, 1], null_pct=20
    )
    day_column = column("day", "date", min="2020-01-01", max="2029-12-31")
    bodies = {
        "top": spec(
            "top",
            80,
            ID_COLUMN,
            skewed_column,
            day_column,
            column("none", "uuid", null_pct=100),
        ),
        "mid": spec(
            "mid",
            30,
            make_lookup("top_id", "top", "id"),
            make_lookup("day", "top", "day"),
            column("next", "expr", sql="day + 1"),
        ),
        "low": spec(
            "low",
            2000,
            make_lookup("top_id", "mid", "top_id"),
            make_lookup("next", "mid", "next"),
            make_lookup("kind", "top", "kind"),
        ),
        "of_nulls": spec("of_nulls", 1, make_lookup("x", "top", "none")),
        "failing": spec("failing", 5, ID_COLUMN, FAILING_COLUMN),
        "of_failing": spec("of_failing", 1, make_lookup("x", "failing", "id")),
        "loop": spec("loop", 1, make_lookup("x", "loop", "x")),
    }
    outcomes = run_spec_batch(
        spark,
        {f"{name}.json": body for name, body in bodies.items()},
        BatchOptions(str(tmp_path), related=True),
    )
    errors = {name: row.error_code for name, row in outcomes.items() if row.error_code}
    assert errors == {
        "of_nulls": "generation_failed",
        "failing": "generation_failed",
        "of_failing": "parent_failed",
        "loop": "parent_failed",
    }

    def read_column(name, column_name):
        return [
            row[column_name] for row in read_dataset_rows(outcomes[name].output_path)
        ]

    assert set(read_column("mid", "top_id")) <= set(read_column("top", "id"))
    assert set(read_column("mid", "day")) <= set(read_column("top", "day"))
    assert set(read_column("low", "top_id")) == set(read_column("mid", "top_id"))
    assert set(read_column("low", "next")) == set(read_column("mid", "next"))
    assert_count_near_expected(read_column("low", "kind").count("b"), 1000)


def test_generate_creates_run_and_fails_fast_on_invalid_arguments(spark, tmp_path):
    (tmp_path / "users.txt").write_text(spec("users", 4, ID_COLUMN))
    options = BatchOptions(str(tmp_path / "out"))
    for path, run_id in [("missing.json", None), ("", None), ("users.txt", "../up")]:
        with pytest.raises(ValueError):
            generate(spark, str(tmp_path / path), run_id, options=options)
    assert not Path(options.output).exists()
    outcome = generate(spark, str(tmp_path / "users.txt"), options=options).first()
    assert re.fullmatch(r"\d{8}-\d{6}-[0-9a-f]{8}", outcome.run_id)
    assert read_dataset_rows(f"{options.output}/{outcome.run_id}/users.csv") == [
        {"id": str(n)} for n in range(1, 5)
    ]


def test_cli_builds_shop_example(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv(cli.RUN_ID_ENV_VAR, "shop")
    common_args = ["--output", str(tmp_path), "--log-level", "off"]
    examples_dir = Path(__file__).parents[1] / "examples"
    shop_args = [
        "generate",
        str(examples_dir / "shop"),
        "--related",
        "--strict",
        "--export",
        f"{tmp_path}/export",
    ]
    assert cli.main([*shop_args, *common_args], spark) == 0
    assert (tmp_path / "export" / "shop" / "products.json").read_text().count(
        "\n"
    ) == 80
    assert (
        pq.read_metadata(tmp_path / "export" / "shop" / "orders.parquet").num_rows > 0
    )
    customer_ids = {
        row["customer_id"]
        for row in read_dataset_rows(f"{tmp_path}/shop/customers.csv")
    }
    assert {
        row["customer_id"]
        for row in read_dataset_rows(f"{tmp_path}/shop/orders.parquet")
    } <= customer_ids
    assert (
        cli.main(
            [
                "generate",
                str(examples_dir / "shop" / "orders.json"),
                "--strict",
                *common_args,
            ],
            spark,
        )
        == 1
    )
    assert (
        cli.main(["generate", str(examples_dir / "nothing.json"), *common_args], spark)
        == 2
    )
    assert cli.main(["summary", *common_args], spark) == 0
    assert "empty_pool" in capsys.readouterr().out


def test_cli_summary_shows_all_failures_unless_limited(spark, tmp_path, capsys):
    failures_df = spark.range(70).selectExpr(
        "'r' AS run_id", "string(id) AS spec_path", "'failed' AS status"
    )
    Manifest(spark, str(tmp_path)).append(
        failures_df.selectExpr("*", "'a' AS attempt_id", "'no_columns' AS error_code")
    )
    for limit_args, expected_count in (([], 70), (["--limit", "3"], 3)):
        assert (
            cli.main(
                [
                    "summary",
                    "--output",
                    str(tmp_path),
                    "--log-level",
                    "off",
                    *limit_args,
                ],
                spark,
            )
            == 0
        )
        assert (
            len(re.findall(r"(?m)^\d+\tno_columns", capsys.readouterr().out))
            == expected_count
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_appending_rows_and_adding_columns_matches_full_build(
    spark, awkward_dir, tmp_path, file_format
):
    pools = load_value_pools(spark, awkward_dir)
    output_dir = str(tmp_path)

    def make_table(num_rows, *extra_columns, seed=Seed()):
        return table_of(
            spark,
            spec(
                "t",
                num_rows,
                *ALL_TYPE_COLUMNS,
                *extra_columns,
                file_format=file_format,
            ),
            pools,
            seed,
        )

    def read_stored():
        return Manifest(spark, output_dir).read_dataset("r", "t", file_format)

    dataset_dir = Path(
        save_to_run(
            make_table(30).rows(), output_dir, "r", "t", file_format
        ).removeprefix("file:")
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in dataset_dir.glob("part-*")
    }
    full_table = make_table(100)
    assert [append_missing_rows(full_table, output_dir, "r") for _ in range(2)] == [
        70,
        0,
    ]
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    assert_rows_equal(read_stored(), rows_of(full_table.rows()))
    assert_rows_equal(
        with_batch_no(read_stored()).groupBy("batch_no").count(), [(1, 30), (2, 70)]
    )
    assert_rows_equal(
        Manifest(spark, output_dir).read("r").select("rows_written"), [(30,), (70,)]
    )

    # A different seed would change every random value, so existing columns must come from the stored files.
    evolved_table = make_table(
        100, column("new", "uuid"), column("twice", "expr", sql="n * 2"), seed=Seed(1)
    )
    add_columns(evolved_table, output_dir, "r")
    assert_rows_equal(read_stored().drop("new", "twice"), rows_of(full_table.rows()))
    assert_rows_equal(
        read_stored().select("id", "new"),
        rows_of(evolved_table.rows().select("id", "new")),
    )
    assert read_stored().where("twice IS DISTINCT FROM n * 2").isEmpty()
