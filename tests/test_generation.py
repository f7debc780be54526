import hashlib
import json
import re
import time
from bisect import bisect_right
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tablewright.functions import json_values as js
from tablewright.functions.draws import Seed
from tablewright.functions.text import to_text
from tablewright.operators.generation import formulas
from tablewright.operators.generation.blocks import expression_cells, text_rows
from tablewright.operators.generation.blueprints import Blueprints, parse_and_bind_rules
from tablewright.operators.generation.cells import generate_cells, pack_rules
from tablewright.operators.generation.lifelike import REALISTIC_TYPES
from tablewright.operators.generation.pools import Pools
from tablewright.operators.generation.typed import TypedTable
from tablewright.plans.runs import table_of
from tablewright.queries import generators
from tablewright.queries.inputs import load_value_pools
from tests.awkward import ALL_TYPE_COLUMNS, ID_COLUMN
from tests.models.lifelike import (
    REALISTIC_TYPE_PATTERNS,
    is_usable_when_extended,
    lifelike_type,
)
from tests.models.specs import parse_spec, pools_in, specs_in
from tests.support import (
    assert_count_near_expected,
    assert_rows_equal,
    column,
    rows_of,
    spec,
    spec_files,
    table,
    text_form,
)

EXPRESSIONS = (
    column("total", "expr", sql="n * price", null_pct=30),
    column("large", "expr", sql="TOTAL > 0 -- a comment"),
    column("third", "expr", sql="id / 3"),
    column("parts", "expr", sql="split(code, '-')"),
    column("joined", "expr", sql="concat(parts[1], year(`due date`), ' ', `a.b`)"),
    column("later", "expr", sql="`a.b` + INTERVAL 1.5 SECONDS"),
    column("nothing", "expr", sql="NULL"),
)


@pytest.fixture(scope="module")
def pools(spark, awkward_dir):
    return load_value_pools(spark, awkward_dir)


def generate_spec_rows(spark, body, pools=None, seed=Seed(), extended=False):
    """Generate rows for a single spec and return their cell values in row order."""
    rows = rows_of(
        text_rows(
            Blueprints.from_files(
                spec_files(spark, {"s.json": body}), pools, seed, extended
            )
        )
    )
    return [cells for _, _, cells in sorted(rows)]


def test_usable_specs_generate_all_rows_consistently_across_jobs(spark, data_dir):
    specs = specs_in(data_dir)
    rows = {
        (path, row_no): cells
        for path, row_no, _, cells in rows_of(
            generators.generate_table(spark, data_dir)
        )
    }
    assert rows.keys() == {
        (path, n) for path, s in specs.items() if s.is_usable for n in range(s.num_rows)
    }
    table_cells = {
        (path, c.name, n): cell
        for (path, n), cells in rows.items()
        for c, cell in zip(specs[path].columns, cells)
    }

    jobs = {
        generators.gen_sequence: (["sequence"], lambda c: ()),
        generators.gen_number: (["int", "decimal"], lambda c: (c.places, *c.bounds)),
        generators.gen_temporal: (["date", "timestamp"], lambda c: (c.type, *c.bounds)),
        generators.gen_choice: (["choice"], lambda c: (sum(c.weights.values()),)),
        generators.gen_string_pattern: (["pattern"], lambda c: (c.get("format"),)),
        generators.gen_string_uuid: (["uuid"], lambda c: ()),
        generators.gen_string_words: (
            ["words"],
            lambda c: (c.get("min"), c.get("max")),
        ),
        generators.gen_string: (["pattern", "uuid", "words"], lambda c: (c.type,)),
        generators.gen_lookup: (["lookup"], lambda c: (len(c.entries),)),
    }
    columns = {
        (path, c.name): c for path, s in specs.items() if s.is_sound for c in s.columns
    }
    raw_cells = {}
    for job, (types, get_metadata) in jobs.items():
        cells = rows_of(job(spark, data_dir))
        keys = [
            (*key, n)
            for key, c in columns.items()
            if c.type in types
            for n in range(specs[key[0]].num_rows)
        ]
        assert_rows_equal((row[:3] for row in cells), keys)
        for path, name, row_no, *metadata, value in cells:
            c = columns[path, name]
            if isinstance(value, Decimal):
                assert value == round(value, c.places)
                value = round(value, c.places)
            text = raw_cells[path, name, row_no] = text_form(
                value.date() if c.type == "date" else value
            )
            assert tuple(metadata) == get_metadata(c) and c.allows(text, row_no)

    cells_with_nulls = dict(raw_cells)
    nullable_rows = rows_of(generators.gen_nulls(spark, data_dir))
    assert_rows_equal(
        (row[:3] for row in nullable_rows),
        [key for key in raw_cells if columns[key[:2]].get("null_pct")],
    )
    for *key, null_pct, raw_cell, cell in nullable_rows:
        assert (null_pct, raw_cell) == (
            columns[key[0], key[1]].get("null_pct"),
            raw_cells[tuple(key)],
        )
        assert cell in (None, raw_cell)
        cells_with_nulls[tuple(key)] = cell
    assert all(
        cell == cells_with_nulls[key]
        for key, cell in table_cells.items()
        if key in cells_with_nulls
    )

    derived = rows_of(generators.gen_expression_columns(spark, data_dir))
    assert {row[:3] for row in derived} == table_cells.keys() - raw_cells.keys()
    for path, name, row_no, sql, inputs, cell in derived:
        assert (
            sql == columns[path, name].get("sql")
            and inputs == rows[path, row_no][: len(inputs)]
        )
        assert table_cells[path, name, row_no] in (
            (cell, None) if columns[path, name].get("null_pct") else (cell,)
        )


def test_sampled_values_are_uniform_and_independent(spark, awkward_dir, pools):
    num_rows = 40_000
    body = spec("s", num_rows, *ALL_TYPE_COLUMNS)
    cells = dict(
        zip(
            (c["name"] for c in ALL_TYPE_COLUMNS),
            zip(*generate_spec_rows(spark, body, pools)),
        )
    )
    for c in parse_spec(body, pools_in(awkward_dir)).columns:
        assert_count_near_expected(
            cells[c.name].count(None), num_rows * c.get("null_pct", 0) / 100, c.name
        )

    def assert_distribution(values, weights):
        counts = Counter(value for value in values if value is not None)
        weights = weights if isinstance(weights, dict) else dict.fromkeys(weights, 1)
        assert counts.keys() == weights.keys()
        for value, weight in weights.items():
            assert_count_near_expected(
                counts[value], counts.total() * weight / sum(weights.values()), value
            )

    assert_distribution(cells["n"], map(str, range(-2, 4)))
    assert_distribution(
        cells["price"], (f"{cents / 100:.2f}" for cents in range(-13, 14))
    )
    assert_distribution(
        (int((Decimal(cell) + 10**11) / 10**10) for cell in cells["wide"]), range(20)
    )
    assert_distribution((cell[-1] for cell in cells["wide"]), "0123456789")
    assert_distribution(
        cells["due date"], ["1969-12-30", "1969-12-31", "1970-01-01", "1970-01-02"]
    )
    assert_distribution(
        (cell and cell[11:] for cell in cells["a.b"]),
        ["01:59:58", "01:59:59", *(f"02:00:0{s}" for s in range(4))],
    )
    assert_distribution(cells["tier"], {"a,b": 2, "": 2, "l1\nl2": 3, 'q"': 1})
    assert_distribution(
        (cell[3] + cell[5] for cell in cells["code"]),
        (f"{pair:02}" for pair in range(100)),
    )
    assert_distribution(
        (cell[0] for cell in cells["code"]), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
    assert_distribution((cell.count(" ") for cell in cells["note"]), range(3))
    assert_distribution(
        (cell[:3] for cell in cells["note"] if " " in cell),
        {"é é": 1, "é b": 2, "b é": 2, "b b": 4},
    )
    assert_distribution(cells["town"], pools_in(awkward_dir)["places", "town"])
    for position in set(range(36)) - {8, 13, 14, 18, 23}:
        assert_distribution(
            (cell[position] for cell in cells["token"]),
            "89ab" if position == 19 else "0123456789abcdef",
        )
    assert len(set(cells["token"])) == num_rows

    low_cardinality_columns = [
        cells[name] for name in ("n", "due date", "a.b", "tier", "flag", "town")
    ]
    for left, right in combinations(
        [*low_cardinality_columns, cells["n"][1:] + cells["n"][:1]], 2
    ):
        left_counts, right_counts, joint_counts = (
            Counter(left),
            Counter(right),
            Counter(zip(left, right)),
        )
        for x, y in ((x, y) for x in left_counts for y in right_counts):
            assert_count_near_expected(
                joint_counts[x, y], left_counts[x] * right_counts[y] / num_rows, (x, y)
            )


@pytest.mark.parametrize(
    "seed", [Seed(), Seed(7, portable=True)], ids=["fast", "portable"]
)
def test_typed_table_matches_shared_plan_output(spark, pools, seed):
    large_choice = column(
        "many", "choice", values=[str(i) for i in range(100)], weights=list(range(100))
    )
    blueprints = Blueprints.from_files(
        spec_files(
            spark, {"s": spec("s", 300, *ALL_TYPE_COLUMNS, large_choice, *EXPRESSIONS)}
        ),
        pools,
        seed,
    )
    typed_df = TypedTable.only(blueprints).rows()
    assert_rows_equal(
        (tuple(map(text_form, row)) for row in rows_of(typed_df)),
        (tuple(r[2]) for r in rows_of(text_rows(blueprints))),
    )
    types = dict(typed_df.dtypes)
    assert [
        types[name]
        for name in (
            "id",
            "price",
            "due date",
            "a.b",
            "flag",
            "large",
            "third",
            "parts",
        )
    ] == [
        *(
            "bigint",
            "decimal(18,2)",
            "date",
            "timestamp_ntz",
            "boolean",
            "boolean",
            "double",
            "string",
        )
    ]


def test_cells_depend_only_on_seed_column_and_row(spark, pools, request):
    baseline_rows = generate_spec_rows(spark, spec("s", 50, *ALL_TYPE_COLUMNS), pools)
    assert (
        generate_spec_rows(spark, spec("s", 50, *ALL_TYPE_COLUMNS), pools, Seed(43))
        != baseline_rows
    )
    request.getfixturevalue("as_if_large")
    expanded_rows = generate_spec_rows(
        spark,
        spec(
            "s",
            5000,
            column("new", "lookup", pool="places", column="town"),
            *ALL_TYPE_COLUMNS,
        ),
        pools,
    )
    assert [cells[1:] for cells in expanded_rows[:50]] == baseline_rows


def test_portable_seed_values_are_reproducible_with_md5(spark):
    def md5_hash(salt, row_no):
        return int(
            hashlib.md5(f"42|users|code|{salt}|{row_no}".encode()).hexdigest()[:13], 16
        )

    body = spec(
        "users", 40, ID_COLUMN, column("code", "pattern", format="?-#", null_pct=20)
    )
    expected = [
        (
            i + 1,
            (
                f"{chr(65 + md5_hash('p0', i) % 26)}-{md5_hash('p2', i) % 10}"
                if md5_hash("n", i) % 100 >= 20
                else None
            ),
        )
        for i in range(40)
    ]
    assert_rows_equal(table_of(spark, body, seed=Seed(portable=True)).rows(), expected)


def test_expressions_use_sql_semantics_on_typed_inputs(spark, pools):
    blueprints = Blueprints.from_files(
        spec_files(spark, {"s": spec("s", 200, *ALL_TYPE_COLUMNS, *EXPRESSIONS)}), pools
    )
    names = [c["name"] for c in (*ALL_TYPE_COLUMNS, *EXPRESSIONS)]
    expected = {
        "total": lambda r: r["n"] and text_form(int(r["n"]) * Decimal(r["price"]) + 0),
        "large": lambda r: r["total"] and text_form(Decimal(r["total"]) > 0),
        "third": lambda r: text_form(int(r["id"]) / 3),
        "parts": lambda r: r["code"].split("-"),
        "joined": lambda r: r["a.b"]
        and f"{r['code'][-1]}{r['due date'][:4]} {r['a.b']}",
        "later": lambda r: r["a.b"]
        and text_form(
            datetime.fromisoformat(r["a.b"]) + datetime.resolution * 1_500_000
        ),
        "nothing": lambda r: None,
    }
    cells = rows_of(
        expression_cells(blueprints).select("column_name", "inputs", "cell")
    )
    assert len(cells) == 200 * len(expected)
    for name, inputs, cell in cells:
        assert (json.loads(cell) if name == "parts" else cell) == expected[name](
            dict(zip(names, inputs))
        )


def test_invalid_expression_fails_only_its_own_spec(spark):
    invalid = [
        "",
        "id +",
        "id) + (id",
        "later",
        "row_no",
        "spec_path",
        "x",
        "*",
        "sum(id)",
        "row_number() OVER (ORDER BY id)",
    ]
    invalid += [
        "explode(array(1))",
        "(SELECT 1)",
        "id + 1 / 0",
        "raise_error('no')",
        "1 / (id - 59999)",
        "'a' RLIKE '('",
    ]
    valid = ["id * 2", "try_divide(id, 0)", "'it''s ) --'"]
    bodies = {
        sql: spec(
            "s",
            60_000,
            ID_COLUMN,
            column("x", "expr", sql=sql),
            column("later", "uuid"),
        )
        for sql in invalid + valid
    }
    bodies["chained"] = spec(
        "s", 5, column("a", "expr", sql="nope"), column("b", "expr", sql="a")
    )
    bodies["overflow"] = spec("s", 10**9, column("id", "sequence", step=10**10 * 9))
    result_df = text_rows(Blueprints.from_files(spec_files(spark, bodies)))
    assert_rows_equal(
        result_df.groupBy("spec_path").count(), [(sql, 60_000) for sql in valid]
    )


def test_expressions_match_direct_spark_evaluation(spark):
    inputs = [c for c in ALL_TYPE_COLUMNS if c["type"] != "lookup"]
    exprs = [
        "id + 1 BETWEEN n AND 9",
        "nullif(n + 1, 2)",
        "price / 3",
        "sqrt(abs(id))",
        "`due date` - DATE '1970-01-01'",
        "concat('`a.b`', hour(`A.b`))",
        "named_struct('a', id, 'it''s \"b\"', tier)",
        "aggregate(array(1, 2), 0L, (total, x) -> total + x + id)",
        "encode(note, 'utf-8')",
        "CASE WHEN n > 0 THEN 10 / n END",
    ]
    derived = [column(f"x{i}", "expr", sql=sql) for i, sql in enumerate(exprs)]
    copies = [column(f"y{i}", "expr", sql=f"x{i}") for i in range(len(exprs))]
    reference_df = TypedTable.only(
        Blueprints.from_files(spec_files(spark, {"s.json": spec("s", 20, *inputs)}))
    ).rows()
    reference_df = reference_df.selectExpr(
        *(f"{sql} AS x{i}" for i, sql in enumerate(exprs))
    )
    expected = rows_of(
        reference_df.selectExpr(
            *(f"{to_text(f.name, f.dataType)} AS {f.name}" for f in reference_df.schema)
        )
    )
    rows = generate_spec_rows(spark, spec("s", 20, *inputs, *derived, *copies))
    assert [tuple(cells[len(inputs) :]) for cells in rows] == [
        row * 2 for row in expected
    ]


def test_generates_wide_spec_with_many_expressions(spark):
    columns = [column(f"c{i}", "sequence", start=i) for i in range(3000)]
    columns += [column(f"e{i}", "expr", sql=f"c{i * 50} * 2") for i in range(60)]
    expected = [
        [*range(n, 3000 + n), *(2 * (i * 50 + n) for i in range(60))] for n in range(30)
    ]
    assert [
        list(map(int, cells))
        for cells in generate_spec_rows(spark, spec("wide", 30, *columns))
    ] == expected


def test_realistic_types_match_patterns_in_both_plans_without_pools(spark):
    columns = [
        column(names[0], names[-1].replace("_", " ").title())
        for names in REALISTIC_TYPES
    ]
    columns += [
        column('an "odd" name', "E-MAIL", null_pct=100),
        column("few", "Integer", min=1, max=2),
    ]
    columns += [column("loud", "expr", sql="upper(full_name)")]
    blueprints = Blueprints.from_files(
        spec_files(spark, {"s": spec("s", 2000, *columns)}), extended=True
    )
    typed_df = TypedTable.only(blueprints).rows()
    rows = [tuple(row[2]) for row in rows_of(text_rows(blueprints))]
    assert_rows_equal((tuple(map(text_form, row)) for row in rows_of(typed_df)), rows)
    assert typed_df.columns == [c["name"] for c in columns]

    cells = dict(zip(typed_df.columns, zip(*rows)))
    assert set(cells.pop('an "odd" name')) == {None} and set(cells.pop("few")) == {
        "1",
        "2",
    }
    assert cells.pop("loud") == tuple(name.upper() for name in cells["full_name"])
    assert cells.keys() == REALISTIC_TYPE_PATTERNS.keys()
    for name, (pattern, min_cardinality) in REALISTIC_TYPE_PATTERNS.items():
        assert all(re.fullmatch(pattern, cell) for cell in cells[name]), name
        max_expected_count = len(rows) / min_cardinality
        assert (
            Counter(cells[name]).most_common(1)[0][1]
            <= max_expected_count + 6 * max_expected_count**0.5 + 3
        ), name
    for number in cells["card_number"]:
        assert (
            sum(
                sum(divmod(int(digit) * (2 - i % 2), 10))
                for i, digit in enumerate(number)
            )
            % 10
            == 0
        )


def test_specs_with_realistic_types_generate_all_cells(spark, sample_dir):
    cells = rows_of(generators.gen_realistic_types(spark, sample_dir))
    expected = [
        (path, c.name, row_no, lifelike_type(c))
        for path, s in specs_in(sample_dir).items()
        if is_usable_when_extended(s) and any(map(lifelike_type, s.columns))
        for c in s.columns
        for row_no in range(s.num_rows)
    ]
    assert_rows_equal((row[:4] for row in cells), expected)
    assert all(cell for *_, type_name, cell in cells if type_name)


def test_realistic_specs_dataset_generates_all_cells(spark, sample_dir):
    cells = rows_of(generators.gen_realistic_specs(spark, sample_dir))
    counts = Counter(path for path, *_ in cells)
    for row in table(sample_dir, "lifelike_specs"):
        s = parse_spec(row.body, pools_in(sample_dir))
        if row.spec_path in counts or not {c.type for c in s.columns} & {
            "lookup",
            "expr",
        }:
            expect_output = row.spec_path in counts or is_usable_when_extended(s)
            assert counts[row.spec_path] == (
                s.num_rows * len(s.columns) if expect_output else 0
            ), row.spec_path
            assert not expect_output or all(
                c.problem in (None, "empty_pool") or lifelike_type(c) for c in s.columns
            )
    assert all(
        re.fullmatch(REALISTIC_TYPE_PATTERNS[type_name][0], cell)
        for *_, type_name, cell in cells
        if type_name and cell
    )


def test_unweighted_choice_skips_weight_search(spark):
    values = [f"v{number}" for number in range(100)]
    columns = column("even", "choice", values=values), column(
        "uneven", "choice", values=values[:3], weights=[0, 2, 1]
    )
    blueprints = Blueprints.from_files(
        spec_files(spark, {"s": spec("s", 500, *columns)})
    )
    expected = rows_of(TypedTable.only(blueprints).rows())

    def clear_unweighted_strides(rule):
        return rule.withField(
            "strides", F.when(rule["column_name"] == "uneven", rule["strides"])
        )

    result_df = text_rows(
        blueprints.with_specs(
            blueprints.specs.withColumn(
                "rules", F.transform("rules", clear_unweighted_strides)
            )
        )
    )
    assert_rows_equal(
        result_df, [("s", row_no, list(cells)) for row_no, cells in enumerate(expected)]
    )


def test_word_list_accepts_only_string_arrays(spark):
    invalid = [
        '["a", 1]',
        '["a", null]',
        "[null]",
        '["a", true]',
        '[["a"]]',
        '["a", {}]',
        "[1]",
        '"a"',
        "null",
        "{}",
    ]
    expected = {'["a", "", "1"]': ["a", "", "1"], "[]": []} | dict.fromkeys(invalid)
    json_df = spec_files(spark, {text: text for text in expected})
    assert_rows_equal(
        json_df.selectExpr("body", js.as_strings("parse_json(body)")), expected.items()
    )


def test_large_weighted_choice_avoids_linear_scan(spark):
    weights = [number % 7 for number in range(5000)]
    body = spec(
        "s",
        10**6,
        column(
            "c",
            "choice",
            values=[f"v{number}" for number in range(5000)],
            weights=weights,
        ),
    )
    specs_df = spec_files(spark, {"s": body})
    seed = Seed(portable=True)
    blueprints = Blueprints.from_files(specs_df, seed=seed)
    start_time = time.perf_counter()
    plans = [
        text_rows(blueprints).selectExpr("cells[0] AS c"),
        TypedTable.only(blueprints).rows(),
        generate_cells(
            pack_rules(parse_and_bind_rules(specs_df, None, False), seed),
            seed,
            ["choice"],
        ).selectExpr("cell AS c"),
    ]
    counts = [dict(rows_of(plan.groupBy("c").count())) for plan in plans]
    assert time.perf_counter() - start_time < 45
    cum_weights = list(accumulate(weights))
    offsets = (
        int(hashlib.md5(f"42|s|c|v|{n}".encode()).hexdigest()[:13], 16)
        % cum_weights[-1]
        for n in range(10**6)
    )
    assert (
        counts
        == [Counter(f"v{bisect_right(cum_weights, offset)}" for offset in offsets)] * 3
    )


def test_expressions_differing_only_in_literals_share_a_branch(spark):
    exprs = [f"'n{n}:' || (id + {n}) DIV {n}" for n in range(10_000)]
    bodies = {
        str(n): spec("s", 2, ID_COLUMN, column("x", "expr", sql=sql))
        for n, sql in enumerate(exprs)
    }
    blueprints = Blueprints.from_files(spec_files(spark, bodies))
    assert len(blueprints.formulas.usable) == 1
    expected = [
        (str(n), i - 1, [str(i), f"n{n}:{(i + n) // n}"])
        for n in range(1, 10_000)
        for i in (1, 2)
    ]
    assert_rows_equal(text_rows(blueprints), expected)


def test_decimal_literals_share_a_branch_for_each_precision(spark):
    exprs = {str(n): f"id * {n}.5" for n in range(10_000)} | {
        "unknown": "nope * 0.5",
        "failing": "id / 0.0",
    }
    bodies = {
        path: spec("s", 2, ID_COLUMN, column("x", "expr", sql=sql))
        for path, sql in exprs.items()
    }
    blueprints = Blueprints.from_files(spec_files(spark, bodies))
    assert len(blueprints.formulas.usable) == 6
    expected = [
        (str(n), i - 1, [str(i), f"{i * (n + 0.5):.1f}"])
        for n in range(10_000)
        for i in (1, 2)
    ]
    assert_rows_equal(text_rows(blueprints), expected)


def test_literal_parameterization_and_plan_splitting_preserve_values(
    spark, monkeypatch
):
    exprs = [
        "price / 3",
        "round(id / 7, 2)",
        "round(id / 7, 3)",
        "struct(1, 'a')",
        "DATE '2020-01-31' + int(id)",
    ]
    exprs += [
        "'it''s' || '' || 1.5",
        "-5 % 3 + id",
        "`due date` > '2020-01-02'",
        "id + 3000000000",
    ]
    exprs += [
        "concat('a' 'b', r'\\d', \"7\") -- 8",
        "named_struct('k', 2)",
        "cast(id AS decimal(5, 1))",
    ]
    exprs += [
        "nope + 1",
        "id / 0",
        "price / 0.05",
        "round(price / -12.50, 3) + 1",
        "1.0 / 3.00",
        "'\ue000int\ue000'",
    ]
    exprs += [
        "concat(typeof(0.0), typeof(0.007), typeof(10.10), typeof(01.5), 1.5e1, 2.5D, price)"
    ]
    inputs = [c for c in ALL_TYPE_COLUMNS if c["name"] in ("id", "price", "due date")]
    derived = {
        sql: (
            column("x", "expr", sql=sql),
            column("y", "expr", sql="array(x, NULL)[0]"),
        )
        for sql in exprs
    }
    bodies = {sql: spec("s", 3, *inputs, *derived[sql]) for sql in exprs}
    specs_df = spec_files(spark, bodies | {"plain": spec("s", 3, ID_COLUMN)})
    single_plan = Blueprints.from_files(specs_df)
    expected = [
        rows_of(generate(single_plan)) for generate in (text_rows, expression_cells)
    ]
    assert len(expected[0]) == 3 * (len(exprs) - 1)

    branch_counts = []
    original_results = formulas.Formulas.results
    monkeypatch.setattr(formulas, "FORMULAS_PER_PLAN", 12)
    monkeypatch.setattr(
        formulas.Formulas,
        "results",
        lambda self, *args: branch_counts.append(len(self.usable))
        or original_results(self, *args),
    )
    multi_plan = Blueprints.from_files(specs_df)
    for generate, rows in zip((text_rows, expression_cells), expected):
        assert_rows_equal(generate(multi_plan), rows)
    assert max(branch_counts) <= 12 < len(multi_plan.formulas.usable)


def test_lookup_with_empty_pool_raises(spark):
    empty_pools = Pools.of(
        spark.range(0).selectExpr(
            "'p' AS pool_name", "'c' AS column_name", "'e' AS entry"
        )
    )
    with pytest.raises(ValueError, match="empty_pool"):
        table_of(
            spark,
            spec("s", 1, column("a", "lookup", pool="p", column="c")),
            empty_pools,
        )
