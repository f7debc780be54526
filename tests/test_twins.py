import re
from bisect import bisect_right
from collections import Counter
from datetime import datetime
from statistics import correlation

import pytest

from tablewright.functions.draws import Seed
from tablewright.operators.generation.database import TableLayout, synthesize_tables
from tablewright.operators.profiling import dictionary
from tablewright.operators.profiling.fidelity import (
    compute_ks_distances,
    measure_disclosure_risk,
)
from tablewright.plans.twins import twin_database, twin_table
from tablewright.queries import twins
from tablewright.queries.inputs import read_roster_tables
from tablewright.sources.tables import read_table, create_small_df
from tests.support import (
    assert_count_near_expected,
    assert_rows_equal,
    columns_of,
    get_initial_plan,
    round_decimal,
    rows_of,
    table,
)


def test_synthetic_table_matches_profile_and_expected_ks_distances(spark, data_dir):
    real_df = read_table(spark, data_dir, "enrollments")
    synthetic_df = twins.synthesize_table(spark, data_dir)
    count = real_df.count()
    cells = dict(zip(synthetic_df.columns, zip(*rows_of(synthetic_df))))
    assert synthetic_df.dtypes == real_df.dtypes and synthetic_df.count() == count
    expected = []
    for name, real in columns_of(data_dir, "enrollments").items():
        real, synthetic = sorted(real), sorted(
            cell for cell in cells[name] if cell is not None
        )
        assert_count_near_expected(
            count - len(synthetic),
            count * int(round_decimal(100 * (count - len(real)) / count, 0)) / 100,
            name,
        )
        if len(set(real)) <= 20:
            assert set(synthetic) <= set(real)
            for value, n in Counter(real).items():
                assert_count_near_expected(
                    synthetic.count(value), len(synthetic) * n / len(real), value
                )
        elif isinstance(real[0], str):
            assert all(
                re.fullmatch(f"[A-Z]{{{min(max(map(len, set(real))), 32)}}}", cell)
                for cell in synthetic[::50]
            )
        else:
            low, high = real[0], real[-1]
            if isinstance(low, float):
                low = float(round_decimal(low, 2))
                high = float(round_decimal(high, 2))
                assert all(cell == round(cell, 2) for cell in synthetic)
            elif isinstance(low, datetime):
                low = low.replace(microsecond=0)
            assert low <= synthetic[0] and synthetic[-1] <= high
            assert_count_near_expected(
                bisect_right(synthetic, low + (high - low) / 2),
                len(synthetic) / 2,
                name,
            )
        cdf_diffs = (
            abs(
                bisect_right(real, x) / len(real)
                - bisect_right(synthetic, x) / len(synthetic)
            )
            for x in {*real, *synthetic}
        )
        expected.append(
            (
                name,
                len(real),
                len(set(real)),
                len(synthetic),
                max(cdf_diffs) if real and synthetic else None,
            )
        )
    assert_rows_equal(compute_ks_distances(real_df, synthetic_df), expected)


def test_unique_non_null_integer_column_becomes_sequence_at_any_scale(spark, tmp_path):
    for scale, num_rows in ((0.1, 5), (3, 150)):
        synthetic_df = twin_table(
            spark.range(7, 107, 2), "t", str(tmp_path), "r", scale
        )
        assert_rows_equal(synthetic_df, [(7 + n,) for n in range(num_rows)])


def test_disclosure_risk_counts_synthetic_rows_matching_real_quasi_identifiers(spark):
    real_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (2, "a"), (3, None)], "x int, y string"
    )
    synthetic_df = create_small_df(
        spark, [(1, "a"), (2, "b"), (2, "b"), (3, None), (4, "a")], "x int, y string"
    )
    assert_rows_equal(
        measure_disclosure_risk(real_df, synthetic_df, [["x"], ["x", "y"]]),
        [("x", 4, 2, 5, 4, 3), ("x,y", 3, 3, 4, 1, 1)],
    )


def test_disclosure_risk_groups_by_native_types_and_matches_string_results(spark):
    nan, schema = float("nan"), "id long, fee double"
    real_df = create_small_df(
        spark,
        [(1, 0.0), (1, -0.0), (1, None), (2, nan), (None, -0.0), (3, 1.5), (3, 1.5)],
        schema,
    )
    synthetic_df = create_small_df(
        spark,
        [(1, -0.0), (2, nan), (2, None), (3, 1.5), (4, 0.0), (None, None)],
        schema,
    )
    column_sets = [["id"], ["fee"], ["id", "fee"]]
    string_dfs = [
        df.selectExpr("string(id) AS id", "string(fee) AS fee")
        for df in (real_df, synthetic_df)
    ]
    assert_rows_equal(
        measure_disclosure_risk(real_df, synthetic_df, column_sets),
        rows_of(measure_disclosure_risk(*string_dfs, column_sets)),
    )
    assert "as string" not in get_initial_plan(
        measure_disclosure_risk(spark.range(9), spark.range(5), [["id"]])
    )


def test_only_columns_with_low_initial_cardinality_are_fully_sketched(
    spark, monkeypatch
):
    source_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id", "id div 2500 AS half", "greatest(id, 4000) AS late"
    )
    original_sketch = dictionary.may_have_few_values
    columns_by_row_count = {}

    def sketch_spy(df, max_distinct):
        columns_by_row_count[df.count()] = df.columns
        return original_sketch(df, max_distinct)

    monkeypatch.setattr(dictionary, "may_have_few_values", sketch_spy)
    profile_df = dictionary.profile_tables({"t": source_df}).select(
        "column_name", "distinct_count", "categories.n"
    )
    assert_rows_equal(
        profile_df,
        [("id", 5000, None), ("half", 2, [2500, 2500]), ("late", 1000, None)],
    )
    assert columns_by_row_count.get(5000) == ["half", "late"]


def test_reports_cover_every_column_and_quasi_identifier_set(spark, awkward_dir):
    report_df = twins.synthetic_fidelity_report(spark, awkward_dir).select(
        "column_name", "source_values"
    )
    assert_rows_equal(
        report_df,
        [
            (name, len(values))
            for name, values in columns_of(awkward_dir, "enrollments").items()
        ],
    )
    assert twins.synthetic_disclosure_report(spark, awkward_dir).count() == len(
        twins.QUASI_IDENTIFIERS
    )


def test_foreign_key_report_finds_orphans_only_in_real_roster(spark, awkward_dir):
    report = {
        row[:2]: row[3:]
        for row in rows_of(twins.synthetic_database_report(spark, awkward_dir))
    }
    people_per_org = Counter(person.org_id for person in table(awkward_dir, "people"))
    max_org_size = max(people_per_org[org_id] for org_id in (0, 5, 64))
    assert report["real", "people.org_id"] == (
        90,
        people_per_org[None],
        people_per_org[999],
        68,
        max_org_size / 90,
        65 / 68,
    )
    assert [
        metrics[2] for (origin, _), metrics in report.items() if origin == "fake"
    ] == [0] * 4


def assert_key_integrity(orgs, people, enrollments):
    parent_by_org = {org["org_id"]: org["parent_id"] for org in orgs}
    org_by_person = {person["person_id"]: person["org_id"] for person in people}
    assert (len(parent_by_org), len(org_by_person)) == (len(orgs), len(people))
    assert len({row["enrollment_id"] for row in enrollments}) == len(enrollments)
    assert all(
        parent is None or (parent in parent_by_org and parent < org_id)
        for org_id, parent in parent_by_org.items()
    )
    assert {row["org_id"] for row in people + enrollments} <= {None, *parent_by_org}
    assert {row["person_id"] for row in enrollments} <= {None, *org_by_person}
    return parent_by_org, org_by_person


def test_synthetic_roster_has_referential_integrity(spark, awkward_dir, as_if_large):
    rows = twins.synthesize_database(spark, awkward_dir).toArrow().to_pylist()
    tables = [
        [row for row in rows if row["table_name"] == name]
        for name in ("orgs", "people", "enrollments")
    ]
    assert_key_integrity(*tables)
    assert [len(rows) for rows in tables] == [61, 90, 320]


@pytest.mark.parametrize("scale", [0.5, 2.5])
def test_synthetic_roster_preserves_skew_and_business_rules_at_any_scale(
    spark, sample_dir, tmp_path, scale
):
    pools_df = read_table(spark, sample_dir, "value_pools")
    synthetic_tables = twin_database(
        read_roster_tables(spark, sample_dir),
        twins.ROSTER_LAYOUT,
        pools_df,
        str(tmp_path),
        "r",
        scale,
    )
    orgs, people, enrollments = (
        df.toArrow().to_pylist() for df in synthetic_tables.values()
    )
    real_people, real_enrollments = (
        [vars(row) for row in table(sample_dir, name)]
        for name in ("people", "enrollments")
    )
    _, org_by_person = assert_key_integrity(orgs, people, enrollments)
    real_org_by_person = {
        person["person_id"]: person["org_id"] for person in real_people
    }
    assert len(people) == scale * len(real_people) and len(
        enrollments
    ) == pytest.approx(scale * len(real_enrollments), rel=0.15)

    def compute_metrics(rows, people, org_by_person):
        def fraction_true(flags):
            flags = list(flags)
            return sum(flags) / len(flags)

        credit_fee_pairs = [
            (row["credits"], float(row["fee"]))
            for row in rows
            if row["credits"] and row["fee"]
        ]
        return [
            Counter(
                person["org_id"] for person in people if person["org_id"]
            ).most_common(1)[0][1]
            / len(people),
            len({row["person_id"] for row in rows} & org_by_person.keys())
            / len(people),
            fraction_true(
                row["org_id"] == org_by_person[row["person_id"]]
                for row in rows
                if row["person_id"] in org_by_person
            ),
            fraction_true(
                row["end_date"] >= row["start_date"]
                for row in rows
                if row["end_date"] and row["start_date"]
            ),
            fraction_true(
                row["end_date"] is None
                for row in rows
                if row["enroll_state"] == "active"
            ),
            fraction_true(
                person["grade"] is None
                for person in people
                if person["person_role"] == "teacher"
            ),
            correlation(*zip(*credit_fee_pairs)),
        ]

    assert compute_metrics(enrollments, people, org_by_person) == pytest.approx(
        compute_metrics(real_enrollments, real_people, real_org_by_person), abs=0.04
    )
    assert not {person["email"] for person in people} & {
        person["email"] for person in real_people
    } - {None}


@pytest.mark.parametrize("scale", [0.5, 1, 4])
def test_preserves_hot_key_frequencies_and_precision_of_perturbed_values(spark, scale):
    # Keys 0, 1 and 2 hold 10%, 4% and 2% of the rows; the rest are spread evenly across the other keys.
    team_expr = "CASE WHEN id % 50 < 5 THEN 0 WHEN id % 50 < 7 THEN 1 WHEN id % 50 = 7 THEN 2 ELSE 3 + id DIV 20 END"
    tables = {
        "teams": spark.range(503).selectExpr("id", "0 AS kind"),
        "members": spark.range(10_000).selectExpr(
            "id", "0 AS kind", f"{team_expr} AS team", "id % 900 / 10 AS score"
        ),
    }
    layouts = [
        TableLayout("teams", key="id", kind="kind"),
        TableLayout(
            "members",
            key="id",
            kind="kind",
            references={"team": "teams"},
            blurred=["score"],
        ),
    ]
    members_df = synthesize_tables(tables, layouts, None, scale, Seed())["members"]
    teams, scores = zip(*rows_of(members_df.select("team", "score")))
    assert [n / len(teams) for _, n in Counter(teams).most_common(3)] == pytest.approx(
        [0.1, 0.04, 0.02], rel=0.25
    )
    assert all(score == round(score, 1) for score in scores)


def test_data_dictionary_has_distinct_count_for_every_column(spark, tmp_path):
    twin_table(
        spark.range(300).selectExpr("id % 200 / 4 AS x", "string(id % 150) AS y"),
        "t",
        str(tmp_path),
        "r",
    )
    dictionary_df = spark.read.parquet(f"{tmp_path}/r/t.dictionary.parquet")
    assert_rows_equal(
        dictionary_df.select("column_name", "distinct_count"), [("x", 200), ("y", 150)]
    )
