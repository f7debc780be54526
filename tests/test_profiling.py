from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tablewright.operators.profiling import dictionary, sketches
from tablewright.operators.profiling.ranks import Ranks
from tablewright.queries import profiles
from tablewright.queries.inputs import ENROLLMENT_MEASURES, ROSTER_TABLES
from tests.support import (
    assert_rows_equal,
    columns_of,
    is_missing,
    rows_of,
    table,
    text_form,
)


def test_dictionary_statistics_are_exact(spark, data_dir):
    expected = []
    for name in ROSTER_TABLES:
        row_count = len(table(data_dir, name))
        for ordinal, (column, values) in enumerate(
            columns_of(data_dir, name).items(), 1
        ):
            if column in ("languages", "home"):
                stats = (None, None, None)
            else:
                stats = (
                    len(set(values)),
                    text_form(min(values, default=None)),
                    text_form(max(values, default=None)),
                )
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            expected.append(
                (
                    name,
                    column,
                    ordinal,
                    row_count,
                    row_count - len(values),
                    *stats,
                    max_length,
                )
            )
    profile_df = profiles.profile_dictionary(spark, data_dir)
    assert_rows_equal(profile_df.drop("data_type"), expected)
    assert {name for (name,) in rows_of(profile_df.select("data_type"))} == {
        "bigint",
        "int",
        "double",
        "decimal(10,2)",
        "decimal(12,2)",
        "string",
        "boolean",
        "date",
        "timestamp",
        "array",
        "struct",
    }


def test_low_cardinality_columns_list_sorted_categories(spark, data_dir):
    expected = [
        (name, column, ordinal, text_form(value), count)
        for name in ROSTER_TABLES
        for column, values in columns_of(data_dir, name).items()
        if column not in ("languages", "home") and len(set(values)) <= 20
        for ordinal, (value, count) in enumerate(sorted(Counter(values).items()), 1)
    ]
    assert_rows_equal(profiles.profile_categories(spark, data_dir), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in table(data_dir, "enrollments"):
        for column, value in vars(row).items():
            for period in (f"{row.recorded_at:%Y-%m}", "all"):
                groups[column, period] += [] if is_missing(value) else [value]
    rows = rows_of(profiles.profile_distinct_approx(spark, data_dir))
    assert_rows_equal(
        (row[:3] for row in rows),
        [(*key, len(values)) for key, values in groups.items()],
    )
    for column, period, non_missing, estimate in rows:
        exact = len(set(groups[column, period]))
        assert (
            abs(estimate - exact) <= max(0.05 * exact, 2)
            and min(non_missing, 1) <= estimate <= non_missing
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    rows = sorted(rows_of(profiles.profile_quantiles_approx(spark, data_dir)))
    for column in ENROLLMENT_MEASURES:
        values = sorted(map(float, columns_of(data_dir, "enrollments")[column]))
        n, points = len(values), [row[1:] for row in rows if row[0] == column]
        assert [point[:2] for point in points] == [
            (percent, n) for percent in range(101)
        ]
        assert (points[0][2], points[100][2]) == (values[0], values[-1])
        for percent, _, quantile in points:
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - n / 1000 - 1
                <= n * percent / 100
                <= max_rank + n / 1000 + 1
            )


def test_reports_heavy_hitters_and_excludes_rare_values(spark, data_dir):
    rows = rows_of(profiles.profile_frequent_values_approx(spark, data_dir))
    for column in (
        "enrollment_id",
        "person_id",
        "org_id",
        "course_code",
        "subject",
        "enroll_state",
    ):
        counts = Counter(map(text_form, columns_of(data_dir, "enrollments")[column]))
        reported = {
            value: (non_missing, estimate)
            for name, value, non_missing, estimate in rows
            if name == column
        }
        total = counts.total()
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= reported.keys()
        for value, (non_missing, estimate) in reported.items():
            assert non_missing == total and counts[value] >= total / 200 >= abs(
                estimate - counts[value]
            )


def test_empty_table_can_be_profiled(spark):
    empty_df = spark.range(0).selectExpr("id", "double(id) AS `a.b`")
    assert_rows_equal(
        dictionary.profile_tables({"t": empty_df}).select(
            "column_name", "row_count", "distinct_count", "min_value"
        ),
        [("id", 0, 0, None), ("a.b", 0, 0, None)],
    )
    assert_rows_equal(
        Ranks.of(empty_df, empty_df.columns).correlations(),
        [("a.b", "id", 0, None, None)],
    )
    assert dictionary.count_categories({"t": empty_df}).isEmpty()
    assert (
        sketches.estimate_percentiles(empty_df, empty_df.columns).isEmpty()
        and sketches.find_heavy_hitters(empty_df).isEmpty()
    )
