import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.functions.draws import Seed
from tablewright.operators.generation.sampling import WeightedLists, sample_parent_keys
from tablewright.queries import generators
from tablewright.sources.tables import create_small_df
from tests.support import assert_count_near_expected, assert_rows_equal, rows_of, table


def test_foreign_keys_are_sampled_uniformly_from_existing_parents(spark, data_dir):
    org_by_person = {
        person.person_id: person.org_id for person in table(data_dir, "people")
    }
    rows = rows_of(generators.gen_lookup_parent_keys(spark, data_dir))
    assert sorted(row[0] for row in rows) == list(
        range(len(table(data_dir, "enrollments")))
    )
    assert all(org_by_person[person_id] == org_id for _, person_id, org_id in rows)
    counts = Counter(row[1] for row in rows)
    for person_id in org_by_person:
        assert_count_near_expected(counts[person_id], len(rows) / len(org_by_person))
    assert_count_near_expected(
        sum(
            counts[person_id]
            for person_id in sorted(org_by_person)[: len(org_by_person) // 2]
        ),
        len(rows) / 2,
    )


def test_empty_parent_table_raises(spark):
    with pytest.raises(ValueError, match="empty"):
        sample_parent_keys(spark.range(0), ["id"], 5, Seed(), "children")


def test_weighted_lookups_follow_the_summed_positive_weights(spark, data_dir):
    weights = defaultdict(Counter)
    for entry in table(data_dir, "value_pools"):
        if entry.entry is not None and (entry.weight or 0) > 0:
            weights[entry.pool_name, entry.column_name][entry.entry] += entry.weight
    ids, *columns = zip(*rows_of(generators.gen_lookup_weighted(spark, data_dir)))
    assert sorted(ids) == sorted(
        person.person_id for person in table(data_dir, "people")
    )
    for values, key in zip(
        columns,
        [("persons", "given_name"), ("persons", "family_name"), ("places", "town")],
    ):
        counts = Counter(values)
        assert counts.keys() <= (weights[key].keys() or {None})
        for entry, weight in weights[key].items():
            assert_count_near_expected(
                counts[entry], len(ids) * weight / weights[key].total(), entry
            )


def test_sampling_is_proportional_with_skewed_weights(spark, as_if_large):
    weights = {
        "heavy": 3000,
        "mid": 700,
        **{f"light {i}": 1 + i % 3 for i in range(200)},
    }
    entries_df = create_small_df(
        spark,
        [("l", *pair) for pair in weights.items()],
        "list_name string, value string, weight int",
    )
    sampled_df = WeightedLists.of(entries_df, ["l"]).draw(
        spark.range(400_000), "l", "value", Seed().draws("t", "v", F.col("id"))
    )
    counts = dict(rows_of(sampled_df.groupBy("value").count()))
    assert sum(counts.values()) == 400_000
    for value, weight in weights.items():
        assert_count_near_expected(
            counts[value], 400_000 * weight / sum(weights.values()), value
        )


def test_codes_are_unique_with_uniform_digits(spark, data_dir):
    ids = sorted({row.enrollment_id for row in table(data_dir, "enrollments")})
    num_digits = len(str(len(ids))) + 1
    actual_ids, lengths, codes = zip(
        *sorted(rows_of(generators.gen_unique_codes(spark, data_dir)))
    )
    assert (
        list(actual_ids) == ids
        and set(lengths) == {num_digits + 2}
        and len(set(codes)) == len(ids)
    )
    assert all(re.fullmatch(rf"K-\d{{{num_digits}}}", code) for code in codes)
    for subset in (codes, codes[: len(codes) // 2]):
        for position in range(2, num_digits + 2):
            counts = Counter(code[position] for code in subset)
            for digit in "0123456789":
                assert_count_near_expected(counts[digit], len(subset) / 10)


def test_synthetic_fan_out_matches_real_distribution(spark, data_dir):
    children = {person.person_id: set() for person in table(data_dir, "people")}
    for row in table(data_dir, "enrollments"):
        children.get(row.person_id, set()).add(row.enrollment_id)
    real_histogram = Counter(map(len, children.values()))
    rows = sorted(rows_of(generators.gen_children_per_parent(spark, data_dir)))
    fan_outs = {parent_no: fan_out for _, parent_no, _, fan_out in rows}
    expected = [
        (parent_no, n, fan_out)
        for parent_no, fan_out in sorted(fan_outs.items())
        for n in range(1, fan_out + 1)
    ]
    assert rows == [(child_id, *child) for child_id, child in enumerate(expected, 1)]
    synthetic_histogram = Counter(
        fan_outs.get(parent_no, 0) for parent_no in range(1, len(children) + 1)
    )
    assert synthetic_histogram.keys() <= real_histogram.keys() and max(fan_outs) <= len(
        children
    )
    for fan_out, parent_count in real_histogram.items():
        assert_count_near_expected(synthetic_histogram[fan_out], parent_count, fan_out)


def test_synthetic_hierarchy_preserves_node_count_per_depth(spark, data_dir):
    orgs, level_sizes, level = table(data_dir, "orgs"), [], {None}
    while level := {org.org_id for org in orgs if org.parent_id in level}:
        level_sizes.append(len(level))
    rows = sorted(rows_of(generators.gen_synthetic_hierarchy(spark, data_dir)))
    depths = [depth for depth, size in enumerate(level_sizes) for _ in range(size)]
    assert [row[:2] for row in rows] == list(enumerate(depths, 1))
    assert all(
        parent is None if depth == 0 else depths[parent - 1] == depth - 1
        for _, depth, parent in rows
    )
    for parent, count in Counter(parent for _, depth, parent in rows if depth).items():
        assert_count_near_expected(
            count, level_sizes[depths[parent - 1] + 1] / level_sizes[depths[parent - 1]]
        )


@pytest.mark.parametrize(
    "job",
    [
        generators.gen_lookup_parent_keys,
        generators.gen_unique_codes,
        generators.gen_children_per_parent,
    ],
    ids=lambda job: job.__name__,
)
def test_output_is_independent_of_partitioning(spark, awkward_dir, job, request):
    baseline_rows = rows_of(job(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert_rows_equal(job(spark, awkward_dir), baseline_rows)
