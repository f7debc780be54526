import random
from collections import Counter, defaultdict
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from tablewright.llm import flow, mixing, queries
from tablewright.llm.columns import word_count
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import assert_rows_equal, rows_of


def expected_target_sizes(sizes):
    """Allocate a 150% budget by weights 3, 1, 2, capping each source at twice its size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 2.0 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def test_route_tokens_finds_min_cost_max_flow():
    rng = random.Random(11)
    patterns = [("a",), ("a", "b"), ("b", None), ("a", None)]
    edges = [(pattern, source) for pattern in patterns for source in pattern]
    for _ in range(12):
        sizes = {pattern: rng.randint(0, 2) for pattern in rng.sample(patterns, 4)}
        quotas = {source: rng.randint(0, 3) for source in ("a", "b", None)}

        def objective(amounts):
            outflow, inflow = Counter(), Counter()
            for (pattern, source), amount in zip(edges, amounts):
                outflow[pattern] += amount
                inflow[source] += amount
            if any(outflow[p] > 2 * sizes[p] for p in patterns) or any(
                inflow[s] > quotas[s] for s in quotas
            ):
                return -1, 0
            return outflow.total(), -sum(
                token // sizes[p] for p in patterns for token in range(outflow[p])
            )

        routed = flow.route_tokens(sizes, quotas, max_repeats=2, steps_per_pass=1)
        optimum = max(
            map(objective, product(*(range(quotas[source] + 1) for _, source in edges)))
        )
        assert (
            objective([routed[pattern][source] for pattern, source in edges]) == optimum
        )


def test_overlapping_sources_meet_targets_with_minimal_repeats(spark, as_if_large):
    memberships = (
        [["web"]] * 300
        + [["web", "code"], ["code", "web", "code"]] * 100
        + [["code"]] * 100
    )
    rows = [
        (doc_id, sources, 10)
        for doc_id, sources in enumerate([*memberships, [], None, ["unlisted"]])
    ]
    rows += [(-1, ["web"], None), (-2, ["web"], -4)]
    docs = create_small_df(spark, rows, "doc_id long, source array<string>, n int")
    config = mixing.MixConfig({"web": 1, "code": 3}, budget=6000 / 6030, max_repeats=3)
    allocations = (
        mixing.allocate_copies(docs, config, F.col("n")).where("size > 0").collect()
    )
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in allocations:
        sampled_sizes.update(
            {share.source: share.copies * row.size for share in row.shares}
        )
        assert row.copies == sum(share.copies for share in row.shares)
        copies["+".join(sorted(set(row.source or [])))].add(row.copies)
    assert sampled_sizes == pytest.approx(
        {"web": 1500, "code": 4500, None: 0, "unlisted": 0}, abs=10
    )
    assert copies == {
        "web": {0, 1},
        "code+web": {1, 2},
        "code": {1, 2},
        "": {0},
        "unlisted": {0},
    }


def test_mixing_edge_case_rows_is_independent_of_partitioning(odd_docs, odd_rows):
    docs = with_conflicting_columns(
        odd_docs, "size", "copies", "pattern", "draw", "col"
    )
    allocations = rows_of(
        mixing.allocate_copies(
            docs, queries.MIX_CONFIG, word_count("text"), keep=odd_docs.columns
        )
    )
    assert_rows_equal(
        [row[:6] for row in allocations],
        [(*row, len(words(row[1]))) for row in odd_rows],
    )
    assert {row[-1] for row in allocations} <= {0, 1, 2}
    mixed = mixing.mix(docs.repartition(7), queries.MIX_CONFIG, word_count("text"))
    assert mixed.dtypes == docs.dtypes
    assert_rows_equal(
        mixed.select(odd_docs.columns),
        [row[:5] for row in allocations for _ in range(row[-1])],
    )


def test_different_seeds_sample_different_documents(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "'a' AS source")
    first, second = (
        set(
            rows_of(
                mixing.mix(
                    docs, mixing.MixConfig({"a": 1}, budget=0.5, seed=seed), F.lit(1)
                )
            )
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 100 and 30 < len(first & second) < 70


def test_handles_empty_input_and_rejects_too_many_patterns(no_docs, odd_docs):
    assert rows_of(mixing.mix(no_docs, queries.MIX_CONFIG, word_count("text"))) == []
    with pytest.raises(ValueError, match="more than 3"):
        mixing.mix(odd_docs, mixing.MixConfig({}, max_patterns=3), F.lit(1))


def test_source_mix_on_sample_data(spark, sample_dir, sample_docs):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc in sample_docs:
        sizes[doc.source] += len(words(doc.text))
    targets = expected_target_sizes(sizes)
    rows = rows_of(queries.source_mix(spark, sample_dir))
    expected = [
        (doc.doc_id, len(words(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in sample_docs
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for _, size, _, _, sampled_words, source, _ in rows:
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1
        for source, target in targets.items()
    )
