import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablewright.llm import queries, simhash
from tablewright.llm.components import connected_components
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, rows_of


def compute_simhash(text, shingle_size=3):
    tokens = words(ascii_lower(text))
    shingles = Counter(
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    votes = [
        int((hashes >> bit & 1) @ np.array([*shingles.values()], np.uint64))
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, vote in enumerate(votes) if 2 * vote > shingles.total()
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(rows, shingle_size=3, radius=2):
    hashes = [compute_simhash(text, shingle_size) for _, text, *_ in rows]
    edges = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (hashes[i] ^ hashes[j]).bit_count() <= radius
    )
    clusters = groups_of(range(len(rows)), edges)
    ids = [row[0] for row in rows]
    return [
        (ids[i], hashes[i], min({ids[j] for j in cluster} - {None}, default=None))
        for i, cluster in clusters.items()
    ]


def collect_unsigned_hashes(df):
    return [
        (doc_id, value % 2**64, component) for doc_id, value, component in rows_of(df)
    ]


def test_edge_case_clusters_match_brute_force(odd_docs, odd_rows):
    result = simhash.find_near_duplicates(
        with_conflicting_columns(odd_docs, "fingerprint", "key", "component_id")
    )
    assert_rows_equal(collect_unsigned_hashes(result), brute_force_clusters(odd_rows))


@pytest.mark.parametrize(
    ("radius", "tile_rows", "region_rows"), [(2, 3, 10), (5, 8, 10**6), (0, 2, 1)]
)
def test_tiling_finds_all_near_duplicates(
    spark, as_if_large, radius, tile_rows, region_rows
):
    # Each text replaces one or more words of the previous text, so near-duplicates form chains.
    rng = random.Random(4)
    tokens = [f"w{i}" for i in range(201)]
    texts = []
    for step in range(250):
        for position in rng.sample(range(len(tokens)), rng.choice([1, 1, 1, 2, 30])):
            tokens[position] = f"v{step}-{position}"
        texts.append(" ".join(tokens))
    rng.shuffle(texts)
    config = simhash.SimHashConfig(
        1, radius, tile_rows=tile_rows, region_rows=region_rows
    )
    expected = brute_force_clusters(list(enumerate(texts)), 1, radius)
    assert 20 < len({component for *_, component in expected}) < len(texts)
    assert_rows_equal(
        collect_unsigned_hashes(
            simhash.find_near_duplicates(create_texts_df(spark, texts), config)
        ),
        expected,
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    fingerprints = create_small_df(
        spark, [((1 << popcount) - 1,) for popcount in range(10)], "fingerprint long"
    )
    pairs = rows_of(
        simhash.candidate_tile_pairs(fingerprints, 10, simhash.SimHashConfig())
    )
    actual = [(left[0].bit_count(), right[0].bit_count()) for left, right in pairs]
    assert_rows_equal(
        actual, [(a, b) for a in range(10) for b in range(a, min(a + 3, 10))]
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(5).sample(range(-(2**62), 2**62 - 1), 400)
    star_edges = [(nodes[150], leaf) for leaf in nodes[151:300]]
    edges = [*pairwise(nodes[:150]), *star_edges, *zip(nodes[300::2], nodes[301::2])]
    roots = rows_of(
        connected_components(
            create_small_df(spark, edges + edges[:9], "a long, b long"),
            links_per_task=60,
        )
    )
    components = groups_of(nodes, edges)
    assert len(roots) == len(nodes) and all(
        root in components[node] for node, root in roots
    )
    assert len({root for _, root in roots}) == 52


def test_deduplication_keeps_one_row_per_cluster(odd_docs, odd_rows):
    docs = with_conflicting_columns(odd_docs, "identity", "fingerprint")
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = {
        row
        for row, (doc_id, _, component) in zip(odd_rows, brute_force_clusters(odd_rows))
        if doc_id == component
    }
    assert_rows_equal(deduped.select(odd_docs.columns), expected)


def test_deduplication_shuffles_text_column_once(spark, as_if_large):
    def count_text_shuffles(node):
        child_shuffles = sum(
            count_text_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_shuffles + (
            node.nodeName() == "Exchange" and "text#" in node.toString()
        )

    deduped = simhash.drop_near_duplicates(
        create_texts_df(spark, ["one two three", "One two three", "another text"])
    )
    assert (
        count_text_shuffles(deduped._jdf.queryExecution().executedPlan().initialPlan())
        == 1
    )
    assert_rows_equal(deduped, [(0, "one two three"), (2, "another text")])


def test_empty_input_returns_no_rows(no_docs):
    assert (
        rows_of(simhash.find_near_duplicates(no_docs))
        == rows_of(simhash.drop_near_duplicates(no_docs))
        == []
    )


def test_simhash_groups_on_sample_data(spark, sample_dir, sample_docs):
    expected = brute_force_clusters([(doc.doc_id, doc.text) for doc in sample_docs])
    assert_rows_equal(
        queries.simhash_groups(spark, sample_dir),
        [(i, f"{value:016x}", c) for i, value, c in expected],
    )
