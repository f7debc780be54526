import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import graphs
from tablewright.operators.joins import join_key_aggregates, with_join_hint
from tablewright.operators.ordering import number_rows, with_preceding_aggregates
from tablewright.operators.spans import expand_rows
from tablewright.plans.runs import table_of
from tablewright.queries.inputs import load_value_pools
from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import create_small_df
from tests.awkward import ALL_TYPE_COLUMNS
from tests.models.specs import ancestor_distances, build_level
from tests.support import assert_rows_equal, rows_of, settings, spec


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_window_functions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN id % 40 END AS key",
        "hash(id) AS place",
        "nullif(id % 7, 0) AS v",
    )
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", F.coalesce(F.sum("v").over(window), F.lit(0)), F.max("place").over(window)
    )
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        ["place"],
        sums={"total": F.col("v")},
        greatest={"last": F.col("place")},
    )
    assert_rows_equal(actual_df, rows_of(expected_df))


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    numbered_df, count = number_rows(
        spark.range(0, 3000, 3).repartition(5), [F.desc("id")], "no"
    )
    assert count == 1000
    assert_rows_equal(
        numbered_df,
        [(value, row_no) for row_no, value in enumerate(range(2997, -1, -3))],
    )


def test_large_row_count_is_expanded_across_partitions(spark):
    counts_df = create_small_df(
        spark, [("huge", 2_000_000), ("none", 0), ("one", 1)], "name string, n bigint"
    )
    expanded_df = expand_rows(
        counts_df, ["name"], "n", "no", output_bytes=16 * (128 << 20)
    )
    stats_df = expanded_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("no"), F.min("no"), F.max("no")
    )
    assert_rows_equal(
        stats_df, [("huge", 2_000_000, 2_000_000, 0, 1_999_999), ("one", 1, 1, 0, 0)]
    )
    assert largest_partition_fraction(expanded_df) < 0.2


def test_aggregate_join_splits_skewed_key(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, thresholds):
        joined_df = join_key_aggregates(
            df, df.groupBy("key").agg(F.max("value").alias("top")), "key"
        )
        assert "skew=true" in get_final_plan(
            joined_df.where("value < top").groupBy("key").count()
        )


def test_join_hint_broadcasts_only_within_threshold(spark):
    assert "BroadcastHashJoin" in get_final_plan(
        spark.range(9).join(with_join_hint(spark.range(9), 1000), "id")
    )
    assert "SortMergeJoin" in get_final_plan(
        spark.range(9).join(with_join_hint(spark.range(9), 1 << 40), "id")
    )


def test_typed_table_plan_has_no_shuffle_or_python_udfs(spark, awkward_dir):
    plan = get_final_plan(
        table_of(
            spark,
            spec("t", 10, *ALL_TYPE_COLUMNS),
            load_value_pools(spark, awkward_dir),
        ).rows()
    )
    assert (
        "ShuffleQueryStage" not in plan and "Python" not in plan and "Arrow" not in plan
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_graph_operators_match_brute_force_search(spark):
    rng = random.Random(3)
    parents = {
        f"{group}/{n}": {
            i: f"{group}/{rng.randrange(12)}" for i in range(rng.choice([0, 1, 1, 2]))
        }
        for group in range(25)
        for n in range(12)
    }
    pairs = [
        (node, parent)
        for node, node_parents in parents.items()
        for parent in node_parents.values() or [None]
    ]
    graph_df = create_small_df(spark, pairs, "child string, parent string")
    edges_df = graph_df.dropna()
    assert_rows_equal(
        graphs.compute_topological_levels(graph_df),
        [(node, build_level(parents, node)) for node in parents],
    )
    assert_rows_equal(
        graphs.find_cycle_nodes(edges_df),
        [(node,) for node in parents if node in ancestor_distances(parents, node)],
    )
    expected = [
        (origin, node, d)
        for node in parents
        for origin, d in (ancestor_distances(parents, node) | {node: 0}).items()
    ]
    assert_rows_equal(
        graphs.find_descendants(edges_df, graph_df.selectExpr("child AS origin")),
        expected,
    )


def test_long_chains_and_cycles_converge_in_few_iterations(spark, monkeypatch):
    pin_calls, pin_table = [], graphs.pin_table
    monkeypatch.setattr(
        graphs,
        "pin_table",
        lambda df, **kwargs: pin_calls.append(1) or pin_table(df, **kwargs),
    )
    chain_df = spark.range(2000).selectExpr(
        "id AS child", "nullif(id - 1, -1) AS parent"
    )
    assert_rows_equal(
        graphs.compute_topological_levels(chain_df), [(n, n) for n in range(2000)]
    )
    assert_rows_equal(
        graphs.find_descendants(chain_df.dropna(), spark.range(1).toDF("origin")),
        [(0, n, n) for n in range(2000)],
    )
    assert_rows_equal(
        graphs.find_cycle_nodes(chain_df.fillna(999)), [(n,) for n in range(1000)]
    )
    assert len(pin_calls) < 80

    pin_calls.clear()
    two_parent_df = spark.range(300).selectExpr(
        "id AS child", "explode(array(id - 1, id - 2)) AS parent"
    )
    assert_rows_equal(
        graphs.compute_topological_levels(two_parent_df.replace([-1, -2], None)),
        [(n, n) for n in range(300)],
    )
    assert len(pin_calls) < 30


def test_traversal_state_stays_linear_with_high_degree_node(spark, monkeypatch):
    row_counts, pin_table = [], graphs.pin_table
    monkeypatch.setattr(
        graphs,
        "pin_table",
        lambda df, **kwargs: row_counts.append(df.count()) or pin_table(df, **kwargs),
    )
    edges_df = spark.range(1, 1001).selectExpr(
        "stack(2, 0L, -id, id, 0L) AS (child, parent)"
    )
    assert rows_of(
        graphs.find_descendants(edges_df, spark.range(7, 8).toDF("origin"))
    ) == [(7, 7, 0)]
    assert (
        graphs.find_reachable_nodes(
            edges_df, spark.range(-1000, 0).toDF("node")
        ).count()
        == 2001
    )
    assert max(row_counts) <= 3001
