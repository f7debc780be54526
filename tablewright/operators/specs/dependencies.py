"""Resolve lookup dependencies between specs to determine build order and the downstream impact of edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.paths import parent_folder
from tablewright.operators import graphs
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.lineage import materialize


def with_parents(rules: DataFrame, **parent_fields: Column) -> DataFrame:
    """Add `parent_path` to the lookups that aren't resolved by a value pool.

    The parent is a spec in the same folder with the referenced dataset name and column; ties go to the path that
    sorts first. `parent_fields` are additional columns to fetch from the parent column's rule.
    `rules` is read three times, so materialize it first.
    """
    join_keys = ["_folder", "pool", "pool_column"]
    with_folder = rules.withColumn("_folder", parent_folder("spec_path"))
    candidates = with_folder.groupBy(
        "_folder",
        F.col("dataset_name").alias("pool"),
        F.col("column_name").alias("pool_column"),
    )
    needs_parent = F.col("problem").eqNullSafe("empty_pool")
    parent = F.struct(
        F.col("spec_path").alias("parent_path"),
        *(field.alias(name) for name, field in parent_fields.items())
    )
    parents = candidates.agg(F.min(parent).alias("parent")).select(
        *join_keys, "parent.*"
    )
    matched = join_key_aggregates(
        with_folder.where(needs_parent).drop("parent_path"), parents, join_keys, "left"
    )
    return matched.drop("_folder").unionByName(
        rules.where(~needs_parent), allowMissingColumns=True
    )


def get_parent_lookups(rules: DataFrame) -> DataFrame:
    """Return the lookups that need a parent, plus a row with a null `column_name` for every valid spec."""
    columns = [
        "spec_path",
        "dataset_name",
        "num_rows",
        "ordinal",
        "column_name",
        "problem",
        "pool",
        "pool_column",
    ]
    valid_rules = materialize(rules.where("error_code IS NULL").select(*columns))
    lookups = with_parents(valid_rules).where("problem = 'empty_pool'")
    specs = valid_rules.where("coalesce(ordinal, 1) = 1").select(
        "spec_path", "num_rows"
    )
    return lookups.select(
        "spec_path", "num_rows", "column_name", "parent_path", "pool_column"
    ).unionByName(specs, allowMissingColumns=True)


def compute_build_levels(rules: DataFrame) -> DataFrame:
    """Assign each valid spec a topological `build_level`, so that parents can be built before their children.

    The level is null if the spec or an ancestor is in a cycle or has an unresolved lookup.
    """
    lookups = materialize(
        get_parent_lookups(rules).selectExpr(
            "*", "column_name IS NOT NULL AND parent_path IS NULL AS missing"
        )
    )
    # Model a missing parent as a self-loop, so that the spec and all its descendants get a null level.
    levels = graphs.compute_topological_levels(
        lookups.selectExpr(
            "spec_path AS child", "if(missing, spec_path, parent_path) AS parent"
        )
    )
    blocked = levels.where("level IS NULL").selectExpr("node AS child")
    cycle_nodes = graphs.find_cycle_nodes(
        _dependency_edges(lookups).join(blocked, "child", "left_semi")
    )
    counts = lookups.groupBy("spec_path").agg(
        F.expr("size(collect_set(parent_path)) AS parent_count"),
        F.expr("int(count_if(missing)) AS missing_count"),
    )
    return (
        counts.join(
            cycle_nodes.selectExpr("node AS spec_path", "true AS in_cycle"),
            "spec_path",
            "left",
        )
        .fillna({"in_cycle": False})
        .join(levels.toDF("spec_path", "build_level"), "spec_path")
    )


def find_impacted_specs(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Pair each edited spec with the specs that must be rebuilt: itself and all its downstream dependents."""
    lookups = get_parent_lookups(rules)
    specs = lookups.where("column_name IS NULL")
    edited = specs.join(edits.select("spec_path").distinct(), "spec_path", "left_semi")
    affected = graphs.find_descendants(
        _dependency_edges(lookups), edited.selectExpr("spec_path AS origin")
    )
    return affected.join(
        specs.selectExpr("spec_path AS node", "num_rows"), "node"
    ).selectExpr(
        "origin AS edited_path",
        "node AS affected_path",
        "distance",
        "num_rows AS rows_to_rebuild",
    )


def _dependency_edges(lookups: DataFrame) -> DataFrame:
    return lookups.where("parent_path IS NOT NULL").selectExpr(
        "spec_path AS child", "parent_path AS parent"
    )
