"""Bind lookups to parent datasets in the same folder to guarantee referential integrity."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.draws import Seed
from tablewright.operators import graphs
from tablewright.operators.generation.blocks import (
    generate_blocks,
    find_failing_specs,
    drop_hidden_columns,
)
from tablewright.operators.generation.blueprints import Blueprints, reject_specs
from tablewright.operators.generation.cells import generate_cells
from tablewright.operators.generation.pools import Pools
from tablewright.operators.joins import with_join_hint
from tablewright.operators.lineage import (
    materialize,
    materialize_with_metrics,
    pin_table,
)
from tablewright.operators.specs.dependencies import with_parents

_IS_PENDING_LOOKUP = "problem <=> 'empty_pool' AND parent_path IS NOT NULL"
_PENDING_LOOKUP_COUNT = f"count_if({_IS_PENDING_LOOKUP})"

_PATH_BYTES = 128


def related_blueprints(rules: DataFrame, pools: Pools | None, seed: Seed) -> Blueprints:
    """Build blueprints in which lookups without a matching pool sample from their parent dataset.

    A spec is rejected as `parent_failed` if it is in a dependency cycle or an ancestor cannot be built.
    """
    rules, metrics = materialize_with_metrics(
        _bind_sequences(materialize(rules)), waiting=F.expr(_PENDING_LOOKUP_COUNT)
    )
    if metrics["waiting"]:
        rules, pools = _bind_pending_lookups(rules, metrics["waiting"], pools, seed)
    return _propagate_parent_failures(Blueprints.from_rules(rules, pools, seed))


def generate_foreign_key_cells(blueprints: Blueprints) -> DataFrame:
    """Generate the cells of all foreign key lookups in the valid specs."""
    lookups = blueprints.usable.withColumn(
        "rule", F.expr("explode(filter(rules, r -> r.parent_path IS NOT NULL))")
    )
    cells = generate_cells(
        lookups, blueprints.seed, ["sequence_member"], blueprints.pools
    )
    return cells.select(
        "spec_path", "rule.column_name", "row_no", "rule.parent_path", "cell"
    )


def _bind_sequences(rules: DataFrame) -> DataFrame:
    """Resolve each lookup's parent. A sequence without nulls is sampled arithmetically, regardless of its length."""
    is_non_null_sequence = (
        "column_type = 'sequence' AND problem IS NULL AND null_pct = 0 AND num_rows > 0"
    )
    key_range = F.expr(
        f"if({is_non_null_sequence}, struct(low, low + num_rows - 1 AS high, step, data_type), NULL)"
    )
    updates = {
        name: f"coalesce(parent_keys.{name}, {name})"
        for name in ("low", "high", "step", "data_type")
    }
    updates["column_type"] = "if(parent_keys IS NULL, column_type, 'sequence_member')"
    updates["problem"] = "if(parent_keys IS NULL, problem, NULL)"
    updates["entries_digest"] = (
        "if(parent_keys IS NULL, entries_digest, xxhash64(parent_keys))"
    )
    updates["pool"] = "coalesce(parent_path, pool)"
    bound = with_parents(rules, parent_keys=key_range).withColumns(
        {name: F.expr(sql) for name, sql in updates.items()}
    )
    return bound.drop("parent_keys")


def _bind_pending_lookups(
    rules: DataFrame, pending_count: int, pools: Pools | None, seed: Seed
) -> tuple[DataFrame, Pools]:
    """Bind pending lookups until no more can be resolved. Each pass reads only the lookups and their parents' rules."""
    lookups = rules.where(_IS_PENDING_LOOKUP)
    other_rules = rules.where(f"NOT ({_IS_PENDING_LOOKUP})")
    parents = with_join_hint(
        lookups.selectExpr("parent_path AS spec_path").distinct(),
        pending_count * _PATH_BYTES,
    )
    active_rules = materialize(
        lookups.unionByName(other_rules.join(parents, "spec_path", "left_semi")).hint(
            "rebalance"
        )
    )
    while True:
        active_rules, pools = _bind_ready_parents(active_rules, pools, seed)
        active_rules, metrics = pin_table(
            active_rules, waiting=F.expr(_PENDING_LOOKUP_COUNT)
        )
        if metrics["waiting"] in (0, pending_count):
            return (
                active_rules.unionByName(
                    other_rules.join(parents, "spec_path", "left_anti")
                ),
                pools,
            )
        pending_count = metrics["waiting"]


def _bind_ready_parents(
    rules: DataFrame, pools: Pools | None, seed: Seed
) -> tuple[DataFrame, Pools]:
    """Generate the referenced parent columns that have no pending dependencies, and bind their values as pools."""
    parent_rules = materialize(_select_ready_parent_columns(rules))
    blocks = drop_hidden_columns(
        generate_blocks(Blueprints.from_rules(parent_rules, pools, seed))
    )
    values = blocks.selectExpr(
        "spec_path", "inline(arrays_zip(rules, columns))"
    ).selectExpr(
        "spec_path AS pool_name",
        "rules.column_name",
        "rules.data_type AS entry_type",
        "explode(columns) AS entry",
    )
    parent_pools = Pools.of(values, first_no=pools.count if pools else 0)
    attempted = (
        parent_rules.where("NOT hidden")
        .selectExpr(
            "spec_path AS parent_path", "column_name AS pool_column", "true AS tried"
        )
        .distinct()
    )
    lookups = parent_pools.bind(rules.where(_IS_PENDING_LOOKUP)).join(
        attempted, ["parent_path", "pool_column"], "left"
    )
    updated = lookups.withColumn(
        "problem", F.expr("if(tried AND problem IS NOT NULL, 'empty_parent', problem)")
    )
    rules = rules.where(f"NOT ({_IS_PENDING_LOOKUP})").unionByName(
        updated.drop("tried")
    )
    return rules, pools.followed_by(parent_pools) if pools else parent_pools


def _select_ready_parent_columns(rules: DataFrame) -> DataFrame:
    """Prune parents to the referenced columns that are ready. Inputs are hidden; the rest become empty placeholders."""
    referenced = rules.where(_IS_PENDING_LOOKUP).selectExpr(
        "parent_path AS spec_path", "pool_column AS column_name"
    )
    spec_window = Window.partitionBy("spec_id")
    first_unresolved = F.min(F.expr("if(problem IS NULL, NULL, ordinal)")).over(
        spec_window
    )
    last_input = F.max(
        F.expr("CASE WHEN NOT hidden THEN if(sql IS NULL, 0, ordinal) END")
    ).over(spec_window)
    flagged = (
        rules.join(
            referenced.distinct().withColumn("wanted", F.lit(True)),
            ["spec_path", "column_name"],
            "left",
        )
        .withColumn(
            "too_late",
            (
                F.col("sql").isNotNull() & (F.col("ordinal") > first_unresolved)
            ).eqNullSafe(True),
        )
        .withColumn(
            "hidden", F.expr("wanted IS NULL OR problem IS NOT NULL OR too_late")
        )
        .withColumn("last_input", last_input)
        .where("last_input IS NOT NULL")
    )
    placeholder = {
        "column_type": "'pattern'",
        "format": "''",
        "data_type": "'string'",
        "sql": "NULL",
        "problem": "NULL",
    }
    updates = {
        name: F.expr(f"if(hidden AND ordinal > last_input, {sql}, {name})")
        for name, sql in placeholder.items()
    }
    return flagged.withColumns(updates).drop("wanted", "too_late", "last_input")


def _propagate_parent_failures(blueprints: Blueprints) -> Blueprints:
    specs = blueprints.specs
    if blueprints.formulas.usable:
        checked = specs.join(find_failing_specs(blueprints), "spec_id", "left")
        specs = materialize(
            reject_specs(
                checked,
                F.col("failure").isNotNull(),
                "generation_failed",
                F.col("failure"),
            ).drop("failure")
        )
    # A rejected spec gets a self-loop, so neither it nor its descendants are assigned a topological level.
    parents = (
        "if(error_code IS NULL, array_compact(rules.parent_path), array(spec_path))"
    )
    levels = graphs.compute_topological_levels(
        specs.selectExpr("spec_path AS child", f"explode_outer({parents}) AS parent")
    )
    with_levels = specs.join(
        with_join_hint(
            levels.toDF("spec_path", "level"), blueprints.count * graphs.NODE_BYTES
        ),
        "spec_path",
    )
    has_pending_lookup = "exists(rules, rule -> rule.problem <=> 'empty_pool' AND rule.parent_path IS NOT NULL)"
    is_blocked = F.expr(
        f"(error_code IS NULL AND level IS NULL) OR {has_pending_lookup}"
    )
    detail = "the spec is in a cycle, or depends on one that cannot be built"
    return replace(
        blueprints,
        specs=materialize(
            reject_specs(with_levels, is_blocked, "parent_failed", detail).drop("level")
        ),
        is_tried=True,
    )
