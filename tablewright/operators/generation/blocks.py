"""Generate complete datasets for any number of specs in a single query plan.

Specs have different schemas, so their rules are stored as data and their values as strings. Each dataset is split into
blocks of a few megabytes at most. A block is one Spark row that holds an array of cells for each column.
"""

from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import generators
from tablewright.functions.columns import (
    first_match,
    map_rows_sql,
    let,
    let_sql,
    evaluate_once,
    inclusive_range,
)
from tablewright.functions.draws import Draws, Seed
from tablewright.operators.generation.blueprints import Blueprints
from tablewright.operators.generation.formulas import Formulas, unwrap_result
from tablewright.operators.spans import split_into_ranges
from tablewright.session import get_broadcast_threshold, estimate_task_count

MIN_BLOCK_BYTES = 512 << 10
LARGEST_BLOCK_BYTES = 8 << 20


def generate_blocks(blueprints: Blueprints) -> DataFrame:
    """Return one row per block of each valid spec, with the spec, `first_row`, `last_row`, `columns` and `failure`.

    `failure` is null unless an expression raised an error in the block. A spec without rows has one empty block.
    """
    return blueprints.in_bounded_plans(_generate_blocks_single_plan)


def _generate_blocks_single_plan(blueprints: Blueprints) -> DataFrame:
    blocks = reduce(
        DataFrame.unionByName, map(_plan_blocks, _split_by_pool_size(blueprints))
    )
    return blocks.withColumn(
        "drawn", _generate_block_columns(blueprints.seed)
    ).selectExpr(
        "* EXCEPT (portion, entries, drawn)",
        f"inline(array({_with_expressions(blueprints.formulas)}))",
    )


def _split_by_pool_size(blueprints: Blueprints) -> list[Blueprints]:
    """Separate the specs whose pools are too large to broadcast, so that only their blocks need a shuffle join."""
    broadcast_pools = blueprints.pools and blueprints.pools.leading(
        get_broadcast_threshold(blueprints.specs.sparkSession)
    )
    if broadcast_pools is blueprints.pools:
        return [blueprints]
    can_broadcast = F.forall(
        _lookup_rules(),
        lambda rule: rule["high"] < (broadcast_pools.count if broadcast_pools else 0),
    ).eqNullSafe(True)
    return [
        replace(blueprints.where(can_broadcast), pools=broadcast_pools),
        blueprints.where(~can_broadcast),
    ]


def _plan_blocks(blueprints: Blueprints) -> DataFrame:
    num_tasks = estimate_task_count(
        blueprints.specs.sparkSession, blueprints.size_bytes
    )
    blocks = split_into_ranges(
        blueprints.usable,
        ["spec_id"],
        "num_rows",
        _rows_per_block(blueprints),
        num_tasks,
    )
    if blueprints.pools:
        return _with_lookup_entries(blocks, blueprints, num_tasks)
    return blocks.withColumn("entries", F.expr("cast(array() AS array<string>)"))


def drop_hidden_columns(blocks: DataFrame) -> DataFrame:
    """Drop the helper columns that are only used as expression inputs."""
    return blocks.withColumns(
        {
            "columns": F.expr("filter(columns, (cells, i) -> NOT rules[i].hidden)"),
            "rules": F.expr("filter(rules, rule -> NOT rule.hidden)"),
        }
    )


def find_failing_specs(blueprints: Blueprints) -> DataFrame:
    """Return `spec_id` and `failure` for otherwise valid specs in which an expression raises an error on any row.

    Only the expressions that can fail, and the columns they depend on, are generated for this check.
    """

    def collect_required_ordinals(acc: Column, rule: Column) -> Column:
        is_required = blueprints.formulas.may_fail(rule) | F.array_contains(
            acc, rule["ordinal"]
        )
        return F.when(
            is_required,
            F.concat(acc, F.array(rule["ordinal"]), rule["inputs"]["ordinal"]),
        ).otherwise(acc)

    def disable_if_unused(rule: Column) -> Column:
        noop_rule = rule.withField("generator", F.lit("expr")).withField(
            "sql", F.lit(None).cast("string")
        )
        return F.when(F.array_contains("used", rule["ordinal"]), rule).otherwise(
            noop_rule
        )

    reversed_sql_rules = F.expr("reverse(filter(rules, rule -> rule.sql IS NOT NULL))")
    required_ordinals = F.aggregate(
        reversed_sql_rules, F.array().cast("array<int>"), collect_required_ordinals
    )
    specs = (
        blueprints.usable.where("has_sql")
        .withColumn("used", evaluate_once(required_ordinals))
        .where("size(used) > 0")
    )
    pruned_specs = specs.withColumn(
        "rules", F.transform("rules", disable_if_unused)
    ).drop("used")
    blocks = generate_blocks(blueprints.with_specs(pruned_specs))
    return (
        blocks.where("failure IS NOT NULL")
        .groupBy("spec_id")
        .agg(F.min("failure").alias("failure"))
    )


def text_rows(blueprints: Blueprints) -> DataFrame:
    """Return `spec_path`, `row_no` and `cells` for every row of each spec that generates without errors."""
    return explode_blocks(drop_hidden_columns(_generate_valid_blocks(blueprints)))


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into rows of `spec_path`, `row_no` and `cells`."""
    blocks = blocks.withColumn("rows", F.expr(map_rows_sql("columns", "{}")))
    rows = blocks.selectExpr(
        "spec_path", "first_row", "posexplode_outer(rows) AS (place, cells)"
    )
    return rows.dropna(subset="place").selectExpr(
        "spec_path", "first_row + place AS row_no", "cells"
    )


def generate_text_cells(blueprints: Blueprints) -> DataFrame:
    """Like `text_rows`, but return one row per `cell`, along with its column's `lifelike_type`, if any."""
    blocks = drop_hidden_columns(_generate_valid_blocks(blueprints))
    columns = blocks.selectExpr(
        "spec_path", "first_row", "inline(arrays_zip(rules, columns))"
    )
    return columns.selectExpr("*", "posexplode(columns) AS (place, cell)").selectExpr(
        "spec_path",
        "rules.column_name",
        "first_row + place AS row_no",
        "rules.lifelike_type",
        "cell",
    )


def expression_cells(blueprints: Blueprints) -> DataFrame:
    """Return each expression's value before its `null_pct` is applied, along with the cells of the preceding columns."""
    return _drop_failing_multi_block_specs(
        blueprints.where("has_sql")
    ).in_bounded_plans(_generate_expression_cells_single_plan)


def _generate_expression_cells_single_plan(blueprints: Blueprints) -> DataFrame:
    blocks = _generate_blocks_single_plan(blueprints).where("failure IS NULL")
    sql_rules = blocks.selectExpr(
        "spec_path",
        "first_row",
        "columns",
        "explode(filter(rules, rule -> rule.sql IS NOT NULL)) AS rule",
    )
    results_sql = blueprints.formulas.results("rule", "columns[{} - 1]".format)
    rows_sql = f"""transform({results_sql}, (result, i) -> struct(
        first_row + i AS row_no, transform(earlier, cells -> cells[i]) AS inputs, {unwrap_result("result")} AS cell))"""
    cells_sql = let_sql("earlier", "slice(columns, 1, rule.ordinal - 1)", rows_sql)
    return sql_rules.selectExpr(
        "spec_path", "rule.column_name", "rule.sql AS sql_text", f"inline({cells_sql})"
    )


def _generate_valid_blocks(blueprints: Blueprints) -> DataFrame:
    """Generate blocks for the specs that have no failing rows."""
    return generate_blocks(_drop_failing_multi_block_specs(blueprints)).where(
        "failure IS NULL"
    )


def _drop_failing_multi_block_specs(blueprints: Blueprints) -> Blueprints:
    """Drop multi-block specs that have a failing row. Single-block specs do not need this dry run."""
    if blueprints.is_tried or not blueprints.formulas.usable:
        return blueprints
    failing_specs = find_failing_specs(
        blueprints.where(F.col("num_rows") > _rows_per_block(blueprints))
    )
    return blueprints.with_specs(
        blueprints.specs.join(failing_specs, "spec_id", "left_anti")
    )


def _rows_per_block(blueprints: Blueprints) -> Column:
    target_bytes = blueprints.size_bytes / (
        4 * estimate_task_count(blueprints.specs.sparkSession, blueprints.size_bytes)
    )
    block_bytes = min(max(target_bytes, MIN_BLOCK_BYTES), LARGEST_BLOCK_BYTES)
    return F.ceil(F.try_divide(F.lit(block_bytes), "row_bytes"))


def _row_numbers() -> Column:
    return inclusive_range(F.col("first_row"), F.col("last_row"))


def _lookup_rules() -> Column:
    return F.expr("filter(rules, rule -> rule.generator = 'lookup')")


def _unpack_rules(rules: Column) -> Column:
    """Rebuild each rule struct so that its fields are decoded once per block instead of once per cell."""
    return F.transform(rules, lambda rule: rule.dropFields("inputs"))


def _with_lookup_entries(
    blocks: DataFrame, blueprints: Blueprints, num_tasks: int
) -> DataFrame:
    """Add `entries`: the lookup values of a block in column-major order.

    Pools that fit in a broadcast are indexed directly from each block. Otherwise the sampled entry numbers are exploded
    into rows and joined to the pools, with the block's payload kept only on the first row.
    """
    block_keys = ["portion", "first_row", "spec_id"]
    payload = F.struct(*(name for name in blocks.columns if name not in block_keys))

    def sample_entry_numbers(rule: Column) -> Column:
        seed = blueprints.seed
        return F.transform(
            _row_numbers(),
            lambda n: generators.uniform(rule, Draws(seed, rule["stream"], n)),
        )

    entry_numbers = F.flatten(
        F.transform(_unpack_rules(_lookup_rules()), sample_entry_numbers)
    )
    if blueprints.pools.size_bytes <= get_broadcast_threshold(blocks.sparkSession):
        return blueprints.pools.fetch_many(
            blocks.withColumn("entry_nos", evaluate_once(entry_numbers))
        )
    packed_blocks = blocks.select(
        *block_keys, payload.alias("block"), entry_numbers.alias("numbers")
    )
    exploded = packed_blocks.selectExpr(
        *block_keys, "block", "posexplode_outer(numbers) AS (position, entry_no)"
    )
    fetched = blueprints.pools.fetch(
        exploded.withColumn("block", F.expr("if(position > 0, NULL, block)"))
    )
    # Use `collect_list` because `first` would copy the block's rules again for every subsequent value.
    regrouped = (
        fetched.repartition(num_tasks, "portion")
        .groupBy(*block_keys)
        .agg(
            F.expr("collect_list(block)[0] AS block"),
            F.expr("sort_array(collect_list(struct(position, entry))) AS found"),
        )
    )
    return regrouped.selectExpr(*block_keys, "block.*", "found.entry AS entries")


@cache
def _generate_block_columns(seed: Seed) -> Column:
    """Generate all columns of a block. Expression columns hold only a null mask at this stage."""

    def generate_column(rule: Column, row_numbers: Column) -> Column:
        def generate_values(generator: generators.Generator) -> Column:
            return F.transform(
                row_numbers,
                lambda n: generator(rule, Draws(seed, rule["stream"], n)).cast(
                    "string"
                ),
            )

        def apply_null_pct(cell: Column, row_no: Column) -> Column:
            return F.when(
                generators.is_filled(rule, Draws(seed, rule["stream"], row_no)), cell
            )

        def inject_nulls(values: Column) -> Column:
            return F.when(rule["null_pct"] == 0, values).otherwise(
                F.zip_with(values, row_numbers, apply_null_pct)
            )

        num_rows = F.size(row_numbers)
        lookup_index = (
            F.array_position(_lookup_rules()["ordinal"], rule["ordinal"]).cast("int")
            - 1
        )
        cases = {
            name: generate_values(generator)
            for name, generator in generators.GENERATORS.items()
        }
        is_unweighted = (F.array_min(rule["weights"]) == 1) & (
            F.array_max(rule["weights"]) == 1
        )
        cases["choice"] = F.when(
            is_unweighted, generate_values(generators.unweighted_choice)
        ).otherwise(cases["choice"])
        cases["lookup"] = F.slice("entries", lookup_index * num_rows + 1, num_rows)
        cases["expr"] = F.array_repeat(F.lit(""), num_rows)
        return let(
            first_match(
                (rule["generator"] == name, values) for name, values in cases.items()
            ),
            inject_nulls,
        )

    rules = _unpack_rules(F.col("rules"))
    row_numbers = F.transform(_row_numbers(), lambda n: n)
    return let(
        row_numbers,
        lambda numbers: F.transform(rules, lambda rule: generate_column(rule, numbers)),
    )


def _with_expressions(formulas: Formulas) -> str:
    """Build SQL that evaluates the expression columns of `drawn` left to right, so each can reference earlier ones.

    Spark copies the accumulator at every step, so it holds only the expression columns rather than the whole block.
    """
    if not formulas.usable:
        return "struct(drawn AS columns, string(NULL) AS failure)"

    def get_column_sql(ordinal: str) -> str:
        return f"coalesce(done.columns[{ordinal}], block[{ordinal} - 1])"

    masked_results_sql = f"""zip_with(block[rule.ordinal - 1], results,
        (mark, result) -> if(mark IS NULL, NULL, {unwrap_result("result")}))"""
    merge_sql = f"""struct(
        map_concat(done.columns, map(rule.ordinal, {masked_results_sql})) AS columns,
        coalesce(done.failure, if(exists(results, result -> result IS NULL),
            concat('column ', rule.column_name, ': the expression raises an error'), NULL)) AS failure)"""
    aggregate_sql = f"""aggregate(
        filter(rules, rule -> rule.sql IS NOT NULL),
        struct(cast(map() AS map<int, array<string>>) AS columns, string(NULL) AS failure),
        (done, rule) -> {let_sql("results", formulas.results("rule", get_column_sql), merge_sql)},
        done -> struct(transform(rules.ordinal, no -> {get_column_sql("no")}) AS columns, done.failure AS failure))"""
    return let_sql("block", "drawn", aggregate_sql)
