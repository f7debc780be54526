"""Generate the cells of individual columns for any number of specs in a single query plan."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import generators
from tablewright.functions.columns import first_match
from tablewright.functions.draws import Draws, Seed
from tablewright.operators.generation.pools import Pools
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.operators.spans import expand_rows, split_into_ranges
from tablewright.operators.specs.parsing import RULE_FIELDS
from tablewright.session import estimate_task_count

# For ranges up to this size, the modulo bias of a single hash is negligible.
_NARROW_SPAN = 1 << 40

# The powers of two below a choice's value count, in descending order.
_BINARY_SEARCH_STEPS = "transform(sequence(length(bin(greatest(size(weights) - 1, 0))) - 1, 0), bit -> shiftleft(1, bit))"

_RANGE_BYTES = 128 << 10
_SHORT_FIELDS = (
    "column_name",
    "column_type",
    "parent_path",
    "generator",
    "null_pct",
    "first",
    "span",
    "stream",
)

# Derived fields used by the generators. A uniform generator samples one of `span` integers starting at `first`.
# A choice samples an integer below `span`, and `top_tickets` holds each value's inclusive upper bound.
_GENERATOR_FIELDS = {
    "generator": f"""CASE
        WHEN column_type NOT IN ('int', 'decimal') THEN column_type
        WHEN (try_subtract(high, low) < 1e35) IS NOT TRUE THEN 'huge_number'
        WHEN high - low >= {_NARROW_SPAN} OR greatest(abs(low), abs(high)) >= 1e17 OR scale > 18 THEN 'wide_number'
        WHEN scale = 0 THEN 'int'
        ELSE column_type END""",
    "first": "try_cast(low AS bigint)",
    "span": """if(column_type = 'choice', aggregate(weights, 0L, (total, weight) -> try_add(total, weight)),
        try_add(try_cast(try_subtract(high, low) AS bigint), 1))""",
    "strides": _BINARY_SEARCH_STEPS,
    # Compute prefix sums: for every stride, add to each partial sum the one that is `stride` positions earlier.
    "top_tickets": f"""if(array_min(weights) = 1 AND array_max(weights) = 1, sequence(0L, size(weights) - 1L),
        aggregate({_BINARY_SEARCH_STEPS}, weights,
            (sums, stride) -> transform(sums, (sum, i) -> if(i < stride, sum, try_add(sum, sums[i - stride]))),
            sums -> transform(sums, sum -> sum - 1)))""",
    "unit": "try_cast(pow(10, scale) AS bigint)",
    "width": """12 + CASE column_type
        WHEN 'uuid' THEN 36D
        WHEN 'lookup' THEN entry_bytes
        WHEN 'pattern' THEN octet_length(format)
        WHEN 'expr' THEN octet_length(sql)
        WHEN 'choice' THEN array_max(transform(values, value -> octet_length(value)))
        WHEN 'words' THEN array_max(transform(values, value -> octet_length(value))) * double(high)
        ELSE 4 END""",
}


def pack_rules(rules: DataFrame, seed: Seed) -> DataFrame:
    """Pack each rule into a `rule` struct, along with all fields that can be precomputed before generation.

    These include `width`, the estimated size of one cell in bytes, which is used to partition the work.
    """
    stream = seed.stream(
        F.coalesce("draw_key", "dataset_name"), F.col("column_name")
    ).alias("stream")
    pattern_tokens = F.regexp_extract_all(
        "format", F.lit(generators.pattern_token_regex(seed)), 0
    ).alias("pieces")
    derived_fields = [
        F.expr(sql).alias(name) for name, sql in _GENERATOR_FIELDS.items()
    ]
    return rules.withColumn(
        "rule", F.struct(*RULE_FIELDS, *derived_fields, pattern_tokens, stream)
    ).drop(*RULE_FIELDS)


def expand_cell_positions(packed_rules: DataFrame) -> DataFrame:
    """Expand packed rules into one row per cell, with `spec_path`, `rule` and `row_no`."""
    columns, size_bytes = _measure_rules(packed_rules)
    return expand_rows(
        columns, ["spec_path", "rule.ordinal"], "num_rows", "row_no", size_bytes
    )


def cell_draws(seed: Seed) -> Draws:
    """Return the random draws for each row of `expand_cell_positions`."""
    return Draws(seed, F.col("rule.stream"), F.col("row_no"))


def generate_cells(
    packed_rules: DataFrame,
    seed: Seed,
    generator_names: Iterable[str],
    pools: Pools | None = None,
) -> DataFrame:
    """Like `expand_cell_positions`, but add the generated string before (`full_cell`) and after (`cell`) null injection.

    Nulls are injected according to `null_pct`. `generator_names` lists the generators that can occur, which keeps the
    query plan small. Lookups require `pools`. Values are generated one row range at a time, and the rule's array fields
    are dropped before exploding so that they are not copied for every cell.
    """
    rule, draws = F.col("rule"), cell_draws(seed)

    def generate_value(row_no: Column) -> Column:
        row_draws = Draws(seed, rule["stream"], row_no)
        cases = [
            (
                rule["generator"] == name,
                generators.GENERATORS[name](rule, row_draws).cast("string"),
            )
            for name in generator_names
        ]
        return first_match(cases) if cases else F.lit(None).cast("string")

    columns, size_bytes = _measure_rules(packed_rules.where("num_rows > 0"))
    rows_per_range = F.ceil(_RANGE_BYTES / rule["width"])
    num_tasks = estimate_task_count(packed_rules.sparkSession, size_bytes)
    ranges = split_into_ranges(
        columns, ["spec_path", "rule.ordinal"], "num_rows", rows_per_range, num_tasks
    )
    values = F.transform(F.sequence("first_row", "last_row"), generate_value).alias(
        "drawn"
    )
    cells = (
        ranges.select(
            "spec_path",
            "first_row",
            values,
            *(rule[name].alias(name) for name in _SHORT_FIELDS),
        )
        .selectExpr("*", "posexplode_outer(drawn) AS (place, full_cell)")
        .select(
            "spec_path",
            F.struct(*_SHORT_FIELDS).alias("rule"),
            F.expr("first_row + place AS row_no"),
            "full_cell",
        )
    )
    if pools:
        # Salt non-lookup cells with join keys that never match, to avoid skew. Null keys would all land in one task.
        entry_no = F.when(
            rule["generator"] == "lookup", generators.uniform(rule, draws)
        )
        cells = pools.fetch(
            cells.withColumn("entry_no", entry_no.otherwise(-1 - draws.below(1 << 30)))
        )
        cells = cells.withColumn("full_cell", F.coalesce("entry", "full_cell")).drop(
            "entry"
        )
    return cells.withColumn(
        "cell", F.when(generators.is_filled(rule, draws), F.col("full_cell"))
    )


def _measure_rules(packed_rules: DataFrame) -> tuple[DataFrame, float]:
    total_bytes = F.expr("sum(num_rows * rule.width)")
    columns, metrics = materialize_with_metrics(
        packed_rules.select("spec_path", "num_rows", "rule"), size=total_bytes
    )
    return columns, metrics["size"] or 0
