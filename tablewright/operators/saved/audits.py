"""Validate saved files against the specs that generated them.

Spec metadata is joined to each file before the file is split, so that cells are only shuffled after
aggregation. Throughout this module, `valid_rules` holds the column rules of the specs that passed validation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import decimal_units, epoch_days, epoch_seconds
from tablewright.operators.generation.pools import POOL_KEYS, get_pool_entries
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.lineage import materialize
from tablewright.operators.saved.records import column_names, split_cells, split_records

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# The cell's value in units of 10^-scale, or null if it isn't in plain decimal notation or exceeds the scale.
_UNSCALED_VALUE = rf"""if(
    cell RLIKE r'\A-?\d++(\.\d++)?\z' AND length(trim(TRAILING '0' FROM split_part(cell, '.', 2))) <= rule.scale,
    {decimal_units("cell", "rule.scale")}, NULL)"""

_MATCHES_RULE = f"""CASE
    WHEN rule.column_type = 'sequence' THEN {_UNSCALED_VALUE} = rule.low + cast(rule.step AS decimal(19, 0)) * row_no
    WHEN rule.column_type IN ('int', 'decimal') THEN {_UNSCALED_VALUE} BETWEEN rule.low AND rule.high
    WHEN rule.column_type = 'date' THEN {epoch_days("cell")} BETWEEN rule.low AND rule.high
    WHEN rule.column_type = 'timestamp' THEN {epoch_seconds("cell")} BETWEEN rule.low AND rule.high
    WHEN rule.column_type = 'choice' THEN array_contains(rule.allowed, cell)
    WHEN rule.column_type = 'uuid' THEN cell RLIKE r'{_UUID}'
    WHEN rule.column_type = 'words' THEN size(split(cell, ' ')) BETWEEN rule.low AND rule.high
        AND size(array_except(split(cell, ' '), rule.allowed)) = 0
    WHEN rule.column_type = 'pattern' THEN length(cell) = length(rule.format) AND forall(
        zip_with(split(cell, ''), rule.allowed, (found, symbol) -> CASE symbol
            WHEN '#' THEN found >= '0' AND found <= '9' WHEN '?' THEN found >= 'A' AND found <= 'Z'
            ELSE found = symbol END),
        fits -> fits)
    ELSE true END"""

_ALLOWED_CHOICES = "array_distinct(filter(values, (value, i) -> weights[i] > 0))"


def audit_files(files: DataFrame, valid_rules: DataFrame) -> DataFrame:
    """Check each file's row count, columns and line ending against its spec, and report the result in `verdict`."""
    specs = valid_rules.groupBy(
        "spec_path", "num_rows", F.col("line_ending").alias("wanted_ending")
    ).agg(F.sort_array(F.collect_list("column_name")).alias("wanted_columns"))
    line_ending = r"""CASE WHEN contains(body, '\n')
        THEN if(endswith(substring_index(body, '\n', 1), '\r'), 'windows', 'unix') END AS line_ending"""
    file_stats = split_records(
        files.selectExpr("output_path", "spec_path", "body", line_ending)
    ).selectExpr(
        "output_path",
        "spec_path",
        "line_ending",
        "bigint(array_size(records)) AS row_count",
        f"if(is_csv OR size(records) > 0, sort_array({column_names()}), NULL) AS columns",
    )
    return file_stats.join(specs, "spec_path", "left").selectExpr(
        "output_path",
        "row_count",
        "num_rows AS rows_requested",
        "line_ending",
        """CASE WHEN row_count IS NULL THEN 'unreadable'
            WHEN num_rows IS NULL THEN 'no_spec'
            WHEN row_count != num_rows THEN 'wrong_row_count'
            WHEN columns != wanted_columns THEN 'wrong_columns'
            WHEN line_ending != wanted_ending THEN 'wrong_line_ending'
            ELSE 'ok' END AS verdict""",
    )


def validate_cells(
    files: DataFrame, valid_rules: DataFrame, value_pools: DataFrame
) -> DataFrame:
    """Validate each cell against its column's rule. Expression columns are skipped.

    Each invalid cell gets its own row, with `row_no`, `cell` and an `offence` of `bad_null` or `bad_value`.
    Valid cells are aggregated into counts per file and column.
    """
    allowed = f"CASE column_type WHEN 'choice' THEN {_ALLOWED_CHOICES} WHEN 'words' THEN values ELSE split(format, '') END"
    rule_fields = [
        "column_type",
        "null_pct",
        "low",
        "high",
        "step",
        "scale",
        "format",
        *POOL_KEYS,
        f"{allowed} AS allowed",
    ]
    cells = _cells_with_rules(
        files, valid_rules.where("column_type != 'expr'"), rule_fields
    ).selectExpr(
        "output_path",
        "column_name",
        "row_no",
        "cell",
        "rule.column_type",
        # Salt the join key of cells that need no pool lookup to avoid skew. Salted keys never match a pool entry.
        """if(rule.pool IS NULL OR cell IS NULL, array(string(hash(output_path, row_no))),
            array(rule.pool, rule.pool_column, cell)) AS listing""",
        f"""CASE WHEN cell IS NULL THEN if(rule.null_pct = 0, 'bad_null', NULL)
            WHEN ({_MATCHES_RULE}) IS NOT TRUE THEN 'bad_value' END AS offence""",
    )
    pool_entries = get_pool_entries(value_pools).selectExpr(
        "array(pool, pool_column, entry) AS listing", "true AS listed"
    )
    violation = F.expr(
        "if(column_type = 'lookup' AND cell IS NOT NULL AND listed IS NULL, 'bad_value', offence)"
    )
    validated = join_key_aggregates(
        cells, pool_entries.distinct(), "listing", "left"
    ).withColumn("offence", violation)
    violation_details = [
        F.expr(f"if(offence IS NULL, NULL, {name}) AS {name}")
        for name in ("row_no", "cell")
    ]
    return validated.groupBy(
        "output_path", "column_name", "column_type", "offence", *violation_details
    ).agg(F.count("*").alias("cells"), F.expr("count_if(cell IS NULL) AS nulls"))


def summarize_violations(validation_results: DataFrame) -> DataFrame:
    """Aggregate the output of `validate_cells` into one row per file and column."""
    return validation_results.groupBy("output_path", "column_name", "column_type").agg(
        F.sum("cells").alias("cells"),
        F.sum("nulls").alias("nulls"),
        F.expr("count_if(offence = 'bad_null') AS bad_nulls"),
        F.expr("count_if(offence = 'bad_value') AS bad_values"),
        F.min("row_no").alias("first_bad_row"),
    )


def compute_choice_chi_square(files: DataFrame, valid_rules: DataFrame) -> DataFrame:
    """Compute the chi-square goodness of fit between each choice column's saved values and its weights."""
    keys = ["spec_path", "column_name"]
    choices = materialize(
        valid_rules.where("column_type = 'choice'").select(*keys, "values", "weights")
    )
    cells = _cells_with_rules(files, choices, [f"{_ALLOWED_CHOICES} AS allowed"]).where(
        "cell IS NOT NULL"
    )
    observed = cells.selectExpr(
        *keys,
        "if(array_contains(rule.allowed, cell), cell, NULL) AS value",
        "1 AS seen",
    )
    value_weights = choices.selectExpr(
        *keys, "inline(arrays_zip(values, weights)) AS (value, weight)"
    ).where("weight > 0")
    by_value = (
        observed.unionByName(value_weights, allowMissingColumns=True)
        .groupBy(*keys, "value")
        .agg(F.count("seen").alias("seen"), F.sum("weight").alias("weight"))
    )
    by_column = by_value.groupBy(*keys).agg(
        F.expr("sum(if(value IS NULL, 0, seen)) AS n"),
        F.expr("sum(if(value IS NULL, seen, 0)) AS unexpected"),
        F.sum("weight").alias("total"),
        F.expr(
            "sort_array(collect_list(if(value IS NULL, NULL, struct(seen, weight)))) AS tallies"
        ),
    )
    expected = "(n * (tally.weight / total))"
    chi_square = f"aggregate(tallies, 0D, (sum, tally) -> sum + pow(tally.seen - {expected}, 2) / {expected})"
    return by_column.where("n + unexpected > 0").selectExpr(
        *keys,
        "n",
        "unexpected",
        f"if(n > 0, {chi_square}, NULL) AS chi_square",
        "size(tallies) - 1 AS degrees_of_freedom",
    )


def count_orphan_keys(files: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count, per file and lookup column, the foreign key values missing from the parent's files in the same run.

    `lookups` has `spec_path`, `column_name`, `parent_path` and `pool_column`.
    """
    key_columns = lookups.selectExpr(
        """stack(2, spec_path, column_name, struct(parent_path, pool_column), parent_path, pool_column, NULL)
            AS (spec_path, column_name, parent)"""
    )
    column_roles = key_columns.groupBy("spec_path", "column_name").agg(
        F.max("parent").alias("parent"), F.expr("bool_or(parent IS NULL) AS is_parent")
    )
    cells = _cells_with_rules(files, column_roles, ["parent", "is_parent"], "run_id")
    value_counts = materialize(
        cells.groupBy(
            "output_path", "run_id", "spec_path", "column_name", "rule", "cell"
        ).count()
    )

    join_keys = ["run_id", "parent_path", "pool_column"]
    parent_values = (
        value_counts.where("rule.is_parent AND cell IS NOT NULL")
        .selectExpr(
            "run_id",
            "spec_path AS parent_path",
            "column_name AS pool_column",
            "cell",
            "true AS known",
        )
        .distinct()
    )
    child_values = value_counts.where("rule.parent IS NOT NULL").select(
        "*", "rule.parent.*"
    )
    is_orphan = "cell IS NOT NULL AND known IS NULL"
    child_counts = (
        join_key_aggregates(child_values, parent_values, [*join_keys, "cell"], "left")
        .groupBy("output_path", "column_name", *join_keys)
        .agg(
            F.expr("sum(if(cell IS NULL, 0, count)) AS child_cells"),
            F.expr(f"sum(if({is_orphan}, count, 0)) AS orphan_cells"),
            F.expr(f"count_if({is_orphan}) AS orphan_values"),
        )
    )
    parent_counts = parent_values.groupBy(*join_keys).agg(
        F.count("*").alias("parent_values")
    )
    return join_key_aggregates(
        child_counts, parent_counts, join_keys, "left"
    ).selectExpr(
        "output_path",
        "column_name",
        "parent_path",
        "coalesce(parent_values, 0) AS parent_values",
        "child_cells",
        "orphan_cells",
        "orphan_values",
    )


def _cells_with_rules(
    files: DataFrame, column_rules: DataFrame, rule_fields: list[str], *passthrough: str
) -> DataFrame:
    """Return the cells of the columns in `column_rules`, with the `rule_fields` SQL expressions in a `rule` struct."""
    rules = F.expr(
        f"collect_list(struct(column_name, {', '.join(rule_fields)})) AS rules"
    )
    specs = (
        column_rules.groupBy("spec_path")
        .agg(rules)
        .withColumn("ruled", F.col("rules.column_name"))
    )
    matched = join_key_aggregates(
        files.select("output_path", "spec_path", "body", *passthrough),
        specs,
        "spec_path",
    )
    cells = split_cells(
        split_records(matched), "spec_path", "rules", "ruled", *passthrough
    )
    return cells.where("array_contains(ruled, column_name)").selectExpr(
        "* EXCEPT (rules, ruled)",
        "get(rules, int(array_position(ruled, column_name)) - 1) AS rule",
    )
