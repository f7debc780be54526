"""Prepare specs for generation: validate them, bind their lookups to pools and analyse their expressions."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import DEFAULT_SEED, Seed
from tablewright.operators.generation.cells import pack_rules
from tablewright.operators.generation.formulas import (
    Formulas,
    resolve_expression_inputs,
)
from tablewright.operators.generation.lifelike import expand_realistic_types
from tablewright.operators.generation.pools import Pools
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.operators.specs.parsing import parse_column_rules, normalize_specs

_MAX_CELL_BYTES = 1 << 30

# Report each rule's own `problem`, plus the conditions that would fail the whole job during generation.
_RULE_ERRORS = f"""array_compact(transform(rules, rule -> concat(
    'column ', coalesce(rule.column_name, string(rule.ordinal)), ': ',
    CASE WHEN rule.problem IS NOT NULL THEN rule.problem
        WHEN rule.generator = 'sequence' AND num_rows > 0
            AND try_add(rule.first, try_multiply(rule.step, num_rows - 1)) IS NULL
            THEN 'the sequence leaves the range of 64-bit integers'
        WHEN rule.width > {_MAX_CELL_BYTES} AND num_rows > 0 THEN 'a single value could exceed a gigabyte' END)))"""

_ERROR_CODE = """CASE
    WHEN error_code IS NOT NULL THEN error_code
    WHEN forall(rules, rule -> rule.hidden) THEN 'no_columns'
    WHEN array_contains(rules.problem, 'unknown_type') THEN 'unknown_type'
    WHEN size(_faults) > 0 THEN 'generation_failed' END"""

_TOTAL_BYTES = "sum(if(error_code IS NULL, num_rows * row_bytes, 0))"

_ERROR_MESSAGES = {
    "invalid_json": "the file is unreadable or is not valid JSON",
    "not_object": "the spec is not a JSON object",
    "invalid_name": "the name must start with a letter or digit and hold only those, spaces and _ . -",
    "invalid_num_rows": "num_rows must be a whole number that is not negative",
    "unsupported_format": "file_format must be csv, json or parquet",
    "invalid_line_ending": "line_ending must be unix or windows",
    "invalid_columns": "columns must be an array",
    "no_columns": "the spec has no columns",
}


@dataclass(frozen=True)
class Blueprints:
    """A set of specs with everything needed to generate their rows.

    `specs` has one row per spec: its settings, `rules`, `row_bytes` and, if it is rejected, `error_code` and
    `error_detail`. `size_bytes` is the estimated total output size, and `count` is the number of specs.
    `is_tried` indicates that specs whose expressions fail at runtime have already been rejected.
    """

    specs: DataFrame
    pools: Pools | None
    formulas: Formulas
    seed: Seed
    size_bytes: float
    count: int
    is_tried: bool = False

    @classmethod
    def from_files(
        cls,
        files: DataFrame,
        pools: Pools | None = None,
        seed: Seed = DEFAULT_SEED,
        extended: bool = False,
    ) -> "Blueprints":
        """Build blueprints from a DataFrame of `spec_path` and `body`. Other columns pass through to `specs`."""
        return cls.from_rules(parse_and_bind_rules(files, pools, extended), pools, seed)

    @classmethod
    def from_rules(
        cls, rules: DataFrame, pools: Pools | None, seed: Seed
    ) -> "Blueprints":
        """Build blueprints from column rules whose lookups are already bound."""
        specs, metrics = materialize_with_metrics(
            resolve_expression_inputs(_group_rules_by_spec(pack_rules(rules, seed))),
            size=F.expr(_TOTAL_BYTES),
            count=F.count("*"),
            with_sql=F.expr("count_if(error_code IS NULL AND has_sql)"),
        )
        formulas = Formulas({}, {})
        if metrics["with_sql"]:
            specs, formulas = Formulas.of(specs)
            specs = _validate_expressions(specs, formulas)
        return cls(
            specs, pools, formulas, seed, metrics["size"] or 0.0, metrics["count"]
        )

    @property
    def usable(self) -> DataFrame:
        return self.specs.where("error_code IS NULL")

    def with_specs(self, specs: DataFrame) -> "Blueprints":
        """Return a copy with the given `specs`, which may be a subset of the current ones or have extra columns."""
        return replace(self, specs=specs)

    def where(self, condition: Column | str) -> "Blueprints":
        return self.with_specs(self.specs.where(condition))

    def in_bounded_plans(
        self, transform: Callable[["Blueprints"], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to batches of specs to limit the size of its query plan, which has a branch per formula."""
        return self.formulas.in_bounded_plans(
            self.usable,
            lambda specs, formulas: transform(
                replace(self, specs=specs, formulas=formulas)
            ),
        )

    def narrowed_to(self, specs: DataFrame) -> "Blueprints":
        """Like `with_specs`, but materialize the specs and recompute `size_bytes` and `count`."""
        materialized, metrics = materialize_with_metrics(
            specs, size=F.expr(_TOTAL_BYTES), count=F.count("*")
        )
        return replace(
            self,
            specs=materialized,
            size_bytes=metrics["size"] or 0.0,
            count=metrics["count"],
        )


def parse_and_bind_rules(
    files: DataFrame, pools: Pools | None, extended: bool
) -> DataFrame:
    """Parse spec files into column rules and bind their lookups to the pools."""
    specs = normalize_specs(files)
    rules = parse_column_rules(
        expand_realistic_types(specs) if extended else specs, extended
    )
    return pools.bind(rules) if pools else rules


def reject_specs(
    specs: DataFrame, condition: Column, code: str, detail: Column | str
) -> DataFrame:
    """Set `error_code` and `error_detail` on the specs that match `condition`."""
    return specs.withColumns(
        {
            "error_code": F.when(condition, code).otherwise(F.col("error_code")),
            "error_detail": F.when(condition, detail).otherwise(F.col("error_detail")),
        }
    )


def _group_rules_by_spec(packed_rules: DataFrame) -> DataFrame:
    """Aggregate the rules into one row per spec and run spec-level validation."""
    sorted_rules_sql = "array_sort(collect_list(if(rule.ordinal IS NULL, NULL, rule)), (a, b) -> a.ordinal - b.ordinal)"
    specs = packed_rules.groupBy(
        *(name for name in packed_rules.columns if name != "rule")
    ).agg(F.expr(sorted_rules_sql).alias("rules"))
    validated = specs.withColumn("_faults", F.expr(_RULE_ERRORS)).withColumn(
        "error_code", F.expr(_ERROR_CODE)
    )
    message_cases = " ".join(
        f"WHEN '{code}' THEN '{message}'" for code, message in _ERROR_MESSAGES.items()
    )
    return validated.selectExpr(
        "* EXCEPT (_faults)",
        f"CASE error_code {message_cases} ELSE nullif(array_join(_faults, '; '), '') END AS error_detail",
        "aggregate(rules, 0D, (total, rule) -> total + rule.width) AS row_bytes",
        "exists(rules, rule -> rule.sql IS NOT NULL) AS has_sql",
    )


def _validate_expressions(specs: DataFrame, formulas: Formulas) -> DataFrame:
    """Resolve expression data types and reject the specs with an expression that cannot be evaluated."""

    def get_validation_result(rule: Column) -> Column:
        return F.col("_verdicts")[rule["signature"]]

    def resolve_data_type(rule: Column) -> Column:
        return rule.withField(
            "data_type",
            F.coalesce(rule["data_type"], get_validation_result(rule)["stored_type"]),
        )

    def format_error(rule: Column) -> Column:
        return F.concat(
            F.lit("column "),
            rule["column_name"],
            F.lit(": "),
            get_validation_result(rule)["refusal"],
        )

    first_error = F.get(F.array_compact(F.transform("rules", format_error)), 0)
    should_reject = F.col("error_code").isNull() & first_error.isNotNull()
    validated = reject_specs(
        formulas.with_verdicts(specs), should_reject, "generation_failed", first_error
    )
    rules = F.when(F.col("has_sql"), F.transform("rules", resolve_data_type)).otherwise(
        F.col("rules")
    )
    return validated.withColumn("rules", rules).drop("_verdicts")
