"""Generate a single dataset with a dedicated query plan, using inlined rule literals and natively typed columns.

This is the fast path for large datasets: a range and a projection, with no shuffle as long as the lookup pools can
be broadcast. It produces the same values as `blocks`.
"""

import math
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from tablewright.functions import generators
from tablewright.functions.columns import nested_literal, first_match
from tablewright.functions.draws import Draws, Seed
from tablewright.functions.text import (
    FLOATS,
    INTEGERS,
    TYPE_MISMATCH_MESSAGE,
    TIMESTAMPS,
    from_text,
    quoted,
    storable_type,
    to_text,
)
from tablewright.operators.generation.blueprints import Blueprints
from tablewright.session import get_broadcast_threshold, estimate_task_count

_MIN_PART_BYTES = 1 << 20
_MAX_UNROLLED_LENGTH = 64


@dataclass(frozen=True)
class TypedTable:
    """Generates typed DataFrames from one valid row of `blueprints.specs`."""

    spec: Row
    blueprints: Blueprints

    @classmethod
    def only(cls, blueprints: Blueprints) -> "TypedTable":
        """Build from the only spec in `blueprints`. Raise ValueError unless there is exactly one and it is valid."""
        specs = blueprints.specs.take(2)
        if len(specs) != 1:
            raise ValueError("Expected exactly one spec")
        if specs[0].error_code:
            raise ValueError(
                f"{specs[0].spec_path}: {specs[0].error_code}: {specs[0].error_detail}"
            )
        return cls(specs[0], blueprints)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(rule.column_name)} {rule.data_type}"
            for rule in self.spec.rules
            if not rule.hidden
        )

    def rows(self, first_row: int = 0) -> DataFrame:
        """Generate the dataset's rows, starting at `first_row`."""
        spark = self.blueprints.specs.sparkSession
        size_bytes = max(self.spec.num_rows - first_row, 1) * self.spec.row_bytes
        num_partitions = min(
            estimate_task_count(spark, size_bytes),
            math.ceil(size_bytes / _MIN_PART_BYTES),
        )
        return self.rows_for(
            spark.range(first_row, self.spec.num_rows, 1, num_partitions),
            F.col("id"),
            in_order=True,
        )

    def rows_for(
        self,
        source_df: DataFrame,
        row_no: Column,
        passthrough_cols: tuple[str, ...] = (),
        in_order: bool = False,
    ) -> DataFrame:
        """Generate the row numbered `row_no` for each row of `source_df`, which may be a streaming DataFrame.

        Columns in `passthrough_cols` are copied from `source_df` instead of being generated. With `in_order`, rows
        are re-sorted by row number if a lookup against a large pool caused a shuffle.
        """
        # Temporary column names must not collide with any name an expression could reference.
        prefix = f"_{uuid.uuid4().hex[:8]}_"
        passthrough_rules = [
            rule for rule in self.spec.rules if rule.column_name in passthrough_cols
        ]
        df = source_df.select(
            row_no.cast("bigint").alias(f"{prefix}row"),
            *(
                F.col(quoted(rule.column_name)).alias(f"{prefix}{rule.ordinal}")
                for rule in passthrough_rules
            ),
        )
        rule_schema = self.blueprints.specs.schema["rules"].dataType.elementType
        generated_cols = [
            _Column(rule, rule_schema, self.blueprints.seed, prefix)
            for rule in self.spec.rules
            if rule not in passthrough_rules
        ]

        # Run lookups first so that rows are still narrow if a large pool forces a shuffle.
        shuffled = False
        for column in (
            column for column in generated_cols if column.rule.generator == "lookup"
        ):
            lookup_keys_df = df.withColumn(
                "entry_no", generators.uniform(column, column.draws)
            )
            pool = self.blueprints.pools.between(
                column.rule.first, column.rule.span, column.rule.entry_bytes
            )
            df = (
                pool.fetch(lookup_keys_df)
                .withColumn(column.name, column.with_nulls(F.col("entry")))
                .drop("entry")
            )
            shuffled |= pool.size_bytes > get_broadcast_threshold(
                source_df.sparkSession
            )
        if shuffled and in_order:
            df = df.orderBy(f"{prefix}row")
        sampled_cols = [
            column
            for column in generated_cols
            if column.rule.generator in generators.GENERATORS
        ]
        df = df.withColumns(
            {column.name: column.with_nulls(column.drawn()) for column in sampled_cols}
        )
        df = _cast_to_declared_types(
            df, [column for column in generated_cols if column.rule.generator != "expr"]
        )
        derived_cols = [
            column for column in generated_cols if column.rule.generator == "expr"
        ]
        for column in derived_cols:
            df = self._with_expression(df, column)
        df = _cast_to_declared_types(df, derived_cols)

        visible_rules = [rule for rule in self.spec.rules if not rule.hidden]
        return df.select(
            *(
                F.col(f"{prefix}{rule.ordinal}").alias(rule.column_name)
                for rule in visible_rules
            )
        )

    def _with_expression(self, df: DataFrame, column: "_Column") -> DataFrame:
        """Add a column from its SQL expression, normalized to what its string representation can preserve."""
        input_exprs = (
            f"{column.prefix}{input_col.ordinal} AS {quoted(input_col.name)}"
            for input_col in column.rule.inputs
        )
        evaluated_df = df.selectExpr("*", *input_exprs).select(
            *df.columns, F.expr(column.rule.sql).alias(column.name)
        )
        result_type = evaluated_df.schema[column.name].dataType
        result_expr = (
            to_text(column.name, result_type)
            if isinstance(result_type, (*FLOATS, *TIMESTAMPS))
            else column.name
        )
        value = F.expr(result_expr).cast(
            self.blueprints.formulas.usable[column.rule.signature].value_type
        )
        return evaluated_df.withColumn(column.name, column.with_nulls(value))


class _Column:
    """Wraps a column rule and exposes its fields to the generators as literals."""

    def __init__(self, rule: Row, rule_schema: StructType, seed: Seed, prefix: str):
        self.rule = rule
        self.layout = rule_schema
        self.prefix = prefix
        self.name = f"{prefix}{rule.ordinal}"
        self.draws = Draws(seed, self["stream"], F.col(f"{prefix}row"))

    def __getitem__(self, name: str) -> Column:
        value = self.rule[name]
        data_type = self.layout[name].dataType.simpleString()
        return (
            nested_literal(value, data_type)
            if isinstance(value, list)
            else F.lit(value).cast(data_type)
        )

    def drawn(self) -> Column:
        """Build the value expression, using the shared generator unless a specialized form compiles better."""
        rule, draws = self.rule, self.draws
        if rule.generator == "decimal":
            value = generators.uniform(self, draws).cast("decimal(18, 0)") * F.lit(
                Decimal(1).scaleb(-rule.scale)
            )
        elif (
            rule.generator == "choice" and len(rule.top_tickets) <= _MAX_UNROLLED_LENGTH
        ):
            draw = draws.below(self["span"])
            value = first_match(
                (draw <= upper_bound, choice)
                for upper_bound, choice in zip(rule.top_tickets, rule["values"])
            )
        elif rule.generator == "pattern" and len(rule.pieces) <= _MAX_UNROLLED_LENGTH:
            value = F.concat(
                F.lit(""),
                *(
                    self._filled(token, position)
                    for position, token in enumerate(rule.pieces)
                ),
            )
        else:
            value = generators.GENERATORS[rule.generator](self, draws)
        return value

    def with_nulls(self, value: Column) -> Column:
        return (
            F.when(generators.is_filled(self, self.draws), value)
            if self.rule.null_pct
            else value
        )

    def _filled(self, token: str, position: int) -> Column:
        if token.startswith("#"):
            return generators.random_digits(F.lit(len(token)), position, self.draws)
        return (
            generators.random_uppercase_letter(position, self.draws)
            if token == "?"
            else F.lit(token)
        )


def _cast_to_declared_types(df: DataFrame, columns: list[_Column]) -> DataFrame:
    """Cast columns to their declared types via strings, unless a direct cast is guaranteed to be equivalent."""
    current_schema = df.schema

    def cast_column(name: str, target_type: DataType | None) -> Column:
        if target_type is None:
            raise ValueError("No dataset can hold one of the declared types")
        types = current_schema[name].dataType, target_type
        if types[0] == target_type or any(
            all(isinstance(t, type_family) for t in types)
            for type_family in (INTEGERS, DecimalType)
        ):
            return F.col(name).cast(target_type)
        cast_expr = from_text(to_text(name, types[0]), target_type, "try_cast")
        return F.expr(
            f"if({name} IS NULL, NULL, coalesce({cast_expr}, raise_error('{TYPE_MISMATCH_MESSAGE}')))"
        )

    return df.withColumns(
        {c.name: cast_column(c.name, storable_type(c.rule.data_type)) for c in columns}
    )
