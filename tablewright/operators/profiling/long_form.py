"""Unpivot tables to long form, with one row per cell, so one scan and one shuffle cover all columns.

Values keep their types and therefore their sort order: each data type gets one value column (a slot), and a cell
populates the slot for its type. A missing value (null, NaN or infinity) leaves every slot null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructField

from tablewright.functions.columns import nested_literal
from tablewright.functions.text import (
    NESTED,
    TIMESTAMPS,
    nullify_non_finite,
    quoted,
    to_text,
)


@dataclass(frozen=True)
class LongForm:
    """An unpivoted view of named tables. `column_no` is a zero-based index across the columns of all tables."""

    tables: Mapping[str, DataFrame]

    @cached_property
    def columns(self) -> list[tuple[str, int, StructField]]:
        return [
            (name, ordinal, field)
            for name, df in self.tables.items()
            for ordinal, field in enumerate(df.schema, 1)
        ]

    @cached_property
    def slots(self) -> dict[str, DataType]:
        slot_types = dict.fromkeys(_slot_type(field) for _, _, field in self.columns)
        return {f"slot_{i}": data_type for i, data_type in enumerate(slot_types)}

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    @property
    def is_filled(self) -> str:
        return "(" + " OR ".join(f"{slot} IS NOT NULL" for slot in self.slots) + ")"

    def cells(self) -> DataFrame:
        """Return `column_no` and the slots for each cell. Nested values are reduced to a non-null indicator."""
        unpivoted_dfs = []
        for name, df in self.tables.items():
            table_fields = [
                (column_no, field)
                for column_no, (table_name, _, field) in enumerate(self.columns)
                if table_name == name
            ]
            structs = [
                f"struct({column_no} AS column_no, {self.in_slots(profiled_value_sql(f), f)})"
                for column_no, f in table_fields
            ]
            if structs:
                unpivoted_dfs.append(
                    df.selectExpr(f"inline(array({', '.join(structs)}))")
                )
        return reduce(DataFrame.union, unpivoted_dfs)

    def value_counts(self) -> DataFrame:
        """Return each column's distinct non-missing values with their frequency `n`."""
        return (
            self.cells()
            .where(self.is_filled)
            .groupBy("column_no", *self.slots)
            .agg(F.count("*").alias("n"))
        )

    def column_numbers(self) -> DataFrame:
        """Return one row per column, used to keep columns with no cells in a result."""
        return self.spark.range(0, len(self.columns), 1, 1).selectExpr(
            "int(id) AS column_no"
        )

    def in_slots(self, value_sql: str, field: StructField) -> str:
        """Build the SQL select list that puts `value_sql` in the slot for the field's type and null in the others."""
        return ", ".join(
            f"{value_sql if data_type == _slot_type(field) else f'cast(NULL AS {data_type.simpleString()})'} AS {slot}"
            for slot, data_type in self.slots.items()
        )

    def text(
        self, slot_template: str = "{}", write: Callable[[str, DataType], str] = to_text
    ) -> str:
        """Build the SQL that formats a value as a string. `slot_template` maps a slot name to its SQL reference."""
        string_exprs = [
            write(slot_template.format(slot), data_type)
            for slot, data_type in self.slots.items()
        ]
        return f"coalesce({', '.join(string_exprs)})"

    def described(self) -> Column:
        """Return a struct of `table_name`, `column_name`, `ordinal` and `data_type` for the row's `column_no`."""
        column_metadata = [
            {
                "table_name": table_name,
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": type_name(field.dataType),
            }
            for table_name, ordinal, field in self.columns
        ]
        schema = "array<struct<table_name: string, column_name: string, ordinal: int, data_type: string>>"
        return nested_literal(column_metadata, schema)[F.col("column_no")]


def select_columns_by_type(
    tables: Mapping[str, DataFrame], *types: type
) -> dict[str, DataFrame]:
    return {
        name: df.select(
            *(
                quoted(field.name)
                for field in df.schema
                if isinstance(field.dataType, types)
            )
        )
        for name, df in tables.items()
    }


def profiled_value_sql(field: StructField) -> str:
    """Build the SQL for the value to profile: non-finite values become null, and nested values a non-null indicator."""
    name = quoted(field.name)
    return (
        f"if({name} IS NULL, NULL, true)"
        if isinstance(field.dataType, NESTED)
        else nullify_non_finite(name, field.dataType)
    )


def type_name(data_type: DataType) -> str:
    """Return the type name used in data dictionaries."""
    if isinstance(data_type, TIMESTAMPS):
        return "timestamp"
    return (
        data_type.typeName()
        if isinstance(data_type, NESTED)
        else data_type.simpleString()
    )


def _slot_type(field: StructField) -> DataType:
    return BooleanType() if isinstance(field.dataType, NESTED) else field.dataType
