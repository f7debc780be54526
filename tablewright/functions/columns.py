"""Small general-purpose column helpers."""

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Predicate pushdown normally inlines a column's expression at every reference in the filter.
    Exploding a single-element array blocks the pushdown without changing the row count.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it at every reference."""
    # Indexing with `[]` would recompute the body's data type for every value; `element_at` computes it once.
    return F.element_at(F.transform(F.array(value), body), 1)


def let_sql(name: str, value: str, body: str) -> str:
    """Like `let`, but for SQL expression strings."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def map_rows_sql(columns: str, row_template: str) -> str:
    """Build SQL that transposes an array of columns and applies `row_template` per row, with `{}` as its values."""
    row_sql = row_template.format("transform(unpacked, cells -> cells[i])")
    return let_sql(
        "unpacked",
        f"transform({columns}, cells -> cells)",
        f"transform(unpacked[0], (unused, i) -> {row_sql})",
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal from nested Python lists and dicts without creating an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN that returns the result of the first true condition, or null if none matches."""
    (condition, result), *remaining = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining:
        case_expr = case_expr.when(condition, result)
    return case_expr


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def inclusive_range(start: Column, end: Column) -> Column:
    """Return an array of the integers from `start` to `end` inclusive, or an empty array if `end < start`."""
    return F.when(end >= start, F.sequence(start, end)).otherwise(F.array())
