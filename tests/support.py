"""Helpers for building inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tablewright.sources.tables import create_small_df


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


@cache
def columns_of(data_dir: str, name: str) -> dict[str, list]:
    """Return each column's values, excluding nulls and non-finite floats."""
    columns = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return {
        column_name: [v for v in values if not is_missing(v)]
        for column_name, values in columns.items()
    }


def write_tables(output_dir: Path, schema_dir: str, tables: Mapping[str, list]) -> str:
    """Write tuples or dicts as Parquet tables, using the schemas of the matching tables in `schema_dir`."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet").remove_metadata()
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def spec(name: str, num_rows: int, *columns: dict, **options) -> str:
    return json.dumps(
        {"name": name, "num_rows": num_rows, "columns": columns, **options}
    )


def column(name: str, column_type: str, **parameters) -> dict:
    return {"name": name, "type": column_type, **parameters}


def spec_files(spark, bodies: Mapping[str, str | None]) -> DataFrame:
    return create_small_df(spark, bodies.items(), "spec_path string, body string")


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan chosen from size estimates, before AQE has any runtime statistics."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return f"{round(value, 10) + 0.0:.9g}"
        return repr(value) if isinstance(value, (list, dict)) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row)) for row in rows)
        for rows in (
            rows_of(actual) if isinstance(actual, DataFrame) else actual,
            expected,
        )
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:4]}; {len(missing)} missing: {missing[:4]}"


def assert_count_near_expected(
    count: float, expected: float, label: object = ""
) -> None:
    """Assert that a count of random events is within six standard deviations of its expected value."""
    assert (
        abs(count - expected) <= 6 * math.sqrt(expected) + 6
    ), f"{label}: {count}, expected about {expected:.1f}"


def round_decimal(number, scale: int) -> Decimal:
    value = Decimal(str(number)).quantize(
        Decimal(1).scaleb(-scale), context=Context(400, ROUND_HALF_UP)
    )
    return value.copy_abs() if value == 0 else value


def text_form(value) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, (float, Decimal)):
        return f"{round_decimal(value, 4) if isinstance(value, float) else value:f}"
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return str(value) if isinstance(value, (int, date)) else value


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and not math.isfinite(value))


@contextmanager
def settings(spark, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
