"""Read and write typed DataFrames as CSV, JSON Lines or Parquet part files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.text import NESTED, TIMESTAMPS, from_text, quoted
from tablewright.sources.files import qualify_path, without_wildcards
from tablewright.sources.publishing import get_readable_paths

FILE_FORMATS = ("csv", "json", "parquet")
LINE_ENDINGS = {"unix": "\n", "windows": "\r\n"}


def write_dataset(
    df: DataFrame, path: str, file_format: str, line_ending: str = "unix"
) -> None:
    """Write a new directory of part files. Use `datasets.save_dataset` to replace an existing dataset."""
    if file_format == "csv":
        write_csv(df, path, line_ending)
    elif file_format == "json":
        write_json_lines(df, path, line_ending)
    elif file_format == "parquet":
        df.write.parquet(path)
    else:
        raise ValueError(
            f"The file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )


def write_csv(
    df: DataFrame, path: str, line_ending: str = "unix", header: bool = True
) -> None:
    """Write UTF-8 CSV with quotes escaped by doubling, nulls as empty fields and empty strings as `""`.

    With Windows line endings, line breaks inside values are also converted to CRLF. In a single-column DataFrame,
    nulls are written as `""` because readers skip empty lines.
    """
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED)
    ]
    if nested_columns:
        raise ValueError(
            f"CSV cannot hold the nested columns {nested_columns}; use JSON or Parquet"
        )

    def build_column_expr(field: StructField) -> str:
        expr = _cast_timestamp_to_string(field)
        if line_ending == "windows" and isinstance(field.dataType, StringType):
            expr = rf"regexp_replace({expr}, '\r\n?', '\n')"
        return f"coalesce(cast({expr} AS string), '')" if len(df.columns) == 1 else expr

    df.selectExpr(
        *(f"{build_column_expr(field)} AS {quoted(field.name)}" for field in df.schema)
    ).write.csv(
        path,
        header=header,
        escape='"',
        lineSep=_get_line_separator(line_ending),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_lines(df: DataFrame, path: str, line_ending: str = "unix") -> None:
    """Write one JSON object per line, including null fields."""
    output_df = df.selectExpr(
        *(
            f"{_cast_timestamp_to_string(field)} AS {quoted(field.name)}"
            for field in df.schema
        )
    )
    output_df.write.json(
        path, lineSep=_get_line_separator(line_ending), ignoreNullFields=False
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    line_ending: str = "unix",
) -> DataFrame:
    """Read the latest complete version of a dataset with the given schema, failing on malformed records."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Text formats store nested values as JSON, for which Spark's readers have limited or no support.
    nested_types = {
        f.name: f.dataType
        for f in schema
        if file_format != "parquet" and isinstance(f.dataType, NESTED)
    }
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in nested_types else f
            for f in schema
        ]
    )
    reader = spark.read.format(file_format).schema(schema).option("mode", "FAILFAST")
    if file_format == "csv":
        # The default `nullValue` reads `""` as null, which is only correct for non-string columns.
        has_string_columns = any(
            isinstance(field.dataType, StringType) for field in schema
        )
        reader = reader.options(
            header=True,
            escape='"',
            multiLine=True,
            lineSep=_get_line_separator(line_ending),
        )
        reader = reader.option(
            "nullValue", uuid.uuid4().hex if has_string_columns else ""
        )
    df = reader.load(
        [
            without_wildcards(data_path)
            for data_path in get_readable_paths(qualify_path(spark, path))
        ]
    )
    return df.withColumns(
        {
            name: F.expr(from_text(quoted(name), dtype))
            for name, dtype in nested_types.items()
        }
    )


def _cast_timestamp_to_string(field: StructField) -> str:
    name = quoted(field.name)
    return f"cast({name} AS string)" if isinstance(field.dataType, TIMESTAMPS) else name


def _get_line_separator(line_ending: str) -> str:
    if line_ending not in LINE_ENDINGS:
        raise ValueError(
            f"The line ending must be one of {tuple(LINE_ENDINGS)}, not {line_ending!r}"
        )
    return LINE_ENDINGS[line_ending]
