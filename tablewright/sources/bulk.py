"""Write generated rows as part files, from the blocks of many datasets or the typed rows of a single dataset.

Spark's writers support one schema and one format per job, and each formats values differently. Here Spark casts every
value to its column's type with `from_text` and formats CSV and JSON with `to_text`, whichever plan generated it.
Tasks only write the result to files. Part file names and contents are deterministic, so task retries are idempotent.
"""

import json
import re
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tablewright.functions.columns import nested_literal, map_rows_sql
from tablewright.functions.text import (
    JSON_UNQUOTED_TYPE_PATTERN,
    JSON_NEEDS_ESCAPING_PATTERN,
    TYPE_MISMATCH_MESSAGE,
    CSV_NEEDS_QUOTING_PATTERN,
    csv_field,
    from_text,
    json_field,
    json_string,
    to_text,
)
from tablewright.sources import files
from tablewright.sources.formats import LINE_ENDINGS
from tablewright.sources.publishing import publish, restore
from tablewright.sources.tasks import map_rows

# A `failure` is either a storage error, which may be transient, or a spec error, which will recur on retry.
RESULT_SCHEMA = """spec_id string, rows_written bigint, failure string, storage_failed boolean, duration_s double,
    finished_at timestamp_ntz"""

_PART_SCHEMA = "spec_id string, output_path string, staged string, rows bigint, failure string, seconds double"

_LINE_END = r"if(line_ending = 'windows', '\r\n', '\n')"

# Whether each column is generated in its type's canonical text form, so that a cast could not change or lose a value.
_CAN_SKIP_CAST = """transform(rules, rule -> rule.data_type = 'string' OR rule.data_type <=> CASE
    WHEN rule.generator IN ('sequence', 'sequence_member', 'int') THEN 'bigint'
    WHEN rule.generator = 'decimal' THEN concat('decimal(18,', rule.scale, ')')
    WHEN rule.generator = 'date' THEN 'date'
    WHEN rule.generator = 'timestamp' THEN 'timestamp_ntz' END)"""

_CSV_FIELDS = f"""zip_with(types, stored, (type, cells) -> CASE
    WHEN size(rules) = 1 THEN transform(cells, cell -> coalesce({csv_field("cell")}, '""'))
    WHEN type.name RLIKE '^(string|binary)|<'
        AND (array_contains(cells, '') OR array_join(cells, '') RLIKE r'{CSV_NEEDS_QUOTING_PATTERN}')
        THEN transform(cells, cell -> {csv_field("cell")})
    ELSE cells END)"""

_JSON_FIELDS = f"""zip_with(
    zip_with(rules, types, (rule, type) -> struct(
        concat({json_string("rule.column_name")}, ':') AS key, type.name RLIKE '{JSON_UNQUOTED_TYPE_PATTERN}' AS is_bare)),
    stored,
    (field, cells) -> if(field.is_bare OR array_join(cells, '') RLIKE r'{JSON_NEEDS_ESCAPING_PATTERN}',
        transform(cells, cell -> concat(field.key, {json_field("cell", "field.is_bare")})),
        transform(cells, cell -> coalesce(concat(field.key, '"', cell, '"'), concat(field.key, 'null')))))"""

_LINES = map_rows_sql("fields", "array_join({}, ',', '')")

_BLOCK_TEXT = f"""CASE
    WHEN file_format = 'csv' THEN concat_ws({_LINE_END},
        array_join(transform(rules, rule -> {csv_field("rule.column_name")}), ','), {_LINES}, '')
    WHEN file_format = 'json' AND last_row >= first_row
        THEN concat('{{', array_join({_LINES}, concat('}}', {_LINE_END}, '{{')), '}}', {_LINE_END})
    ELSE '' END"""


def write_parts(
    blocks: DataFrame, staging_dir: str, types_by_name: Mapping[str, DataType]
) -> DataFrame:
    """Write each block to its dataset's directory under `staging_dir`, and return one status row per block.

    Callers must materialize the result. `types_by_name` maps every `data_type` in the blocks' rules to a Spark type.
    """
    fields_sql = f"CASE file_format WHEN 'csv' THEN {_CSV_FIELDS} WHEN 'json' THEN {_JSON_FIELDS} END"
    rendered_blocks = (
        _cast_block_values(blocks, types_by_name)
        .withColumn("fields", F.expr(fields_sql))
        .select(
            "spec_id",
            "output_path",
            F.concat(F.lit(f"{staging_dir}/"), F.sha2("spec_id", 256)).alias("staged"),
            F.expr("last_row - first_row + 1 AS rows"),
            "failure",
            "first_row",
            "file_format",
            F.expr("rules.column_name AS names"),
            F.expr("types.number AS type_numbers"),
            F.expr(_BLOCK_TEXT).alias("text"),
            "typed",
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_start = time.perf_counter()
        for batch in batches:
            durations = []
            # Time spent waiting for a batch is its generation time. Allocate it to the blocks by row count.
            seconds_per_row = (time.perf_counter() - fetch_start) / max(
                sum(batch["rows"].to_pylist()), 1
            )
            for index, block in enumerate(
                batch.drop_columns(["text", "typed"]).to_pylist()
            ):
                write_start = time.perf_counter()
                if not block["failure"]:
                    content = _encode_block(
                        block, batch["text"][index], batch["typed"][index]
                    )
                    _write_part(
                        block["staged"],
                        block["first_row"],
                        block["file_format"],
                        [content],
                    )
                durations.append(
                    block["rows"] * seconds_per_row + time.perf_counter() - write_start
                )
            results = batch.select(
                ["spec_id", "output_path", "staged", "rows", "failure"]
            )
            yield results.append_column("seconds", pa.array(durations, pa.float64()))
            fetch_start = time.perf_counter()

    return rendered_blocks.mapInArrow(write_partition, _PART_SCHEMA)


def write_text_rows(
    rows: DataFrame, staged: str, file_format: str, line_ending: str
) -> int:
    """Write typed rows as CSV or JSON Lines matching `write_parts`, one part file per task. Return the row count."""
    aliases = [f"cell_{index}" for index in range(len(rows.columns))]
    columns = list(zip(aliases, rows.schema))
    line_sep = LINE_ENDINGS[line_ending]
    text_df = rows.toDF(*aliases).selectExpr(
        *(f"{to_text(alias, field.dataType)} AS {alias}" for alias, field in columns)
    )
    if file_format == "csv":
        names_df = text_df.sparkSession.range(0, 1, 1, 1).select(
            F.lit(rows.columns).alias("names")
        )
        header = (
            ",".join(
                names_df.selectExpr(
                    f"transform(names, name -> {csv_field('name')})"
                ).first()[0]
            )
            + line_sep
        )
        null_value = F.lit('""' if len(aliases) == 1 else "")
        line = F.concat_ws(
            ",",
            *(F.coalesce(F.expr(csv_field(alias)), null_value) for alias in aliases),
        )
    else:
        header, members = "", []
        for alias, field in columns:
            value_sql = json_field(
                alias,
                str(
                    bool(
                        re.match(
                            JSON_UNQUOTED_TYPE_PATTERN, field.dataType.simpleString()
                        )
                    )
                ),
            )
            members.append(
                F.concat(
                    F.lit(json.dumps(field.name, ensure_ascii=False) + ":"),
                    F.expr(value_sql),
                )
            )
        line = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts = []

        def concat_lines(batch: pa.RecordBatch) -> pa.Buffer:
            row_counts.append(len(batch))
            batch_lines = pa.ListArray.from_arrays([0, len(batch)], batch[0])
            return pc.binary_join(batch_lines, pa.scalar("", batch[0].type))[
                0
            ].as_buffer()

        chunks = chain([header.encode()], map(concat_lines, batches))
        _write_part(staged, TaskContext.get().partitionId(), file_format, chunks)
        yield pa.record_batch({"rows": [sum(row_counts)]})

    lines = text_df.select(F.concat(line, F.lit(line_sep)).alias("line"))
    return lines.mapInArrow(write_partition, "rows long").agg(F.sum("rows")).first()[0]


def publish_parts(parts: DataFrame, attempt_id: str) -> DataFrame:
    """Publish each dataset whose parts all succeeded, and return one `RESULT_SCHEMA` row per dataset."""

    def finalize_dataset(
        spec_id: str,
        output_path: str,
        staged: str,
        rows: int,
        failure: str | None,
        seconds: float,
    ):
        storage_failed = False
        try:
            if failure:
                restore(output_path)
            else:
                publish(staged, output_path, attempt_id)
        except OSError as error:
            failure, storage_failed = str(error), True
        yield spec_id, (
            None if failure else rows
        ), failure, storage_failed, seconds, utc_now()

    datasets = parts.groupBy("spec_id", "output_path", "staged").agg(
        F.sum("rows").alias("rows"),
        F.min("failure").alias("failure"),
        F.sum("seconds").alias("seconds"),
    )
    return map_rows(datasets, finalize_dataset, RESULT_SCHEMA)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _cast_block_values(
    blocks: DataFrame, types_by_name: Mapping[str, DataType]
) -> DataFrame:
    """Cast each block's cells to their column types, and mark the block as failed if a cast turns a value into null.

    CSV and JSON blocks get their formatted columns in `stored`. Parquet blocks get `typed`, a list of columns per type.
    """
    distinct_types = list(dict.fromkeys([StringType(), *types_by_name.values()]))
    type_metadata = {
        name: {"number": distinct_types.index(dtype), "name": dtype.simpleString()}
        for name, dtype in types_by_name.items()
    }
    type_lookup = nested_literal(
        type_metadata, "map<string, struct<number: int, name: string>>"
    )
    cast_exprs = [from_text("cell", dtype, "try_cast") for dtype in distinct_types]
    format_cases_sql = " ".join(
        f"WHEN {type_index} THEN transform(cells, cell -> {to_text(cast_expr, dtype)})"
        for type_index, (dtype, cast_expr) in enumerate(zip(distinct_types, cast_exprs))
    )
    typed_sql = ", ".join(
        f"""transform(filter(columns, (cells, i) -> file_format = 'parquet' AND types[i].number = {type_index}),
            cells -> transform(cells, cell -> {cast_expr})) AS type_{type_index}"""
        for type_index, cast_expr in enumerate(cast_exprs)
    )
    skip_cast_sql = "file_format != 'parquet' AND array_min(as_drawn)"
    stored_sql = f"""CASE WHEN file_format = 'parquet' THEN array() WHEN {skip_cast_sql} THEN columns ELSE transform(columns,
        (cells, i) -> CASE if(as_drawn[i], 0, types[i].number) WHEN 0 THEN cells {format_cases_sql} END) END"""

    def count_non_null_sql(columns: str) -> str:
        return f"aggregate({columns}, 0, (total, cells) -> total + size(array_compact(cells)))"

    counts_sql = ", ".join(
        map(
            count_non_null_sql,
            [
                "stored",
                *(
                    f"typed.type_{type_index}"
                    for type_index in range(len(distinct_types))
                ),
            ],
        )
    )
    cast_failed_sql = f"aggregate(array({counts_sql}), 0, (total, more) -> total + more) < {count_non_null_sql('columns')}"
    return (
        blocks.withColumn(
            "types", F.transform("rules", lambda rule: type_lookup[rule["data_type"]])
        )
        .withColumn("as_drawn", F.expr(_CAN_SKIP_CAST))
        .withColumns(
            {"stored": F.expr(stored_sql), "typed": F.expr(f"struct({typed_sql})")}
        )
        .withColumn(
            "failure",
            F.coalesce(
                "failure",
                F.when(
                    F.expr(f"NOT ({skip_cast_sql}) AND {cast_failed_sql}"),
                    TYPE_MISMATCH_MESSAGE,
                ),
            ),
        )
    )


def _encode_block(
    block: dict, text: pa.StringScalar, typed_columns: pa.StructScalar
) -> pa.Buffer:
    if block["file_format"] != "parquet":
        return text.as_buffer()
    columns_by_type = {
        type_index: iter(typed_columns[type_index])
        for type_index in set(block["type_numbers"])
    }
    columns = [
        next(columns_by_type[type_index]).values for type_index in block["type_numbers"]
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns, names=block["names"]), sink)
    return sink.getvalue()


def _write_part(
    staged: str, part_number: int, file_format: str, chunks: Iterable[pa.Buffer | bytes]
) -> None:
    # Write to a temporary file outside the dataset directory, so that a failed task leaves no partial file in it.
    temp_path = f"{staged}.{uuid.uuid4().hex}"
    with files.create_file(temp_path) as sink:
        for chunk in chunks:
            sink.write(chunk)
    files.move(temp_path, f"{staged}/part-{part_number:015d}.{file_format}")
