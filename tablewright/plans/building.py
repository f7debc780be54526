"""Generate and save datasets from prepared specs, choosing a write strategy by dataset size.

A large dataset gets a dedicated job with typed columns. All others share one job, because per-job overhead would
dominate for thousands of small datasets. Both strategies cast and format values identically; see `sources.bulk`.
"""

import logging
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewright.functions.columns import nested_literal
from tablewright.functions.text import storable_type
from tablewright.operators.generation.blocks import (
    LARGEST_BLOCK_BYTES,
    generate_blocks,
    drop_hidden_columns,
)
from tablewright.operators.generation.blueprints import Blueprints
from tablewright.operators.generation.typed import TypedTable
from tablewright.operators.lineage import materialize
from tablewright.sources import bulk, files
from tablewright.sources.datasets import write_counted
from tablewright.sources.publishing import publish
from tablewright.sources.tables import create_small_df, write_table

log = logging.getLogger(__name__)

SAVE_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)

# SQLSTATE classes for data exceptions and for errors raised explicitly by an expression.
_DATA_ERROR_PATTERN = re.compile(r"SQLSTATE: (22|P0)")

_OWN_JOB_SHARE = 1 / 64
_DEDICATED_JOB_BYTES = 1 << 30
# A typed plan with more columns than this takes too long to compile.
_DEDICATED_JOB_COLUMNS = 1000


def build_datasets(
    blueprints: Blueprints,
    output: str,
    attempt_id: str,
    concurrency: int,
    blocks_folder: str | None = None,
) -> DataFrame:
    """Save each valid spec's dataset to its `output_path` and return one `bulk.RESULT_SCHEMA` row per dataset.

    At most `concurrency` write jobs run at once. A failed dataset neither blocks others nor overwrites existing data.
    `output` is a folder on the same file system that holds the staging files. If `blocks_folder` is set, all
    datasets share one job, and the generated blocks are stored in a new table under that folder.
    """
    spark = blueprints.specs.sparkSession
    declared_types = (
        blueprints.usable.select(F.explode("rules.data_type")).distinct().collect()
    )
    types = {
        name: data_type
        for (name,) in sorted(declared_types)
        if (data_type := storable_type(name)) is not None
    }
    results = create_small_df(spark, [], bulk.RESULT_SCHEMA)
    if len(types) < len(declared_types):
        unsupported = F.array_except(
            "rules.data_type", nested_literal(list(types), "array<string>")
        )
        failure = F.concat(F.lit("no dataset can hold the type "), unsupported[0])
        result_columns = F.lit(None), failure, F.lit(False), F.lit(None), F.lit(None)
        results = results.union(
            blueprints.usable.where(F.size(unsupported) > 0).select(
                "spec_id", *result_columns
            )
        )
        blueprints = blueprints.where(F.size(unsupported) == 0)

    allow_dedicated_jobs = (
        blueprints.size_bytes >= LARGEST_BLOCK_BYTES and not blocks_folder
    )
    is_large = (
        _needs_dedicated_job(blueprints) if allow_dedicated_jobs else F.lit(False)
    )
    large_specs = (
        blueprints.usable.where(is_large).collect() if allow_dedicated_jobs else []
    )
    shared = blueprints.where(~is_large)
    with files.staging_folder(output) as staging, ThreadPoolExecutor(
        concurrency
    ) as thread_pool:

        def submit(job, *args):
            return thread_pool.submit(
                inheritable_thread_target(spark)(job), *args, staging, attempt_id
            )

        shared_future = (
            None
            if large_specs and shared.usable.isEmpty()
            else submit(_build_together, shared, types, blocks_folder)
        )
        dedicated_futures = [
            submit(_build_in_dedicated_job, spec, blueprints) for spec in large_specs
        ]
        results = results.union(
            create_small_df(
                spark,
                [future.result() for future in dedicated_futures],
                bulk.RESULT_SCHEMA,
            )
        )
        return shared_future.result().union(results) if shared_future else results


def describe_error(error: Exception) -> str:
    """Return the first line of an error message, using the Java root cause if there is one."""
    cause = getattr(error, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return (
        str(error if cause is None else cause.toString()).strip() or repr(error)
    ).splitlines()[0]


def _needs_dedicated_job(blueprints: Blueprints) -> Column:
    """Return a predicate matching specs that account for at least 1/64 of the total bytes, or 1 GiB.

    The threshold keeps the number of jobs low relative to the data volume. Specs with column names that differ only
    in case are excluded, because a typed plan cannot represent them.
    """
    min_bytes = min(
        max(blueprints.size_bytes * _OWN_JOB_SHARE, LARGEST_BLOCK_BYTES),
        _DEDICATED_JOB_BYTES,
    )
    return F.expr(
        f"""num_rows * row_bytes >= {min_bytes}
        AND size(rules) <= {_DEDICATED_JOB_COLUMNS}
        AND size(array_distinct(transform(rules, rule -> lower(rule.column_name)))) = size(rules)"""
    )


def _build_together(
    blueprints: Blueprints,
    types: dict[str, DataType],
    blocks_folder: str | None,
    staging: str,
    attempt_id: str,
) -> DataFrame:
    blocks = drop_hidden_columns(generate_blocks(blueprints))
    if blocks_folder:
        blocks = write_table(blocks, f"{blocks_folder}/{uuid.uuid4().hex}")
    return materialize(
        bulk.publish_parts(
            materialize(bulk.write_parts(blocks, staging, types)), attempt_id
        )
    )


def _build_in_dedicated_job(
    spec: Row, blueprints: Blueprints, staging: str, attempt_id: str
) -> tuple:
    start_time = time.perf_counter()
    staging_path = f"{staging}/{uuid.uuid4().hex}"
    write = write_counted if spec.file_format == "parquet" else bulk.write_text_rows
    try:
        rows_written = write(
            TypedTable(spec, blueprints).rows(),
            staging_path,
            spec.file_format,
            spec.line_ending,
        )
        publish(
            staging_path, spec.output_path, attempt_id, blueprints.specs.sparkSession
        )
    except SAVE_ERRORS as error:
        log.warning("Could not save %s: %s", spec.output_path, describe_error(error))
        result = None, describe_error(error), not _DATA_ERROR_PATTERN.search(str(error))
    else:
        log.info("Saved %d rows to %s", rows_written, spec.output_path)
        result = rows_written, None, False
    return spec.spec_id, *result, time.perf_counter() - start_time, bulk.utc_now()
