"""Generate reproducible synthetic datasets from JSON specs with Spark."""

import sys

from pyspark import cloudpickle

from tablewright.functions.draws import Seed
from tablewright.operators.generation.pools import Pools, tables_as_pools
from tablewright.plans.batch import BatchFailed, BatchOptions
from tablewright.plans.databases import build_database
from tablewright.plans.manifest import Manifest
from tablewright.plans.rebuilding import DatasetTree
from tablewright.plans.runs import (
    SaveFailed,
    export_files,
    generate,
    generate_runs,
    save_to_run,
    table_of,
)
from tablewright.plans.twins import twin_database, twin_table
from tablewright.session import build_session

__all__ = [
    "BatchFailed",
    "BatchOptions",
    "DatasetTree",
    "Manifest",
    "Pools",
    "SaveFailed",
    "Seed",
    "build_database",
    "build_session",
    "export_files",
    "generate",
    "generate_runs",
    "save_to_run",
    "table_of",
    "tables_as_pools",
    "twin_database",
    "twin_table",
]

# Pickle the helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
