"""Spark session configuration and the shared working directory for jobs."""

import math
import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Duplicate JSON keys in specs and data dictionaries resolve to the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even when the next operator could otherwise reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so split up stages that generate many columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch compiles more classes than the default cache holds, and the next batch needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column operator takes more JVM calls than building the plan does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BYTES_PER_TASK = 128 << 20
_MAX_TASKS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory in `spark.checkpoint.dir`, and ensure the SparkContext has a checkpoint directory.

    Fall back to the context's directory. If neither is set, local sessions use a temporary directory and others raise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared working directory. All paths for an application have the same parent."""
    app_id = spark.sparkContext.applicationId
    return f"{ensure_checkpoint_dir(spark)}/tablewright-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def estimate_task_count(spark: SparkSession, output_bytes: float) -> int:
    """Estimate the task count for data generation from the output size, since Spark sees only the tiny input."""
    return min(
        max(
            math.ceil(output_bytes / _BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        ),
        _MAX_TASKS,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
