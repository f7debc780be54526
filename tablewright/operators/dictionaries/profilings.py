"""Data dictionary history. A profiling run is the set of entries that share a `table_name` and `profiled_at`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import with_preceding_aggregates

ENTRY_KEYS = ["table_name", "column_name"]


def current_entries(entries: DataFrame) -> DataFrame:
    """Return each table's latest profiling run, deduplicated to the highest `entry_id` per column."""
    latest_runs = entries.groupBy("table_name").agg(
        F.max("profiled_at").alias("profiled_at")
    )
    entry = F.struct(*(name for name in entries.columns if name not in ENTRY_KEYS))
    return (
        entries.join(latest_runs, ["table_name", "profiled_at"], "left_semi")
        .groupBy(*ENTRY_KEYS)
        .agg(F.max_by(entry, "entry_id").alias("entry"))
        .select(*ENTRY_KEYS, "entry.*")
    )


def get_changed_entries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the entries changed by merging `incoming` into `stored`. Removed columns are flagged as `dropped`."""
    merged = current_entries(stored.unionByName(incoming))
    joined = merged.join(
        stored.selectExpr(*ENTRY_KEYS, "entry_id AS stored_id"), ENTRY_KEYS, "full"
    )
    changed = joined.where("entry_id IS DISTINCT FROM stored_id")
    return changed.selectExpr("* EXCEPT (stored_id)", "entry_id IS NULL AS dropped")


def detect_drift(entries: DataFrame) -> DataFrame:
    """Compare each profiling run of a table with the previous run, column by column."""
    column_stats = entries.selectExpr(
        "table_name",
        "profiled_at",
        "column_name",
        """struct(entry_id, lower(data_type) AS type, if(row_count > 0, null_count / row_count, NULL) AS null_share,
            array_compact(categories.value) AS categories) AS facts""",
    )
    runs = entries.select("table_name", "profiled_at").distinct()
    run_pairs = with_preceding_aggregates(
        runs,
        ["table_name"],
        ["profiled_at"],
        greatest={"previous_at": F.col("profiled_at")},
    )
    unpivoted_runs = run_pairs.where("previous_at IS NOT NULL").selectExpr(
        "table_name",
        "struct(profiled_at, previous_at) AS step",
        "stack(2, true, profiled_at, false, previous_at) AS (is_new, profiled_at)",
    )
    paired_stats = (
        column_stats.join(unpivoted_runs, ["table_name", "profiled_at"])
        .groupBy("table_name", "step", "column_name")
        .agg(
            F.expr("max(if(is_new, NULL, facts)) AS old"),
            F.expr("max(if(is_new, facts, NULL)) AS new"),
        )
    )
    return paired_stats.selectExpr(
        "table_name",
        "step.profiled_at",
        "column_name",
        "step.previous_at",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old.type != new.type THEN 'retyped'
            ELSE 'kept' END AS change_kind""",
        "old.type AS old_type",
        "new.type AS new_type",
        "new.null_share - old.null_share AS null_share_change",
        "array_size(array_except(new.categories, old.categories)) AS categories_added",
        "array_size(array_except(old.categories, new.categories)) AS categories_removed",
    )
