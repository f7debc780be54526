"""Apply edits to spec files and detect the resulting schema changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import json_values as js
from tablewright.functions.columns import let_sql, evaluate_once
from tablewright.operators.specs.parsing import normalize_specs

EDIT_KINDS = ("put", "delete")


def build_initial_entries(files: DataFrame) -> DataFrame:
    """Convert spec files to catalog entries. `listed_at` preserves each file's initial modification time."""
    return files.selectExpr(
        "spec_path",
        "body",
        "modified_at",
        "'kept' AS change_kind",
        "cast(NULL AS bigint) AS edit_id",
        "modified_at AS listed_at",
    )


def changed_entries(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the entry to upsert for each path whose latest edit is newer than its current entry, if any.

    Edits are ordered by `edited_at`, then `edit_id`. A delete leaves a tombstone marked `deleted`, which prevents
    an older, late-arriving put from restoring the file.
    """
    latest_edits = (
        edits.where(F.col("edit_kind").isin(*EDIT_KINDS))
        .groupBy("spec_path")
        .agg(
            F.expr(
                "max_by(struct(edited_at, edit_id, edit_kind, body), struct(edited_at, edit_id)) AS edit"
            )
        )
    )
    newer_edits = latest_edits.join(
        entries.select("spec_path", "modified_at", "edit_id", "listed_at"),
        "spec_path",
        "left",
    ).where(
        """modified_at IS NULL OR edit.edited_at > modified_at
        OR (edit.edited_at = modified_at AND (edit_id IS NULL OR edit.edit_id > edit_id))"""
    )
    return newer_edits.selectExpr(
        "spec_path",
        "edit.body",
        "edit.edited_at AS modified_at",
        """CASE WHEN edit.edit_kind = 'delete' THEN 'deleted' WHEN listed_at IS NULL THEN 'inserted'
            ELSE 'updated' END AS change_kind""",
        "edit.edit_id",
        "listed_at",
    )


def detect_schema_changes(files: DataFrame, edits: DataFrame) -> DataFrame:
    """List the columns added, removed, retyped, reconfigured or moved by each file's latest applicable edit.

    Only files that are valid specs both before and after the edit are compared.
    """
    updated = changed_entries(build_initial_entries(files), edits).where(
        "change_kind = 'updated'"
    )
    bodies = updated.selectExpr("spec_path", "body AS new_body").join(
        files.select("spec_path", "body"), "spec_path"
    )
    old_schemas = (
        normalize_specs(bodies)
        .where("error_code IS NULL")
        .selectExpr("spec_path", "columns AS old", "new_body AS body")
    )
    schema_pairs = (
        normalize_specs(old_schemas)
        .where("error_code IS NULL")
        .selectExpr("spec_path", "old", "columns AS new")
    )
    pairs_sql = "explode(map_zip_with(old, new, (name, old, new) -> struct(old AS old, new AS new))) AS (column_name, pair)"
    column_pairs = (
        _index_columns_by_name(_index_columns_by_name(schema_pairs, "old"), "new")
        .selectExpr("spec_path", pairs_sql)
        .select("*", "pair.*")
    )
    change_kind = f"""CASE WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old.type IS DISTINCT FROM new.type THEN 'retyped'
        WHEN NOT {js.json_equals("old.element", "new.element")} THEN 'reconfigured'
        WHEN old.ordinal != new.ordinal THEN 'moved' END"""
    changes = column_pairs.withColumn(
        "change_kind", evaluate_once(F.expr(change_kind))
    ).where("change_kind IS NOT NULL")
    return changes.selectExpr(
        "spec_path",
        "column_name",
        "change_kind",
        "old.ordinal AS old_ordinal",
        "new.ordinal AS new_ordinal",
        "old.type AS old_type",
        "new.type AS new_type",
    )


def _index_columns_by_name(df: DataFrame, array_col: str) -> DataFrame:
    """Convert an array of column definitions to a map keyed by name, keeping the first occurrence of each name."""
    names = f"transform({array_col}, c -> {js.as_string(js.get_field('c', 'name'))})"
    entry = f"struct(names[i], struct(i + 1 AS ordinal, {js.as_string(js.get_field('c', 'type'))} AS type, c AS element))"
    entries = f"transform({array_col}, (c, i) -> if(array_position(names, names[i]) = i + 1, {entry}, NULL))"
    return df.withColumn(
        array_col,
        F.expr(let_sql("names", names, f"map_from_entries(array_compact({entries}))")),
    )
