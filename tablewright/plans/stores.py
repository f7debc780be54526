"""Persistent tables that are updated incrementally.

All merges are idempotent, and their results are independent of batch order and batch boundaries.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dictionaries import profilings
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.lineage import materialize
from tablewright.operators.runs.outcomes import deduplicate_outcomes, get_latest_saves
from tablewright.operators.specs import edits
from tablewright.sources.schemas import DICTIONARY_ENTRIES
from tablewright.sources.stored import KeyedTable, AppendOnlyTable


def split_into_batches(
    backlog_df: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split a backlog into similarly sized batches by consecutive ranges of `column`, which must not contain nulls."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    boundary_strings = (
        backlog_df.select(
            F.percentile_approx(column, percentiles).cast("array<string>")
        ).first()[0]
        if percentiles
        else None
    )
    boundaries = [
        F.lit(value).cast(backlog_df.schema[column].dataType)
        for value in boundary_strings or []
    ]
    upper_bound_filters = [
        F.lit(False),
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        backlog_df.where(upper & ~lower)
        for lower, upper in pairwise(upper_bound_filters)
    ]


class SpecCatalog:
    """Stores the current contents of each spec file."""

    _SCHEMA = """spec_path string, body string, modified_at timestamp_ntz, change_kind string, edit_id bigint,
        listed_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._SCHEMA, ["spec_path"])

    def start_from(self, files_df: DataFrame) -> None:
        """Load the initial entries. This is a no-op if the catalog is already initialized."""
        self._table.upsert(edits.build_initial_entries(files_df), version=0)

    def merge(self, updates_df: DataFrame) -> None:
        existing_df = self._table.read(
            matching=updates_df.select("spec_path").distinct()
        )
        self._table.upsert(edits.changed_entries(existing_df, updates_df))

    def read(self) -> DataFrame:
        return self._table.read().where("change_kind != 'deleted'").drop("listed_at")


class DictionaryStore:
    """Stores the latest profile of each table in the data dictionary."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, DICTIONARY_ENTRIES, profilings.ENTRY_KEYS)

    def merge(self, updates_df: DataFrame) -> None:
        existing_df = self._table.read(
            matching=updates_df.select("table_name").distinct()
        )
        self._table.upsert(
            profilings.get_changed_entries(existing_df, updates_df), deleted="dropped"
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DatasetRegistry:
    """Tracks which attempt last wrote each output path and how many times the path was saved.

    A counter alone cannot distinguish a duplicate outcome from a new one, so the save history is stored as well.
    Entries for the paths affected by a batch are recomputed from that history.
    """

    _FACTS = """output_path string, outcome_id bigint, run_id string, attempt_id string, spec_path string,
        rows_written bigint"""
    _TOTALS = (
        "first_saved_at timestamp_ntz, last_saved_at timestamp_ntz, times_saved bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._saves = AppendOnlyTable(
            spark,
            f"{path}/saves",
            f"{self._FACTS}, finished_at timestamp_ntz",
            "output_path",
        )
        self._table = KeyedTable(
            spark, f"{path}/entries", f"{self._FACTS}, {self._TOTALS}", ["output_path"]
        )

    def merge(self, outcomes_df: DataFrame) -> None:
        successful_df = outcomes_df.where("status = 'ok' AND output_path IS NOT NULL")
        paths_df = successful_df.select("output_path").distinct()
        existing_df = materialize(
            join_key_aggregates(
                self._saves.read(near=paths_df), paths_df, "output_path", "left_semi"
            )
        )
        deduplicated_df = deduplicate_outcomes(
            successful_df,
            *(name for name in existing_df.columns if name != "outcome_id"),
        )
        appended_df = self._saves.append(
            deduplicated_df.join(existing_df, "outcome_id", "left_anti")
        )
        self._table.upsert(get_latest_saves(existing_df.unionByName(appended_df)))
        self._saves.compact()

    def read(self) -> DataFrame:
        return self._table.read()
