"""Streaming jobs that monitor plain-text run logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.lineage import materialize
from tablewright.operators.runs.logs import extract_log_events
from tablewright.sources.stored import KeyedTable
from tablewright.streaming.job import StreamJob


class FailureRate(StreamJob):
    """Tracks the dataset failure rate over one-hour windows that slide every 15 minutes."""

    _SCHEMA = "window_start timestamp_ntz, successful bigint, failed bigint, failure_rate double"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._windows = KeyedTable(
            spark,
            f"{self.folder}/windows",
            self._SCHEMA,
            ["window_start"],
            bucketed=False,
        )

    def read(self) -> DataFrame:
        return self._windows.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        counts_df = (
            extract_log_events(source_df, ("saved", "failure"), ("logged_at",))
            .groupBy(F.window("logged_at", "1 hour", "15 minutes"))
            .agg(
                F.expr("count_if(kind = 'saved') AS successful"),
                F.expr("count_if(kind = 'failure') AS failed"),
            )
            .selectExpr(
                "window.start AS window_start",
                "*",
                "failed / (successful + failed) AS failure_rate",
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        # The state store only commits fully consumed batches, so materialize the batch even if it is already stored.
        self._windows.upsert(materialize(updates_df), version=batch_id)


class UnsavedDatasets(StreamJob):
    """Tracks datasets that have a `request` event with no subsequent `saved` event.

    For each dataset, only the latest save and the requests after it are retained as state.
    """

    _KEYS = ["run_id", "dataset_name"]
    _LINES = """run_id string, dataset_name string, line_id bigint, kind string, logged_at timestamp_ntz,
        rows_requested bigint"""
    _ENTRIES = """run_id string, dataset_name string, open_requests bigint, requested_at timestamp_ntz,
        rows_requested bigint, saved_before boolean"""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._lines = KeyedTable(
            spark, f"{self.folder}/lines", self._LINES, [*self._KEYS, "line_id"]
        )
        self._entries = KeyedTable(
            spark, f"{self.folder}/entries", self._ENTRIES, self._KEYS
        )

    def read(self) -> DataFrame:
        return self._entries.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            extract_log_events(
                batch_df,
                ("request", "saved"),
                (*self._KEYS, "logged_at", "rows_requested"),
            )
        )
        stored_df = self._lines.read(matching=incoming_df.select(self._KEYS).distinct())
        lines_df = (
            incoming_df.withColumn("is_stored", F.lit(False))
            .unionByName(stored_df.withColumn("is_stored", F.lit(True)))
            .groupBy(incoming_df.columns)
            .agg(F.max("is_stored").alias("is_stored"))
        )
        saves_by_key = (
            incoming_df.unionByName(stored_df)
            .where("kind = 'saved'")
            .groupBy(self._KEYS)
        )
        joined_df = join_key_aggregates(
            lines_df,
            saves_by_key.agg(F.max("line_id").alias("last_save")),
            self._KEYS,
            "left",
        )
        flagged_df = materialize(
            joined_df.withColumn(
                "matters", F.expr("last_save IS NULL OR line_id >= last_save")
            )
        )

        entries_df = (
            flagged_df.where("matters")
            .groupBy(self._KEYS)
            .agg(
                F.expr("count_if(kind = 'request') AS open_requests"),
                F.max_by("logged_at", "line_id").alias("requested_at"),
                F.max_by("rows_requested", "line_id").alias("rows_requested"),
                F.expr("bool_or(kind = 'saved') AS saved_before"),
            )
        )
        self._entries.upsert(entries_df, deleted="open_requests = 0", version=batch_id)
        self._lines.upsert(
            flagged_df.where("matters != is_stored"),
            deleted="is_stored",
            version=batch_id,
        )
