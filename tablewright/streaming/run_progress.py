"""Streaming counts of successful and failed specs per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.lineage import materialize
from tablewright.sources.stored import KeyedTable
from tablewright.streaming.job import StreamJob

_COUNTS = ("specs", "successful", "failed", "recovered", "attempts")
_SPEC_KEYS = ["run_id", "spec_path"]
_ATTEMPT_KEYS = ["run_id", "attempt_id"]


class RunProgress(StreamJob):
    """Counts each run's specs by their latest outcome, so a retry can turn a failure into a success or vice versa.

    Each micro-batch updates the totals by the delta between the new and previous states of the affected specs.
    The rest of the run is never re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        totals_schema = f"run_id string, {', '.join(f'{name} bigint' for name in _COUNTS)}, updated_at timestamp_ntz"
        state_schema = """run_id string, spec_path string, has_failed boolean,
            latest struct<finished_at: timestamp_ntz, outcome_id: bigint, ok: boolean>"""
        self._totals = KeyedTable(
            spark, f"{self.folder}/progress", totals_schema, ["run_id"]
        )
        self._specs = KeyedTable(
            spark, f"{self.folder}/specs", state_schema, _SPEC_KEYS
        )
        self._attempts = KeyedTable(
            spark,
            f"{self.folder}/attempts",
            "run_id string, attempt_id string",
            _ATTEMPT_KEYS,
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        outcomes_df = source_df.select(
            *_SPEC_KEYS,
            "attempt_id",
            "finished_at",
            "outcome_id",
            F.expr("status = 'ok' AS ok"),
        )
        return outcomes_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.groupBy(_SPEC_KEYS).agg(
            F.expr("max(struct(finished_at, outcome_id, ok)) AS newest"),
            F.expr("bool_or(NOT ok) AS fails"),
        )
        stored_df = self._specs.read(matching=incoming_df.select(_SPEC_KEYS))
        states_df = materialize(
            incoming_df.join(stored_df, _SPEC_KEYS, "left").selectExpr(
                *_SPEC_KEYS,
                "greatest(newest, latest) AS latest",
                "fails OR has_failed IS TRUE AS has_failed",
                "latest.ok AS was_ok",
                "latest.ok AND has_failed AS was_recovered",
            )
        )
        attempts_df = batch_df.select(_ATTEMPT_KEYS).distinct()
        new_attempts_df = attempts_df.join(
            self._attempts.read(matching=attempts_df), _ATTEMPT_KEYS, "left_anti"
        )
        deltas_df = states_df.selectExpr(
            "run_id",
            "int(was_ok IS NULL) AS specs",
            "int(latest.ok) - int(was_ok IS TRUE) AS successful",
            "int(NOT latest.ok) - int(was_ok IS FALSE) AS failed",
            "int(latest.ok AND has_failed) - int(was_recovered IS TRUE) AS recovered",
            "latest.finished_at AS updated_at",
        )
        totals_df = (
            deltas_df.unionByName(
                new_attempts_df.selectExpr("run_id", "1 AS attempts"),
                allowMissingColumns=True,
            )
            .unionByName(
                self._totals.read(matching=states_df.select("run_id").distinct())
            )
            .groupBy("run_id")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNTS),
                F.max("updated_at").alias("updated_at"),
            )
        )
        # Upsert the totals first. If the job stops after this write, it is skipped when the batch is replayed. Until
        # it commits, the other two tables still hold the previous states needed to compute the deltas.
        self._totals.upsert(totals_df, version=batch_id)
        self._specs.upsert(states_df, version=batch_id)
        self._attempts.upsert(new_attempts_df, version=batch_id)
