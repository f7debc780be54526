"""Consume a stream of spec edits and maintain one up-to-date dataset per spec."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.draws import DEFAULT_SEED, Seed
from tablewright.functions.paths import to_safe_name
from tablewright.operators.generation.blocks import find_failing_specs
from tablewright.operators.generation.blueprints import Blueprints
from tablewright.operators.generation.pools import Pools
from tablewright.operators.lineage import materialize, materialize_with_metrics
from tablewright.operators.runs.requests import DEFAULT_CONCURRENCY
from tablewright.operators.specs.edits import EDIT_KINDS
from tablewright.plans.building import build_datasets
from tablewright.sources.publishing import new_attempt_id, unpublish
from tablewright.sources.stored import KeyedTable
from tablewright.sources.tasks import map_rows
from tablewright.streaming.job import StreamJob

# Sort key for edits.
_EDIT = "struct<edited_at: timestamp_ntz, edit_id: bigint>"
_STATE_SCHEMA = f"""spec_path string, latest {_EDIT}, deleted {_EDIT}, built {_EDIT}, file_format string,
    fault struct<edit: {_EDIT}, detail: string>"""


class SpecInbox(StreamJob):
    """Maintains one dataset per path, built from the latest usable put with no subsequent delete.

    An invalid edit leaves the previous dataset in place, and a delete unpublishes it. Only storage errors
    fail the stream, since they may be resolved by a retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pools: Pools | None = None,
        seed: Seed = DEFAULT_SEED,
    ):
        super().__init__(spark, folder)
        self.pools = pools
        self.seed = seed
        self._paths = KeyedTable(
            spark, f"{self.folder}/paths", _STATE_SCHEMA, ["spec_path"]
        )
        self._output_path = F.concat(
            F.lit(f"{self.folder}/datasets/"), to_safe_name("spec_path")
        )

    def read(self) -> DataFrame:
        """Return each path's built edit, output location and state (current, outdated, failed or deleted).

        If the latest edit is a valid spec whose values could not be written, `fault` holds the reason.
        """
        return self._paths.read().select(
            "spec_path",
            F.col("latest.edit_id").alias("latest_edit_id"),
            F.col("built.edit_id").alias("built_edit_id"),
            F.expr(
                """CASE WHEN latest = deleted THEN 'deleted' WHEN latest = built THEN 'current'
                WHEN built IS NOT NULL THEN 'outdated' ELSE 'failed' END AS state"""
            ),
            F.when(F.col("built").isNotNull(), self._output_path).alias("output_path"),
            "file_format",
            F.expr("if(fault.edit = latest, fault.detail, NULL) AS fault"),
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        edits_df = source_df.where(F.col("edit_kind").isin(*EDIT_KINDS))
        keyed_edits_df = edits_df.selectExpr(
            "spec_path", "edit_kind", "body", "struct(edited_at, edit_id) AS edit"
        )
        return keyed_edits_df.writeStream.foreachBatch(self._apply)

    def _apply(self, edits_df: DataFrame, batch_id: int) -> None:
        """Update the datasets before committing the state, so a replayed batch applies the same changes."""
        if batch_id <= self._paths.version:
            return
        attempt_id = new_attempt_id()
        incoming_df = edits_df.selectExpr(
            "spec_path",
            "edit AS latest",
            "if(edit_kind = 'delete', edit, NULL) AS deleted",
        )
        stored_df = self._paths.read(matching=edits_df.select("spec_path").distinct())
        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        paths_df = materialize(
            combined_df.groupBy("spec_path").agg(
                *(F.max(name).alias(name) for name in stored_df.columns[1:])
            )
        )

        puts_df = (
            edits_df.where("edit_kind = 'put'").distinct().join(paths_df, "spec_path")
        )
        candidates_df = puts_df.where("(edit > greatest(deleted, built)) IS NOT FALSE")
        deleted_after_build_sql = "deleted > built"
        states_df, metrics = materialize_with_metrics(
            paths_df.join(
                self._build_latest_usable(candidates_df, attempt_id),
                "spec_path",
                "left",
            ).selectExpr(
                "spec_path",
                "latest",
                "deleted",
                f"coalesce(edit, if({deleted_after_build_sql}, NULL, built)) AS built",
                f"coalesce(new_format, if({deleted_after_build_sql}, NULL, file_format)) AS file_format",
                f"edit IS NULL AND {deleted_after_build_sql} AS is_withdrawn",
                "greatest(fault, new_fault) AS fault",
            ),
            withdrawn=F.count_if("is_withdrawn"),
        )

        def unpublish_dataset(output_path: str) -> Iterator[tuple]:
            unpublish(output_path, attempt_id)
            yield (output_path,)

        if metrics["withdrawn"]:
            withdrawn_df = states_df.where("is_withdrawn").select(
                self._output_path.alias("output_path")
            )
            map_rows(withdrawn_df, unpublish_dataset, "output_path string").count()
        self._paths.upsert(states_df, version=batch_id)

    def _build_latest_usable(self, puts_df: DataFrame, attempt_id: str) -> DataFrame:
        """Build each path's latest usable put, falling back to the previous one if its values cannot be written."""
        files_df = puts_df.selectExpr(
            "spec_path", "body", "edit", "string(edit.edit_id) AS spec_id"
        )
        blueprints = Blueprints.from_files(files_df, self.pools, self.seed)
        usable_df = blueprints.usable
        if blueprints.formulas.usable:
            usable_df = usable_df.join(
                find_failing_specs(blueprints), "spec_id", "left_anti"
            )
        result_dfs = []
        while True:
            latest_df = usable_df.groupBy("spec_path").agg(
                F.max_by(F.struct(*usable_df.columns), "edit").alias("spec")
            )
            latest_blueprints = blueprints.narrowed_to(
                latest_df.select("spec.*").withColumn("output_path", self._output_path)
            )
            results_df, metrics = materialize_with_metrics(
                latest_blueprints.specs.select(
                    "spec_id", "spec_path", "edit", "file_format"
                ).join(
                    build_datasets(
                        latest_blueprints, self.folder, attempt_id, DEFAULT_CONCURRENCY
                    ),
                    "spec_id",
                ),
                outage=F.expr("min(if(storage_failed, failure, NULL))"),
                faults=F.count("failure"),
            )
            if metrics["outage"]:
                raise OSError(f"A usable spec could not be saved: {metrics['outage']}")
            result_dfs.append(results_df)
            if not metrics["faults"]:
                break
            failed_df = results_df.where("failure IS NOT NULL").selectExpr(
                "spec_path", "edit AS faulty"
            )
            usable_df = materialize(
                usable_df.join(failed_df, "spec_path")
                .where("edit < faulty")
                .drop("faulty")
            )
        return (
            reduce(DataFrame.union, result_dfs)
            .groupBy("spec_path")
            .agg(
                F.expr("max(if(failure IS NULL, edit, NULL)) AS edit"),
                F.expr("max(if(failure IS NULL, file_format, NULL)) AS new_format"),
                F.expr(
                    "max(if(failure IS NULL, NULL, struct(edit, failure AS detail))) AS new_fault"
                ),
            )
        )
