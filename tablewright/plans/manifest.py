"""The manifest of an output root: one row for each attempt to save a dataset."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.joins import join_key_aggregates
from tablewright.sources.formats import read_dataset
from tablewright.sources.schemas import RUN_OUTCOMES
from tablewright.sources.stored import AppendOnlyTable
from tablewright.sources.tables import create_small_df

MANIFEST_SCHEMA = f"{RUN_OUTCOMES}, line_ending string, data_schema string, seed bigint, spec_digest string"


class Manifest:
    """An append-only table under `<output>/_manifest`.

    All runs share the table to avoid creating a small file per run. Reading one run scans only its bucket and
    skips the row groups of other runs. Appended files are compacted as they accumulate.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._ledger = AppendOnlyTable(
            spark, f"{output}/_manifest", MANIFEST_SCHEMA, bucket_by="run_id"
        )

    def append(self, outcomes: DataFrame) -> DataFrame:
        """Append outcomes and return the stored rows. Missing columns are null; a missing `outcome_id` is derived."""
        defaults = {
            name: F.lit(None) for name in StructType.fromDDL(MANIFEST_SCHEMA).names
        }
        defaults["outcome_id"] = F.xxhash64("attempt_id", "run_id", "spec_path")
        with_defaults = outcomes.withColumns(
            {name: defaults[name] for name in defaults.keys() - set(outcomes.columns)}
        )
        stored = self._ledger.append(with_defaults)
        self._ledger.compact()
        return stored

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the rows for one run, or for all runs by default. Rows loaded more than once are not deduplicated."""
        if run_id is None:
            return self._ledger.read()
        run = create_small_df(self._ledger.spark, [(run_id,)], "run_id string")
        return self._ledger.read(near=run).where(F.col("run_id") == run_id)

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """Read the rows for every `run_id` in `runs`."""
        return join_key_aggregates(
            self._ledger.read(near=runs),
            runs.select("run_id").distinct(),
            "run_id",
            "left_semi",
        )

    def last_save(self, run_id: str, name: str, file_format: str) -> Row:
        """Return the latest successful outcome for a dataset."""
        outcomes = self.read(run_id).where(
            (F.col("dataset_name") == name) & (F.col("file_format") == file_format)
        )
        latest = outcomes.where("status = 'ok'").orderBy(F.desc("finished_at")).first()
        if latest is None:
            raise ValueError(f"Run {run_id!r} has no dataset {name}.{file_format}")
        return latest

    def read_dataset(
        self, run_id: str, name: str, file_format: str = "csv"
    ) -> DataFrame:
        """Read a saved dataset using the schema recorded in the manifest."""
        latest = self.last_save(run_id, name, file_format)
        return read_dataset(
            self._ledger.spark,
            latest.output_path,
            file_format,
            latest.data_schema,
            latest.line_ending,
        )
