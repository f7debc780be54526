"""Maintain one dataset per spec, incrementally rebuilding only those affected by a change."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.paths import to_safe_name
from tablewright.operators import graphs
from tablewright.operators.generation.pools import Pools
from tablewright.operators.joins import with_join_hint
from tablewright.operators.lineage import materialize, materialize_with_metrics
from tablewright.plans.batch import BatchOptions, prepare_batch
from tablewright.plans.building import build_datasets
from tablewright.sources.datasets import read_stored_rows
from tablewright.sources.files import output_root
from tablewright.sources.publishing import new_attempt_id
from tablewright.sources.stored import KeyedTable, AppendOnlyTable

# `made_from` holds the spec's digest and its parents. A single-column CSV stores null as an empty string.
_BUILD_STATE_SCHEMA = """spec_path string, made_from struct<spec_digest: string, parents: array<string>>, output_path string,
    file_format string, blank_is_null boolean"""
_ACTIONS_SCHEMA = "attempt_id string, spec_path string, action string, error_code string, error_detail string"


class DatasetTree:
    """The datasets for a tree of related specs, stored under `options.output` along with their build state."""

    def __init__(
        self, spark: SparkSession, options: BatchOptions, pools: Pools | None = None
    ):
        self.options = replace(
            options, output=output_root(spark, options.output), related=True
        )
        self.pools = pools
        self.actions = AppendOnlyTable(
            spark, f"{self.options.output}/_actions", _ACTIONS_SCHEMA
        )
        self._built = KeyedTable(
            spark,
            f"{self.options.output}/_built",
            _BUILD_STATE_SCHEMA,
            ["spec_path"],
            bucketed=False,
        )

    def update(self, files: DataFrame) -> DataFrame:
        """Sync the datasets with a full snapshot of the specs (`spec_path`, `body`) and record each one's `action`.

        A dataset is `created` on its first build, `rebuilt` if its spec, its parents or their rows changed, and
        otherwise `kept`. If its spec was deleted or cannot be built, it is `stale` and retains its rows. A spec that
        has never been built successfully is `refused`.
        """
        attempt_id = new_attempt_id()
        blueprints = prepare_batch(
            files.selectExpr("spec_path", "body", "'' AS run_id"),
            self.pools,
            self.options,
        )
        specs = blueprints.specs.withColumns(
            {
                "made_from": F.expr(
                    "struct(spec_digest, sort_array(array_distinct(array_compact(rules.parent_path))) AS parents)"
                ),
                "output_path": F.concat(
                    F.lit(f"{self.options.output}/datasets/"), to_safe_name("spec_path")
                ),
                "blank_is_null": F.expr(
                    "file_format = 'csv' AND (has_sql OR array_max(rules.null_pct) > 0)"
                ),
            }
        )
        previous_state = self._built.read().selectExpr(
            "spec_path", "made_from AS before"
        )
        current_state = specs.select(
            "spec_path", "made_from", "error_code", "error_detail"
        )
        joined_state = materialize(
            current_state.join(previous_state, "spec_path", "full")
        )

        buildable = joined_state.where("made_from IS NOT NULL AND error_code IS NULL")
        edges = buildable.selectExpr(
            "spec_path AS child", "explode(made_from.parents) AS parent"
        )
        changed = buildable.where("NOT made_from <=> before").selectExpr(
            "spec_path AS node"
        )
        # Skip edges into changed specs, since the traversal already starts from them.
        affected = graphs.find_reachable_nodes(
            edges.join(changed.toDF("child"), "child", "left_anti"), changed
        ).toDF("spec_path")
        affected = with_join_hint(affected, blueprints.count * graphs.NODE_BYTES)
        to_build = blueprints.narrowed_to(
            specs.join(affected, "spec_path", "left_semi")
        )
        results = build_datasets(
            to_build, self.options.output, attempt_id, self.options.concurrency
        )
        attempted, metrics = materialize_with_metrics(
            to_build.specs.drop("rules").join(results, "spec_id"),
            saved=F.count("rows_written"),
        )
        if metrics["saved"]:
            self._built.upsert(attempted.where("failure IS NULL"))

        actions = joined_state.join(
            attempted.select("spec_path", "rows_written", "failure"),
            "spec_path",
            "left",
        ).selectExpr(
            f"'{attempt_id}' AS attempt_id",
            "spec_path",
            """CASE WHEN rows_written IS NOT NULL THEN if(before IS NULL, 'created', 'rebuilt')
                WHEN before IS NULL THEN 'refused'
                WHEN made_from IS NULL OR coalesce(error_code, failure) IS NOT NULL THEN 'stale'
                ELSE 'kept' END AS action""",
            "nvl2(made_from, nvl2(failure, 'generation_failed', error_code), 'deleted') AS error_code",
            "coalesce(error_detail, failure) AS error_detail",
        )
        stored_actions = self.actions.append(actions)
        self.actions.compact()
        return stored_actions

    def rows(self, spec_attributes: DataFrame | None = None) -> DataFrame:
        """Read all stored datasets as `spec_path`, `row_no` and `cells`, an array of strings.

        If `spec_attributes` is given, read only the datasets whose `spec_path` it contains and attach its other
        columns. This is cheaper than joining after the read.
        """
        build_state = materialize(self._built.read().drop("made_from"))
        metadata = build_state.drop("file_format")
        if spec_attributes is not None:
            metadata = metadata.join(spec_attributes.hint("merge"), "spec_path")
        cells = F.expr(
            "if(blank_is_null AND cells = array(''), array(string(NULL)), cells)"
        )
        return (
            read_stored_rows(build_state, metadata)
            .withColumn("cells", cells)
            .drop("blank_is_null")
        )
