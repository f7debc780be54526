"""Incrementally loaded Parquet tables.

Each load is written to its own directory and committed by a marker file. Data is never overwritten or deleted,
so an interrupted job leaves the table unchanged, and the cost of a load depends only on its own size.

Each load is hash-bucketed by one column, so a lookup of a few values reads only the matching buckets.
A load may supersede others. Their markers are then archived, which keeps the number of active loads small.
"""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.joins import join_key_aggregates
from tablewright.sources import files
from tablewright.sources.tables import create_small_df

NUM_BUCKETS = 16

_MERGED_PREFIX = "merged-"
# A compaction lock held for longer than this is considered stale.
_CLAIM_TIMEOUT_SECONDS = 24 * 3600


class AppendOnlyTable:
    """An append-only table, optionally bucketed by one column. Appending with an existing label is a no-op."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: str | None = None
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.bucket_by = bucket_by
        self._fields = StructType.fromDDL(schema)

    def loads(self) -> dict[str, str]:
        """Return the directory of each active load, keyed and sorted by label."""
        markers = self._markers()
        superseded = {label for _, *labels in markers.values() for label in labels}
        return {
            label: f"{self.path}/{load_dir}"
            for label, (load_dir, *_) in markers.items()
            if label not in superseded
        }

    def append(
        self, rows: DataFrame, label: str | None = None, replaces: Sequence[str] = ()
    ) -> DataFrame:
        """Append a load, superseding the loads whose labels are in `replaces`, and return its stored rows."""
        label = label or uuid.uuid4().hex
        for marker_path in (
            f"{self.path}/_loads/{label}",
            f"{self.path}/_superseded/{label}",
        ):
            if files.exists(marker_path):
                return self._scan(
                    [f"{self.path}/{files.read_text(marker_path).split()[0]}"]
                )

        load_dir = f"load-{uuid.uuid4().hex}"
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._fields)
        )
        if self.bucket_by:
            bucketed_df = typed_df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            sorted_df = bucketed_df.sortWithinPartitions("bucket", self.bucket_by)
            sorted_df.write.parquet(f"{self.path}/{load_dir}", partitionBy="bucket")
        else:
            typed_df.write.parquet(f"{self.path}/{load_dir}")
        files.write_text(
            f"{self.path}/{load_dir}/_marker", " ".join([load_dir, *replaces])
        )
        files.move(f"{self.path}/{load_dir}/_marker", f"{self.path}/_loads/{label}")
        self._set_aside(replaces)
        return self._scan([f"{self.path}/{load_dir}"])

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prune the scan to the buckets that match the bucket column values in `near`."""
        paths = list(self.loads().values())
        if near is not None and self.bucket_by and paths:
            buckets = {
                f"bucket={bucket_id}"
                for (bucket_id,) in near.select(self._bucket()).distinct().collect()
            }
            if len(buckets) < NUM_BUCKETS:
                paths = [
                    f"{path}/{name}"
                    for path in paths
                    for name in files.list_folder(path)
                    if name in buckets
                ]
        return self._scan(paths)

    def compact(self, fan_in: int = 8) -> None:
        """Merge `fan_in` or more loads of a generation into one load of the next, rewriting each row O(log n) times.

        Applications may append and compact concurrently. Each compaction writes a lock file and exits if it finds another.
        """
        generation = 0
        while len(self._of_generation(generation)) >= fan_in:
            with files.staging_folder(f"{self.path}/_claims") as lock_dir:
                files.touch(f"{lock_dir}/claim")
                locks = files.list_folder(
                    f"{self.path}/_claims", recursive=True
                ).values()
                if (
                    sum(
                        f.is_file
                        and f.mtime.timestamp() > time.time() - _CLAIM_TIMEOUT_SECONDS
                        for f in locks
                    )
                    > 1
                ):
                    return
                loads, generation = self._of_generation(generation), generation + 1
                self.append(
                    self._scan(list(loads.values())),
                    _MERGED_PREFIX * generation + uuid.uuid4().hex,
                    list(loads),
                )

    def _of_generation(self, generation: int) -> dict[str, str]:
        return {
            label: path
            for label, path in self.loads().items()
            if label.count(_MERGED_PREFIX) == generation
        }

    def _markers(self) -> dict[str, list[str]]:
        """Read each commit marker as `[load_dir, *superseded_labels]`. Retry if a marker is moved concurrently."""
        marker_dir = f"{self.path}/_loads"
        try:
            return {
                name: files.read_text(f"{marker_dir}/{name}").split()
                for name in files.list_folder(marker_dir)
            }
        except FileNotFoundError:
            return self._markers()

    def _set_aside(self, labels: Sequence[str]) -> None:
        """Archive the markers of superseded loads, first archiving any that they in turn superseded."""
        for label in labels:
            if files.exists(marker_path := f"{self.path}/_loads/{label}"):
                self._set_aside(files.read_text(marker_path).split()[1:])
                files.move(marker_path, f"{self.path}/_superseded/{label}")

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(
                F.col(self.bucket_by).cast(self._fields[self.bucket_by].dataType)
            ),
            F.lit(NUM_BUCKETS),
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self._fields).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(files.without_wildcards, paths))


class KeyedTable:
    """A merge-on-read table. Each version stores the changed rows, and reads return the latest row per key.

    A full snapshot is written every `snapshot_every` versions to limit read amplification. Rows are bucketed by
    the first key column. Pass `bucketed=False` for tables that are always read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        bucketed: bool = True,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        changelog_schema = f"{schema}, _version bigint, _deleted boolean"
        self._ledger = AppendOnlyTable(
            spark, path, changelog_schema, bucket_by=keys[0] if bucketed else None
        )

    @property
    def version(self) -> int:
        """The latest version number, or -1 for a new table."""
        return max(map(int, self._ledger.loads()), default=-1)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or semi-join them to `matching`, which has the first key column and optionally others."""
        changes_df = self._ledger.read(near=matching)
        if matching is not None:
            changes_df = join_key_aggregates(
                changes_df, matching, matching.columns, "left_semi"
            )
        return (
            self._latest(changes_df).where("NOT _deleted").drop("_version", "_deleted")
        )

    def upsert(
        self, rows: DataFrame, deleted: str = "false", version: int | None = None
    ) -> None:
        """Upsert rows, deleting the keys of those that match the SQL predicate `deleted`.

        Streaming jobs pass their batch ID as `version`, so that already committed batches are skipped.
        """
        if version is None:
            version = self.version + 1
        elif version <= self.version:
            return
        labels = list(self._ledger.loads())
        changes_df = rows.withColumns(
            {"_version": F.lit(version), "_deleted": F.expr(deleted)}
        )
        is_snapshot = len(labels) >= self.snapshot_every
        if is_snapshot:
            existing_df = self._ledger.read()
            changes_df = self._latest(
                existing_df.unionByName(changes_df.select(existing_df.columns))
            )
        if is_snapshot or not labels:
            changes_df = changes_df.where("NOT _deleted")
        self._ledger.append(
            changes_df, f"{version:012d}", replaces=labels if is_snapshot else ()
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )
