"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.session import configure_session
from tablewright.sources.files import qualify_path, without_wildcards

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, in micro-batches of bounded size."""
    reader = (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
    )
    return reader.parquet(without_wildcards(input_dir))


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in `job_dir`.

    A job restarted on the same directory resumes from the checkpoint without double-counting rows. Watermarks are
    not used, because late data must never be dropped.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = configure_session(spark)
        self.folder = qualify_path(spark, job_dir)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the stored result from the source."""

    def start(self, source_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = self._writer(source_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = writer.trigger(**trigger) if trigger else writer
        if self.spark.conf.get(_STATE_STORE, None):
            return writer.start()
        # Without a watermark, state outgrows the heap, so use RocksDB unless the session configures a state store.
        self.spark.conf.set(_STATE_STORE, _ON_DISK_STATE)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE)

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(source_df, availableNow=True).awaitTermination()


JobFactory = Callable[[SparkSession, str], StreamJob]


def replay(
    batches: Sequence[DataFrame], schema: str, job_factory: JobFactory, job_dir: str
) -> DataFrame:
    """Backfill a job from historical batches, and return its result.

    Each batch is appended to `<job_dir>/inbox` and processed by a new job instance, so the job restarts from its
    checkpoint between batches. Live files can be written to the same directory afterwards.
    """
    spark = batches[0].sparkSession
    for batch_df in batches:
        batch_df.write.mode("append").parquet(f"{job_dir}/inbox")
        job_factory(spark, job_dir).catch_up(
            read_parquet_stream(spark, f"{job_dir}/inbox", schema)
        )
    return job_factory(spark, job_dir).read()
