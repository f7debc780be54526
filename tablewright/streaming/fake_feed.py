"""Mirror a live stream with synthetic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.generation.typed import TypedTable
from tablewright.streaming.job import StreamJob


class FakeFeed(StreamJob):
    """Appends one synthetic record to a JSON Lines dataset the first time each key appears in the stream.

    Key k maps to row k - 1 of `table`, so each record is determined by its key alone.
    """

    def __init__(self, spark: SparkSession, job_dir: str, table: TypedTable, key: str):
        super().__init__(spark, job_dir)
        self.table = table
        self.key = key
        self.dataset = f"{self.folder}/{table.spec.dataset_name}.json"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.table.schema).json(self.dataset)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        new_keys_df = source_df.select(self.key).dropna().dropDuplicates()
        records_df = self.table.rows_for(new_keys_df, F.col(self.key) - 1)
        return records_df.writeStream.format("json").options(
            path=self.dataset, ignoreNullFields=False
        )
