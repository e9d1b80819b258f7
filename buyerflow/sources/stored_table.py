"""Partitioned Parquet tables updated by dynamic partition overwrite."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerflow.functions.frames import create_empty_df
from buyerflow.sources.files import FileSystem


class PartitionedTable:
    """A plain Parquet table in `<path>/data` that tracks its completed batches.

    Writes overwrite only the affected partitions, so their cost scales with those partitions.
    Values of `partition_col` must be non-null dates, numbers or strings without special characters.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition_col
        self._files = FileSystem(spark, path)
        self._data = f"{path}/data"

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first write."""
        if not self._files.exists(self._data):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self._data)
        return df.selectExpr(*self.schema.names)

    def replace(self, df: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""
        to_truncate = {
            value for value in partitions if self._files.exists(self._folder_of(value))
        }
        if to_truncate:
            to_truncate -= {
                row[0] for row in df.select(self.partition).distinct().collect()
            }
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._data, mode="overwrite", partitionBy=self.partition)
        for value in to_truncate:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.partition)
            empty_df.write.parquet(self._folder_of(value), "overwrite")

    def batches(self) -> set[str]:
        """Return the IDs of all batches marked as complete."""
        return set(self._files.names_in(f"{self._data}/_batches"))

    def record(self, batch_id: str) -> None:
        self._files.touch(f"{self._data}/_batches/{batch_id}")

    def _folder_of(self, value: object) -> str:
        return f"{self._data}/{self.partition}={value}"
