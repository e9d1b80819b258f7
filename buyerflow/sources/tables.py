"""Read input tables, validating and casting them to their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from buyerflow.settings import LabelMap
from buyerflow.sources import schemas
from buyerflow.sources.schemas import InputTable

REPORT_INPUTS = (schemas.TRANSACTIONS, schemas.REGISTRATIONS, schemas.PRODUCTS)


@dataclass(frozen=True)
class ReportTables:
    """The report's raw inputs, each given as a DataFrame or a table name.

    `zone` is used to convert timezone-aware timestamps to local time and defaults to the session
    time zone. `columns` maps declared column names to source names for each input where they
    differ, for example `{"txns": {"customer_id": "buyer"}}`.
    """

    txns: DataFrame | str
    registrations: DataFrame | str
    products: DataFrame | str
    zone: str | None = None
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, **options: object
    ) -> "ReportTables":
        return cls(
            *(read_raw_table(spark, data_dir, table) for table in REPORT_INPUTS),
            **options
        )

    def unconverted(self, spark: SparkSession, table: InputTable) -> DataFrame:
        """Read an input and apply its column mapping without casting types."""
        source = getattr(self, table.name)
        df = spark.table(source) if isinstance(source, str) else source
        return schemas.apply_column_mapping(df, table, self.columns.get(table.name, {}))

    def read(self, spark: SparkSession, table: InputTable) -> DataFrame:
        return schemas.normalize_types(self.unconverted(spark, table), table, self.zone)


def read_raw_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read a table with its inferred schema, or with the declared schema if it has no files."""
    try:
        return spark.read.parquet(table.path_in(data_dir))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(table.schema).parquet(table.path_in(data_dir))


def scan_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read a table from `data_dir` and apply `normalize_types`."""
    return schemas.normalize_types(read_raw_table(spark, data_dir, table), table)


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions of every status, including duplicates."""
    return scan_table(spark, data_dir, schemas.TRANSACTIONS)


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read registrations. A customer can have multiple rows."""
    return scan_table(spark, data_dir, schemas.REGISTRATIONS)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalogue. A variant can have multiple rows."""
    return scan_table(spark, data_dir, schemas.PRODUCTS)


def read_label_map(spark: SparkSession, data_dir: str, table: InputTable) -> LabelMap:
    """Load a mapping table into a `LabelMap`, ordered by `map_order` and then by label."""
    entries = scan_table(spark, data_dir, table).collect()
    entries.sort(key=lambda entry: (entry.map_order, entry.label))
    return LabelMap({entry.raw_name: entry.label for entry in entries})
