"""Ingest sales from an external system as transactions, quarantining invalid rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from buyerflow.functions.frames import union_by_name
from buyerflow.settings import SUCCESS
from buyerflow.sources import schemas
from buyerflow.sources.files import FileSystem
from buyerflow.sources.schemas import (
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
)

REQUIRED_COLUMNS = ("txn_id", "customer_id", "created_at", "status", "total_price")
_MONEY_COLUMNS = ("total_price", "fees", "donation_amount")


@dataclass(frozen=True)
class SourceMapping:
    """Mapping from a source schema to the transaction schema.

    `columns` maps transaction columns to source columns; unmapped columns become null.
    `success_status` is the source's status value for a completed purchase, and `zone` is the time
    zone used to convert timezone-aware timestamps to local time.
    """

    columns: Mapping[str, str]
    success_status: str
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if missing := [name for name in REQUIRED_COLUMNS if name not in self.columns]:
            raise ValueError(f"the mapping names no source for {', '.join(missing)}")


def map_transactions(df: DataFrame, mapping: SourceMapping) -> DataFrame:
    """Map source rows to the transaction schema and flag invalid rows.

    Returns `txn_id`, `reject_reason`, the remaining transaction columns (null for rejected rows)
    and the `original` row. Raises `SchemaError` for a missing column or an incompatible type.
    """
    original = F.struct("*").alias("original")
    mapped = schemas.apply_column_mapping(
        df.select("*", original), TRANSACTIONS, mapping.columns
    )
    unmapped = (
        F.lit(None).alias(n) for n in TRANSACTION_COLUMNS if n not in mapping.columns
    )
    mapped = mapped.select("original", *mapping.columns, *unmapped)
    schemas.check_schema(mapped.schema, TRANSACTIONS, may_lack=["loaded_at"])

    casts = {
        field.name: _cast_field(field, mapped.schema[field.name].dataType, mapping)
        for field in TRANSACTION_FIELDS
    }
    cast_failures = [
        F.isnotnull(name) & F.isnull(casts[name]) for name in _MONEY_COLUMNS
    ]
    reason = (
        F.when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull("created_at"), "bad_time")
        .when(F.greatest(*cast_failures), "bad_money")
    )
    txn_id = casts.pop("txn_id").alias("txn_id")
    value_cols = (
        F.when(F.isnull(reason), value).alias(name) for name, value in casts.items()
    )
    return mapped.select(txn_id, reason.alias("reject_reason"), *value_cols, "original")


def _cast_field(
    field: StructField, source_type: DataType, mapping: SourceMapping
) -> Column:
    string_col = F.col(field.name).cast("string")
    if field.name == "status":
        return F.when(string_col == mapping.success_status, SUCCESS).otherwise(
            string_col
        )
    if isinstance(source_type, FloatType | DoubleType):
        # Cast via string: a float's shortest representation recovers the original decimal price.
        return string_col.try_cast(field.dataType)
    return schemas.converted(field, source_type, mapping.zone)


def ingest_mapped(df: DataFrame, mapping: SourceMapping, data_dir: str) -> DataFrame:
    """Append rows whose `txn_id` is not already stored, and return all stored rows.

    Accepted rows are written to the transaction table in `data_dir` for the report to read.
    Rejected rows go to `<data_dir>/quarantine.parquet` with their reason and original values.
    """
    spark = df.sparkSession
    mapped = map_transactions(df, mapping)
    accepted = mapped.filter("reject_reason IS NULL").select(*TRANSACTION_COLUMNS)
    rejected = mapped.select("txn_id", "reject_reason", "original").dropna(
        subset="reject_reason"
    )
    outputs = {
        TRANSACTIONS.path_in(data_dir): accepted,
        f"{data_dir}/quarantine.parquet": rejected,
    }

    def read_output(path: str) -> DataFrame:
        return spark.read.schema(outputs[path].schema).parquet(path)

    for path, output_df in outputs.items():
        if FileSystem(spark, path).exists(path):
            existing_ids = read_output(path).selectExpr("txn_id AS known_id").distinct()
            output_df = output_df.join(
                existing_ids, F.expr("txn_id <=> known_id"), "anti"
            )
        output_df.write.parquet(path, mode="append")
    return union_by_name(*map(read_output, outputs)).select(
        *mapped.drop("original").columns
    )
