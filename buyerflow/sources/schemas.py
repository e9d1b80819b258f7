"""Input table schemas, schema validation and type normalization."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from buyerflow.functions.columns import quoted
from buyerflow.functions.dates import to_local_time


class SchemaError(ValueError):
    """Raised when an input column is missing or cannot be cast to its declared type."""


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: StructType

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`, either a Parquet file or a directory."""
        return f"{data_dir}/{self.name}.parquet"


def _define_table(name: str, **columns: DataType) -> InputTable:
    return InputTable(
        name, StructType([StructField(*column) for column in columns.items()])
    )


_ID_TYPE = LongType()
_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
_PRICE_TYPE = DecimalType(18, 2)

TRANSACTIONS = _define_table(
    "txns",
    txn_id=_ID_TYPE,
    customer_id=_STRING_TYPE,
    created_at=_TIMESTAMP_TYPE,
    status=_STRING_TYPE,
    total_price=_PRICE_TYPE,
    fees=_PRICE_TYPE,
    donation_amount=_PRICE_TYPE,
    marketplace_name=_STRING_TYPE,
    variant_id=_ID_TYPE,
    loaded_at=_TIMESTAMP_TYPE,
)
REGISTRATIONS = _define_table(
    "registrations",
    customer_id=_STRING_TYPE,
    system_created_at=_TIMESTAMP_TYPE,
    phone_hash=_STRING_TYPE,
    device_id=_STRING_TYPE,
    loaded_at=_TIMESTAMP_TYPE,
)
PRODUCTS = _define_table(
    "products",
    variant_id=_ID_TYPE,
    transformed_category=_STRING_TYPE,
    variant_name=_STRING_TYPE,
)
PLATFORM_MAP = _define_table(
    "platform_map", raw_name=_STRING_TYPE, label=_STRING_TYPE, map_order=IntegerType()
)
CATEGORY_MAP = _define_table(
    "category_map", raw_name=_STRING_TYPE, label=_STRING_TYPE, map_order=IntegerType()
)
STATUS_CHANGES = _define_table(
    "txn_status_changes",
    change_id=_ID_TYPE,
    txn_id=_ID_TYPE,
    new_status=_STRING_TYPE,
    changed_at=_TIMESTAMP_TYPE,
)
EXPORT_LINES = _define_table(
    "txn_export_lines", line_id=_ID_TYPE, file_name=_STRING_TYPE, line_text=_STRING_TYPE
)

# Optional for the report; used by audits, loads, account linking and models.
EXTRA_COLUMNS = frozenset(
    {"txn_id", "loaded_at", "phone_hash", "device_id", "variant_name"}
)

# Business fields, excluding ingestion metadata. Rows that match on all of these are duplicates.
TRANSACTION_FIELDS = [
    field for field in TRANSACTIONS.schema if field.name != "loaded_at"
]
TRANSACTION_COLUMNS = [field.name for field in TRANSACTION_FIELDS]


def check_schema(
    schema: StructType, table: InputTable, may_lack: Collection[str] = ()
) -> None:
    """Validate `schema`, raising a `SchemaError` that lists all missing or incompatible columns."""
    types = {field.name.lower(): field.dataType for field in schema}
    errors = []
    for field in table.schema:
        if field.name not in types:
            if field.name not in may_lack:
                errors.append(f"column {field.name} is missing")
        elif not _is_castable(types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {types[field.name].simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table.name}: " + "; ".join(errors))


def _is_castable(source_type: DataType, target_type: DataType) -> bool:
    is_integer = (
        isinstance(source_type, IntegralType)
        or getattr(source_type, "scale", None) == 0
    )
    if isinstance(source_type, NullType):
        return True
    if target_type == _PRICE_TYPE:
        return isinstance(source_type, NumericType)
    if target_type == _TIMESTAMP_TYPE:
        return isinstance(source_type, TimestampNTZType | TimestampType | DateType)
    return is_integer or (
        target_type == _STRING_TYPE and isinstance(source_type, StringType)
    )


def apply_column_mapping(
    df: DataFrame, table: InputTable, columns: Mapping[str, str]
) -> DataFrame:
    """Add or replace declared columns using `columns`, a mapping of target to source names."""
    present = {name.lower() for name in df.columns}
    missing = [source for source in columns.values() if source.lower() not in present]
    unknown = [name for name in columns if name not in table.schema.names]
    errors = [f"column {source} is missing" for source in missing]
    errors += [f"{name} is not one of its columns" for name in unknown]
    if errors:
        raise SchemaError(f"table {table.name}: " + "; ".join(errors))
    return df.withColumns(
        {name: F.col(quoted(source)) for name, source in columns.items()}
    )


def normalize_types(
    df: DataFrame, table: InputTable, zone: str | None = None
) -> DataFrame:
    """Validate `df` against the table's schema and cast its columns to the declared types.

    Integer IDs are cast to strings where declared, and timezone-aware timestamps are converted to
    local time in `zone` (default: the session time zone). Amounts are rounded to cents from their
    exact value, with ties away from zero, so downstream sums are exact; amounts that overflow
    become null. Missing `EXTRA_COLUMNS` are not added.
    """
    check_schema(df.schema, table, may_lack=EXTRA_COLUMNS)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    target_fields = [field for field in table.schema if field.name in source_types]
    if df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in target_fields
    ]:
        return df
    return df.select(
        *(converted(f, source_types[f.name], zone).alias(f.name) for f in target_fields)
    )


def count_uncastable_amounts(txns: DataFrame) -> int:
    """Count the amounts in raw transactions that `normalize_types` would cast to null."""
    source_types = {field.name.lower(): field.dataType for field in txns.schema}
    counts = [
        F.count(field.name) - F.count(converted(field, source_types[field.name], None))
        for field in TRANSACTIONS.schema
        if field.dataType == _PRICE_TYPE != source_types[field.name]
    ]
    return sum(txns.agg(*counts).first()) if counts else 0


def converted(field: StructField, source_type: DataType, zone: str | None) -> Column:
    col = F.col(field.name)
    if field.dataType == _PRICE_TYPE:
        return (col.cast("double") if source_type == FloatType() else col).try_cast(
            _PRICE_TYPE
        )
    if zone and source_type == TimestampType():
        return to_local_time(col, zone)
    return col.cast(field.dataType)
