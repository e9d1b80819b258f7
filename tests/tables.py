"""Helpers for writing small test datasets. All rows are synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from buyerflow.sources import schemas

ORDERS = schemas.InputTable(
    "orders",
    StructType()
    .add("o_orderkey", LongType())
    .add("o_custkey", LongType())
    .add("o_orderstatus", StringType())
    .add("o_totalprice", DoubleType())
    .add("o_orderdate", TimestampNTZType()),
)
TABLES = {
    table.name: table
    for table in (
        schemas.TRANSACTIONS,
        schemas.REGISTRATIONS,
        schemas.PRODUCTS,
        schemas.PLATFORM_MAP,
        schemas.CATEGORY_MAP,
        schemas.STATUS_CHANGES,
        schemas.EXPORT_LINES,
        ORDERS,
    )
}

_ids = count(1)


def txn(
    customer: str, timestamp: str | datetime, price: object = 10, **overrides: object
) -> dict:
    """Build a transaction row, successful and loaded on time unless overridden."""
    return {
        "txn_id": next(_ids),
        "customer_id": customer,
        "created_at": timestamp,
        "status": "SUCCESS",
        "total_price": price,
        "marketplace_name": "app",
        "variant_id": 1,
        "loaded_at": timestamp,
        **overrides,
    }


def registration(customer: str, timestamp: str | datetime, **overrides: object) -> dict:
    return {
        "customer_id": customer,
        "system_created_at": timestamp,
        "loaded_at": timestamp,
        **overrides,
    }


def product(variant_id: int, category: str | None, name: str | None = None) -> dict:
    return {
        "variant_id": variant_id,
        "transformed_category": category,
        "variant_name": name,
    }


def change(change_id: int, txn_id: int, status: str, timestamp: str | datetime) -> dict:
    return {
        "change_id": change_id,
        "txn_id": txn_id,
        "new_status": status,
        "changed_at": timestamp,
    }


def label_rows(label_map: dict[str, str]) -> list[dict]:
    return [
        {"raw_name": name, "label": label, "map_order": order}
        for order, (name, label) in enumerate(label_map.items(), 1)
    ]


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `data_dir`, leaving unspecified tables empty."""
    for name in TABLES:
        add_file(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, name: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a table to simulate an incremental load."""
    schema = to_arrow_schema(TABLES[name].schema)
    columns = {
        f.name: [_cast_value(row.get(f.name), f.type) for row in rows] for f in schema
    }
    table_dir = Path(TABLES[name].path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{next(_ids):08}.parquet"
    pq.write_table(pa.table(columns, schema), file)
    return file


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_decimal(data_type) and value is not None:
        return Decimal(str(value))
    return value
