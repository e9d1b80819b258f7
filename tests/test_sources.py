"""Test schema validation, text exports, JDBC ingestion and the scratch directory."""

import math
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import functions as F
from buyerflow.plans.audits import input_validation
from buyerflow.plans.upkeep import buyer_months_upsert
from buyerflow.sources.schemas import (
    PRODUCTS,
    REGISTRATIONS,
    TRANSACTIONS,
    SchemaError,
)
from buyerflow.sources.scratch import new_scratch_path
from buyerflow.sources.tables import scan_table, scan_transactions
from buyerflow.streaming.sales import stream_unique_txns
from tests.tables import add_file, txn, write_tables


def write_altered_transactions(spark, tmp_path, transform):
    """Write input tables, applying `transform` to the transactions, and return their directory."""
    source_dir = write_tables(
        tmp_path / "source", txns=[txn("a", "2024-01-05", "1.50")]
    )
    transform(scan_transactions(spark, source_dir)).write.parquet(
        TRANSACTIONS.path_in(str(tmp_path))
    )
    for table in (REGISTRATIONS, PRODUCTS):
        add_file(tmp_path, table.name, [])
    return str(tmp_path)


def test_validation_reports_missing_and_incompatible_columns(spark, tmp_path):
    def break_schema(txns):
        return txns.drop("status").withColumn("fees", F.lit("none"))

    message = "table txns: column status is missing; column fees is string"
    with pytest.raises(SchemaError, match=message):
        input_validation(
            spark, write_altered_transactions(spark, tmp_path, break_schema)
        )


def test_narrower_types_pass_validation_and_are_upcast_on_read(spark, tmp_path):
    dtypes = {"variant_id": "int", "total_price": "decimal(9,1)", "created_at": "date"}

    def downcast(txns):
        return txns.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
        )

    data_dir = write_altered_transactions(spark, tmp_path, downcast)
    assert input_validation(spark, data_dir).count() == 13
    row = scan_transactions(spark, data_dir).select(*dtypes).first()
    assert row == (1, Decimal("1.50"), datetime(2024, 1, 5))


def test_timestamps_are_read_in_session_time_zone(spark, spark_conf, tmp_path):
    spark_conf("spark.sql.session.timeZone", "Asia/Baghdad")
    overrides = {
        "created_at": F.expr("TIMESTAMP '2024-02-01 01:00:00'"),
        "total_price": F.lit(19.99).cast("float"),
        "customer_id": F.lit(7),
    }
    data_dir = write_altered_transactions(
        spark, tmp_path, lambda txns: txns.withColumns(overrides)
    )
    expected = [(datetime(2024, 2, 1, 1), Decimal("19.99"), "7")]
    for txns in (
        scan_transactions(spark, data_dir),
        stream_unique_txns(spark, data_dir),
    ):
        assert txns.select(*overrides).collect() == expected


def make_export_line(**overrides):
    valid_fields = {
        "txn_id": "7",
        "customer_id": "a",
        "created_at": "2024-02-29 23:59:59",
        "status": "SUCCESS",
        "total_price": "-12.5",
        "fees": r"\N",
        "donation_amount": "0",
        "marketplace_name": "app",
        "variant_id": "3",
    }
    return "\t".join({**valid_fields, **overrides}.values())


# Synthetic export lines, most of which are intentionally malformed.
REJECT_REASONS = {
    make_export_line(): None,
    make_export_line(customer_id=' "a" ', status="", variant_id=r"\N"): None,
    make_export_line(txn_id="9" * 18, total_price="9" * 16 + ".99"): None,
    make_export_line(created_at="1970-01-01 00:00:00"): None,
    make_export_line(created_at="2024-03-31 00:30:00"): None,
    "": "field_count",
    make_export_line() + "\t": "field_count",
    make_export_line(txn_id=r"\N"): "bad_id",
    make_export_line(txn_id="9" * 19): "bad_id",
    make_export_line(txn_id="٧"): "bad_id",
    make_export_line(variant_id="3\r"): "bad_id",
    make_export_line(variant_id="", customer_id=""): "bad_id",
    make_export_line(customer_id="", created_at="never"): "no_customer",
    make_export_line(customer_id=r"\N"): "no_customer",
    make_export_line(created_at=r"\N"): "bad_time",
    make_export_line(created_at="2023-02-29 10:00:00", fees="x"): "bad_time",
    make_export_line(created_at="2024-01-01 24:00:00"): "bad_time",
    make_export_line(created_at="2024-01-01 23:59:60"): "bad_time",
    make_export_line(created_at="1969-12-31 23:59:59"): "bad_time",
    make_export_line(created_at="2024-01-01T10:00:00"): "bad_time",
    make_export_line(fees=""): "bad_money",
    make_export_line(total_price="1."): "bad_money",
    make_export_line(total_price="1.234"): "bad_money",
    make_export_line(donation_amount="1e3"): "bad_money",
    make_export_line(total_price="1" * 17): "bad_money",
}
LINES = [
    {"line_id": line_id, "file_name": "day.tsv", "line_text": text}
    for line_id, text in enumerate(REJECT_REASONS)
]


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM; no port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


def load(df, url, table):
    df.toDF(*map(str.upper, df.columns)).write.jdbc(url, table)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
