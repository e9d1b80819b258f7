"""Ingest tab-separated transaction exports, quarantining lines that fail schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.columns import is_non_empty, fill_null
from buyerflow.sources.files import FileSystem
from buyerflow.sources.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS

NULL_MARKER = r"\N"

# Validation patterns; each must match the entire field.
ID_PATTERN = r"[0-9]{1,18}"
MONEY_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add `reject_reason` and the typed transaction columns, which are null on rejected lines.

    Fields are not trimmed, unquoted or unescaped.
    """
    fields = F.col("fields")
    raw_df = lines.withColumn("fields", F.split("line_text", "\t", -1)).withColumns(
        {
            name: F.nullif(F.get(fields, index), F.lit(NULL_MARKER))
            for index, name in enumerate(TRANSACTION_COLUMNS)
        }
    )
    cast_if_valid = (
        "if(reject_reason IS NULL, try_cast({0} AS {1}), NULL) AS {0}".format
    )
    cast_exprs = (
        cast_if_valid(field.name, field.dataType.simpleString())
        for field in TRANSACTION_FIELDS
    )
    validated_df = raw_df.withColumn("reject_reason", _reject_reason())
    return validated_df.selectExpr(*lines.columns, "reject_reason", *cast_exprs)


def _reject_reason() -> Column:
    ids_valid = _matches_pattern("txn_id", ID_PATTERN) & _matches_pattern(
        "variant_id", ID_PATTERN, optional=True
    )
    timestamp_valid = _matches_pattern("created_at", TIME_PATTERN) & F.expr(
        "coalesce(year(try_cast(created_at AS timestamp_ntz)) >= 1970, false)"
    )
    amounts_valid = (
        _matches_pattern("total_price", MONEY_PATTERN, optional=True)
        & _matches_pattern("fees", MONEY_PATTERN, optional=True)
        & _matches_pattern("donation_amount", MONEY_PATTERN, optional=True)
    )
    return (
        F.when(F.size("fields") != len(TRANSACTION_COLUMNS), "field_count")
        .when(~ids_valid, "bad_id")
        .when(~is_non_empty("customer_id"), "no_customer")
        .when(~timestamp_valid, "bad_time")
        .when(~amounts_valid, "bad_money")
    )


def _matches_pattern(field: str, pattern: str, optional: bool = False) -> Column:
    # Anchor with `\z` because `$` would accept a trailing carriage return.
    return fill_null(F.col(field).rlike(rf"\A(?:{pattern})\z"), optional)


def ingest_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append the lines whose `line_id` is not already stored, and return all stored lines.

    A single pass writes two Parquet tables: typed rows to `<output_dir>/outcome=accepted`, and
    rejected lines with file name, original text and reason to `<output_dir>/outcome=quarantined`.
    """
    spark = lines.sparkSession
    if FileSystem(spark, output_dir).exists(output_dir):
        existing_ids = (
            spark.read.schema("line_id bigint").parquet(output_dir).select("line_id")
        )
        lines = lines.join(existing_ids, "line_id", "anti")
    output_df = parse_export_lines(lines).withColumns(
        {
            "line_text": F.expr("if(reject_reason IS NULL, NULL, line_text)"),
            "outcome": F.expr("if(reject_reason IS NULL, 'accepted', 'quarantined')"),
        }
    )
    output_df.write.parquet(output_dir, mode="append", partitionBy="outcome")
    return spark.read.schema(output_df.schema).parquet(output_dir)
