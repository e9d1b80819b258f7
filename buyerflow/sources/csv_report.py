"""Read and write the metric-by-month report as a single CSV file."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from buyerflow.sources.files import FileSystem, UniqueFolder

# Cast to decimal to avoid scientific notation; report values have at most two decimal places.
_CELL_FORMAT_SQL = r"""CASE `{month}`
    WHEN double('inf') THEN 'inf'
    WHEN double('-inf') THEN '-inf'
    ELSE regexp_replace(string(CAST(`{month}` AS decimal(38,2))), '[.]00$|0$', '')
END AS `{heading}`"""


def report_csv(report: DataFrame, path: str) -> None:
    """Write a wide report to `path` as UTF-8 CSV, creating the parent directory if needed.

    The header is `Metric,Jan-24,...`. Row order and indentation are preserved, and nulls become
    empty cells. The layout bounds the row count, so a single task writes the file. An existing
    file is replaced only once the new one is complete.
    """
    month_columns = [
        column for column in report.columns if column not in ("row_order", "metric")
    ]
    value_exprs = [
        _CELL_FORMAT_SQL.format(month=m, heading=m.capitalize().replace("_", "-"))
        for m in month_columns
    ]
    sorted_df = report.coalesce(1).sortWithinPartitions("row_order")
    fs = FileSystem(report.sparkSession, path)
    with UniqueFolder(
        report.sparkSession, posixpath.dirname(path) or ".", "staging"
    ) as staging_dir:
        sorted_df.selectExpr("metric AS Metric", *value_exprs).write.csv(
            staging_dir.path,
            header=True,
            encoding="UTF-8",
            compression="none",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        (part_file,) = fs.names_in(staging_dir.path, ".csv")
        fs.replace_file(f"{staging_dir.path}/{part_file}", path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report CSV back into its original wide format."""
    # multiLine makes the file non-splittable, so a single task numbers the rows in order.
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    value_exprs = [
        f"double(`{m}`) AS {m.lower().replace('-', '_')}" for m in raw_df.columns[1:]
    ]
    key_exprs = (
        "int(monotonically_increasing_id() + 1) AS row_order",
        "Metric AS metric",
    )
    return raw_df.selectExpr(*key_exprs, *value_exprs)
