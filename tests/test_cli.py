import pytest
from pyspark.sql import functions as F

from buyerflow.cli import main
from buyerflow.plans.inputs import Inputs
from tests.tables import txn, write_tables

DATE_RANGE_ARGS = ["--start", "2024-03-01", "--end", "2024-05-01"]


def test_report(spark, awkward_dir, tmp_path):
    output = tmp_path / "report.csv"
    platform_map = tmp_path / "platforms.json"
    platform_map.write_text('{"shop-a": "Shops", "shop-b": "Shops"}')
    options = [
        "--currency",
        "EUR",
        "--platform-map",
        str(platform_map),
        *DATE_RANGE_ARGS,
    ]

    main(["report", "--data", awkward_dir, "--output", str(output), *options])

    lines = output.read_text(encoding="utf-8").splitlines()
    assert lines[:2] == ["Metric,Mar-24,Apr-24", "Global Calculations,,"]
    assert lines[2].startswith("Gross Sales (EUR),")
    assert [line.split(",")[0] for line in lines[82:87]] == [
        "Platform Breakdown - Revenue",
        "Shops",
        "  Growth",
        "  %share",
        "Platform Breakdown - Transactions",
    ]


def test_report_from_named_tables(spark, tmp_path):
    inputs = Inputs(
        spark, write_tables(tmp_path, txns=[txn("a", "2024-01-01", "19.99")])
    )
    sales = inputs.txns.withColumn(
        "created_at", F.expr("TIMESTAMP '2024-03-31 22:00:00Z'")
    )
    sales.withColumnRenamed("status", "state").createOrReplaceTempView("shop_sales")
    inputs.registrations.createOrReplaceTempView("shop_users")
    inputs.products.createOrReplaceTempView("shop_products")
    output = tmp_path / "report.csv"
    empty_map = tmp_path / "labels.json"
    empty_map.write_text("{}")
    source_args = "--tables shop_sales shop_users shop_products --zone +03:00 --column txns status state"
    map_args = ["--platform-map", str(empty_map), "--category-map", str(empty_map)]

    main(
        [
            "report",
            *source_args.split(),
            *map_args,
            "--output",
            str(output),
            *DATE_RANGE_ARGS,
        ]
    )

    assert (
        output.read_text(encoding="utf-8").splitlines()[2]
        == "Gross Sales (IQD),0,19.99"
    )


def test_run_saves_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "flows")
    main(
        [
            "run",
            "monthly_buyer_flows",
            "--data",
            awkward_dir,
            "--save",
            output_dir,
            *DATE_RANGE_ARGS,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "cohort_retention                  The retention triangle"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["run", "core_metrics", "--data", ".", "--start", "2024-01-15"],
            "first day of a month",
        ),
        (
            ["run", "cumulative_history", "--data", ".", *DATE_RANGE_ARGS],
            "does not take --start",
        ),
        (
            ["report", "--data", ".", "--output", "x", "--category-map", "."],
            "cannot read a label",
        ),
        (
            ["run", "acquisition_quality", "--data", ".", *DATE_RANGE_ARGS],
            "more than three months",
        ),
        (
            ["report", "--tables", "a", "b", "c", "--output", "x"],
            "give --data, or else",
        ),
        (["extract", "--output", "."], "set BUYERFLOW_JDBC_URL"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, capsys, monkeypatch, arguments, message
):
    monkeypatch.delenv("BUYERFLOW_JDBC_URL", raising=False)
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
