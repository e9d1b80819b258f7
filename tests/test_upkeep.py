"""Tests for stored table maintenance under reruns, replayed batches and interruptions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import permutations
from pathlib import Path

import pytest

from buyerflow import DEFAULT_WINDOW, ReportWindow
from buyerflow.definitions import load_sql_definitions
from buyerflow.operators.customers import DORMANT_POOLS
from buyerflow.plans import loads, upkeep
from buyerflow.plans.customers import dormant_audience
from buyerflow.plans.editions import report_editions
from buyerflow.plans.inputs import Inputs
from buyerflow.sources.files import FileSystem
from buyerflow.sources.stored_table import PartitionedTable
from buyerflow.sources.versioned_table import VersionedTable, make_reducer
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_same_table, run_sql
from tests.measuring import measured_work
from tests.stopping import stopped_at
from tests.tables import add_file, change, registration, txn, write_tables

DEFINITIONS = load_sql_definitions()
UPSERT_JOBS = [
    "buyer_months_upsert",
    "customer_milestones_upsert",
    "status_change_merge",
]
INCREMENTAL_TABLES = ("txns", "registrations")
MARCH = datetime(2026, 3, 1)
APRIL = datetime(2026, 4, 1)


def list_data_files(directory, partition="*"):
    return set(directory.glob(f"**/data/**/{partition}/*.parquet"))


def filter_by_load_time(rows, start, end):
    return {
        t: [row for row in rows[t] if start <= row["loaded_at"] < end]
        for t in INCREMENTAL_TABLES
    }


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_upserts_are_resumable_and_idempotent(spark, awkward_dir, tmp_path, name):
    def run_job():
        return getattr(upkeep, name)(spark, awkward_dir, output_dir=str(tmp_path))

    # Each step commits by writing one small file. Interrupt each run one step later than the last.
    with stopped_at(FileSystem, "write_new"):
        run_job()
    for _ in range(4 if name == "status_change_merge" else 3):
        with stopped_at(FileSystem, "write_new", call=2):
            run_job()
    expected = run_sql(DEFINITIONS[name], awkward_dir)
    assert_same_table(run_job(), expected)

    files = list_data_files(tmp_path)
    assert_same_table(run_job(), expected)
    assert files and list_data_files(tmp_path) == files


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_upserts_handle_out_of_order_batches(spark, tmp_path, name):
    times = ["2026-02-10", "2026-03-10", "2026-04-10"]
    changes = [change(n, n, "REFUNDED", "2026-05-01") for n in range(4)]

    def check_batch_order(order):
        run_dir = tmp_path / "".join(map(str, order))
        data_dir = write_tables(run_dir, txn_status_changes=changes)
        for n in order:
            late_txn = txn("a", f"2026-01-0{3 - n}", loaded_at=times[n], txn_id=n)
            add_file(
                data_dir, "txns", [late_txn, txn(f"only-{n}", times[n], txn_id=10 + n)]
            )
            add_file(data_dir, "registrations", [registration("a", times[n])])
            result_df = getattr(upkeep, name)(
                spark, data_dir, output_dir=str(run_dir / "out")
            )
        assert_same_table(result_df, run_sql(DEFINITIONS[name], data_dir))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_batch_order, permutations(range(3))))


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_rerun_ingests_new_files_regardless_of_load_time(spark, tmp_path, name):
    rows = generate_edge_case_rows()
    latest_txn = max(rows["txns"], key=lambda row: row["loaded_at"])
    data_dir = write_tables(
        tmp_path,
        **{**rows, **{table: rows[table][::2] for table in INCREMENTAL_TABLES}},
    )
    add_file(data_dir, "txns", [latest_txn])
    job = getattr(upkeep, name)
    output_dir = str(tmp_path / "out")

    job(spark, data_dir, output_dir=output_dir)
    add_file(
        data_dir, "txns", [txn("tied", "2024-01-01", loaded_at=latest_txn["loaded_at"])]
    )
    with stopped_at(FileSystem, "write_new", call=2):
        job(spark, data_dir, output_dir=output_dir)
    for table in INCREMENTAL_TABLES:
        add_file(data_dir, table, rows[table][1::2])

    assert_same_table(
        job(spark, data_dir, output_dir=output_dir),
        run_sql(DEFINITIONS[name], data_dir),
    )


def test_raises_if_ingested_file_is_modified(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    output_dir = str(tmp_path / "out")
    ingested_file = add_file(data_dir, "txns", [txn("a", "2024-01-01")])
    upkeep.buyer_months_upsert(spark, data_dir, output_dir=output_dir)
    larger_file = add_file(
        tmp_path / "other", "txns", [txn(buyer, "2024-01-01") for buyer in "abc"]
    )
    ingested_file.write_bytes(larger_file.read_bytes())
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        upkeep.buyer_months_upsert(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_small_batch_is_written_once_without_rewriting_existing_files(
    spark, tmp_path, name
):
    data_dir = write_tables(
        tmp_path, txns=[txn(f"old-{n}", "2024-01-05") for n in range(2000)]
    )
    job = getattr(upkeep, name)
    output_dir = tmp_path / "out"
    files_before = set(job(spark, data_dir, output_dir=str(output_dir)).inputFiles())

    txn_date = "2024-02-05" if name == "buyer_months_upsert" else "2024-01-09"
    add_file(data_dir, "txns", [txn(f"old-{n}", txn_date) for n in range(100)])
    with measured_work(spark, tmp_path) as metrics:
        files_after = set(job(spark, data_dir, output_dir=str(output_dir)).inputFiles())

    assert files_before < files_after
    # Two of the jobs also stage the batch's keys to identify the affected rows in the target table.
    assert metrics.rows_written == (
        100 if name == "customer_milestones_upsert" else 200
    )


def test_compacts_appends_and_lists_superseded_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("buyerflow.sources.versioned_table.PIECES_PER_COMPACTION", 2)

    def open_table():
        reducer = make_reducer(["key"], amount="sum")
        return VersionedTable(
            spark, str(tmp_path), "key long, amount long", fold=reducer
        )

    batch_df = spark.range(3).selectExpr("id AS key", "1 AS amount")
    open_table().append("earlier-run", batch_df)
    (previous_run_path,) = (tmp_path / "data").iterdir()
    table = open_table()
    for batch_name in "abcdef":
        table.append(batch_name, batch_df)

    assert sorted(open_table().read().collect()) == [(0, 7), (1, 7), (2, 7)]
    assert list(map(Path, table.superseded())) == [previous_run_path]
    assert len(list((tmp_path / "data").iterdir())) == 1 + 3


def test_changing_report_window_between_runs_does_not_double_count(
    spark, awkward_dir, tmp_path
):
    for window in (ReportWindow(date(2024, 1, 1), date(2025, 1, 1)), DEFAULT_WINDOW):
        result_df = upkeep.buyer_months_upsert(
            spark, awkward_dir, window, str(tmp_path)
        )
    assert_same_table(
        result_df, run_sql(DEFINITIONS["buyer_months_upsert"], awkward_dir)
    )


def test_interrupted_merge_leaves_table_unchanged(spark, awkward_dir, tmp_path):
    txns_df = Inputs(spark, awkward_dir).txns
    table = loads.open_buyer_month_table(spark, str(tmp_path))
    with stopped_at(FileSystem, "write_new"):
        loads.merge_buyer_months(table, "all", txns_df)
    assert loads.open_buyer_month_table(spark, str(tmp_path)).read().isEmpty()
    for _ in range(2):
        loads.merge_buyer_months(table, "all", txns_df)
    assert_same_table(
        table.read(), run_sql(DEFINITIONS["buyer_months_upsert"], awkward_dir)
    )


def test_rejects_invalid_batch_name(spark, empty_dir, tmp_path):
    table = loads.open_buyer_month_table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="batch name"):
        loads.merge_buyer_months(table, "../up", Inputs(spark, empty_dir).txns)


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    table = loads.open_buyer_month_table(spark, str(tmp_path))

    def merge_batch(batch_name, *rows):
        txns_df = Inputs(
            spark, write_tables(tmp_path / batch_name, txns=list(rows))
        ).txns
        loads.merge_buyer_months(table, batch_name, txns_df)

    merge_batch("first", txn("a", "2024-01-05", 1), txn("a", "2024-02-05", 2))
    february_files = list_data_files(tmp_path, "report_month=2024-02-01")
    merge_batch("late", txn("a", "2024-01-02", 4), txn("b", "2024-01-09", 8))

    assert list_data_files(tmp_path, "report_month=2024-02-01") == february_files
    assert sorted(
        table.read().select("customer_id", "purchases", "revenue").collect()
    ) == [
        ("a", 1, 2),
        ("a", 2, 5),
        ("b", 1, 8),
    ]
    assert february_files and not table.superseded()


def test_status_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    table = loads.open_transaction_table(spark, str(tmp_path / "txns"))
    change_log = loads.open_change_table(spark, str(tmp_path / "changes"))
    loads.append_transactions(table, change_log, "all", inputs.txns)
    for i, predicate in enumerate(
        ["change_id > 400", "change_id % 2 = 0", "change_id <= 450"]
    ):
        loads.merge_status_changes(
            table, change_log, str(i), inputs.status_changes.filter(predicate)
        )

    files = list_data_files(tmp_path / "txns")
    loads.merge_status_changes(table, change_log, "replay", inputs.status_changes)
    assert list_data_files(tmp_path / "txns") == files

    expected = run_sql(DEFINITIONS["status_change_merge"], awkward_dir)
    assert_same_table(table.read().select(*expected.column_names), expected)
    without_status_df = inputs.txns.drop("status")
    assert_same_table(
        table.read().select(*without_status_df.columns), without_status_df
    )
    unmatched_df = inputs.status_changes.filter("txn_id < 0").distinct()
    assert_same_table(loads.get_unmatched_changes(change_log), unmatched_df)


@pytest.mark.parametrize(
    "copies", [0, 3000], ids=["distinct ids", "one id in most rows"]
)
def test_status_merge_shuffles_full_rows_once(
    spark, at_scale, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr("buyerflow.operators.blocks.ROWS_PER_BLOCK", 100)
    monkeypatch.setattr("buyerflow.operators.blocks.STORED_BYTES_PER_TASK", 2000)
    txn_ids = [*[0] * copies, *range(4000 - copies)]
    txns = [
        txn("a", f"2024-0{1 + n % 3}-05", txn_id=txn_id)
        for n, txn_id in enumerate(txn_ids)
    ]
    changes = [change(n, n, "REFUNDED", "2024-05-01") for n in range(0, 4001, 200)]
    data_dir = write_tables(tmp_path, txns=txns, txn_status_changes=changes)
    inputs = Inputs(spark, data_dir)
    table = loads.open_transaction_table(spark, str(tmp_path / "txns"))
    change_log = loads.open_change_table(spark, str(tmp_path / "changes"))
    loads.append_transactions(table, change_log, "all", inputs.txns)

    with measured_work(spark, tmp_path) as metrics:
        loads.merge_status_changes(table, change_log, "refunds", inputs.status_changes)

    # Expect one shuffle of the keys to find the changed rows, and one of the full rows.
    assert metrics.rows_shuffled < 2.9 * len(txns)
    assert metrics.most_rows_in_a_task < len(txns) / 2
    expected = run_sql(DEFINITIONS["status_change_merge"], data_dir)
    assert_same_table(table.read().select(*expected.column_names), expected)


def test_backfill_skips_complete_months_and_rewrites_incomplete_ones(
    spark, awkward_dir, tmp_path
):
    with stopped_at(PartitionedTable, "record", call=3):
        upkeep.segment_backfill_resume(spark, awkward_dir, output_dir=str(tmp_path))
    committed_files = list_data_files(tmp_path, "report_month=2024-0[12]-01")
    uncommitted_files = list_data_files(tmp_path) - committed_files

    resumed_df = upkeep.segment_backfill_resume(
        spark, awkward_dir, output_dir=str(tmp_path)
    )

    assert committed_files and committed_files <= list_data_files(tmp_path)
    assert uncommitted_files and not uncommitted_files & list_data_files(tmp_path)
    assert_same_table(
        resumed_df, run_sql(DEFINITIONS["segment_backfill_resume"], awkward_dir)
    )


def test_overwrites_audience_partitions_even_when_pool_is_empty(spark, tmp_path):
    def refresh_audiences(run_name, *txns):
        signups = [registration("a", "2025-01-01")]
        data_dir = write_tables(
            tmp_path / run_name, txns=list(txns), registrations=signups
        )
        dormant_audience(spark, data_dir, output_dir=str(tmp_path))
        audience_dfs = (
            spark.read.parquet(f"{tmp_path}/data/pool={pool}") for pool in DORMANT_POOLS
        )
        return [[row.customer_id for row in df.collect()] for df in audience_dfs]

    assert refresh_audiences("before", txn("b", "2026-02-28")) == [["a"], ["b"]]
    assert refresh_audiences(
        "after", txn("a", "2026-02-28"), txn("b", "2026-03-01")
    ) == [[], ["a"]]
