"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import os
import time
from datetime import datetime, timedelta
from random import Random

import pytest

from buyerflow.catalog import discover_jobs
from buyerflow.definitions import load_sql_definitions
from buyerflow.sources.files import FileSystem
from buyerflow.streaming.customers import (
    stream_buyer_segments,
    stream_signup_activation,
)
from buyerflow.streaming.runner import StreamOptions
from buyerflow.streaming.sales import stream_breakdowns, stream_unique_txns
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_same_table, run_sql
from tests.measuring import measured_work
from tests.stopping import stopped_at
from tests.tables import add_file, product, registration, txn, write_tables

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
ONE_FILE_PER_BATCH = StreamOptions(max_bytes_per_batch=1)
# Streams that write multiple tables per batch are interrupted just before the final write.
OUTPUT_TABLE_COUNTS = {"stream_monthly_sales": 2, "stream_signup_activation": 3}


def list_commits(output_dir):
    return sorted(
        (output_dir / "checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )


def delete_last_commit(output_dir):
    """Simulate a crash between the last batch's writes and its checkpoint commit."""
    last_commit = list_commits(output_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_handles_out_of_order_data_with_restarts_and_replays(spark, tmp_path, name):
    rows = generate_edge_case_rows(seed=1)
    txns = rows.pop("txns")
    registrations = rows.pop("registrations")
    Random(0).shuffle(txns)
    data_dir = write_tables(
        tmp_path, **rows, txns=txns[0::3], registrations=registrations[0::2]
    )
    output_dir = tmp_path / "out"

    def run_stream():
        return STREAMING_JOBS[name](
            spark, data_dir, output_dir=str(output_dir), options=ONE_FILE_PER_BATCH
        )

    add_file(data_dir, "txns", txns[1::3])
    run_stream()
    add_file(data_dir, "txns", txns[2::3])
    add_file(data_dir, "registrations", registrations[1::2])
    delete_last_commit(output_dir)
    with stopped_at(FileSystem, "write_new", call=OUTPUT_TABLE_COUNTS.get(name, 1)):
        run_stream()

    assert_same_table(run_stream(), run_sql(load_sql_definitions()[name], data_dir))
    assert len(list_commits(output_dir)) == 3


@pytest.mark.parametrize("name", ["stream_unique_txns", "stream_buyer_segments"])
def test_compaction_between_batches_preserves_results(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("buyerflow.sources.versioned_table.PIECES_PER_COMPACTION", 2)
    duplicate_txn = txn("a", "2024-04-10")
    data_dir = write_tables(tmp_path, txns=[duplicate_txn])
    for month in (1, 3, 4):
        new_txns = [txn("a", f"2024-0{month}-15"), txn("b", "2024-04-01")]
        add_file(data_dir, "txns", [duplicate_txn, *new_txns])
    result = STREAMING_JOBS[name](
        spark, data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )
    assert_same_table(result, run_sql(load_sql_definitions()[name], data_dir))


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    data_dir = write_tables(tmp_path, txns=[txn("a", "2024-03-10")])
    assert stream_unique_txns(spark, data_dir, str(tmp_path / "out")).count() == 1
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        add_file(data_dir, "txns", [txn("b", "2024-03-11")]),
        (one_year_ago, one_year_ago),
    )
    assert stream_unique_txns(spark, data_dir, str(tmp_path / "out")).count() == 2


def test_late_data_updates_previously_assigned_segments(spark, tmp_path):
    data_dir = write_tables(tmp_path, txns=[txn("a", "2024-03-10")])

    def collect_segments():
        result = stream_buyer_segments(spark, data_dir, str(tmp_path / "out"))
        return [row.segment for row in sorted(result.collect())]

    assert collect_segments() == ["unknown"]
    add_file(data_dir, "registrations", [registration("a", "2024-02-01")])
    assert collect_segments() == ["new_prev_month"]
    add_file(data_dir, "txns", [txn("a", "2024-02-20")])
    assert collect_segments() == ["new_same_month", "existing_retained"]


def test_activation_window_spans_two_month_boundaries_in_either_arrival_order(
    spark, tmp_path
):
    signup_ts = "2025-01-31 12:00:00"
    last_eligible_ts = "2025-03-02 11:59:59.999999"
    data_dir = write_tables(
        tmp_path,
        registrations=[registration("a", signup_ts)],
        txns=[txn("b", last_eligible_ts)],
    )

    def collect_activations():
        result = stream_signup_activation(spark, data_dir, str(tmp_path / "out"))
        return sorted(result.select("customer_id", "purchases").collect())

    assert collect_activations() == []
    add_file(
        data_dir, "txns", [txn("a", last_eligible_ts), txn("a", "2025-03-02 12:00:00")]
    )
    assert collect_activations() == [("a", 1)]
    add_file(data_dir, "registrations", [registration("b", signup_ts)])
    assert collect_activations() == [("a", 1), ("b", 1)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_unique_txns",
        "stream_monthly_sales",
        "stream_buyer_segments",
        "stream_signup_activation",
    ],
)
def test_late_batch_shuffle_does_not_grow_with_table_size(spark, tmp_path, name):
    def measure_late_batch_shuffle(size):
        base_dir = tmp_path / str(size)
        timestamps = [
            datetime(2024, 1, 1) + timedelta(days=90) * n / size for n in range(size)
        ]
        data_dir = write_tables(
            base_dir,
            txns=[
                txn(buyer, ts)
                for n, ts in enumerate(timestamps)
                for buyer in (f"c{n}", "till")
            ],
            registrations=[
                registration(f"c{n}", ts) for n, ts in enumerate(timestamps)
            ],
        )
        STREAMING_JOBS[name](spark, data_dir, output_dir=str(base_dir / "out"))
        late_txns = [
            txn(buyer, f"2024-0{m}-15")
            for buyer in ("c1", "new", "till")
            for m in (1, 2, 3)
        ]
        add_file(data_dir, "txns", late_txns)
        with measured_work(spark, base_dir) as metrics:
            result = STREAMING_JOBS[name](
                spark, data_dir, output_dir=str(base_dir / "out")
            )
        assert_same_table(result, run_sql(load_sql_definitions()[name], data_dir))
        return metrics.rows_shuffled

    assert 0 < measure_late_batch_shuffle(5000) <= 1.2 * measure_late_batch_shuffle(500)


def test_hot_product_key_does_not_cause_task_skew_without_broadcast(
    spark, at_scale, tmp_path
):
    txns = [
        txn(f"c{n}", "2024-05-05", variant_id=n % 50 if n % 2 else 0)
        for n in range(6000)
    ]
    products = [product(n, "games") for n in range(50)]
    with measured_work(spark, tmp_path) as metrics:
        breakdowns = stream_breakdowns(
            spark, write_tables(tmp_path, txns=txns, products=products)
        )
    assert breakdowns.first().purchases == 6000
    assert metrics.most_rows_in_a_task < 100
