"""Test that stream results are independent of micro-batch boundaries, input order and restarts."""

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    create_raw_tables,
    settings,
    run_reference_sql,
    write_files,
)
from tillstar.session import DEFAULT_SETTINGS
from tillstar.sinks import ranged
from tillstar.sources.landed import read_batch_lines, read_raw_table
from tillstar.streaming.job import ForeignCheckpointError
from tillstar.streaming.monitors import LowStockAlerts, RejectMonitor
from tillstar.streaming.order_lines import FactStream, OrderLineDrops
from tillstar.streaming.orders import (
    CustomerStateStream,
    DailyRevenueStream,
    stream_new_vs_returning,
)
from tillstar.streaming.payments import PaymentMatchStream
from tillstar.streaming.replay import land_parquet, replay


@pytest.fixture
def folders(folder):
    return folder / "landing", folder / "job"


def remove_last_commit(job) -> None:
    """Delete the last checkpoint commit to simulate a crash just before the micro-batch commits."""
    commits_dir = f"{job.folder.path}/checkpoint/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        os.remove(f"{commits_dir}/{name}")


@pytest.mark.parametrize(
    "stream, sql",
    [
        (DailyRevenueStream, "stream_daily_revenue"),
        (CustomerStateStream, "stream_new_vs_returning"),
    ],
)
def test_order_streams_handle_out_of_order_data_duplicates_and_retries(
    spark, odd_dir, folders, stream, sql
):
    job = stream(*folders)
    replay(
        job,
        read_raw_table(spark, odd_dir, "orders"),
        [F.expr("batch_no = 10"), F.lit(True)],
    )
    remove_last_commit(job)
    job.run_available()
    assert to_multiset(job.result()) == run_reference_sql(odd_dir, sql)


def test_correction_retracts_order_from_original_date(spark, folders):
    monday = date(2024, 1, 1)
    friday = date(2024, 1, 5)
    versions = {
        1: [(1, 1, 1, 1, 1, monday, Decimal(5))],
        2: [(1, 1, 1, 1, 1, friday, None)],
    }
    orders = create_raw_tables(spark, orders=versions)["orders"]
    job = DailyRevenueStream(*folders)
    assert to_multiset(replay(job, orders, [F.expr("batch_no = 1")])) == to_multiset(
        [(monday, 1, 5)]
    )
    assert to_multiset(replay(job, orders, [F.expr("batch_no = 2")])) == to_multiset(
        [(friday, 1, 0)]
    )


def test_customer_state_survives_restart_with_production_state_store(
    spark, odd_dir, folders
):
    state_store_conf = {
        key: value for key, value in DEFAULT_SETTINGS.items() if "providerClass" in key
    }
    with settings(spark, state_store_conf):
        states = stream_new_vs_returning(spark, odd_dir)
    assert to_multiset(states) == run_reference_sql(odd_dir, "stream_new_vs_returning")


@pytest.mark.parametrize(
    "first, second", [("payments", "orders"), ("orders", "payments")]
)
def test_payment_match_handles_any_arrival_order_and_redelivery(
    spark, odd_dir, folders, first, second
):
    job = PaymentMatchStream(*folders)
    for name in (first, second, first):
        land_parquet(read_raw_table(spark, odd_dir, name), job.landing / name)
        job.run_available()
        remove_last_commit(job)
        job.run_available()
    assert to_multiset(job.result()) == run_reference_sql(
        odd_dir, "stream_order_payment_match"
    )


def test_reject_monitor_handles_files_split_across_triggers(spark, odd_dir, folders):
    trigger_filters = [F.expr("line_no > 9"), F.expr("line_no <= 9")]
    result = replay(
        RejectMonitor(*folders), read_batch_lines(spark, odd_dir), trigger_filters
    )
    assert to_multiset(result) == run_reference_sql(odd_dir, "stream_reject_monitor")


def test_fact_stream_handles_batches_split_across_triggers(spark, odd_dir, folders):
    in_first_trigger = F.expr("batch_no = 0 OR batch_no = 2 AND quantity <=> 1")
    job = FactStream(*folders, odd_dir)
    replay(
        job,
        read_raw_table(spark, odd_dir, "order_items"),
        [in_first_trigger, ~in_first_trigger],
    )
    remove_last_commit(job)
    job.run_available()
    assert to_multiset(job.result()) == run_reference_sql(odd_dir, "stream_fact_merge")


def test_stream_compacts_output_without_losing_records(folders, tmp_path, monkeypatch):
    monkeypatch.setattr(ranged, "MAX_FOLDERS_PER_RANGE", 3)
    # The blank header and control-character lines are synthetic test data.
    files = {f"batch_no=1/{i}.csv": f"\n{i},1,1\n\t\n\0\n" for i in range(6)}
    write_files(tmp_path / "landing", files)
    job = OrderLineDrops(*folders, maxFilesPerTrigger=1)
    job.run_available()
    assert (job.lines.read().count(), job.quarantine.read().count()) == (6, 12)
    assert all(len(table.folders()) < 3 for table in job.tables())


def test_stream_rejects_mismatched_checkpoint(folder, folders, tmp_path):
    write_files(tmp_path / "landing", {"batch_no=1/a.csv": "h\n1,1,1\n"})
    existing_job = OrderLineDrops(*folders)
    new_job = OrderLineDrops(folders[0], folder / "other")
    existing_job.run_available()
    existing_job.folder, new_job.folder = new_job.folder, existing_job.folder
    for job in (existing_job, new_job):
        with pytest.raises(ForeignCheckpointError):
            job.run_available()


def test_files_are_ingested_exactly_once_regardless_of_age(folders, tmp_path):
    # The malformed line is synthetic test data.
    job = OrderLineDrops(*folders, maxFilesPerTrigger=1)
    initial_files = {
        "batch_no=1/a.csv": 'h\n1,1,1\n,1,1\n"broken\n',
        "batch_no=1/b.csv": "h\n1,1,2\n",
    }
    write_files(tmp_path / "landing", initial_files)
    job.run_available()
    write_files(tmp_path / "landing", {"batch_no=2/a.csv": "h\n1,1,3\n,1,3\n1,2,3\n"})
    os.utime(tmp_path / "landing/batch_no=2/a.csv", (0, 0))
    for _ in range(2):
        job.run_available()
    expected = [
        (1, 1, 1, 1),
        (None, 1, 1, 1),
        (1, 1, 2, 1),
        (None, 1, 3, 2),
        (1, 2, 3, 2),
    ]
    assert to_multiset(job.result().drop("unit_price")) == to_multiset(expected)
    rejects = job.quarantine.read().select("line_text", "reason")
    assert to_multiset(rejects) == to_multiset([('"broken', "broken_line")])
