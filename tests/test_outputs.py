"""Test what jobs write to their output folder and how they behave when rerun against it."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tests.support import to_multiset
from tillstar.changes.totals import write_backfilled_totals
from tillstar.jobs import JOBS
from tillstar.sources.landed import read_raw_tables
from tillstar.sources.layouts import BATCH_LAYOUTS


def test_totals_backfill_preserves_other_columns(spark, odd_dir, folder):
    raw = read_raw_tables(spark, odd_dir)
    output_tables = write_backfilled_totals(raw, folder)
    for name, amount_col in (("orders", "total_amount"), ("payments", "amount")):
        restored_df = (
            output_tables[name].read().withColumn(amount_col, F.col("old_amount"))
        )
        assert to_multiset(
            restored_df.select(*BATCH_LAYOUTS[name].columns, "batch_no")
        ) == to_multiset(raw[name])


def test_written_conformed_and_dropped_lines_match_job_results(
    spark, odd_dir, tmp_path
):
    def read_output(path: str):
        return spark.read.option("recursiveFileLookup", True).parquet(
            str(tmp_path / path)
        )

    classified_df = JOBS["conform_dirty_order_lines"](spark, odd_dir, str(tmp_path))
    valid_df = classified_df.filter("verdict = 'ok'").drop("verdict")
    assert to_multiset(read_output("conformed/order_items")) == to_multiset(valid_df)
    assert to_multiset(read_output("conformed/quarantine")) == to_multiset(
        classified_df.filter("verdict != 'ok'")
    )

    outcomes = JOBS["dropped_fact_lines"](spark, odd_dir, str(tmp_path)).drop("amount")
    dropped_counts = read_output("dropped_lines").groupBy("batch_no", "outcome").count()
    assert to_multiset(dropped_counts) == to_multiset(
        outcomes.filter("outcome != 'loaded'")
    )
