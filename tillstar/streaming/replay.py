"""Replay historical data through a streaming job to backfill its tables or test restart recovery.

Data is landed in chunks. The job stops after each chunk and resumes from its checkpoint.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import create_scratch_folder
from tillstar.streaming.job import StreamJob


def create_replay_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    """Return a new landing folder and job folder in scratch storage."""
    root = create_scratch_folder(spark, "stream")
    return root / "landing", root / "job"


def split_by_batch(batch_numbers: Sequence[int]) -> list[Column]:
    """Return one filter condition per batch."""
    return [F.col("batch_no") == batch_no for batch_no in batch_numbers]


def split_in_half(batch_numbers: Sequence[int]) -> list[Column]:
    """Return filter conditions that select the older half of the batches, then the rest."""
    if len(batch_numbers) < 2:
        return split_by_batch(batch_numbers)
    is_older = F.col("batch_no") < batch_numbers[len(batch_numbers) // 2]
    return [is_older, ~is_older]


def land_parquet(rows: DataFrame, landing: Folder) -> None:
    """Append the rows to a landing folder as new Parquet files."""
    rows.write.mode("append").parquet(landing.path)


def replay(
    job: StreamJob,
    rows: DataFrame,
    batch_filters: Iterable[Column],
    land: Callable[[DataFrame, Folder], None] = land_parquet,
) -> DataFrame:
    """For each filter, land the matching rows and run the job. Return the final result."""
    for batch_filter in batch_filters:
        land(rows.filter(batch_filter), job.landing)
        job.run_available()
    return job.result()
