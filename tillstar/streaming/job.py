"""Base class and helpers for streaming jobs: checkpointing and exactly-once processing."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.sinks.ranged import UpsertTable
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class ForeignCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint and its output tables are out of sync."""


class StreamJob(ABC):
    """A job that streams files from `landing`, storing its tables and checkpoint in `folder`.

    `source_options`, such as `maxBytesPerTrigger`, are passed to the file source.
    """

    def __init__(self, landing: Folder, folder: Folder, **source_options):
        self.spark = folder.spark
        self.landing = landing
        self.folder = folder
        self.source_options = {"maxFileAge": _MAX_FILE_AGE} | source_options

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming query, including its sink."""

    @abstractmethod
    def tables(self) -> list[Table]:
        """Return the tables that each micro-batch writes to."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, **trigger_options) -> StreamingQuery:
        """Start, or resume from the checkpoint, with a trigger like `processingTime="1 minute"`."""
        checkpoint = self.folder / "checkpoint"
        self._check_progress(checkpoint)
        return (
            self.writer()
            .trigger(**trigger_options)
            .start(checkpointLocation=checkpoint.path)
        )

    def run_available(self) -> None:
        """Process all new files currently in the landing folder, then stop."""
        self.start(availableNow=True).awaitTermination()

    def parquet_stream(self, folder: Folder, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files that land in `folder`."""
        reader = self.spark.readStream.schema(schema).options(**self.source_options)
        return reader.parquet(folder.create().path)

    def _check_progress(self, checkpoint: Folder) -> None:
        """Raise if the checkpoint and tables are out of sync, to prevent data loss.

        A new checkpoint reuses micro-batch IDs, which the tables would skip as already written.
        New tables would never receive the files that the checkpoint marks as processed.
        """
        last_written_id = _find_max_number(
            r"trigger_(\d+)",
            [load.name for table in self.tables() for load in table.loads()],
        )
        last_started_id, last_committed_id = (
            _find_max_number(r"(\d+)$", (checkpoint / log).entries())
            for log in ("offsets", "commits")
        )
        if not last_committed_id <= last_written_id <= last_started_id:
            raise ForeignCheckpointError(
                f"The tables in {self.folder.path} weren't written with its checkpoint. "
                "Restore both from the same moment, or start in a new folder."
            )


def for_each_trigger(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch's DataFrame and a load name.

    A micro-batch retried after a failure has the same rows and load name, so writes are
    idempotent: tables that already have the load skip it.
    """
    return stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"trigger_{batch_id}")
    )


def publish_changes(aggregates: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that change in each micro-batch.

    A retried micro-batch rewrites the same rows instead of being skipped, because Spark commits
    its state only when its rows are consumed.
    """

    def upsert_batch(df: DataFrame, load: str) -> None:
        table.upsert(df, f"{load}_{uuid.uuid4().hex[:8]}")

    return for_each_trigger(aggregates, upsert_batch).outputMode("update")


def _find_max_number(pattern: str, names: list[str]) -> int:
    """Return the highest number that `pattern` captures at the start of a name, or -1 if none."""
    return max(
        (int(match[1]) for name in names if (match := re.match(pattern, name))),
        default=-1,
    )
