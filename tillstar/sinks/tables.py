"""Parquet tables with idempotent writes and snapshot isolation for readers.

Spark's `overwrite` deletes before it writes, and a failed `append` can leave files behind. So each
write, a *load*, goes to a new folder and becomes visible when its empty commit marker appears in
`_committed`. A failed write exposes no rows, and the markers form a durable commit log: repeating
a named load is a no-op.

A table supports one writer at a time. No file is ever deleted; `Table.obsolete_folders` lists the
folders that a retention job may delete.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import create_small_df

# Callback that makes a staged load visible.
Commit = Callable[[], None]

# The commit log rolls over at this size, so only its last folder is listed to find new markers.
_MARKERS_PER_FOLDER = 256

_log = logging.getLogger(__name__)


def get_batch_load_name(batch_no: int) -> str:
    """Return the load name that a batch uses in every table."""
    return f"batch_{batch_no}"


class Load(NamedTuple):
    """Metadata for one table write. `highest_key` is the surrogate key high-water mark after it."""

    number: int
    mode: str
    attempt: str
    name: str
    highest_key: int

    @classmethod
    def of_marker(cls, marker: str) -> "Load":
        folder_name, _, highest_key = marker.rpartition("@")
        number, mode, attempt, name = folder_name.split(".", 3)
        return cls(int(number), mode, attempt, name, int(highest_key))

    @property
    def folder_name(self) -> str:
        return f"{self.number:06d}.{self.mode}.{self.attempt}.{self.name}"

    @property
    def marker(self) -> str:
        return f"{self.folder_name}@{self.highest_key}"


class Table:
    """A table that is overwritten in full. Subclasses add incremental write modes.

    If it has a `surrogate_key` column, rows without a value are assigned a new key. Each load
    records its high-water mark, so that allocating keys never requires a table scan.
    """

    def __init__(self, folder: Folder, schema: str, surrogate_key: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.surrogate_key = surrogate_key
        self._loads: list[Load] = []

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        # Markers are append-only, so an unchanged count means the cache is up to date.
        while self._markers().entry_count() != (
            cached_count := len(self._loads) % _MARKERS_PER_FOLDER
        ):
            listed_loads = sorted(map(Load.of_marker, self._markers().entries()))
            if len(listed_loads) > _MARKERS_PER_FOLDER:
                raise RuntimeError(
                    f"Several writers have committed to {self.folder.path} at once."
                )
            self._loads = self._loads[: len(self._loads) - cached_count] + listed_loads
        return self._loads

    def has(self, load_name: str) -> bool:
        """Return whether the named load has been committed."""
        return any(load.name == load_name for load in self.loads())

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch's load has been committed."""
        return self.has(get_batch_load_name(batch_no))

    def highest_key(self) -> int:
        """Return the highest committed surrogate key, or 0 if there is none."""
        return max((load.highest_key for load in self.loads()), default=0)

    def fresh_key(self) -> Column:
        """Return a column of unique, non-consecutive surrogate keys above all stored keys.

        It requires no shuffle. Use it in the last projection before a write: each task then owns a
        range of keys, and only one attempt of a task is ever committed.
        """
        return F.monotonically_increasing_id() + (self.highest_key() + 1)

    def replace(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Overwrite the table with `rows`, unless the load is already committed."""
        self._stage(rows, "replace", load_name)()

    def compact(self) -> None:
        """Compact small loads into one, clustered by id so that merges can skip files.

        The id is the first column other than the surrogate key. A row hash splits up skewed ids.
        """
        id_column = next(
            column for column in self.columns if column != self.surrogate_key
        )
        repartitioned = self.read().repartitionByRange(
            id_column, F.xxhash64(*self.columns)
        )
        self.replace(repartitioned.sortWithinPartitions(id_column))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self.read_folders(self.folders())

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows written by the named load."""
        return self.read_folders([self.folder_of(load_name)])

    def read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given folders using the table's schema."""
        return read_parquet(self.spark, folders, self.schema)

    def folders(self) -> list[Folder]:
        """Return the folders in the current snapshot."""
        return self._live_folders(self.loads())

    def folder_of(self, load_name: str) -> Folder:
        """Return the folder written by the named load."""
        folder_names = {load.name: load.folder_name for load in self.loads()}
        return self.folder / folder_names[load_name]

    def obsolete_folders(self) -> list[Folder]:
        """List superseded and uncommitted folders. Call only when no write is in progress."""
        live_paths = {folder.path for folder in self.folders()}
        live_parent_paths = {path.rpartition("/")[0] for path in live_paths}
        candidates = []
        for name in _list_visible_entries(self.folder):
            load_folder = self.folder / name
            has_live_partitions = load_folder.path in live_parent_paths
            candidates += (
                [
                    load_folder / partition
                    for partition in _list_visible_entries(load_folder)
                ]
                if has_live_partitions
                else [load_folder]
            )
        return [folder for folder in candidates if folder.path not in live_paths]

    def _markers(self) -> Folder:
        """Return the folder for the next commit marker."""
        num_full_folders = len(self._loads) // _MARKERS_PER_FOLDER
        return self.folder / (
            f"_committed_{num_full_folders}" if num_full_folders else "_committed"
        )

    def _live_folders(self, loads: list[Load]) -> list[Folder]:
        return [
            self.folder / load.folder_name
            for load in _get_loads_since_last_replace(loads)
        ]

    def _stage(
        self,
        rows: DataFrame,
        mode: str,
        name: str | None,
        subfolders: Iterable[str] = (),
        is_arranged: bool = False,
    ) -> Commit:
        loads = self.loads()
        if any(load.name == name for load in loads):
            return nothing_to_commit
        last_load_no, highest_key = (
            (loads[-1].number, loads[-1].highest_key) if loads else (0, 0)
        )
        load = Load(
            last_load_no + 1, mode, uuid.uuid4().hex[:8], name or "unnamed", highest_key
        )
        target = self.folder / load.folder_name
        rows = rows if is_arranged else self._arranged(rows)
        observation = Observation()
        if key_col := self.surrogate_key:
            existing_key_cols = [key_col] if key_col in rows.columns else []
            keyed_rows = rows.withColumn(
                key_col, F.coalesce(*existing_key_cols, self.fresh_key())
            )
            rows = keyed_rows.selectExpr(*self.columns).observe(
                observation, F.max(key_col).alias("key")
            )
        self._write_files(rows.selectExpr(*self.columns), target, load)
        if key_col:
            load = load._replace(
                highest_key=max(highest_key, observation.get["key"] or 0)
            )
        for subfolder in subfolders:
            (target / subfolder).create()

        def commit() -> None:
            self._markers().mark(load.marker)
            self._loads = [*loads, load]
            _log.info("Committed load %s of %s", load.name, self.folder.path)

        return commit

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Distribute rows across write tasks. A no-op unless overridden."""
        return rows

    def _write_files(self, rows: DataFrame, target: Folder, load: Load) -> None:
        rows.write.parquet(target.path)


class AppendTable(Table):
    """A table that supports appends."""

    def append(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Append `rows`, unless the load is already committed."""
        self.stage_append(rows, load_name)()

    def stage_append(self, rows: DataFrame, load_name: str | None = None) -> Commit:
        """Stage the files for an append and return the commit callback."""
        return self._stage(rows, "append", load_name)

    def read_before(self, load_name: str) -> DataFrame:
        """Read the snapshot just before the named load."""
        return self.read_folders(self._live_folders(self._loads_before(load_name)))

    def _loads_before(self, load_name: str | None) -> list[Load]:
        return list(takewhile(lambda load: load.name != load_name, self.loads()))


class PartitionedTable(Table):
    """A table whose partitions can be overwritten individually.

    `divide_by` maps each partition column to the SQL expression that computes it. Methods that
    take `parts` expect values of the top-level partition column.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        divide_by: dict[str, str],
        surrogate_key: str | None = None,
    ):
        super().__init__(folder, schema, surrogate_key)
        self.divide_by = divide_by
        self._parts_by_load: dict[Load, list[str]] = {}

    def replace(
        self, rows: DataFrame, load_name: str | None = None, parts: Iterable = ()
    ) -> None:
        """Overwrite the table with `rows`. Partitions in `parts` are created even if empty."""
        self.stage_replace(rows, load_name, parts)()

    def stage_replace(
        self, rows: DataFrame, load_name: str | None, parts: Iterable = ()
    ) -> Commit:
        """Stage the files for a full overwrite and return the commit callback."""
        return self._stage(rows, "replace", load_name, map(self._part_name, parts))

    def replace_parts(
        self, rows: DataFrame, load_name: str | None = None, parts: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, plus those in `parts` even if left empty."""
        self._stage(rows, "parts", load_name, map(self._part_name, parts))()

    def folders(self, parts: Iterable | None = None) -> list[Folder]:
        """Return the current folders of all partitions, or of those in `parts` that exist."""
        if parts is None:
            return super().folders()
        live_partitions = self._live_parts(self.loads())
        return [
            folder
            for partition in parts
            for folder in live_partitions.get(self._part_name(partition), [])
        ]

    def read_parts(self, parts: Iterable) -> DataFrame:
        """Read the current rows of the given partitions."""
        return self.read_folders(self.folders(parts))

    def _live_folders(self, loads: list[Load]) -> list[Folder]:
        return [
            folder
            for _, folders in sorted(self._live_parts(loads).items())
            for folder in folders
        ]

    def _live_parts(self, loads: list[Load]) -> dict[str, list[Folder]]:
        """Map each partition to its folders since it was last overwritten, oldest first."""
        live_partitions = {}
        for load in _get_loads_since_last_replace(loads):
            for name in self._parts_of(load):
                previous_folders = (
                    [] if load.mode == "parts" else live_partitions.get(name, [])
                )
                live_partitions[name] = [
                    *previous_folders,
                    self.folder / load.folder_name / name,
                ]
        return live_partitions

    def _parts_of(self, load: Load) -> list[str]:
        """List the partitions written by a load. Loads are immutable, so the result is cached."""
        if load not in self._parts_by_load:
            partition_names = _list_visible_entries(self.folder / load.folder_name)
            if not all(
                name.startswith(self._part_name("")) for name in partition_names
            ):
                raise ValueError(f"{self.folder.path} was divided in another way.")
            self._parts_by_load[load] = partition_names
        return self._parts_by_load[load]

    def _part_name(self, value) -> str:
        return f"{next(iter(self.divide_by))}={value}"

    def _write_files(self, rows: DataFrame, target: Folder, load: Load) -> None:
        partition_cols = {
            name: F.expr(expression) for name, expression in self.divide_by.items()
        }
        rows.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            target.path
        )


def nothing_to_commit() -> None:
    """No-op commit callback for a load that is already committed."""


def get_common_loads(tables: Iterable[Table]) -> list[str]:
    """Return the names of the loads committed to all the tables, oldest first."""
    first, *others = [[load.name for load in table.loads()] for table in tables]
    common = set(first).intersection(*others)
    return [name for name in first if name in common]


def read_parquet(
    spark: SparkSession, folders: Sequence[Folder], schema: str
) -> DataFrame:
    """Read Parquet files recursively from `folders`; return an empty DataFrame if none is given."""
    if not folders:
        return create_small_df(spark, [], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*[folder.path for folder in folders])


def _get_loads_since_last_replace(loads: list[Load]) -> list[Load]:
    return loads[
        max((i for i, load in enumerate(loads) if load.mode == "replace"), default=0) :
    ]


def _list_visible_entries(folder: Folder) -> list[str]:
    return [name for name in folder.entries() if not name.startswith(("_", "."))]
