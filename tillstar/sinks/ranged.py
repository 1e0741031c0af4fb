"""Tables partitioned by id range, so that merge cost scales with batch size, not table size.

Each load writes one folder per range that it touches. Lookups prune to the ranges of the requested
ids, and compaction rewrites only the ranges that have accumulated many folders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.merge import filter_new_rows, filter_by_ids
from tillstar.operators.ranking import get_first_per_key
from tillstar.sinks.tables import AppendTable, PartitionedTable, Load, read_parquet
from tillstar.sources.filesystem import Folder

# Sized for dense ids: a range of this many orders is about 100 MB of fact rows.
IDS_PER_RANGE = 2**20
# `compact_crowded` rewrites a range once its rows are spread over this many folders.
MAX_FOLDERS_PER_RANGE = 16

# Range numbers wrap around at this value, which caps the folders per load for any id distribution.
_NUM_RANGES = 4093


class _RangePartitionMixin(PartitionedTable):
    def __init__(
        self,
        folder: Folder,
        schema: str,
        id_column: str,
        surrogate_key: str | None = None,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self._range = (
            f"coalesce(pmod({id_column} DIV {ids_per_range}, {_NUM_RANGES}), -1)"
        )
        super().__init__(
            folder, schema, {f"range_of_{ids_per_range}": self._range}, surrogate_key
        )

    def compact(self) -> None:
        """Compact each range that has multiple folders into a single folder."""
        self._compact_ranges(min_folders=2)

    def compact_crowded(self) -> None:
        """Compact ranges that have reached `MAX_FOLDERS_PER_RANGE` folders. Usually a no-op."""
        self._compact_ranges(MAX_FOLDERS_PER_RANGE)

    def _compact_ranges(self, min_folders: int) -> None:
        ranges = self._live_parts(self.loads()).values()
        if to_compact := [
            folder
            for folders in ranges
            if len(folders) >= min_folders
            for folder in folders
        ]:
            self.replace_parts(self._current_rows(to_compact))

    def _current_rows(self, folders: Sequence[Folder]) -> DataFrame:
        return self.read_folders(folders)

    def _folders_among(self, ids: DataFrame, loads: list[Load]) -> list[Folder]:
        ranges = self._live_parts(loads)
        if len(ranges) > 1:
            range_rows = ids.selectExpr(self._range).distinct().collect()
            partition_names = {self._part_name(range_no) for (range_no,) in range_rows}
            ranges = {
                name: folders
                for name, folders in ranges.items()
                if name in partition_names
            }
        return [folder for folders in ranges.values() for folder in folders]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small range as one file and splits a skewed range across tasks.
        return rows.withColumn("_range", F.expr(self._range)).hint(
            "rebalance", "_range"
        )


class RangePartitionedTable(_RangePartitionMixin, AppendTable):
    """An append table that is range-partitioned for lookups by `id_column`."""

    def read_among(self, ids: DataFrame, before: str | None = None) -> DataFrame:
        """Read the rows matching `ids`, a DataFrame of the id column.

        If `before` names a load, read the snapshot just before that load.
        """
        folders = self._folders_among(ids, self._loads_before(before))
        return filter_by_ids(self.read_folders(folders), ids)

    def remove(self, condition: Column, load_name: str) -> None:
        """Delete matching rows by rewriting their ranges, unless the load is already committed."""
        range_rows = (
            self.read().filter(condition).selectExpr(self._range).distinct().collect()
        )
        ranges = [range_no for (range_no,) in range_rows]
        retained_rows = self.read_parts(ranges).filter(~condition.eqNullSafe(True))
        # Each input file holds a single range, so no shuffle is needed before the write.
        self._stage(
            retained_rows,
            "parts",
            load_name,
            map(self._part_name, ranges),
            is_arranged=True,
        )()


class UpsertTable(_RangePartitionMixin):
    """A merge-on-read table with one row per non-null key.

    An upsert writes only the incoming rows; reads return the latest version of each key. The table
    is range-partitioned by the first key column.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        surrogate_key: str | None = None,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(folder, schema, keys[0], surrogate_key, ids_per_range)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Upsert rows, which must have unique keys, unless the load is already committed."""
        self._stage(rows, "upsert", load_name)()
        self.compact_crowded()

    def read(self) -> DataFrame:
        """Read the latest row for each key.

        A range's oldest folder usually holds most of its data, so it is only filtered against the
        newer folders rather than deduplicated with them.
        """
        ranges = self._live_parts(self.loads()).values()
        base_rows = self.read_folders([folders[0] for folders in ranges])
        if not (
            delta_folders := [folder for folders in ranges for folder in folders[1:]]
        ):
            return base_rows
        unchanged_rows = filter_new_rows(
            base_rows, self.read_folders(delta_folders), self.keys
        )
        return unchanged_rows.select(self.columns).union(
            self._current_rows(delta_folders)
        )

    def read_among(self, ids: DataFrame) -> DataFrame:
        """Read the current rows matching `ids`, a DataFrame of the first key column."""
        return self._current_rows(self._folders_among(ids, self.loads()), ids)

    def _current_rows(
        self, folders: Sequence[Folder], ids: DataFrame | None = None
    ) -> DataFrame:
        rows = read_parquet(self.spark, folders, f"{self.schema}, load_no int")
        if ids is not None:
            rows = filter_by_ids(rows, ids)
        if len({folder.name for folder in folders}) < len(folders):
            rows = get_first_per_key(rows, self.keys, [F.desc("load_no")])
        return rows.selectExpr(*self.columns)

    def _write_files(self, rows: DataFrame, target: Folder, load: Load) -> None:
        super()._write_files(
            rows.withColumn("load_no", F.lit(load.number)), target, load
        )
