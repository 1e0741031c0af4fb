"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar import sql_specs
from tillstar.sources.landed import LANDED_TABLES, RawTables, get_raw_schema
from tillstar.sources.scratch import create_small_df


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def create_raw_tables(
    spark: SparkSession, **tables: dict[int, list[tuple]]
) -> RawTables:
    """Create typed raw tables from rows keyed by batch number. Unspecified tables are empty."""

    def create_table(name: str) -> DataFrame:
        columns = StructType.fromDDL(get_raw_schema(name)).names
        rows = [
            dict(zip(columns, row), batch_no=batch_no)
            for batch_no, batch in tables.get(name, {}).items()
            for row in batch
        ]
        return create_small_df(spark, rows, get_raw_schema(name))

    return {name: create_table(name) for name in LANDED_TABLES}


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet files in `data_dir` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_sql(data_dir: str, name: str) -> Counter:
    """Run the named query from `sql_specs` and return its rows as a multiset."""
    return to_multiset(query(data_dir, sql_specs.build_query(name))[1])


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class ExecutionTracker:
    """Track plans and row metrics for all SQL executions since construction, including writes."""

    def __init__(self, spark: SparkSession):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._first_id = self._last_id() + 1

    def plans(self) -> str:
        """Return all physical plans as text."""
        return "\n".join(
            self._store.execution(execution_id).get().physicalPlanDescription()
            for execution_id in self._ids()
        )

    def rows_scanned(self, *columns: str) -> int:
        """Count the rows output by Parquet scans that read all the given columns."""
        return self._total("Scan parquet", "number of output rows", columns)

    def rows_shuffled(self, *keys: str) -> int:
        """Count the rows written by shuffles whose partitioning includes all the given keys."""
        return self._total("Exchange", "shuffle records written", keys)

    def _total(self, operator: str, metric: str, columns: Iterable[str]) -> int:
        total = 0
        for execution_id in self._ids():
            values = {
                pair._1(): pair._2()
                for pair in _iter_jvm_collection(
                    self._store.executionMetrics(execution_id)
                )
            }
            for node in _iter_jvm_collection(
                self._store.planGraph(execution_id).allNodes()
            ):
                has_columns = all(f"{column}#" in node.desc() for column in columns)
                if node.name().startswith(operator) and has_columns:
                    counters = [
                        m
                        for m in _iter_jvm_collection(node.metrics())
                        if m.name() == metric
                    ]
                    total += int(
                        values.get(counters[0].accumulatorId(), "0").replace(",", "")
                    )
        return total

    def _ids(self) -> list[int]:
        ids = range(self._first_id, self._last_id() + 1)
        return [
            execution_id
            for execution_id in ids
            if self._store.execution(execution_id).isDefined()
        ]

    def _last_id(self) -> int:
        self._bus.waitUntilEmpty()
        executions = self._store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()


def _iter_jvm_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files at paths relative to `root` and return the root path."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def get_file_mtimes(root: str) -> dict[str, int]:
    """Return the modification time of every file under `root`, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(root).rglob("*")
        if file.is_file()
    }
