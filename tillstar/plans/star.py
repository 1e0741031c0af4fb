"""The persisted star schema and its insert-only merges.

Each key is inserted from its first batch, and existing rows and surrogate keys never change.
Merging a batch is idempotent except for rows with a null id, which cannot be matched.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import checked_cast_to_money, line_amount
from tillstar.operators.merge import filter_new_rows
from tillstar.operators.rows import union_all
from tillstar.plans.calendar import CALENDAR_SCHEMA, build_calendar
from tillstar.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    ORDER_STATUS,
    PRODUCT,
    SHIPPER,
    Dimension,
    deduplicate_shippers_and_statuses,
)
from tillstar.plans.fact import (
    FACT,
    FACT_GRAIN,
    FACT_SCHEMA,
    StarTables,
    build_fact_candidates,
    build_deduplicated_candidates,
    resolve_natural_keys,
)
from tillstar.plans.history import FACT_SOURCES
from tillstar.session import commit_in_order
from tillstar.sinks.ranged import IDS_PER_RANGE, RangePartitionedTable
from tillstar.sinks.tables import (
    AppendTable,
    Commit,
    Load,
    get_batch_load_name,
    nothing_to_commit,
)
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import (
    RawTables,
    list_batch_numbers,
    iter_pending_batches,
    select_batch,
    read_raw_tables,
)
from tillstar.sources.scratch import resolve_output_folder, create_scratch_folder

STAR_SOURCES = (*FACT_SOURCES, "addresses")
MERGE_STEPS = (*(dimension.name for dimension in DIMENSIONS), FACT)


class StarSchema:
    """Five dimension tables and the order-line fact table, stored in one folder.

    Every merge takes a `load_name` and is skipped if its table already has that load. The fact
    table is range-partitioned with `orders_per_range` order ids per partition, and a merge reads
    only the partitions that contain its orders.
    """

    def __init__(self, folder: Folder, orders_per_range: int = IDS_PER_RANGE):
        self.spark = folder.spark
        self.fact = RangePartitionedTable(
            folder / FACT, FACT_SCHEMA, "order_id", "order_item_key", orders_per_range
        )
        self.calendar = AppendTable(folder / "dim_date", CALENDAR_SCHEMA)
        self.tables = {
            dimension.name: AppendTable(
                folder / dimension.name, dimension.schema, dimension.key
            )
            for dimension in DIMENSIONS
        } | {FACT: self.fact}

    def read(self) -> StarTables:
        """Read the current state of all six tables."""
        tables = self.tables | {"dim_date": self.calendar}
        return {name: table.read() for name, table in tables.items()}

    def read_after(self, load: Load) -> StarTables:
        """Read the current dimensions and the fact table as of the end of the given fact load."""
        tables = self.read()
        return tables | {
            FACT: tables[FACT].filter(F.col("order_item_key") <= load.highest_key)
        }

    def merge_batch(
        self, raw: RawTables, load_name: str, stop_after: str = FACT
    ) -> None:
        """Merge one batch in the order of MERGE_STEPS, up to `stop_after` or the first failure."""
        steps = MERGE_STEPS[: MERGE_STEPS.index(stop_after) + 1]
        self.merge_dimensions(
            raw, load_name, [dim for dim in DIMENSIONS if dim.name in steps]
        )
        if FACT in steps and not self.fact.has(load_name):
            orders_df = raw["orders"]
            order_lines_df = raw["order_items"]
            candidates_df = build_fact_candidates(
                orders_df, order_lines_df, self._members(), by_arrival=False
            )
            self._append_new(candidates_df, self._stored_lines(orders_df), load_name)

    def backfill(self, raw: RawTables, load_name: str) -> None:
        """Merge multiple batches in one pass, with the same result as merging them sequentially."""
        self.merge_dimensions(deduplicate_shippers_and_statuses(raw), load_name)
        candidates_df = build_deduplicated_candidates(
            raw["orders"], raw["order_items"], self._members()
        )
        self._append_new(candidates_df, self._stored_lines(raw["orders"]), load_name)

    def merge_lines(self, raw: RawTables, batch_no: int, load_name: str) -> None:
        """Merge a subset of one batch's order lines, deduplicating only against earlier batches."""
        candidates_df = build_fact_candidates(
            raw["orders"], raw["order_items"], self._members()
        )
        earlier_lines_df = self._stored_lines(raw["order_items"]).filter(
            F.col("batch_no") < batch_no
        )
        self._append_new(candidates_df, earlier_lines_df, load_name)

    def merge_dimensions(
        self,
        raw: RawTables,
        load_name: str,
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ) -> None:
        """Write the default calendar if none exists, and merge the dimensions in order."""
        staging_tasks = [
            partial(self._stage_dimension, dimension, raw, load_name)
            for dimension in dimensions
        ]
        commit_in_order(self.spark, [self._stage_calendar, *staging_tasks])

    def merge_dimension(
        self, dimension: Dimension, raw: RawTables, load_name: str
    ) -> None:
        """Insert new ids into the dimension. Existing ids are filtered out before ranking."""
        self._stage_dimension(dimension, raw, load_name)()

    def _stage_dimension(
        self, dimension: Dimension, raw: RawTables, load_name: str
    ) -> Commit:
        table = self.tables[dimension.name]
        if table.has(load_name):
            return nothing_to_commit
        new_df = filter_new_rows(
            raw[dimension.source], table.read(), [dimension.natural_id]
        )
        return table.stage_append(dimension.choose(new_df, raw), load_name)

    def _stage_calendar(self) -> Commit:
        if self.calendar.loads():
            return nothing_to_commit
        return self.calendar.stage_append(build_calendar(self.spark))

    def _members(self) -> StarTables:
        return {
            dimension.name: self.tables[dimension.name].read()
            for dimension in DIMENSIONS
        }

    def _stored_lines(self, incoming_rows: DataFrame) -> DataFrame:
        return self.fact.read_among(incoming_rows.select("order_id"))

    def _append_new(
        self, candidates: DataFrame, existing_rows: DataFrame, load_name: str
    ) -> None:
        new_df = filter_new_rows(
            candidates, existing_rows.select(*FACT_GRAIN).distinct(), FACT_GRAIN
        )
        self.fact.append(
            new_df.withColumn("extended_price", checked_cast_to_money(line_amount())),
            load_name,
        )


def backfill_star(spark: SparkSession, raw: RawTables) -> StarSchema:
    """Create a star schema in a new scratch folder and backfill it with all batches in `raw`."""
    star = StarSchema(create_scratch_folder(spark, "star"))
    star.backfill(raw, "backfill")
    return star


def merge_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch's products, with their lowest category, into the product dimension."""
    return _merge_dimension(PRODUCT, data_dir, resolve_output_folder(spark, output_dir))


def merge_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch's customers, with a default address, into the customer dimension."""
    return _merge_dimension(
        CUSTOMER, data_dir, resolve_output_folder(spark, output_dir)
    )


def merge_dim_shipper(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch's shippers into the shipper dimension, keeping in-batch duplicates."""
    return _merge_dimension(SHIPPER, data_dir, resolve_output_folder(spark, output_dir))


def merge_dim_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch's order statuses into the status dimension, keeping in-batch duplicates."""
    return _merge_dimension(
        ORDER_STATUS, data_dir, resolve_output_folder(spark, output_dir)
    )


def merge_fact_order_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch into the star schema and return the fact table with natural keys."""
    star = StarSchema(resolve_output_folder(spark, output_dir))
    for batch_no, raw in iter_pending_batches(
        read_raw_tables(spark, data_dir, STAR_SOURCES), star.fact.has_batch
    ):
        star.merge_batch(raw, get_batch_load_name(batch_no))
    return resolve_natural_keys(star.read())


def replay_last_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last batch into a fully loaded star schema and count the rows added per table."""
    raw = read_raw_tables(spark, data_dir, STAR_SOURCES)
    star = backfill_star(spark, raw)
    star.merge_batch(
        select_batch(raw, max(list_batch_numbers(*raw.values()), default=0)), "replay"
    )
    return union_all(
        table.read()
        .withColumn(
            "is_added", F.col(table.surrogate_key) > table.loads()[0].highest_key
        )
        .selectExpr(
            f"'{name}' AS table_name",
            "count_if(NOT is_added) AS rows_before",
            "count_if(is_added) AS rows_added",
        )
        for name, table in star.tables.items()
    )


def _merge_dimension(dimension: Dimension, data_dir: str, folder: Folder) -> DataFrame:
    star = StarSchema(folder)
    table = star.tables[dimension.name]
    all_batches = read_raw_tables(folder.spark, data_dir, dimension.sources)
    for batch_no, raw in iter_pending_batches(all_batches, table.has_batch):
        star.merge_dimension(dimension, raw, get_batch_load_name(batch_no))
    return table.read()
