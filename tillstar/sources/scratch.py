"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.sources.filesystem import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    return (
        Folder(spark, _get_checkpoint_dir(spark))
        / f"tillstar-{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: `output_dir` if set, otherwise a new scratch folder."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage as Parquet and read it back.

    The result survives executor loss, has its lineage truncated, and gives Spark accurate size
    statistics for deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()
