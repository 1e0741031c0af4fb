"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class PassthroughColumns:
    """Passes a caller's columns through an operator under temporary names to avoid collisions.

    The operator transforms `rows`, which exposes `inputs` by name, and then calls `restore`.
    """

    def __init__(self, given: DataFrame, /, **inputs: Column):
        self._names = {f"_carried_{i}": name for i, name in enumerate(given.columns)}
        self.rows = given.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def tie_break(self) -> Column:
        """Return a tie-breaking hash of all passthrough columns, regardless of their types."""
        return F.xxhash64(F.struct(*self._names).cast("string"))

    def restore(
        self, df: DataFrame, *result_cols: str, **overrides: Column
    ) -> DataFrame:
        """Select the original columns with `overrides` applied, followed by `result_cols`.

        A result column replaces any original column with the same name, ignoring case.
        """
        replaced_names = {result_col.lower() for result_col in result_cols}
        restored_cols = [
            overrides.get(name.lower(), F.col(temp_name)).alias(name)
            for temp_name, name in self._names.items()
            if name.lower() not in replaced_names
        ]
        return df.select(*restored_cols, *result_cols)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so Spark does not re-evaluate them at each use."""
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def checkpoint_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the upstream shuffle files after the write.

    Otherwise the files remain until the next garbage collection, and a job needs disk space for
    all its steps combined rather than just the largest one.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
