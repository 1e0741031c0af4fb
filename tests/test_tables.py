"""Test that table writes are atomic and named loads are idempotent."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, settings
from tillstar.sinks import ranged, tables
from tillstar.sinks.ranged import UpsertTable, RangePartitionedTable
from tillstar.sinks.tables import AppendTable, PartitionedTable, Table
from tillstar.sources.scratch import materialize, create_scratch_folder

SCHEMA = "id bigint, name string"


def create_failing_df(spark):
    """Create a DataFrame whose write fails in one task after most others have succeeded."""
    name_expr = F.when(F.col("id") < 99, "written").otherwise(
        F.raise_error(F.lit("made-up failure"))
    )
    return spark.range(0, 100, 1, 16).withColumn("name", name_expr)


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, folder):
    table = Table(folder, SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(1, "old")]), "first")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(create_failing_df(spark), "second")
    assert to_multiset(table.read()) == to_multiset([(1, "old")]) and not table.has(
        "second"
    )

    table.replace(create_df(spark, SCHEMA, [(2, "new")]), "second")
    assert to_multiset(table.read()) == to_multiset([(2, "new")])
    assert len(table.obsolete_folders()) == 2


def test_files_without_commit_marker_are_ignored(spark, folder):
    create_df(spark, SCHEMA, [(1, "lost")]).write.parquet(
        (folder / "000001.append.dead.first").path
    )
    table = AppendTable(folder, SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, "kept")]), "first")
    assert to_multiset(table.read()) == to_multiset([(1, "kept")])


def test_named_load_is_idempotent_after_compaction(spark, folder):
    table = AppendTable(folder, SCHEMA)
    df = create_df(spark, SCHEMA, [(1, "a")])
    table.append(df, "v1.0@home")
    snapshot = table.read()
    table.append(df, "v2")
    table.compact()
    AppendTable(folder, SCHEMA).append(df, "v1.0@home")
    assert (snapshot.count(), table.read().count(), len(table.folders())) == (1, 2, 1)


def test_compaction_range_partitions_by_id_and_splits_hot_key(spark, folder):
    table = AppendTable(folder, "key bigint, id bigint", "key")
    table.append(
        spark.range(0, 9000, 1, 4).selectExpr(
            "id AS key", "if(id % 3 = 0, 0, id) AS id"
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.compact()
    by_file = table.read().groupBy("_metadata.file_name")
    file_stats = sorted(
        row[1:] for row in by_file.agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )
    assert all(
        max_id <= next_min_id
        for (_, max_id, _), (next_min_id, _, _) in pairwise(file_stats)
    )
    row_counts = [count for _, _, count in file_stats]
    assert sum(row_counts) == 9000 and max(row_counts) < 2000


def test_reader_sees_new_loads_and_prior_snapshots(spark, folder):
    reader = AppendTable(folder, SCHEMA)
    writer = AppendTable(folder, SCHEMA)
    for i, load_name in enumerate(["first", "second", "third"]):
        writer.append(create_df(spark, SCHEMA, [(i, load_name)]), load_name)
        assert (reader.read_before(load_name).count(), reader.read().count()) == (
            i,
            i + 1,
        )
        writer.compact()


def test_surrogate_keys_increase_monotonically_across_empty_loads(spark, folder):
    table = AppendTable(folder, "key bigint, load bigint", "key")
    for load_no, row_count in enumerate([50, 0, 50]):
        df = spark.range(0, row_count, 1, 4).select(
            table.fresh_key(), F.lit(load_no).cast("bigint")
        )
        table.append(df.toDF("key", "load"))
    rows = sorted(table.read().collect())
    assert len({row.key for row in rows}) == 100
    assert [row.load for row in rows] == [0] * 50 + [2] * 50
    assert (rows[0].key, rows[-1].key) == (1, table.highest_key())


def test_upsert_overwrites_by_key_and_auto_compacts(spark, folder, monkeypatch):
    monkeypatch.setattr(ranged, "MAX_FOLDERS_PER_RANGE", 3)
    table = UpsertTable(folder, SCHEMA, ["id"])
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(1, None)],
        [(2, "c")],
        [(4, "d"), (2, "d")],
    ):
        table.upsert(create_df(spark, SCHEMA, rows))
    assert len(table.folders()) == 2
    assert to_multiset(table.read()) == to_multiset(
        [(1, None), (2, "d"), (3, "a"), (4, "d")]
    )
    lookup_ids = create_df(spark, "id bigint", [(2,), (2,), (None,), (9,)])
    assert to_multiset(table.read_among(lookup_ids)) == to_multiset([(2, "d")])


def test_compaction_and_lookups_skip_unrelated_ranges(spark, folder, monkeypatch):
    monkeypatch.setattr(ranged, "MAX_FOLDERS_PER_RANGE", 3)
    table = RangePartitionedTable(folder, SCHEMA, "id", ids_per_range=10)
    rows = [(1, "old"), (None, "no id"), (-(2**63), "lowest"), (25, "a")]
    table.append(create_df(spark, SCHEMA, rows), "first")
    for load_name in "bc":
        table.append(create_df(spark, SCHEMA, [(25, load_name)]), load_name)
        table.compact_crowded()
    assert to_multiset(table.read()) == to_multiset([*rows, (25, "b"), (25, "c")])
    assert sorted(".first/" in partition.path for partition in table.folders()) == [
        False,
        True,
        True,
        True,
    ]
    matched_df = table.read_among(
        create_df(spark, "id bigint", [(25,), (26,)]), before="c"
    )
    assert (
        to_multiset(matched_df) == to_multiset([(25, "a"), (25, "b")])
        and len(matched_df.inputFiles()) == 2
    )
    with pytest.raises(ValueError, match="divided in another way"):
        RangePartitionedTable(folder, SCHEMA, "id", ids_per_range=20).read()


def test_commit_markers_roll_over_to_new_folders(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "_MARKERS_PER_FOLDER", 2)
    for load_name in "abcde":
        AppendTable(folder, SCHEMA).append(
            create_df(spark, SCHEMA, [(1, load_name)]), load_name
        )
    assert [load.name for load in AppendTable(folder, SCHEMA).loads()] == list("abcde")
    assert (folder / "_committed_2").entry_count() == 1


def test_partition_overwrite_replaces_only_written_or_specified_partitions(
    spark, folder
):
    table = PartitionedTable(folder, SCHEMA, {"tens": "id DIV 10"})
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (11, "a"), (12, "a"), (21, "a")]))
    table.replace_parts(create_df(spark, SCHEMA, [(13, "b")]), parts=[2])
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (13, "b")])
    assert to_multiset(table.read_parts([1, 7])) == to_multiset([(13, "b")])
    assert [partition.name for partition in table.obsolete_folders()] == [
        "tens=1",
        "tens=2",
    ]


def test_scratch_space_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark, "test").path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
