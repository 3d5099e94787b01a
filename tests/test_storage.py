import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerlake.schemas import INT, STRING, build_schema
from ledgerlake.storage import tables
from ledgerlake.storage.location import Location
from ledgerlake.storage.scratch import (
    materialize,
    temporarily_materialize,
    scratch_folder,
)
from ledgerlake.storage.tables import OPEN_COST_BYTES, AppendLog, BucketedTable, Table
from tests.support import create_df, collect_sorted_rows, inject_failure

SCHEMA = build_schema(id=STRING, value=INT)


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, tmp_path / "a table [1, 100%]")


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, values.items(), SCHEMA)


@pytest.mark.parametrize("kind", [Table, AppendLog])
def test_unwritten_table_is_empty(location, kind):
    df = kind(location, SCHEMA).read()
    assert (df.schema, df.collect()) == (SCHEMA, [])


def test_replace_keeps_previous_snapshot_readable(location, rows):
    table = Table(location, SCHEMA)
    previous_df = table.replace(rows(a=1), position=4)
    assert table.note() == {"position": 4}
    table.replace(rows(b=2))
    assert (
        collect_sorted_rows(previous_df),
        collect_sorted_rows(table.read()),
        table.note(),
    ) == ([("a", 1)], [("b", 2)], {})


def test_partial_write_is_not_visible_to_readers(spark, location, rows):
    table = Table(location, SCHEMA)
    table.replace(rows(a=1))
    failing_df = spark.range(0, 8, 1, 8).withColumn(
        "value", F.assert_true(F.col("id") < 7)
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(table.replace(rows(c=3))) == [("c", 3)]


@pytest.mark.parametrize("kind", [Table, BucketedTable])
def test_upserts_replace_by_key_before_and_after_compaction(
    location, rows, as_if_huge, kind
):
    table = kind(location, SCHEMA, key=["id"], least_fold_bytes=3 * OPEN_COST_BYTES)
    expected = {}
    for step, batch in enumerate(
        [dict(a=1, b=1), dict(b=2), dict(b=0, c=3), dict(a=4), {}]
    ):
        table.upsert(rows(**batch), step=step)
        expected |= batch
        assert (collect_sorted_rows(table.read()), table.note()) == (
            sorted(expected.items()),
            {"step": step},
        )
    assert "0000000004-fold" in location.names()
    assert not location.spark.catalog.listTables(pattern="ledgerlake*")


def test_mixed_grouped_and_plain_upserts_are_compacted_at_layer_limit(
    location, rows, as_if_huge, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_LAYERS", 2)
    table = BucketedTable(
        location, SCHEMA, key=["id"], least_fold_bytes=2 * OPEN_COST_BYTES
    )
    table.replace(rows(a=1, b=1, c=1, d=1, e=1))
    table.upsert(rows(b=2, c=2, d=2), grouped=True)
    table.upsert(rows(c=3, d=3, e=3))
    table.upsert(rows(d=4, e=0), F.col("value") == 0, grouped=True)
    expected = [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    assert (collect_sorted_rows(table.read()), table.unused_folders()) == (expected, [])
    assert collect_sorted_rows(table.read().groupBy("id").count()) == [
        (key, 1) for key in "abcd"
    ]
    assert collect_sorted_rows(table.changes_since(2).added) == expected[2:]

    table.upsert(rows(f=5), grouped=True)
    assert "0000000006-fold" in location.names()
    assert collect_sorted_rows(table.read()) == [*expected, ("f", 5)]
    assert collect_sorted_rows(table.changes_since(2).added) == [
        *expected[2:],
        ("f", 5),
    ]


def test_small_upserts_do_not_trigger_compaction(location, rows):
    table = Table(location, SCHEMA, key=["id"])
    table.replace(rows(a=0, b=0))
    for step in range(21):
        table.upsert(rows(a=step))
    assert (
        collect_sorted_rows(table.read()) == [("a", 20), ("b", 0)]
        and table.unused_folders() == []
    )


def test_upsert_with_deletes_handles_null_keys(spark, location, rows):
    table = Table(location, SCHEMA, key=["id"])
    table.replace(create_df(spark, [(None, 1), ("a", 1), ("b", 1)], SCHEMA))
    table.upsert(
        create_df(spark, [(None, 2), ("a", 0), ("b", 0)], SCHEMA), F.col("value") == 0
    )
    table.upsert(rows(b=3))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("b", 3)]


def test_changes_are_readable_after_compaction_until_old_folders_expire(location, rows):
    table = Table(location, SCHEMA, key=["id"], least_fold_bytes=0)
    table.replace(rows(a=1, b=1))
    table.upsert(rows(b=2))
    assert [*map(collect_sorted_rows, table.changes_since(1))] == [
        [("a", 1)],
        [("b", 1)],
        [("b", 2)],
    ]
    for folder in table.unused_folders():
        shutil.rmtree(folder.path)
    assert table.changes_since(1) is None and collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_version_lookup_does_not_list_table_directory(location, rows, monkeypatch):
    log = AppendLog(location, SCHEMA)
    log.append(rows(a=1))
    with inject_failure(Location, "rename_to"):
        log.append(rows(a=2))
    assert log.version() == 1
    log.append(rows(a=3))
    monkeypatch.delattr(Location, "names")
    log.append(rows(a=4), step=4)
    assert (log.version(), log.note()) == (3, {"step": 4})


def test_changes_since_returns_net_effect_of_upserts(location, rows):
    table = Table(location, SCHEMA, key=["id"])
    table.replace(rows(a=1, b=1))
    table.upsert(rows(b=2, c=2))
    table.upsert(rows(c=3))
    unchanged, removed, added = map(collect_sorted_rows, table.changes_since(1))
    assert (unchanged, removed, added) == ([("a", 1)], [("b", 1)], [("b", 2), ("c", 3)])
    table.replace(rows(a=1))
    assert table.changes_since(1) is None


def test_append_with_idempotency_key_is_applied_once(location, rows):
    log = AppendLog(location, SCHEMA)
    for idempotency_key in (None, None, "batch-7", "batch-7"):
        log.append(rows(a=1), once_as=idempotency_key)
    assert (log.read().count(), log.read(after=1, through=2).count()) == (3, 1)


def test_metadata_columns_are_optional_on_write_and_read(location, rows):
    log = AppendLog(location, SCHEMA, bookkeeping=build_schema(_origin=STRING))
    log.append(rows(a=1))
    log.append(rows(b=2).withColumn("_origin", F.lit("file")))
    assert log.read().columns == SCHEMA.names
    assert collect_sorted_rows(log.read(bookkeeping=True)) == [
        ("a", 1, None),
        ("b", 2, "file"),
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, rows):
    files = materialize(rows(a=1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporarily_materialize_cleans_up_only_its_own_files(spark, rows):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(rows(a=1))
    names_before = checkpoint_dir.names()
    with temporarily_materialize(rows(b=2)) as temp_df:
        assert collect_sorted_rows(temp_df) == [("b", 2)]
    assert (checkpoint_dir.names(), collect_sorted_rows(materialized_df)) == (
        names_before,
        [("a", 1)],
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
