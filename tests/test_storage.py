"""Tests for versioned table storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelworks.sources import scratch, stored
from reelworks.sources.filesystem import Location
from reelworks.sources.stored import RetentionPolicy, StoredTable
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key STRING, n INT"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    expected = {f"old{n}": 0 for n in range(3000)} | {None: 0}
    table.replace(spark.createDataFrame(list(expected.items()), SCHEMA), keys=["key"])
    for step in range(1, 7):
        changes = {None: step, f"old{step % 2}": step, f"new{step}": step}
        table.add(spark.createDataFrame(list(changes.items()), SCHEMA).coalesce(1))
        expected |= changes
    assert_same_rows(table.read(), list(expected.items()))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_unkeyed_table_preserves_all_rows_and_metadata(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    assert collect_rows(table.create_if_absent(df.schema).read()) == []
    table.add(df, notes={"batch_id": 4})
    for _ in range(3):
        table.add(df)
    assert collect_rows(table.create_if_absent(df.schema).read()) == [("a", 1)] * 4
    assert table.notes == {"batch_id": 4}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="half-way"):
        table.replace(
            spark.range(100, numPartitions=4).where(
                F.assert_true(F.col("id") < 90, "half-way").isNull()
            )
        )
    assert table.version == 0
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_reader_keeps_snapshot_and_unused_folders_are_listed_but_not_deleted(
    spark, table
):
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == ([(0,)], [(5,)])
    [unused_folder] = table.unused_folders()
    assert all(unused_folder in file for file in snapshot_df.inputFiles())


def test_reader_sees_commits_from_another_writer_after_old_versions_expire(
    spark, table, tmp_path
):
    writer = StoredTable(spark, str(tmp_path / "table"))
    writer.replace(spark.range(1))
    assert table.version == 0
    for num_rows in (2, 3):
        writer.replace(spark.range(num_rows))
    for expired_manifest in sorted((tmp_path / "table" / "versions").glob("*.json"))[
        :-1
    ]:
        expired_manifest.unlink()
    assert (table.version, table.read().count()) == (2, 3)


def test_empty_append_leaves_no_new_data_folder(spark, table, tmp_path):
    table.replace(spark.range(2))
    table.add(spark.range(0))
    table.add(spark.range(0), notes={"batch_id": 1})
    assert (
        table.version,
        table.notes,
        len(list((tmp_path / "table" / "data").iterdir())),
    ) == (1, {"batch_id": 1}, 1)


def test_retention_bounds_writer_storage_and_preserves_preexisting_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    table.replace(spark.range(1, numPartitions=1))
    existing_paths = set((tmp_path / "table").glob("*/*"))
    writer = StoredTable(
        spark, str(tmp_path / "table"), RetentionPolicy(versions=2, seconds=0)
    )
    for batch in range(1, 51):
        previous_df = table.read()
        if 0 < batch % 10 < 7:
            writer.replace(spark.range(batch + 1, numPartitions=1))
        else:
            writer.add(spark.range(batch, batch + 1, numPartitions=1))
    assert previous_df.count() == 50
    assert table.read().agg(F.count("id"), F.sum("id")).first() == (51, 1275)
    assert existing_paths <= set((tmp_path / "table").glob("*/*"))
    assert len(list((tmp_path / "table" / "data").iterdir())) <= 6
    assert len(list((tmp_path / "table" / "versions").glob("*.json"))) == 3


def test_retention_keeps_recent_versions_readable(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path), RetentionPolicy(versions=1))
    writer.replace(spark.range(1))
    snapshot_df = writer.read()
    writer.replace(spark.range(2))
    assert snapshot_df.count() == 1


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path / "note"))
    file.create_text("第一")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "第一"


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    unscoped_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_paths = get_input_paths(scratch.materialize(spark.range(3)))
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(
        path.exists() and path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in unscoped_paths
    )


def test_checkpoint_dir_is_required_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_spark)
