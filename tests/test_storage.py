"""Tests for scratch directories, table storage and upserts."""

from types import SimpleNamespace

import pytest

from kerbwatt.sources import folders
from kerbwatt.sources.keyed_table import KeyedTable
from kerbwatt.sources.store import TableStore, materialize
from tests.support import create_df, collect_sorted

SCHEMA = "k STRING, v INT"


def inject_task_failure(df):
    """Return a DataFrame that raises during task execution, after the write has started."""
    return df.repartition(1).selectExpr("k", "int(raise_error('stopped')) AS v")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        folders.CHECKPOINT_DIR_KEY, None
    ) or folders.get_checkpoint_dir(spark)
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_clear_scratch_does_not_affect_other_sessions(spark):
    session = spark.newSession()
    other_file, own_file = (
        materialize(owner.range(3), "numbers").inputFiles()[0]
        for owner in (spark, session)
    )
    folders.clear_scratch(session)
    assert [
        folders.Folder(spark, path).exists() for path in (other_file, own_file)
    ] == [True, False]
    assert materialize(session.range(3), "numbers").count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_resume_reuses_only_complete_tables_with_matching_fingerprint(spark, tmp_path):
    store = TableStore(spark, tmp_path)

    def resume(fingerprint, value):
        return collect_sorted(
            store.resume(
                "t", fingerprint, lambda: create_df(spark, SCHEMA, [("a", value)])
            )
        )

    assert resume("first", 1) == resume("first", 2) == [("a", 1)]
    assert resume("second", 3) == [("a", 3)]
    with pytest.raises(Exception, match="stopped"):
        store.resume(
            "t",
            "third",
            lambda: inject_task_failure(create_df(spark, SCHEMA, [("a", 4)])),
        )
    assert resume("second", 5) == [("a", 3)]
    assert resume("third", 6) == [("a", 6)]


def test_replace_keeps_old_table_on_failure_and_archives_it_on_success(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    df = create_df(spark, SCHEMA, [("a", 1)])
    store.replace("t", df)
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", inject_task_failure(df))
    assert collect_sorted(store.read("t")) == [("a", 1)] and store.folder.names() == [
        "t.parquet"
    ]
    assert collect_sorted(
        store.replace("t", store.read("t").selectExpr("k", "v + 1 AS v"))
    ) == [("a", 2)]
    (archived_dir,) = (tmp_path / folders.SUPERSEDED).iterdir()
    assert collect_sorted(spark.read.parquet(str(archived_dir))) == [("a", 1)]


def test_resume_rebuilds_table_with_missing_part_file(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.resume("t", "same", lambda: spark.range(0, 10, 1, 2))
    next((tmp_path / "t.parquet").glob("part-*")).unlink()
    assert store.resume("t", "same", lambda: spark.range(10)).count() == 10


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in ([("a", 1)], [("b", 2)]):
        stored_df = TableStore(session, tmp_path).replace(
            "t", create_df(session, SCHEMA, rows), partition_by=["v"]
        )
    assert collect_sorted(stored_df) == [("b", 2)]


def test_upserts_update_and_insert_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"], max_changes=1)
    expected = {}
    for step in range(6):
        changes = {None: step, f"new {step}": step, f"every other {step % 2}": step}
        table.upsert(create_df(spark, SCHEMA, changes.items()))
        expected |= changes
    assert dict(collect_sorted(KeyedTable(spark, tmp_path, ["k"]).read())) == expected
    assert table.read().count() == len(expected)
    assert not (tmp_path / "snapshot=0").exists()


def test_compaction_keeps_snapshots_from_other_writers(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["k"]).replace(create_df(spark, SCHEMA, [("a", 0)]))
    second_writer = KeyedTable(spark, tmp_path, ["k"], max_changes=0)
    for step in (1, 2):
        second_writer.upsert(create_df(spark, SCHEMA, [("b", step)]))
    assert (tmp_path / "snapshot=0").exists()
    assert str(tmp_path / "snapshot=0") in second_writer.superseded()
    assert str(tmp_path / "snapshot=2") not in second_writer.superseded()
    assert collect_sorted(second_writer.read()) == [("a", 0), ("b", 2)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.replace(create_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    changes_df = create_df(spark, SCHEMA, [("b", 2)])
    with pytest.raises(Exception, match="stopped"):
        table.upsert(inject_task_failure(changes_df))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 1)]
    table.upsert(changes_df)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="not newer"):
        table.upsert(changes_df, number=1)
