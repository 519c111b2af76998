"""Tests for table storage, the stage store and the workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from ledgermart.storage.files import Folder, RunFolder
from ledgermart.storage.stages import StageStore
from ledgermart.storage.tables import AppendTable, BatchLog, KeyedTable
from ledgermart.storage.versions import CommitLog, VersionedTable
from ledgermart.storage.workspace import materialize, save, get_shared_root
from tests.comparison import assert_same_rows

KEYED_SCHEMA = "key string, value int"


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after other tasks have written their files."""
    value_expr = "int(if(id < 3, id, raise_error('stopped'))) AS value"
    return spark.range(0, 4, 1, 4).selectExpr("string(id) AS key", value_expr)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEYED_SCHEMA)
    with pytest.raises(SparkRuntimeException):
        table.append(make_failing_df(spark), "first")
    assert table.read().isEmpty()

    df = spark.createDataFrame([("a", 1)], KEYED_SCHEMA)
    for batch_id in ("first", "first", "second"):
        table.append(df, batch_id)
    assert table.batches() == ["first", "second"]
    assert_same_rows(table.read(), [("a", 1), ("a", 1)])


@pytest.mark.parametrize("fan_in", [2, 16])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, fan_in):
    batches = [
        [("a", 1, False), (None, 2, False), ("b", 3, False)],
        [("a", None, False), ("b", None, True)],
        [],
        [(None, 4, False), ("never", None, True)],
        [("b", 5, False), ("a", None, True)],
    ]
    table = KeyedTable(spark, str(tmp_path), ["key"], KEYED_SCHEMA, fan_in)
    expected = {}
    for batch_id, changes in enumerate(batches):
        assert table.merge(
            spark.createDataFrame(changes, f"{KEYED_SCHEMA}, deleted boolean"), batch_id
        )
        deleted_keys = {key for key, _, deleted in changes if deleted}
        merged = expected | {key: value for key, value, _ in changes}
        expected = {
            key: value for key, value in merged.items() if key not in deleted_keys
        }
        assert_same_rows(table.read(), expected.items())

    lookup_keys_df = spark.createDataFrame([(None,), (None,), ("a",)], "key string")
    assert_same_rows(table.read(matching=lookup_keys_df), [(None, 4)])


def test_batch_log_compacts_and_deletes_only_its_own_folders(spark, tmp_path):
    def append_batch(log: BatchLog, batch_id: int) -> bool:
        return log.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)

    previous_run_log, log = (
        BatchLog(spark, str(tmp_path), "id long", fan_in=3) for _ in range(2)
    )
    append_batch(previous_run_log, 0)
    for batch_id in range(1, 31):
        append_batch(log, batch_id)
        assert len(list(tmp_path.iterdir())) <= 13

    assert not append_batch(log, 7)
    assert_same_rows(log.read(), spark.range(31))
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 3
    assert log.superseded() == [
        f"batches_{batch_id}_{batch_id}_0" for batch_id in (0, 27, 28, 29)
    ]


def test_failed_replace_preserves_published_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_df(spark))

    for row_count in (3, 2, 1, 1):
        assert table.read().count() == row_count
        table.roll_back()


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_commit = commit_log.latest()
    commit_log.add(base_commit, by="first")
    with pytest.raises(FileExistsError):
        commit_log.add(base_commit, by="second")
    assert commit_log.latest() == {"number": 1, "by": "first"}


def test_failed_replayed_or_stale_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEYED_SCHEMA)
    table.merge(spark.createDataFrame([("0", 7)], KEYED_SCHEMA), 5)

    with pytest.raises(SparkRuntimeException):
        table.merge(make_failing_df(spark), 6)
    assert not table.merge(make_failing_df(spark), 5)
    with pytest.raises(ValueError, match="older than batch 5"):
        table.merge(make_failing_df(spark), 4)
    assert_same_rows(table.read(), [("0", 7)])


def test_stage_writes_are_atomic_and_isolated_per_run(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    other_store = StageStore(spark, str(tmp_path))
    store.write("rows", spark.range(5))
    other_store.write("rows", spark.range(3))
    assert store.write("rows", spark.range(2)).count() == 2

    with pytest.raises(SparkRuntimeException):
        store.write("half", make_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        store.read("half")

    store.remove("rows")
    assert store.names() == []
    assert other_store.read("rows").count() == 3


def test_run_folder_cannot_delete_paths_it_does_not_own(spark, tmp_path):
    (tmp_path / "stages-taken").mkdir()
    with pytest.raises(FileExistsError):
        RunFolder(spark, str(tmp_path), "stages", "taken")

    run_folder = RunFolder(spark, str(tmp_path), "stages", "own")
    for name in ("", "..", "../stages-taken", "*"):
        with pytest.raises(ValueError, match="may hold only"):
            run_folder.remove(name)
    assert (tmp_path / "stages-taken").exists()


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        save(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_create_text_fails_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "journal"))
    folder.create_text("note.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("note.json", "other")
    assert folder.read_text("note.json") == "é"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files
    assert all(file.startswith(checkpoint_uri) for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
