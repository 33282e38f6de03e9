"""Tests that work folders use shared storage and that caller-owned data is never overwritten or deleted."""

from types import SimpleNamespace

import pytest

from fleetlens.sources import storage
from fleetlens.sources.results import read_results, write_results


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_work_folder_is_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.work_folder(session, "model").startswith(
        "hdfs:///shared/fleetlens/model-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_storage(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.work_folder(make_fake_session(master, {}), "model")


def test_tables_materialized_in_scratch_folder_are_deleted_on_exit(spark):
    persistent_df = storage.materialize(spark.range(3))
    with storage.scratch_folder(spark, "test"):
        scratch_files = storage.materialize(spark.range(3)).inputFiles()
    assert scratch_files and not any(
        storage.exists(spark, file) for file in scratch_files
    )
    assert persistent_df.count() == 3


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def write_partial_and_fail(path):
        storage.write_text(spark, f"{path}/part", "half")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        storage.publish(spark, f"{tmp_path}/result", write_partial_and_fail)
    assert not list(tmp_path.iterdir())


def test_readers_ignore_uncommitted_output(spark, tmp_path):
    for folder in ("batch-000000000", "_attempt-0123"):
        write_results(spark.range(3), f"{tmp_path}/{folder}")
    assert read_results(spark, str(tmp_path), "id bigint").count() == 3


def test_glob_escapes_special_characters_in_base_path(spark, tmp_path):
    for folder in ("line[7]", "line7"):
        (tmp_path / folder / "commit=0").mkdir(parents=True)
    (matched_path,) = storage.glob(spark, f"{tmp_path}/line[7]", "commit=*")
    assert matched_path.endswith("line[7]/commit=0")


def test_existing_folders_are_not_overwritten_or_deleted(spark, tmp_path):
    tracker = storage.FolderTracker(spark)
    with pytest.raises(FileExistsError):
        tracker.publish(str(tmp_path), spark.range(1).write.parquet)
    tracker.discard(str(tmp_path))
    assert tmp_path.exists()
