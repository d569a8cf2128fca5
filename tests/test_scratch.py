"""Test that intermediate results use the shared folder and only library-owned files are deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from changeflow.sources import scratch
from changeflow.sources.filesystem import OwnedFolder, exists


def test_scratch_scope_uses_shared_folder_and_deletes_only_owned_files(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    (shared_dir / "precious").write_text("someone else's file")
    initial_paths = set(shared_dir.iterdir())

    with scratch.scratch_scope(spark):
        df, count = scratch.materialize_with_count(spark.range(5))
        assert count == df.count() == 5
        assert all(str(shared_dir) in file for file in df.inputFiles())
    assert set(shared_dir.iterdir()) == initial_paths


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.advance(spark.range(5))
    first_files = first_df.inputFiles()
    second_df, count = checkpointer.advance(first_df.where("id > 1"))
    assert count == second_df.count() == 3
    assert not any(exists(spark, file) for file in first_files)


def test_checkpoint_survives_scratch_scope_cleanup(spark):
    checkpointer = scratch.IterationCheckpointer()
    with scratch.scratch_scope(spark):
        intermediate_df = scratch.materialize(spark.range(5))
        intermediate_files = intermediate_df.inputFiles()
        checkpoint_df, _ = checkpointer.advance(intermediate_df)
    assert checkpoint_df.count() == 5
    assert not any(exists(spark, file) for file in intermediate_files)


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(fake_spark)
