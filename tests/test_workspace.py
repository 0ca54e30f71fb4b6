"""Tests for the location and cleanup of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from paysieve import workspace
from paysieve.sources.files import FileSystemClient


def make_cluster_session(configured_folder):
    session = Mock()
    session.conf.get.return_value = configured_folder
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_unique_working_folders_under_shared_folder():
    session = make_cluster_session("hdfs:///shared/")
    first, second = (workspace.new_working_folder(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/paysieve/job-") and first != second


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session(None))


def test_scratch_tables_are_removed(spark):
    with workspace.scratch_tables(spark) as materialize:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cleanup_skips_preexisting_and_unclaimed_folders(spark, tmp_path):
    fs, (existing_dir, new_dir, unclaimed_dir) = FileSystemClient(spark), (
        tmp_path / name for name in ("old", "new", "unclaimed")
    )
    existing_dir.mkdir()
    for folder in (existing_dir, new_dir):
        fs.claim(str(folder))
    for folder in (new_dir, unclaimed_dir):
        folder.mkdir()
    assert [
        fs.remove_if_own(str(folder))
        for folder in (existing_dir, new_dir, unclaimed_dir)
    ] == [False, True, False]
    assert set(tmp_path.iterdir()) == {existing_dir, unclaimed_dir}
