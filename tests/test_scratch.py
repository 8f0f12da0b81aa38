"""Tests that intermediate results are written to shared storage, never to node-local disk."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from landonce.cluster import files
from landonce.cluster.scratch import materialized, new_scratch_path


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith("hdfs:///shared/landonce/step-")


def test_cluster_scratch_path_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "step")


def test_materialized_files_are_deleted_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    assert not scratch_dir.exists()


def test_temporary_folder_cleanup_preserves_parent_contents(spark, tmp_path):
    (tmp_path / "kept").touch()
    with files.temporary_folder(spark, tmp_path, "step") as temp_dir:
        spark.range(3).write.parquet(temp_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_create_file_if_absent_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/marker.json"
    assert files.create_file_if_absent(spark, path, "first")
    assert not files.create_file_if_absent(spark, path, "second")
    assert files.read_text(spark, path) == "first"
    assert files.list_names(spark, tmp_path) == ["marker.json"]
