"""Tests for scratch directory resolution and parallel job execution."""

from unittest.mock import Mock

import pytest

from lendlens.session import run_in_parallel, new_scratch_path, ensure_shared_dir


def mock_cluster_session(checkpoint_dir):
    """Return a mock Spark session on a YARN cluster. The URIs in these tests are placeholders."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    assert new_scratch_path(session, "scores").startswith("hdfs:///shared/scores-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_dir(mock_cluster_session(None))


def test_run_in_parallel_preserves_input_order(spark):
    assert run_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
