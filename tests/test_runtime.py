"""Tests for scratch directory resolution and concurrent step execution."""

from unittest.mock import Mock

import pytest

from outlay.runtime import (
    CHECKPOINT_DIR_SETTING,
    new_run_folder,
    run_concurrently,
    get_checkpoint_dir,
)


def mock_cluster_session(**settings: str) -> Mock:
    """Return a mock SparkSession on YARN, since the tests cannot start a real cluster."""
    session = Mock()
    session.conf.get = settings.get
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_run_folders_are_unique_and_under_the_configured_checkpoint_dir():
    session = mock_cluster_session(**{CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
    first_dir, second_dir = (new_run_folder(session, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs:///shared/outlay/job-"
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_requires_a_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(mock_cluster_session())


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
