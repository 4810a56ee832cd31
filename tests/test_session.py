"""Tests for shared directory resolution and concurrent action execution."""

import time
from unittest.mock import Mock

import pytest

from platecount.execution import run_concurrently
from platecount.session import SHARED_DIR_SETTING, get_shared_dir


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_uses_configured_shared_dir():
    session = make_mock_session("yarn", {SHARED_DIR_SETTING: "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_mock_session("yarn", {}))


def test_local_session_creates_temp_shared_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_mock_session("local[2]", {})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(*tmp_path.iterdir())
    )


def test_run_concurrently_waits_for_running_actions_before_raising(spark):
    finished = []

    def run_slow_action() -> None:
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished == ["slow"]
