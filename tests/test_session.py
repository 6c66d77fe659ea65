"""Tests for shared scratch folders and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tradehouse.session import run_concurrently, make_scratch_folder, get_shared_folder


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )


def test_only_local_session_falls_back_to_temp_folder():
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = make_scratch_folder(spark, "trial")
    second = make_scratch_folder(spark, "trial")
    assert first != second
    assert first.startswith(f"{get_shared_folder(spark)}/trial-")


def test_run_concurrently_raises_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
