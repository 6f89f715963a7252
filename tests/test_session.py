"""Tests for shared scratch storage and concurrent step execution."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketlake import session


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = session.create_scratch_dir(spark)
    second = session.create_scratch_dir(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_staging_dir_is_removed_on_failure(spark):
    sibling_dir = Path(session.create_scratch_dir(spark))
    with pytest.raises(RuntimeError), session.staging_dir(spark) as staging_dir:
        staging_dir.add_text("note", "text")
        raise RuntimeError
    assert sibling_dir.exists() and not staging_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2))
        )
    assert finished
