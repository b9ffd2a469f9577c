"""Tests for versioned tables, scratch storage and size checks."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from chargegap.operators.lookups import broadcast_if_small, collect_small
from chargegap.plans.station_register import superseded_versions
from chargegap.schemas import LONG, table
from chargegap.session import temporary_settings
from chargegap.sources import filesystem, scratch
from tests.builders import create_df
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = table(key=LONG, value=LONG)


def make_key_value_df(spark, *rows):
    return create_df(spark, "key long, value long", rows)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    stored_df, row_count = scratch.store_and_count(spark.range(5), "numbers")
    assert row_count == stored_df.count() == 5
    assert all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in file
        for file in stored_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_preserves_preexisting_folders(spark, tmp_path):
    tracker = filesystem.FolderTracker()
    (tmp_path / "theirs").mkdir()
    for name in ("theirs", "ours"):
        tracker.claim(spark, str(tmp_path / name))
    (tmp_path / "ours").mkdir()
    tracker.remove_all(spark)
    tracker.remove(spark, str(tmp_path / "theirs"))
    assert list(Path(tmp_path).iterdir()) == [tmp_path / "theirs"]


def test_overlapping_temporary_settings_are_restored_on_last_exit(spark):
    first, second = (
        temporary_settings(spark, {"chargegap.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("chargegap.example") == "on"
    assert spark.conf.get("chargegap.example", None) is None


def test_size_checks_do_not_truncate_input(spark):
    numbers_df = spark.range(11)
    assert broadcast_if_small(numbers_df, max_rows=10) is numbers_df
    assert_same_rows(broadcast_if_small(numbers_df, max_rows=11), numbers_df)
    with pytest.raises(ValueError, match="at most 10 numbers"):
        collect_small(numbers_df, "numbers", max_rows=10)
