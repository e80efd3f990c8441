"""Tests for stable view names and retention across multiple publications of a lake."""

from datetime import date
from pathlib import Path

import pytest

from basketlake.errors import NotPublishedError
from basketlake.plans.lake import Lake
from basketlake.plans.load import Load, Mode, run_load
from basketlake.plans.retention import RetentionResult, apply_retention
from basketlake.storage.files import ManagedFolder
from tests.building import get_file_mtimes, timestamp_at_hour, source, version
from tests.scanning import count_scanned_rows

MAY_SALES = [version("F1", item, product) for item, product in enumerate("AB")]
JUNE_SALES = [version("F2", 0, "C", posted=2, day=date(2026, 6, 1))]


def stop(*_):
    raise OSError("stopped")


def stage(lake, num_rows):
    snapshot = lake.snapshots()
    snapshot.replace("gold/numbers", lake.spark.range(num_rows))
    return snapshot, f"{lake.root}/{snapshot.parts('gold/numbers')['all']}"


def publish(lake, num_rows):
    snapshot, path = stage(lake, num_rows)
    lake.publish(snapshot, f"run{num_rows}")
    return path


def test_views_track_successful_loads_and_retention_deletes_unreferenced_data(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path)
    run_load(lake, source(spark, MAY_SALES))
    lake.register_views()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Load, "stage_gold", stop)
        run_load(lake, source(spark, MAY_SALES + JUNE_SALES))
    assert len(apply_retention(lake).freed) == 5
    assert spark.table("silver_fact_sales").count() == 2

    run_load(lake, source(spark, MAY_SALES + JUNE_SALES))
    mtimes_before = get_file_mtimes(tmp_path / "bronze") | get_file_mtimes(
        tmp_path / "control"
    )
    assert len(apply_retention(lake).freed) == 9
    assert apply_retention(lake) == RetentionResult([], [])
    assert (
        get_file_mtimes(tmp_path / "bronze") | get_file_mtimes(tmp_path / "control")
        == mtimes_before
    )
    assert (
        lake.snapshots(1).is_whole(),
        lake.snapshots(2).is_whole(),
        lake.runs().count(),
    ) == (False, True, 3)
    assert spark.table("silver_fact_sales").count() == 3
    june_df = spark.sql("SELECT * FROM silver_fact_sales WHERE month = '2026-06'")
    assert (
        count_scanned_rows(spark, tmp_path / "silver", lambda: june_df.collect()) == 1
    )


def test_register_views_raises_for_unpublished_lake(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        Lake(spark, tmp_path).register_views()


def test_views_stay_pinned_to_requested_version(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    publish(lake, 1)
    lake.register_views(version=1)
    publish(lake, 2)
    assert spark.table("gold_numbers").count() == 1


def test_retention_preserves_recent_publications_running_loads_and_other_writers_data(
    spark, tmp_path
):
    other_writer_path = publish(Lake(spark, tmp_path), 1)
    lake = Lake(spark, tmp_path)
    expired_path, *retained_paths = (publish(lake, num_rows) for num_rows in (2, 3, 4))
    _, staged_path = stage(lake, 5)
    assert apply_retention(lake, keep_publications=2) == RetentionResult(
        [expired_path], [other_writer_path]
    )
    assert {str(path) for path in (tmp_path / "gold/numbers").iterdir()} == {
        other_writer_path,
        *retained_paths,
        staged_path,
    }
    with pytest.raises(ValueError):
        apply_retention(lake, keep_publications=0)


def test_failed_retention_can_be_retried(spark, tmp_path, monkeypatch):
    lake = Lake(spark, tmp_path)
    expired_path = publish(lake, 1)
    _ = publish(lake, 2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ManagedFolder, "discard", stop)
        apply_retention(lake)
    assert apply_retention(lake).freed == [expired_path]
    assert not Path(expired_path).exists() and lake.read("gold", "numbers").count() == 2


def test_landed_before_requires_rebuild_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="only a rebuild"):
        Load(
            Lake(spark, tmp_path),
            source(spark, MAY_SALES),
            landed_before=timestamp_at_hour(1),
        )
