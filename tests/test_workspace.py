"""Check that intermediate results go to shared storage, where they survive executor loss."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, create_df
from wardtally.sources.filesystem import Location
from wardtally.workspace import (
    materialize,
    shared_root,
    run_concurrently,
    stage,
    working_folder,
)


@pytest.mark.parametrize("keep", [materialize, stage])
def test_materialized_result_survives_source_overwrite(spark, tmp_path, keep):
    shared_dir = Path(urlparse(shared_root(spark)).path)
    existing_paths = set(shared_dir.glob("*/*"))
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    materialized_df = keep(spark.read.parquet(source_path))

    spark.range(0).write.parquet(source_path, mode="overwrite")
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert any(
        list(path.glob("part-*"))
        for path in set(shared_dir.glob("*/*")) - existing_paths
    )


@pytest.mark.parametrize("rows", [[], [(1, True), (1, True), (2, False), (3, None)]])
def test_staging_by_flags_preserves_rows_and_session_config(spark, rows):
    original_conf = spark.conf.getAll
    staged_df = stage(
        create_df(spark, rows, "id long, wanted boolean"), flags=["wanted"]
    )
    assert_rows_equal(staged_df, rows)
    assert_rows_equal(staged_df.where("wanted"), rows[:2])
    assert spark.conf.getAll == original_conf


def test_working_dir_is_removed_on_error_and_other_dirs_are_protected(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), working_folder(spark) as working_dir:
        stage(spark.range(1), working_dir)
        raise ZeroDivisionError
    assert not Location(spark, working_dir).exists()
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).remove_temporary_folder()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
