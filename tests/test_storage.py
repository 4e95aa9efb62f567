"""Tests for scratch storage, versioned tables and the catalog."""

from types import SimpleNamespace

import pytest

from curbline.datasets import CITATIONS, RUN_ID
from curbline.session import preferring
from curbline.sources.bronze import land_runs, read_bronze
from curbline.storage import files
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from curbline.storage.versions import BatchLog, SnapshotTable, VersionedTable
from curbline.storage.workspace import (
    Workspace,
    materialize,
    materialized,
    get_checkpoint_dir,
)
from tests.builders import (
    FIRST_RUN,
    SECOND_RUN,
    get_parquet_mtimes,
    to_local_path,
    make_raw_df,
    values,
)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(files.qualified(spark, get_checkpoint_dir(spark)))
    df = materialize(spark.range(3))
    assert values(df, "id") == [0, 1, 2]
    assert all(
        to_local_path(file).is_relative_to(checkpoint_dir) for file in df.inputFiles()
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        paths = [to_local_path(file) for file in df.inputFiles()]
        assert df.count() == 3
    assert paths and not any(path.exists() for path in paths)


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_removes_only_paths_under_its_root(spark, tmp_path):
    workspace = Workspace(spark)
    files.touch(spark, workspace.path("own"))
    workspace.remove(workspace.path("own"))
    assert files.list_names(spark, workspace.root) == []
    for external_path in (
        str(tmp_path),
        workspace.path("../other"),
        f"{workspace.root}2/other",
    ):
        with pytest.raises(ValueError, match="not made by this job"):
            workspace.remove(external_path)


def test_persistent_lake_retains_released_partition_files(spark, lake):
    table_path = lake.warehouse("numbers")
    for value in ("old", "a%2Fb"):
        files.touch(spark, f"{table_path}/part={value}/data")
    lake.release(f"{table_path}/part=old")
    assert files.exists(spark, f"{table_path}/part=old/data")
    assert lake.partitions(table_path, "part") == {"a/b": f"{table_path}/part=a%2Fb"}


@pytest.fixture
def snapshots(spark, lake):
    return SnapshotTable(spark, lake.warehouse("numbers"), "id bigint")


def test_snapshot_builds_on_previous_version_with_bounded_retention(spark, snapshots):
    for i in range(5):
        snapshots.commit_next(snapshots.read().union(spark.range(i, i + 1)))
    assert values(snapshots.read(), "id") == [0, 1, 2, 3, 4]
    assert values(snapshots.read(before=4), "id") == [0, 1, 2, 3]
    assert len(files.list_names(spark, snapshots.path)) == 3


def test_snapshot_commit_is_idempotent_and_rejects_older_versions(spark, snapshots):
    snapshots.commit(7, spark.range(1))
    assert values(snapshots.commit(7, spark.range(5)), "id") == [0]
    with pytest.raises(ValueError, match="past version 1"):
        snapshots.commit(1, spark.range(5))


def test_failed_commit_preserves_current_snapshot(spark, snapshots):
    snapshots.commit_next(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        snapshots.commit_next(
            spark.range(2).selectExpr("bigint(raise_error('disk full')) AS id")
        )
    assert values(snapshots.read(), "id") == [0]
    assert values(snapshots.commit_next(spark.range(3)), "id") == [0, 1, 2]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, lake):
    log = BatchLog(lake, lake.warehouse("numbers"), "id bigint")
    log.append(9, spark.range(1))
    log.append(10, spark.range(2))
    to_local_path(f"{log.path}/batch=10/{files.SUCCESS_MARKER}").unlink()
    assert values(log.read(), "id") == [0]
    for count in (3, 5):
        log.append(10, spark.range(count))
    assert values(log.read(), "id") == [0, 0, 1, 2]
    assert values(log.read(before=10), "id") == [0]


def test_tables_and_views_are_queryable_with_special_characters_in_path(
    spark, tmp_path
):
    catalog = Catalog(Lake(spark, str(tmp_path / "the city's lake"), "quoted_folder"))
    catalog.replace("numbers", spark.range(5))
    catalog.replace("numbers", spark.range(2))
    catalog.publish_view("shown", "numbers", ["id"])
    assert values(spark.sql("SELECT * FROM quoted_folder.shown"), "id") == [0, 1]


def test_two_lakes_cannot_share_a_namespace(spark, lake, tmp_path):
    Catalog(lake)
    with pytest.raises(ValueError, match="belongs to"):
        Catalog(Lake(spark, str(tmp_path / "another"), lake.namespace))


def test_overwrite_is_atomic_and_can_be_rolled_back(spark, lake):
    catalog = Catalog(lake)
    table = VersionedTable(lake, "numbers")
    catalog.replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        catalog.replace(
            "numbers", spark.range(1).selectExpr("bigint(raise_error('disk full')) id")
        )
    assert values(catalog.read("numbers"), "id") == values(table.read(), "id") == [0]
    with pytest.raises(ValueError, match="no earlier version"):
        catalog.restore("numbers")

    assert catalog.replace("numbers", spark.range(2).toDF("renamed")).columns == [
        "renamed"
    ]
    mtimes_before = get_parquet_mtimes(table.path)
    Catalog(lake).restore("numbers")
    assert (
        values(catalog.read("numbers"), "id") == [0]
        and get_parquet_mtimes(table.path) == mtimes_before
    )
    assert table.versions() == [1, 3] and table.read(3).count() == 2
    with pytest.raises(ValueError, match="only the versions"):
        table.restore(2)


def test_versioned_table_retains_only_recent_versions(spark):
    table = VersionedTable(Lake.scratch(spark), "numbers")
    for count in range(5):
        table.write(spark.range(count, numPartitions=1))
    assert table.versions() == [3, 4, 5] and len(get_parquet_mtimes(table.path)) == 3


def test_preferred_config_resets_on_outermost_exit_and_respects_user_value(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(session, conf_key, "5"):
        with preferring(session, conf_key, "5"):
            assert session.conf.get(conf_key) == "5"
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "7")
    with preferring(session, conf_key, "5"):
        assert session.conf.get(conf_key) == "7"
    assert session.conf.get(conf_key) == "7"


def test_bronze_write_does_not_sort_by_run_id(spark, lake):
    runs = [SECOND_RUN] * 4 + [FIRST_RUN, SECOND_RUN] * 2
    raw_df = make_raw_df(spark, CITATIONS, *({RUN_ID: run} for run in runs)).coalesce(1)
    land_runs(lake, CITATIONS, raw_df, rows_per_file=1)
    mtimes = get_parquet_mtimes(lake.bronze(CITATIONS))
    assert len(mtimes) == len(runs)
    assert f"{RUN_ID}={SECOND_RUN}" in min(mtimes, key=mtimes.get).parts
    assert values(read_bronze(lake, CITATIONS), RUN_ID) == sorted(runs)
