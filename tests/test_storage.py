"""Tests for atomic writes, versioned tables and the shared checkpoint directory."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from epipanel.session import create_small_dataframe
from epipanel.storage.folders import create_table
from epipanel.storage.versioned import VersionedTable
from epipanel.storage.workspace import shared_folder
from tests.support import (
    assert_same_rows,
    final_plan,
    count_spark_jobs,
    settings,
    stored_files,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        create_table(failing_df, str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()
    assert create_table(spark.range(3), str(tmp_path / "table")).count() == 3


def test_create_does_not_overwrite_existing_data(spark, tmp_path):
    path = str(tmp_path / "table")
    create_table(spark.range(3), path)
    files_before = stored_files(path)
    with pytest.raises(FileExistsError):
        create_table(spark.range(5), path)
    with pytest.raises(FileExistsError):
        VersionedTable(spark, path, ["id"]).create(spark.range(5))
    assert stored_files(path) == files_before


def test_random_appends_and_upserts_produce_expected_rows(spark, tmp_path):
    rng = random.Random(9)
    keys = ["a", "b", "c", "", None]
    table = VersionedTable(spark, str(tmp_path), ["key"], max_changes=3)
    expected = []
    for step in range(9):
        rows = [(rng.choice(keys), step) for _ in range(rng.randrange(5))]
        if step % 3 == 1:
            table.append(
                create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA),
                label=f"step{step}",
            )
        else:
            deleted_keys = rng.sample(keys, 1)
            affected_keys = {*deleted_keys, *(key for key, _ in rows)}
            expected = [row for row in expected if row[0] not in affected_keys]
            deletes_df = create_small_dataframe(spark, zip(deleted_keys), "key string")
            table.upsert(
                create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA),
                deletes_df,
                label=f"step{step}",
            )
        expected += rows
        assert_same_rows(table.read(), expected)
    assert table.labels() == [f"step{step}" for step in range(9)]
    assert table.superseded_paths()


def create_four_file_table(spark, path, **options):
    table = VersionedTable(spark, str(path), ["id"], **options)
    table.create(spark.range(0, 4000, numPartitions=4).withColumn("value", lit(0)))
    return table


def make_updates_df(spark, ids):
    return create_small_dataframe(spark, [(n, 1) for n in ids], "id long, value int")


def test_read_after_upsert_avoids_shuffle_and_eager_scan(spark, tmp_path):
    table = create_four_file_table(spark, tmp_path)
    table.upsert(
        make_updates_df(spark, [5, 63, 64, 9000]),
        cleared=make_updates_df(spark, [7, 8000]),
    )
    assert (
        count_spark_jobs(spark, lambda: table.read(make_updates_df(spark, []).schema))
        == 0
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "ShuffleQueryStage" not in final_plan(table.read())
    ids = [n for n in [*range(4000), 9000] if n != 7]
    assert_same_rows(table.read(), [(n, int(n in (5, 63, 64, 9000))) for n in ids])
    assert not table.superseded_paths()


@pytest.mark.parametrize(
    ("ids", "options"),
    [(range(1000, 1900, 2), {}), (range(1000, 2000, 50), {"max_masks": 10})],
)
def test_rewrites_only_file_with_many_deletes_and_preserves_order(
    spark, tmp_path, ids, options
):
    table = create_four_file_table(spark, tmp_path, **options)
    table.upsert(make_updates_df(spark, [3]), cleared=make_updates_df(spark, ids))
    (superseded_path,) = table.superseded_paths()
    files = tmp_path.glob("*change/part*")
    ids_per_file = [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]
    assert (
        "part-00001" in superseded_path
        and [n for n in range(1000, 2000) if n not in ids] in ids_per_file
    )
    table.upsert(make_updates_df(spark, [1001]))
    assert_same_rows(
        table.read(), [(n, int(n in (3, 1001))) for n in range(4000) if n not in ids]
    )


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = create_four_file_table(spark, tmp_path, max_changes=2)
    for step in range(6):
        table.append(make_updates_df(spark, [step]))
    assert table.read().count() == 4006
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 3


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.create(create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.replace_all(create_small_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("b", 2)])


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("/shared/checkpoints")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session(None))
