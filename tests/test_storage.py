from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kinscore.operators.extracts import valid_sales
from kinscore.sources import published
from kinscore.sources.files import Folder
from kinscore.sources.keyed import KeyedTable
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.published import PublishedTable
from kinscore.sources.scratch import materialize, shared_folder, staging
from kinscore.sources.versions import VersionedDataset, VersionExists, VersionNotFound
from tests.support import collect_sorted_rows


@pytest.fixture
def dataset(spark, tmp_path):
    versioned_dataset = VersionedDataset(spark, str(tmp_path / "scores"))
    versioned_dataset.save(spark.range(1), "winter")
    versioned_dataset.save(spark.range(5, 7), "spring")
    return versioned_dataset


def test_reads_last_saved_version_by_default_and_retains_older_versions(dataset):
    assert collect_sorted_rows(dataset.read()) == [(5,), (6,)]
    assert collect_sorted_rows(dataset.read("winter")) == [(0,)]


def test_rejects_duplicate_unknown_and_invalid_version_names(spark, dataset):
    with pytest.raises(VersionExists):
        dataset.save(spark.range(9), "winter")
    with pytest.raises(
        VersionNotFound, match=r"no version 'summer'; it has \['winter', 'spring'\]"
    ):
        dataset.read("summer")
    with pytest.raises(ValueError, match="cannot name a version"):
        dataset.save(spark.range(9), "../elsewhere")


def test_uncommitted_version_is_not_visible_and_can_be_rewritten(spark, dataset):
    with pytest.raises(InterruptedError), dataset.create("summer") as version:
        version.write(spark.range(100))
        raise InterruptedError
    assert dataset.version().name == "spring"
    dataset.save(spark.range(8, 9), "summer")
    assert collect_sorted_rows(dataset.read()) == [(8,)]


@pytest.fixture
def export(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.replace(spark.range(100))
    return table


def count_parquet_rows(folder):
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_replace_leaves_single_snapshot_readable_as_plain_parquet(
    spark, export, tmp_path
):
    export.expose_as("published")
    assert collect_sorted_rows(export.replace(spark.range(5, 7))) == [(5,), (6,)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path)))
        == collect_sorted_rows(spark.table("published"))
        == [(5,), (6,)]
    )
    assert pq.read_table(tmp_path).num_rows == count_parquet_rows(tmp_path) == 2


def test_release_deletes_data_and_preserves_unrelated_files(export, tmp_path):
    (tmp_path / "edition-notes.txt").write_text("not ours")
    export.release()
    assert export.read().columns == ["id"] and count_parquet_rows(tmp_path) == 0
    assert (tmp_path / "edition-notes.txt").read_text() == "not ours"


@pytest.mark.parametrize("step", ["move_file", "create_json"])
def test_interrupted_replace_preserves_previous_snapshot(
    spark, export, tmp_path, monkeypatch, step
):
    original = getattr(Folder, step)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, step, call_then_fail)
        export.replace(spark.range(20))
    assert (
        export.read().count()
        == pq.read_table(tmp_path).num_rows
        == count_parquet_rows(tmp_path)
        == 100
    )
    export.replace(spark.range(3))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_snapshot_from_previous_process_is_retired_but_not_deleted(
    spark, export, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "_written_here", {})
    export.replace(spark.range(2))
    assert (
        spark.read.parquet(str(tmp_path)).count() == 2
        and count_parquet_rows(tmp_path / published.RETIRED) == 100
    )


def test_staging_cleans_up_only_its_own_files_on_failure(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unrelated_file = materialize_and_get_path(spark.range(3))
    with pytest.raises(InterruptedError), staging(spark):
        staged_file = materialize_and_get_path(spark.range(3))
        assert staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        raise InterruptedError
    assert unrelated_file.exists() and not staged_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_keyed_table_upserts_match_dict_across_replays_and_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], "key % 2", compact_after=2),
        {},
    )
    batches = [
        {1: 10, 2: 20, 3: 30},
        {2: -1, 4: None},
        {1: 11},
        {2: 22, 3: -1},
        {},
        {4: 44},
    ]
    for index, batch in enumerate(batches):
        for batch_id in (index, 0):
            batch_df = parameter_frame(
                spark, batches[batch_id].items(), "key int, value int"
            )
            table.upsert(str(batch_id), batch_df, remove_where=col("value") < 0)
        expected = {
            key: value for key, value in {**expected, **batch}.items() if value != -1
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(
        table.read(among=parameter_frame(spark, [(2,), (3,)], "key int"))
    ) == [(2, 22)]


def test_compacts_only_hot_partitions_and_rejects_partitioning_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id % 3", compact_after=2)
    for batch_id, num_keys in enumerate([9, 1, 1]):
        table.upsert(str(batch_id), spark.range(num_keys))
    assert [
        folder.name for folder in tmp_path.glob("*compacted*/rows/_partition=*")
    ] == ["_partition=0"]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(9))
    with pytest.raises(ValueError, match="is filed by id % 3"):
        KeyedTable(spark, str(tmp_path), ["id"], "id % 4").read()
