from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kinscore import cli
from kinscore.sources import published, versions
from kinscore.sources.area import StorageArea
from kinscore.sources.files import NewFolder
from tests.support import collect_sorted_rows


@pytest.fixture
def area(spark, tmp_path):
    """Return a storage area with two completed runs and a third interrupted while writing its version."""
    area = StorageArea(spark, str(tmp_path))
    for num_rows in (10, 20):
        area.extract("lines").replace(spark.range(num_rows * 10))
        area.table("export").replace(area.dataset("scores").save(spark.range(num_rows)))
    with pytest.raises(InterruptedError), area.dataset("scores").create(
        "stopped"
    ) as version:
        version.write(spark.range(7))
        raise InterruptedError
    return area


def read_file_contents(directory):
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_release_deletes_only_extracts_and_incomplete_versions(area, tmp_path):
    for unmanaged_path in (
        "notes.txt",
        "staged/notes.txt",
        "staged/lines/notes.txt",
        "scores/2023-notes/a.txt",
    ):
        (tmp_path / unmanaged_path).parent.mkdir(exist_ok=True)
        (tmp_path / unmanaged_path).write_text("not ours")
    retained_files = {
        file: data
        for file, data in read_file_contents(tmp_path).items()
        if data == b"not ours"
    }
    for path in [
        tmp_path / "export",
        *(version.path for version in area.dataset("scores").versions()),
    ]:
        retained_files |= read_file_contents(Path(path))

    assert collect_sorted_rows(area.usage()) == [
        ("export", False, 20, 20),
        ("lines", True, 200, 200),
        ("scores", False, 30, 37),
    ]
    assert area.release() == []
    assert collect_sorted_rows(area.usage()) == [
        ("export", False, 20, 20),
        ("lines", True, 0, 0),
        ("scores", False, 30, 30),
    ]
    files_after = read_file_contents(tmp_path)
    assert (
        retained_files.items() <= files_after.items()
        and pq.read_table(tmp_path / "export").num_rows == 20
    )
    assert area.release() == [] and read_file_contents(tmp_path) == files_after


def test_release_reports_files_from_other_processes_without_deleting_them(
    area, monkeypatch
):
    monkeypatch.setattr(published, "_written_here", {})
    monkeypatch.setattr(versions, "_abandoned_here", {})
    *stale_files, incomplete_dir = area.release()
    assert (
        incomplete_dir.endswith("-stopped")
        and sum(pq.read_metadata(file).num_rows for file in stale_files) == 200
    )
    assert collect_sorted_rows(area.usage()) == [
        ("export", False, 20, 20),
        ("lines", True, 0, 200),
        ("scores", False, 30, 37),
    ]


def test_release_preserves_in_progress_version(spark, tmp_path):
    area = StorageArea(spark, str(tmp_path))
    with area.dataset("scores").create() as version:
        version.write(spark.range(3))
        area.release()
    assert area.dataset("scores").count() == 3


def test_unused_area_creates_no_directories(spark, tmp_path):
    area = StorageArea(spark, str(tmp_path / "unused"))
    area.extract("lines").release()
    assert (
        area.release()
        == collect_sorted_rows(area.usage())
        == list(tmp_path.iterdir())
        == []
    )


def test_new_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_storage_command_reports_usage_without_modifying_files(
    spark, area, tmp_path, capsys, monkeypatch
):
    example_config = (Path(__file__).parents[1] / "examples" / "job.toml").read_text()
    (tmp_path / "job.toml").write_text(
        example_config.replace("/data/kinscore", str(tmp_path))
    )
    files_before = read_file_contents(tmp_path)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["storage", str(tmp_path / "job.toml")])
    *_, scores_line, incomplete_line = capsys.readouterr().out.splitlines()
    assert (
        scores_line == "scores: 30 readable rows, 37 stored"
        and incomplete_line.endswith("-stopped")
    )
    assert read_file_contents(tmp_path) == files_before
