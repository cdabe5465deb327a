"""Full-refresh tables published at a fixed path: exports and staged extracts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from kinscore.sources.files import SCRATCH_PREFIX, Folder, ScratchFolder
from kinscore.sources.scratch import write_parquet
from kinscore.sources.versions import (
    MAIN_PART,
    Version,
    VersionedDataset,
    new_version_name,
)

EDITIONS = "_editions"
RETIRED = "_retired"

_EDITION_FILE = re.compile(r"edition-(\d{8}T\d{6}-[0-9a-f]{6})-\d+\.parquet")

# Maps each table path to the staging directory of the latest version written by this process.
_written_here: dict[str, ScratchFolder] = {}


class PublishedTable:
    """A directory of plain Parquet files, usable by any reader, that holds one version (edition) of the table.

    A new version is staged, moved into place and committed before the previous one is retired. :meth:`read` therefore
    always sees one complete version, even after a crash; external readers may see both during the swap.

    A superseded version is deleted if this process wrote it. Files from earlier processes are never deleted: they are
    moved to ``_retired``, which readers ignore, for the directory's owner to clean up. Unrelated files are untouched.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._editions = VersionedDataset(spark, f"{self.path}/{EDITIONS}")
        self._retired = Folder(spark, f"{self.path}/{RETIRED}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, numbering the files in partition order, and return the data read back."""
        staging_dir = ScratchFolder(self._spark, self._editions.path)
        version_name = new_version_name()
        try:
            with self._editions.create(version_name) as version:
                self._move_in(df, staging_dir, version)
        except BaseException:
            if not self._editions.find(version_name):
                staging_dir.remove()
                self._editions.discard_unfinished()
            raise
        self._withdraw_all_but(version)
        _written_here[self.path] = staging_dir
        return self.read()

    def release(self) -> None:
        """Truncate the table, preserving its schema. Does nothing if the table is already empty."""
        if self.count():
            self.replace(self.read().limit(0))

    def read(self) -> DataFrame:
        version = self._editions.version()
        return self._spark.read.schema(version.schema_of()).parquet(
            self.path, pathGlobFilter=_edition_file_glob(version)
        )

    def count(self) -> int:
        return self.read().count() if self._editions.versions() else 0

    def was_started(self) -> bool:
        return self._editions.was_started()

    def leftovers(self) -> list[str]:
        """Return the paths of files and directories left by superseded or uncommitted versions."""
        current_names = [version.name for version in self._editions.versions()[-1:]]
        matches = filter(None, map(_EDITION_FILE.fullmatch, self._folder.names()))
        orphaned_paths = [
            f"{self.path}/{match[0]}"
            for match in matches
            if match[1] not in current_names
        ]
        retired_paths = [
            f"{self._retired.path}/{name}"
            for name in filter(_EDITION_FILE.fullmatch, self._retired.names())
        ]
        versions_dir = Folder(self._spark, self._editions.path)
        staging_paths = [
            f"{versions_dir.path}/{name}"
            for name in versions_dir.names()
            if name.startswith(SCRATCH_PREFIX)
        ]
        uncommitted_paths = [
            path
            for path in staging_paths
            if any(Folder(self._spark, path).files_below(".parquet"))
        ]
        return [
            *orphaned_paths,
            *retired_paths,
            *uncommitted_paths,
            *self._editions.leftovers(),
        ]

    def expose_as(self, view_name: str) -> None:
        """Register the table as a catalog view that also reflects future versions."""
        quoted_name = ".".join(_quote_identifier(part) for part in view_name.split("."))
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM parquet.{_quote_identifier(f'{self.path}/edition-*')}"
        )

    def _move_in(
        self, df: DataFrame, staging_dir: ScratchFolder, version: Version
    ) -> None:
        write_parquet(df, staging_dir.path, append=True)
        version.details["schemas"][MAIN_PART] = df.schema.jsonValue()
        part_files = sorted(
            (int(name.split("-")[1]), name)
            for name in staging_dir.names()
            if name.endswith(".parquet")
        )
        for index, (_, name) in enumerate(part_files):
            staging_dir.move_file(
                name,
                self._folder,
                _edition_file_glob(version).replace("*", f"{index:07d}"),
            )

    def _withdraw_all_but(self, current_version: Version) -> None:
        if previous_staging_dir := _written_here.pop(self.path, None):
            previous_staging_dir.remove()
        for name in self._folder.names():
            if (match := _EDITION_FILE.fullmatch(name)) and match[
                1
            ] != current_version.name:
                self._folder.move_file(name, self._retired, name)


def _edition_file_glob(version: Version) -> str:
    return f"edition-{version.name}-*.parquet"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
