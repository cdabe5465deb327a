"""Versioned datasets that retain their full history.

A dataset is a directory with one subdirectory per version, named ``<sequence>-<name>``. A version is committed only
once a marker file of the same name exists in the dataset's ``_finished`` directory, and the marker is written last.
Readers therefore see either the previous version or the new one, never a mix, and overwriting a dataset deletes
nothing. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinscore.config import require
from kinscore.sources.files import Folder, NewFolder
from kinscore.sources.scratch import read_parquet, write_parquet

STARTED = "_started"
FINISHED = "_finished"
DETAILS = "_details.json"
MAIN_PART = "rows"

# Maps each dataset path to the directories of versions that this process started and then aborted.
_abandoned_here: dict[str, list[NewFolder]] = {}


class VersionExists(FileExistsError):
    """Raised when a committed version with the given name already exists."""


class VersionNotFound(LookupError):
    """Raised when no committed version has the given name, or the dataset has no committed versions."""


def new_version_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:6]}"


def check_version_name(name: str) -> str:
    require(
        re.fullmatch(r"[A-Za-z0-9][\w.-]*", name),
        f"{name!r} cannot name a version; use letters, digits and _.-",
    )
    return name


@dataclass
class Version:
    """One version of a dataset: named Parquet parts and their JSON metadata."""

    spark: SparkSession
    dataset_path: str
    sequence: int
    name: str

    @property
    def folder_name(self) -> str:
        return f"{self.sequence:08d}-{self.name}"

    @property
    def path(self) -> str:
        return f"{self.dataset_path}/{self.folder_name}"

    @cached_property
    def details(self) -> dict[str, Any]:
        return Folder(self.spark, self.path).read_json(DETAILS)

    def path_of(self, part: str = MAIN_PART) -> str:
        return f"{self.path}/{part}"

    def schema_of(self, part: str = MAIN_PART) -> StructType:
        return StructType.fromJson(self.details["schemas"][part])

    def write(
        self, df: DataFrame, part: str = MAIN_PART, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or append to a part before the version is committed, and return the part read back."""
        write_parquet(
            df, self.path_of(part), partition_by, append=part in self.details["schemas"]
        )
        self.details["schemas"][part] = df.schema.jsonValue()
        return self.read(part)

    def read(self, part: str = MAIN_PART) -> DataFrame:
        return read_parquet(self.spark, self.schema_of(part), self.path_of(part))

    def count(self) -> int:
        return sum(self.read(part).count() for part in self.details["schemas"])


class VersionedDataset:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._finished = Folder(spark, f"{self.path}/{FINISHED}")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._listed_in(self._finished)

    def find(self, name: str) -> Version | None:
        return next(
            (version for version in self.versions() if version.name == name), None
        )

    def version(self, name: str | None = None) -> Version:
        """Return the named version, or the latest if no name is given."""
        versions = self.versions()
        matches = [version for version in versions if name in (None, version.name)]
        if not matches:
            requested = "finished version" if name is None else f"version {name!r}"
            raise VersionNotFound(
                f"{self.path} has no {requested}; it has {[version.name for version in versions]}"
            )
        return matches[-1]

    def read(self, name: str | None = None) -> DataFrame:
        return self.version(name).read()

    @contextmanager
    def create(self, name: str | None = None) -> Iterator[Version]:
        """Yield a new version for writing parts and metadata, and commit it if the block exits without error."""
        name = check_version_name(name or new_version_name())
        if self.find(name):
            raise VersionExists(f"{self.path} already has a version {name!r}")
        sequence = 1 + max(
            (version.sequence for version in self._listed_in(self._folder)), default=0
        )
        version = Version(self.spark, self.path, sequence, name)
        version.details = {"schemas": {}}
        version_dir = NewFolder(self.spark, version.path)
        try:
            version_dir.create_file(STARTED)
            yield version
            version_dir.create_json(DETAILS, version.details)
        except BaseException:
            _abandoned_here.setdefault(self.path, []).append(version_dir)
            raise
        self._finished.create_file(version.folder_name)

    def save(
        self, df: DataFrame, name: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit ``df`` as the dataset's latest version, and return the data read back."""
        with self.create(name) as version:
            return version.write(df, partition_by=partition_by)

    def count(self) -> int:
        """Return the total row count across all parts of all committed versions."""
        return sum(version.count() for version in self.versions())

    def was_started(self) -> bool:
        return bool(self.versions() or self.leftovers())

    def leftovers(self) -> list[str]:
        """Return the paths of versions that were started but not committed."""
        committed_paths = {version.path for version in self.versions()}
        uncommitted_paths = (
            version.path
            for version in self._listed_in(self._folder)
            if version.path not in committed_paths
        )
        return [
            path
            for path in uncommitted_paths
            if STARTED in Folder(self.spark, path).names()
        ]

    def discard_unfinished(self) -> None:
        """Delete the versions aborted by this process, leaving those of other processes untouched."""
        uncommitted_paths = self.leftovers()
        for version_dir in _abandoned_here.pop(self.path, []):
            if version_dir.path in uncommitted_paths:
                version_dir.remove()

    def _listed_in(self, directory: Folder) -> list[Version]:
        matches = (re.fullmatch(r"(\d+)-(.+)", name) for name in directory.names())
        return [
            Version(self.spark, self.path, int(match[1]), match[2])
            for match in matches
            if match
        ]
