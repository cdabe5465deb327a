"""Marker and metadata file operations, using the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

SCRATCH_PREFIX = "staging-"


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, fetched from the JVM in bulk. A missing directory is treated as empty."""
        if not self._fs.exists(self._root):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._root)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def files_below(self, suffix: str) -> Iterator[str]:
        """Recursively yield the paths of files ending in ``suffix``, including those in hidden directories."""
        for name in self.names():
            if name.endswith(suffix):
                yield f"{self.path}/{name}"
            elif self._fs.isDirectory(self._hadoop_path(self._root, name)):
                yield from Folder(self._spark, f"{self.path}/{name}").files_below(
                    suffix
                )

    def create_file(self, name: str, content: bytes = b"") -> None:
        """Write a new file. Fails if it already exists."""
        with closing(
            self._fs.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(content)

    def create_json(self, name: str, value: Any) -> None:
        self.create_file(name, json.dumps(value, indent=1).encode())

    def read_json(self, name: str) -> Any:
        with closing(self._fs.open(self._hadoop_path(self._root, name))) as stream:
            return json.loads(stream.readAllBytes())

    def move_file(self, name: str, target: Folder, new_name: str) -> None:
        self._fs.mkdirs(target._root)
        if not self._fs.rename(
            self._hadoop_path(self._root, name),
            self._hadoop_path(target._root, new_name),
        ):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )


class NewFolder(Folder):
    """A directory created by this object. The path must not exist, so removal never deletes pre-existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._moved_out = []

    def move_file(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file to an unused path, recording the destination first so an interrupted move can be cleaned up."""
        destination = self._hadoop_path(target._root, new_name)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target.path}/{new_name}")
        self._moved_out.append(destination)
        super().move_file(name, target, new_name)

    def remove(self) -> None:
        """Delete the directory and any files that were moved out of it."""
        while self._moved_out:
            self._fs.delete(self._moved_out.pop(), False)
        self._fs.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._root)


class ScratchFolder(NewFolder):
    """A new staging directory with a random name."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{SCRATCH_PREFIX}{uuid4().hex}")
