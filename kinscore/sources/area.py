"""Storage usage reporting and cleanup for an output folder shared by a series of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinscore.session import run_concurrently
from kinscore.sources.files import Folder
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.published import PublishedTable
from kinscore.sources.versions import VersionedDataset, check_version_name

STAGED = "staged"
USAGE_SCHEMA = (
    "dataset string, staged boolean, readable_rows bigint, stored_rows bigint"
)


class StorageArea:
    """An output folder containing versioned datasets and published tables, with extracts under ``staged``.

    Datasets are identified by their markers, so anything else in the folder is neither counted nor modified.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._staged = Folder(spark, f"{self._folder.path}/{STAGED}")

    def extract(self, name: str) -> PublishedTable:
        return PublishedTable(
            self._spark, f"{self._staged.path}/{check_version_name(name)}"
        )

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(
            self._spark, f"{self._folder.path}/{check_version_name(name)}"
        )

    def dataset(self, name: str) -> VersionedDataset:
        return VersionedDataset(
            self._spark, f"{self._folder.path}/{check_version_name(name)}"
        )

    def release(self) -> list[str]:
        """Clear staged extracts and delete uncommitted versions, keeping committed versions and published tables.

        Only data written by this process is deleted. Returns the :meth:`leftovers` of other processes. This
        operation is idempotent.
        """
        for extract in self._found_in(self._staged):
            if isinstance(extract, PublishedTable):
                extract.release()
        for dataset in self._found_in(self._folder):
            if isinstance(dataset, VersionedDataset):
                dataset.discard_unfinished()
        return self.leftovers()

    def leftovers(self) -> list[str]:
        """List superseded and uncommitted output paths. No reader needs them, unless a run is still writing."""
        return [path for dataset in self._datasets() for path in dataset.leftovers()]

    def usage(self) -> DataFrame:
        """Return each dataset's current readable and stored row counts. Stored rows include hidden copies."""

        def build_usage_row(dataset: PublishedTable | VersionedDataset) -> tuple:
            parent, _, name = dataset.path.rpartition("/")
            return (
                name,
                parent == self._staged.path,
                dataset.count(),
                self._stored_rows(dataset.path),
            )

        return parameter_frame(
            self._spark,
            run_concurrently(self._spark, build_usage_row, self._datasets()),
            USAGE_SCHEMA,
        )

    def _datasets(self) -> list[PublishedTable | VersionedDataset]:
        return [*self._found_in(self._staged), *self._found_in(self._folder)]

    def _found_in(self, folder: Folder) -> list[PublishedTable | VersionedDataset]:
        paths = [f"{folder.path}/{name}" for name in folder.names()]
        candidates = [
            cls(self._spark, path)
            for path in paths
            for cls in (PublishedTable, VersionedDataset)
        ]
        return [dataset for dataset in candidates if dataset.was_started()]

    def _stored_rows(self, path: str) -> int:
        """Count rows from the Parquet footers. A truncated file with no footer counts as zero rows."""
        files = list(Folder(self._spark, path).files_below(".parquet"))
        reader = self._spark.read.schema("_unused int").option(
            "ignoreCorruptFiles", True
        )
        return reader.parquet(*files).count() if files else 0
