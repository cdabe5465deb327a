"""A table on plain Parquet that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from kinscore.config import require
from kinscore.sources.files import Folder
from kinscore.sources.scratch import read_parquet
from kinscore.sources.versions import VersionedDataset

MAX_PARTITIONS = 100_000
CUSTOMER_BUCKETS = 16

BY_DAY = "unix_date(day)"

_INTERNAL_COLUMNS = ("_partition", "_sequence", "_removed")


def customer_bucket_expr(buckets: int = CUSTOMER_BUCKETS) -> str:
    """Return a SQL expression that hashes customers into buckets. Aim for a few gigabytes per bucket."""
    return f"pmod(xxhash64(customer_id), {buckets})"


def collect_partition_values(df: DataFrame, partition: str) -> list[int]:
    partition_rows = df.selectExpr(partition).distinct().take(MAX_PARTITIONS + 1)
    require(
        len(partition_rows) <= MAX_PARTITIONS,
        f"{partition} has more than {MAX_PARTITIONS} values",
    )
    return [value for (value,) in partition_rows]


class KeyedTable:
    """A merge-on-read table: each change is a version of only the changed rows, and reads take the latest row per key.

    Rows are partitioned by ``partition``, a SQL expression that derives an integer from the keys. A change writes only
    its own rows, a lookup scans only the partitions of its keys, and a partition is compacted only once it has more
    than ``compact_after`` changes. The cost of a change is therefore independent of the rest of the table.
    Each change ID is applied at most once, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str,
        compact_after: int = 16,
    ) -> None:
        self._dataset = VersionedDataset(spark, path)
        self._keys = list(keys)
        self._partition = partition
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._dataset.versions())

    def has_applied(self, change_id: str) -> bool:
        return self._dataset.find(f"change-{change_id}") is not None

    def upsert(
        self, change_id: str, df: DataFrame, remove_where: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Keys whose row matches ``remove_where`` are deleted."""
        if self.has_applied(change_id):
            return
        self._write(f"change-{change_id}", df, remove_where)
        if to_compact := [
            partition
            for partition, sequences in self._live().items()
            if len(sequences) > self._compact_after
        ]:
            self._write(
                f"compacted-{change_id}", self._read(to_compact), replacing=to_compact
            )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among`` on all of its columns.

        Those must be key columns and include all that the partition expression uses. ``among`` is evaluated twice.
        """
        return self._read(
            (
                self._live()
                if among is None
                else collect_partition_values(among, self._partition)
            ),
            among,
        )

    def written_by(self, change_id: str) -> DataFrame:
        """Return the rows upserted by the given change, excluding tombstones."""
        return (
            self._dataset.read(f"change-{change_id}")
            .filter(~col("_removed"))
            .drop(*_INTERNAL_COLUMNS)
        )

    def _live(self) -> dict[int, list[int]]:
        """Return the latest version's manifest, which maps each partition to the versions holding its current rows."""
        if not self.exists():
            return {}
        metadata = self._dataset.version().details
        require(
            metadata["partition"] == self._partition,
            f"{self._dataset.path} is filed by {metadata['partition']}",
        )
        return dict(metadata["live"])

    def _read(
        self, partitions: Iterable[int], among: DataFrame | None = None
    ) -> DataFrame:
        manifest = self._live()
        version_paths = {
            version.sequence: version.path_of() for version in self._dataset.versions()
        }
        to_scan = [partition for partition in partitions if partition in manifest]
        paths = [
            f"{version_paths[sequence]}/_partition={partition}"
            for partition in to_scan
            for sequence in manifest[partition]
        ]
        df = read_parquet(
            self._dataset.spark, self._dataset.version().schema_of(), *paths
        )
        data_columns = [
            column for column in df.columns if column not in _INTERNAL_COLUMNS
        ]
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(paths) > len(to_scan):
            dedup_window = Window.partitionBy(*self._keys).orderBy(desc("_sequence"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                col("_age") == 1
            )
        return df.filter(~col("_removed")).select(*data_columns)

    def _write(
        self,
        version_name: str,
        df: DataFrame,
        remove_where: Column | None = None,
        replacing: Sequence[int] = (),
    ) -> None:
        manifest = {
            partition: sequences
            for partition, sequences in self._live().items()
            if partition not in replacing
        }
        is_deleted = (
            lit(False) if remove_where is None else remove_where.eqNullSafe(True)
        )
        with self._dataset.create(version_name) as version:
            versioned_df = df.withColumns(
                dict(
                    zip(
                        _INTERNAL_COLUMNS,
                        [expr(self._partition), lit(version.sequence), is_deleted],
                    )
                )
            )
            sorted_df = versioned_df.hint(
                "rebalance", "_partition"
            ).sortWithinPartitions("_partition", *self._keys)
            version.write(sorted_df, partition_by=["_partition"])
            for entry_name in Folder(version.spark, version.path_of()).names():
                if entry_name.startswith("_partition="):
                    manifest.setdefault(
                        int(entry_name.removeprefix("_partition=")), []
                    ).append(version.sequence)
            version.details.update(
                partition=self._partition, live=list(manifest.items())
            )
