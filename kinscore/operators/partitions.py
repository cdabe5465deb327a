"""Repartitioning that scales the partition count with input size.

Spark sets the shuffle partition count per session and coalesces partitions by compressed size, so the data each task
sorts or aggregates grows with the input. These helpers derive the count from the source tables' on-disk size instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Rows can expand to about 20 times their on-disk size in a sort or hash table.
SOURCE_BYTES_PER_TASK = 12 * 2**20


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the query plan's source tables, skipping those without size statistics."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size != default_size)


def task_count(rows: DataFrame, copies: float = 1) -> int | None:
    """Return the task count needed if each row expands to ``copies`` rows, or ``None`` if Spark's default suffices."""
    spark = rows.sparkSession
    required_tasks = math.ceil(
        estimate_source_bytes(rows) * copies / SOURCE_BYTES_PER_TASK
    )
    default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required_tasks if required_tasks > default_tasks else None


def partition_by_keys(
    rows: DataFrame, keys: Sequence[str], copies: float = 1
) -> DataFrame:
    """Hash-partition the rows by ``keys`` into :func:`task_count` partitions."""
    num_partitions = task_count(rows, copies)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def partition_by_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order`` into :func:`task_count` partitions."""
    num_partitions = task_count(rows)
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )
