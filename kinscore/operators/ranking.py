"""Ranks and running sums within groups of any size.

A standard window sorts each group in a single task. This module range-partitions each group into blocks instead.
Blocks are sorted independently, and a second, small window over the block totals computes each block's offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from kinscore.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>`` (running sum including the current row) and ``<name>_total`` (group total) for each value.

    ``order`` must be unique within each group. Block boundaries are sampled from the data, so blocks are balanced
    for any distribution. They are materialized once so that every later pass sees the same block assignment.
    """
    blocks = df.repartitionByRange(*by, *order).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )
    return with_blockwise_running_sums(materialize(blocks), by, order, values)


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place`` (1-based rank within the group) and ``place_total`` (group size)."""
    return with_running_sums(df, by, order, {"place": lit(1)})


def with_blockwise_running_sums(
    blocks: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Like :func:`with_running_sums`, but use an existing ``BLOCK_COLUMN`` that is non-decreasing along ``order``."""
    keys = [*by, BLOCK_COLUMN]
    group_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_{name}_before"
                )
                for name in values
            ),
            *(F.sum(name).over(total_window).alias(f"{name}_total") for name in values),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return blocks.join(offsets, keys).select(
        *(column for column in blocks.columns if column != BLOCK_COLUMN),
        *(
            (col(f"_{name}_before") + F.sum(value).over(running_window)).alias(name)
            for name, value in values.items()
        ),
        *(f"{name}_total" for name in values),
    )
