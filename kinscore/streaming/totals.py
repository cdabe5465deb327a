"""Exact running totals in Spark's state store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from kinscore.functions.measures import sum_money
from kinscore.operators.frames import explode_slices

# RocksDB keeps state on disk with lookups by key. Changelog checkpointing writes only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def running_totals(
    sales: DataFrame, keys: Sequence[str], slices: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate spend, lines and receipts per key and slice, like ``sales_totals`` but for streams in update mode.

    Streaming does not support distinct counts, so deduplicated receipts are unioned in as extra rows and counted.
    State is one small entry per receipt rather than one growing set per key, which spreads a hot key across all
    partitions. No watermark is set, because all late data must be counted; use this on a bounded period.
    Applies ``STATE_STORE_SETTINGS`` to the stream's session to keep the state off-heap.
    """
    for setting, value in STATE_STORE_SETTINGS.items():
        sales.sparkSession.conf.set(setting, value)
    conditions = (
        {f"_{name}": condition for name, condition in slices.items()}
        if slices
        else {"": lit(True)}
    )
    sliced_sales = explode_slices(sales, conditions, "part")
    distinct_receipts = sliced_sales.select(
        *keys, "part", "receipt_id"
    ).dropDuplicates()
    events = sliced_sales.select(*keys, "part", "amount").unionByName(
        distinct_receipts, allowMissingColumns=True
    )
    aggregations = []
    for suffix in conditions:
        in_slice = col("part") == suffix
        is_line = col("receipt_id").isNull()
        aggregations += [
            sum_money(when(in_slice, col("amount"))).alias(f"spend{suffix}"),
            count_if(in_slice & is_line).alias(f"lines{suffix}"),
            count_if(in_slice & ~is_line).alias(f"receipts{suffix}"),
        ]
    return events.groupBy(*keys).agg(*aggregations)
