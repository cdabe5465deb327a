"""Joins that handle data skew through broadcasting and key salting.

A DataFrame is broadcast only if its size is checked or bounded. Anything too large falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from kinscore.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 100_000

FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType)
MAX_VALUE_BYTES = 16

ROWS_PER_SHARD = 250_000
MAX_SHARDS = 100_000
MAX_HEAVY_KEYS = 50_000
STREAM_SHARDS = 16

SHARD = "_shard"


def stored_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate from file sizes or table statistics. It is very large if neither is available."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    return stored_bytes(table) <= MAX_BROADCAST_BYTES


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming facts to a stored dimension table, such as stores or products.

    Small dimensions are broadcast. Larger ones use :func:`sharded_join`, because store and product keys can be as
    skewed as customer ids. Streams cannot be counted in advance, so every key is salted into ``STREAM_SHARDS`` shards.
    """
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, how)
    if not facts.isStreaming:
        return sharded_join(facts, dimension, key, how)
    salted_facts = facts.withColumn(
        SHARD, pmod(F.hash(*facts.columns), lit(STREAM_SHARDS))
    )
    replicated_dimension = dimension.withColumn(
        SHARD, explode(lit(list(range(STREAM_SHARDS))))
    )
    return salted_facts.join(replicated_dimension, [key, SHARD], how).drop(SHARD)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Evaluate a DataFrame for a join: broadcast it if within the row and byte limits, otherwise materialize it.

    Fixed-width rows are collected directly, up to those limits. Other rows are materialized first to get their size.
    """
    if not all(isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in frame.schema):
        materialized_df = materialize(frame)
        return (
            broadcast(materialized_df)
            if is_broadcastable(materialized_df)
            and materialized_df.count() <= MAX_BROADCAST_ROWS
            else materialized_df
        )
    max_rows = min(
        MAX_BROADCAST_ROWS,
        MAX_BROADCAST_BYTES // (MAX_VALUE_BYTES * len(frame.columns)),
    )
    arrow_table = frame.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(frame)
    return broadcast(frame.sparkSession.createDataFrame(arrow_table, frame.schema))


def broadcast_if_stored_small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table, or a subset or aggregate of one, if it is small enough; otherwise materialize it.

    File sizes give an upper bound, so the size check does not evaluate the DataFrame.
    """
    return broadcast(table) if is_broadcastable(table) else materialize(table)


def attach_summary(
    rows: DataFrame,
    summary: DataFrame,
    by: Sequence[str],
    prepare_join_side: Callable[[DataFrame], DataFrame] = broadcast_if_small,
) -> DataFrame:
    """Left-join each group's summary columns onto ``rows``. Group keys must not be null.

    If ``by`` is empty, the summary is a single row whose values are added as literal columns.
    """
    if by:
        return rows.join(prepare_join_side(summary), list(by), "left")
    values = summary.first() or dict.fromkeys(summary.columns)
    return rows.withColumns(
        {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def sharded_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting skewed keys to distribute them across tasks.

    A first pass counts rows per key, using ``superset`` if given as a cheaper source to scan. Keys with more than
    ``ROWS_PER_SHARD`` rows are split into shards, and only their lookup rows are replicated. Only the
    ``MAX_HEAVY_KEYS`` most frequent keys are salted; any other key holds too small a share of the rows to matter.

    The salt is a hash of the row's values and input partition id. This distributes even exact duplicates and, unlike
    a random salt, is deterministic across task retries. All rows for an unsalted key go to a single partition.
    """
    skewed_keys = broadcast_if_small(
        (rows if superset is None else superset)
        .groupBy(col(key).alias("_heavy_key"))
        .agg(least(ceil(count("*") / ROWS_PER_SHARD), lit(MAX_SHARDS)).alias("_shards"))
        .filter("_shards > 1")
        .orderBy(desc("_shards"))
        .limit(MAX_HEAVY_KEYS)
    )
    num_shards = coalesce("_shards", lit(1))
    is_skewed_key = col(key).eqNullSafe(col("_heavy_key"))
    row_salt = pmod(xxhash64(spark_partition_id(), *rows.columns), num_shards)
    all_salts = explode(sequence(lit(0), num_shards - 1))
    salted_rows, replicated_lookup = (
        df.join(skewed_keys, is_skewed_key, "left")
        .withColumn(SHARD, salt)
        .drop(*skewed_keys.columns)
        for df, salt in [(rows, row_salt), (lookup, all_salts)]
    )
    return (
        salted_rows.repartition(key, SHARD)
        .join(replicated_lookup, [key, SHARD], how)
        .drop(SHARD)
    )
