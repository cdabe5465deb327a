"""Streaming ingestion of source tables delivered as Parquet files to a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from kinscore.functions.predicates import midnight
from kinscore.operators.joins import stored_bytes
from kinscore.sources.schemas import SCHEMAS, ddl

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BYTES_PER_PARTITION = 32 * 2**20


def read_stream(
    spark: SparkSession,
    landing_path: str,
    table: str,
    max_bytes_per_batch: int = 16 * 2**30,
) -> DataFrame:
    """Stream a landing directory with the table's declared schema. A backlog is split across micro-batches."""
    reader = spark.readStream.schema(ddl(SCHEMAS[table])).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(landing_path)


def process_available(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_by_load_time(fact_df: DataFrame, cuts: Sequence[date]) -> list[DataFrame]:
    """Split a fact table by ``loaded_at``: before the first cutoff date, between cutoffs, and from the last onward."""
    lower_bounds = [
        lit(True),
        *(col("loaded_at") >= midnight(cutoff) for cutoff in cuts),
        lit(False),
    ]
    return [
        fact_df.filter(start & ~end)
        for start, end in zip(lower_bounds, lower_bounds[1:])
    ]


def replay(
    batches: Sequence[DataFrame],
    landing_path: str,
    table: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay historical data through a streaming job, restarting the query for each input batch."""
    session = _create_sized_session(batches)
    for batch_df in batches:
        batch_df.write.parquet(landing_path, mode="append")
        process_available(build_writer(read_stream(session, landing_path, table)))


def _create_sized_session(batches: Sequence[DataFrame]) -> SparkSession:
    """Return a copy of the session with its shuffle partition count capped to suit the input size.

    Spark never coalesces the partitions of a stateful stream, and each commits its own state files every micro-batch.
    """
    spark = batches[0].sparkSession
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(map(stored_bytes, batches)) // BYTES_PER_PARTITION,
    )
    session.conf.set(
        PARTITIONS_SETTING, min(int(spark.conf.get(PARTITIONS_SETTING)), max_partitions)
    )
    return session
