"""DataFrame helpers for materializing intermediate results, assigning row ids and salting skewed joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kinscore.sources.scratch import materialize, staging

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NUM_SALTS = 64


def stored(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back. Spark deletes its shuffle files immediately."""
    with _enable_shuffle_cleanup(frame.sparkSession):
        return materialize(frame)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block. Only a thread that found it disabled disables it on exit."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its output and clean up the intermediate results it materialized."""

    @wraps(step)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with staging(frame.sparkSession):
            return caller_context.run(stored, step(frame, *args, **kwargs))

    return wrapper


def materialize_with_row_ids(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a unique ``row`` id that distinguishes otherwise identical rows."""
    return stored(frame.withColumn("row", monotonically_increasing_id()))


def text_hash(*also: str) -> Column:
    """Hash ``text`` and the ``also`` columns. With ``doc_id``, this identifies rows with null or duplicate ids."""
    return xxhash64("text", *also).alias("text_hash")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, num_copies: Column, also: Sequence[str] = ()
) -> DataFrame:
    """Apply an operator's ``decisions`` to its input by returning each row of ``docs`` ``num_copies`` times.

    Rows with the same ``doc_id`` and ``text_hash(*also)`` are interchangeable. They are deduplicated before the
    shuffle, keeping the first when ordered by the other columns. That row is replicated by their total copy count.
    """
    join_keys = ["id", "text_hash"]
    hashed_id = xxhash64(col("doc_id").cast("long")).alias("id")
    tiebreaker = struct("*").dropFields("text").cast("string")
    keyed_docs = docs.select(
        hashed_id,
        text_hash(*also),
        tiebreaker.alias("others"),
        struct("*").alias("document"),
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("others"))
    grouped_decisions = decisions.filter(num_copies > 0).groupBy(hashed_id, "text_hash")
    return (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(grouped_decisions.agg(F.sum(num_copies).alias("copies")), join_keys)
        .select("document", explode(sequence(lit(1), "copies")))
        .select("document.*")
    )


def compute_salt(*columns: Column | str) -> Column:
    """Hash ``columns`` to a salt below ``NUM_SALTS``. It is deterministic, so task retries partition identically."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def collect_salt_bitmask(salt: Column) -> Column:
    """Aggregate a group's salts into the ``salts`` bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), salt)).alias("salts")


def salted_join(
    rows: DataFrame,
    salt: Column,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups``, replicating each group row only for the salts set in its ``salts`` bitmask.

    This spreads a hot key over ``NUM_SALTS`` tasks at no extra cost for rare keys. Both sides use plain shuffles, so
    adaptive query execution can split a salted partition further.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda bit: getbit("salts", bit) == 1
    )
    salted_groups = groups.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        rows.withColumn("salt", salt)
        .join(salted_groups, [*keys, "salt"], how)
        .drop("salt")
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], min_rows: int = 1
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Rows with a null key or in a group smaller than ``min_rows`` are dropped. ``rows`` is read twice.
    """
    salt = compute_salt(*rows.columns)
    groups = rows.groupBy(*keys).agg(
        *agg_exprs, collect_salt_bitmask(salt), count("*").alias("group_rows")
    )
    return salted_join(
        rows,
        salt,
        groups.filter(col("group_rows") >= min_rows).drop("group_rows"),
        keys,
    )


def compute_num_partitions(
    frame: DataFrame, total_size: int, max_partition_size: int
) -> int:
    """Return the partition count needed to stay within ``max_partition_size``, at least the shuffle partition count."""
    return max(
        -(-total_size // max_partition_size),
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
