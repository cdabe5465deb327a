"""Stratified sampling with exact class counts.

Rows need a 0/1 ``label`` and a ``customer_id`` that is unique within ``group_cols``. Sampling uses a hash of the
seed and each row's keys, so results are deterministic regardless of input order or partitioning. Every operator
scans the key columns of its input more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from kinscore.config import require
from kinscore.functions.measures import decimal_literal
from kinscore.functions.predicates import coalesce_false
from kinscore.operators.joins import attach_summary, broadcast_if_small
from kinscore.operators.ranking import BLOCK_COLUMN, with_blockwise_running_sums

# The leading bits of the hash bucket each label's rows into 2**14 contiguous blocks of roughly equal size.
BLOCK_BITS = 14

SAMPLE_HASH_COLUMN = "_draw"


def stratified_split(
    df: DataFrame, group_cols: Sequence[str] = (), fraction: float = 0.2, seed: int = 27
) -> DataFrame:
    """Add the holdout flag ``held_back``, true for ``fraction`` of each label's rows, rounded down."""
    require(
        0 <= fraction <= 1, f"the held-back fraction must lie in [0, 1], got {fraction}"
    )
    return _flag_lowest_hashes(
        df,
        group_cols,
        seed,
        "held_back",
        lambda label_count, _: floor(label_count * decimal_literal(fraction)),
    )


def undersample(
    df: DataFrame, group_cols: Sequence[str] = (), seed: int = 42
) -> DataFrame:
    """Add ``sampled``, true for all minority class rows and an equal number of majority class rows."""
    return _flag_lowest_hashes(df, group_cols, seed, "sampled", least)


def stratified_folds(
    df: DataFrame, group_cols: Sequence[str] = (), folds: int = 2, seed: int = 42
) -> DataFrame:
    """Add a 0-based ``fold``. Fold sizes differ by at most one row, both per label and overall.

    Assignment is round-robin, ascending for label 0 and descending for label 1, to balance the remainders.
    """
    require(folds >= 2, f"cross-validation needs at least two folds, got {folds}")
    ranked = with_blockwise_running_sums(
        _with_sample_hash(df, group_cols, seed),
        [*group_cols, "label"],
        [SAMPLE_HASH_COLUMN],
        {"place": lit(1)},
    )
    fold_offset = when(col("label") == 0, col("place") - 1).otherwise(-col("place"))
    return ranked.select(
        *df.columns, pmod(fold_offset, folds).cast("int").alias("fold")
    )


def _with_sample_hash(df: DataFrame, group_cols: Sequence[str], seed: int) -> DataFrame:
    """Add the sample hash and block. The hash is injective in its last 64-bit input, so it is unique per stratum."""
    sample_hash = xxhash64(
        lit(seed), *group_cols, "label", col("customer_id").cast("bigint")
    )
    return df.withColumns(
        {
            SAMPLE_HASH_COLUMN: sample_hash,
            BLOCK_COLUMN: shiftright(sample_hash, 64 - BLOCK_BITS),
        }
    )


def _flag_lowest_hashes(
    df: DataFrame,
    group_cols: Sequence[str],
    seed: int,
    flag_col: str,
    sample_size: Callable[[Column, Column], Column],
) -> DataFrame:
    """Flag the ``sample_size(label count, other label count)`` lowest hashes per stratum without shuffling ``df``.

    Cumulative block counts locate the block containing the cutoff. Only that block is sorted to find the cutoff hash.
    """
    stratum_cols = [*group_cols, "label"]
    hashed = _with_sample_hash(df, group_cols, seed)
    label_count, group_count = (
        F.sum("count").over(Window.partitionBy(*keys))
        for keys in (stratum_cols, group_cols)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*stratum_cols).orderBy(BLOCK_COLUMN)
    ) - col("count")
    cutoff_blocks = (
        hashed.groupBy(*stratum_cols, BLOCK_COLUMN)
        .count()
        .withColumn(
            "needed",
            sample_size(label_count, group_count - label_count) - preceding_count,
        )
        .filter(col("needed").between(1, col("count")))
    )
    cutoff_hashes = (
        hashed.select(*stratum_cols, BLOCK_COLUMN, SAMPLE_HASH_COLUMN)
        .join(broadcast_if_small(cutoff_blocks), [*stratum_cols, BLOCK_COLUMN])
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*stratum_cols, BLOCK_COLUMN).orderBy(
                    SAMPLE_HASH_COLUMN
                )
            ),
        )
        .filter("place = needed")
        .select(*stratum_cols, col(SAMPLE_HASH_COLUMN).alias("_last_draw"))
    )
    flagged = attach_summary(hashed, cutoff_hashes, stratum_cols).withColumn(
        flag_col, coalesce_false(col(SAMPLE_HASH_COLUMN) <= col("_last_draw"))
    )
    return flagged.select(*df.columns, flag_col)
