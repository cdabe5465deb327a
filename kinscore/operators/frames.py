"""Cleaning, slicing and reshaping customer tables."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from kinscore.functions.predicates import all_of, is_non_negative


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.fillna(0, list(columns))


def filter_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is negative or missing."""
    return df.filter(all_of(is_non_negative(col(column)) for column in columns))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def merge_feature_blocks(
    blocks: Sequence[DataFrame],
    join_keys: Sequence[str] = ("customer_id",),
    how: str = "left",
) -> DataFrame:
    """Join blocks of numeric features on ``join_keys`` and fill missing values with zero.

    A left join leaves the first block's columns unchanged; other join types zero-fill them too.
    """
    joined_df = reduce(
        lambda left, right: left.join(right, list(join_keys), how), blocks
    )
    blocks_to_fill = blocks[1:] if how == "left" else blocks
    return zero_fill(
        joined_df,
        [
            column
            for block in blocks_to_fill
            for column in block.columns
            if column not in join_keys
        ],
    )


def explode_slices(
    df: DataFrame, slices: Mapping[Hashable, Column], column: str = "slice"
) -> DataFrame:
    """Explode each row into one row per matching slice, with the slice name in ``column``."""
    slice_names = array(
        *(when(condition, lit(name)) for name, condition in slices.items())
    )
    return df.withColumn(column, explode(slice_names)).filter(col(column).isNotNull())
