"""Categorical encodings fitted on the training population and applied unchanged to any audience."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    when,
)

from kinscore.functions.measures import decimal_literal, coalesce_zero
from kinscore.functions.predicates import all_of
from kinscore.operators.joins import attach_summary, broadcast_if_stored_small


def get_top_values(
    df: DataFrame, column: str, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's most frequent values with their count (``customers``) and zero-based rank (``code``).

    Null is counted as a value. Ties are broken by ascending value, nulls last.
    """
    counts = df.groupBy(*by, column).agg(count("*").alias("customers"))
    sort_order = [desc("customers"), asc_nulls_last(column)]
    if not by:
        counts = counts.orderBy(*sort_order).limit(limit)
    ranked_df = counts.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    )
    return ranked_df.filter(col("place") <= limit).select(
        *by, (col("place") - 1).alias("code"), column, "customers"
    )


def fit_frequency_codes(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    limit: int = 100,
    coverage: float = 1.0,
) -> DataFrame:
    """Build an encoding dictionary from :func:`get_top_values`, up to a cumulative share of ``coverage``.

    Shares are relative to the total count of the top values, not to all rows.
    """
    window = Window.partitionBy(*by).orderBy("code")
    running_total = F.sum("customers").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("customers").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        get_top_values(df, column, limit, by)
        .withColumns(
            {
                "share": col("customers") / total,
                "cumulative_share": running_total / total,
            }
        )
        .withColumn("covered", running_total <= decimal_literal(coverage) * total)
        .filter("covered")
        .drop("covered")
    )


def frequency_encode(
    df: DataFrame, dictionary: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_code`` and ``pooled``. Values missing from the stored dictionary share the first unused code."""
    lookup = dictionary.select(
        *(col(name).alias(f"_{name}") for name in [*by, column, "code"])
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(f"_{name}")) for name in [*by, column]
    )
    dictionary_sizes = dictionary.groupBy(*by).agg(
        count("*").cast("int").alias("_size")
    )
    return (
        attach_summary(df, dictionary_sizes, by, broadcast_if_stored_small)
        .join(broadcast_if_stored_small(lookup), join_condition, "left")
        .withColumns(
            {
                f"{column}_code": coalesce("_code", "_size", lit(0)),
                "pooled": isnull("_code"),
            }
        )
        .drop("_size", *lookup.columns)
    )


def get_fallback_codes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's maximum code plus one, or 0 if it has no codes."""
    return df.groupBy(*by).agg(
        *(coalesce_zero(F.max(column) + 1).alias(column) for column in columns)
    )


def impute_segments(
    df: DataFrame, fallback_codes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Fill null codes with the stored :func:`get_fallback_codes` result where ``segmented`` is true, otherwise with 0.

    ``segmented`` marks customers present in the segment supplier's data, even if only for other store formats.
    """
    columns = [column for column in fallback_codes.columns if column not in by]
    fallback_df = fallback_codes.withColumnsRenamed(
        {column: f"_spare_{column}" for column in columns}
    )
    imputed_columns = {
        column: coalesce(
            column, when(col("segmented"), col(f"_spare_{column}")), lit(0)
        )
        for column in columns
    }
    temp_columns = ["segmented", *(f"_spare_{column}" for column in columns)]
    return (
        attach_summary(df, fallback_df, by, broadcast_if_stored_small)
        .withColumns(imputed_columns)
        .drop(*temp_columns)
    )
