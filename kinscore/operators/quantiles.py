"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module first uses a sketch
to bracket each target rank in a large group. Values outside the bracket are only counted, map-side, and just the
narrow range inside it is sorted. Sketch accuracy affects how much data is sorted, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    inline,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from kinscore.functions.measures import decimal_literal
from kinscore.operators.joins import attach_summary

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000

# Bracket margin on each side of the target rank, as a multiple of the sketch error.
BRACKET_ERROR_MULTIPLIER = 3


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Sequence[float | Decimal],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles of the non-null values of ``column``, one row per group and fraction. Scans ``df`` twice.

    ``quantile`` is interpolated linearly at position ``fraction * (size - 1)`` of the ascending values.
    ``first_at_or_above`` is the smallest value at or above the quantile, in the column's original type.
    Comparisons against it are exact, unlike comparisons against the interpolated double.
    """
    values = df.filter(col(column).isNotNull()).select(*by, col(column).alias("value"))
    group_window = Window.partitionBy(*by, "fraction").orderBy("side", "value")
    cumulative_counts = _count_around_brackets(values, fractions, by).withColumns(
        {
            "through": F.sum("count").over(
                group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "size": F.sum("count").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    position = col("fraction") * (col("size") - 1)
    neighbours = cumulative_counts.groupBy(*by, "fraction", "size").agg(
        _value_at(floor(position)).alias("below"),
        _value_at(ceil(position)).alias("above"),
    )
    lower = col("below").cast("double")
    upper = col("above").cast("double")
    interpolated = lower + (position % 1).cast("double") * (upper - lower)
    return neighbours.select(
        *by,
        col("fraction").cast("double"),
        "size",
        coalesce(
            interpolated,
            raise_error("the rows changed between the two quantile passes"),
        ).alias("quantile"),
        col("above").alias("first_at_or_above"),
    )


def _count_around_brackets(
    values: DataFrame, fractions: Sequence[float | Decimal], by: Sequence[str]
) -> DataFrame:
    """Count rows per distinct value inside each bracket (side 0), and in total below (-1) and above it (1).

    Groups too small for a bracket to span several rows get no bracket, so all their values count as inside.
    """
    margin = BRACKET_ERROR_MULTIPLIER / SKETCH_ACCURACY
    edge_fractions = [
        min(max(float(fraction) + offset, 0.0), 1.0)
        for fraction in fractions
        for offset in (-margin, margin)
    ]
    value = col("value").cast("double")
    brackets = (
        values.groupBy(*by)
        .agg(
            percentile_approx(value, edge_fractions, SKETCH_ACCURACY).alias("edges"),
            count("*").alias("size"),
        )
        .filter(col("size") > 2 * SKETCH_ACCURACY)
        .drop("size")
    )
    sides = [
        struct(
            decimal_literal(fraction).alias("fraction"),
            when(value < get("edges", 2 * index), -1)
            .when(value > get("edges", 2 * index + 1), 1)
            .otherwise(0)
            .alias("side"),
        )
        for index, fraction in enumerate(fractions)
    ]
    return (
        attach_summary(values, brackets, by)
        .select(*by, "value", inline(array(*sides)))
        .groupBy(
            *by, "fraction", "side", when(col("side") == 0, col("value")).alias("value")
        )
        .count()
    )


def _value_at(position: Column) -> Column:
    contains_position = position.between(
        col("through") - col("count"), col("through") - 1
    )
    return F.min(when(contains_position, col("value")))
