"""Filters that exclude new members and spending outliers from scoring.

Bounds are inclusive whole numbers. They are all computed on the unfiltered population,
so rule order does not matter. A null bound excludes no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from kinscore.config import OutlierSpec, require
from kinscore.functions.measures import round_half_even
from kinscore.functions.predicates import any_of
from kinscore.operators.frames import union_by_name
from kinscore.operators.joins import attach_summary
from kinscore.operators.quantiles import exact_quantiles

# Fence parameters: IQR multipliers, standard deviations on the log scale, and the ratio of the total spend upper
# fence to the daily one (the minimum number of shopping days for the highest plausible spend).
SPEND_IQR_FACTOR = 2.0
VISIT_IQR_FACTOR = 1.5
SIGMAS_BELOW = 3.0
SIGMAS_ABOVE = 2.0
SPEND_TO_DAILY_FENCE_RATIO = 2.5

TOO_NEW = "too_new"
OUTLIER = "outlier"
KEPT = "kept"


def get_required_columns(spec: OutlierSpec) -> list[str]:
    """Return the feature columns required by the outlier rules."""
    tenure_columns = [] if spec.min_tenure_days is None else ["tenure_days"]
    return list(
        dict.fromkeys([*tenure_columns, *spec.columns, *_log_normal_columns(spec)])
    )


def validate_outlier_columns(spec: OutlierSpec, features: Sequence[str]) -> None:
    unknown = [
        column for column in get_required_columns(spec) if column not in features
    ]
    require(not unknown, f"the outlier rules name unknown features: {unknown}")


def quartile_fence(q1: Column, q3: Column, feature: str) -> tuple[Column, Column]:
    margin = (q3 - q1) * (
        VISIT_IQR_FACTOR if feature.startswith("active_days") else SPEND_IQR_FACTOR
    )
    return round_half_even(q1 - margin), round_half_even(q3 + margin)


def compute_fences(
    rows: DataFrame, spec: OutlierSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``<column>_lower`` and ``<column>_upper`` for each of ``spec.columns``."""
    validate_outlier_columns(spec, rows.columns)
    bounds = [
        bound.alias(f"{column}_{side}")
        for column in spec.columns
        for side, bound in zip(("lower", "upper"), _build_fence_bounds(column, spec))
    ]
    return _compute_fence_statistics(rows, spec, by).groupBy(*by).agg(*bounds)


def mark_outliers(
    rows: DataFrame, spec: OutlierSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``outcome``: the first match among ``too_new``, ``outlier`` and ``kept``. Scans ``rows`` multiple times."""
    validate_outlier_columns(spec, rows.columns)
    rows_with_fences = (
        attach_summary(rows, compute_fences(rows, spec, by), by)
        if spec.columns
        else rows
    )
    is_too_new = (
        lit(False)
        if spec.min_tenure_days is None
        else col("tenure_days") < spec.min_tenure_days
    )
    is_outlier = any_of(
        _is_below_lower_fence(column) | _is_above_upper_fence(column)
        for column in spec.columns
    )
    outcome = when(is_too_new, TOO_NEW).when(is_outlier, OUTLIER).otherwise(KEPT)
    return rows_with_fences.select(*rows.columns, outcome.alias("outcome"))


def filter_inliers(marked_df: DataFrame) -> DataFrame:
    return marked_df.filter(col("outcome") == KEPT).drop("outcome")


def remove_outliers(
    rows: DataFrame, spec: OutlierSpec, by: Sequence[str] = ()
) -> DataFrame:
    return filter_inliers(mark_outliers(rows, spec, by))


def summarise_outlier_outcomes(
    marked_df: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count customers in total and per outcome. Each row represents ``weight`` customers."""

    def count_customers(*outcomes: str) -> Column:
        return coalesce(F.sum(when(col("outcome").isin(*outcomes), weight)), lit(0))

    return marked_df.groupBy(*by).agg(
        count_customers(TOO_NEW, OUTLIER, KEPT).alias("customers"),
        count_customers(TOO_NEW).alias("dropped_by_tenure"),
        count_customers(OUTLIER).alias("dropped_by_fences"),
        count_customers(KEPT).alias("kept"),
    )


def fence_report(
    rows: DataFrame, spec: OutlierSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return the bounds of each checked ``feature`` and the number of rows ``below`` and ``above`` them."""
    entries = [
        struct(
            lit(column).alias("feature"),
            F.max(f"{column}_lower").alias("lower_bound"),
            F.max(f"{column}_upper").alias("upper_bound"),
            count_if(_is_below_lower_fence(column)).alias("below"),
            count_if(_is_above_upper_fence(column)).alias("above"),
        )
        for column in spec.columns
    ]
    rows_with_fences = attach_summary(rows, compute_fences(rows, spec, by), by)
    return (
        rows_with_fences.groupBy(*by)
        .agg(array(*entries).alias("entries"))
        .select(*by, inline("entries"))
    )


def approx_quartile_fences(
    rows: DataFrame, columns: Sequence[str], accuracy: int = 4_000
) -> DataFrame:
    """Estimate IQR fences in a single pass, using quartiles with a rank error of at most ``1 / accuracy``."""
    entries = []
    for column in columns:
        quartiles = percentile_approx(
            col(column).cast("double"), [0.25, 0.75], accuracy
        )
        lower, upper = quartile_fence(quartiles[0], quartiles[1], column)
        entries.append(
            struct(
                lit(column).alias("feature"),
                count("*").alias("customers"),
                quartiles[0].alias("q1"),
                quartiles[1].alias("q3"),
                lower.alias("lower_bound"),
                upper.alias("upper_bound"),
            )
        )
    return (
        rows.agg(array(*entries).alias("entries"))
        .select(inline("entries"))
        .filter("customers > 0")
    )


def _is_below_lower_fence(column: str) -> Column:
    return col(column) < col(f"{column}_lower")


def _is_above_upper_fence(column: str) -> Column:
    return col(column) > col(f"{column}_upper")


def _get_total_spend_column(column: str) -> str:
    """Map a column like ``avg_daily_spend_1m`` to ``spend_1m``. Total spend columns are returned unchanged."""
    return column.removeprefix("avg_daily_")


def _quartile_columns(spec: OutlierSpec) -> list[str]:
    return [
        column
        for column in spec.columns
        if spec.mode == "iqr" or column.startswith("active_days")
    ]


def _log_normal_columns(spec: OutlierSpec) -> list[str]:
    columns = [
        column for column in spec.columns if column not in _quartile_columns(spec)
    ]
    return list(dict.fromkeys([*columns, *map(_get_total_spend_column, columns)]))


def _compute_fence_statistics(
    rows: DataFrame, spec: OutlierSpec, by: Sequence[str]
) -> DataFrame:
    """Compute quartiles and log-scale moments in long format: ``feature``, ``statistic`` and ``value``."""

    def unpivot_features(columns: Sequence[str]) -> DataFrame:
        numeric_df = rows.select(
            *by, *(col(column).cast("double") for column in columns)
        )
        return numeric_df.unpivot(list(by), list(columns), "feature", "value")

    keys = [*by, "feature"]
    statistics = []
    if columns := _quartile_columns(spec):
        quartile_name = when(col("fraction") == 0.25, "q1").otherwise("q3")
        quartiles = exact_quantiles(
            unpivot_features(columns), "value", [0.25, 0.75], keys
        )
        statistics.append(
            quartiles.select(
                *keys, quartile_name.alias("statistic"), col("quantile").alias("value")
            )
        )
    if columns := _log_normal_columns(spec):
        positive_values = unpivot_features(columns).filter("value > 0").groupBy(*keys)
        moments = positive_values.agg(
            avg(log("value")).alias("mean"), stddev_samp(log("value")).alias("sigma")
        )
        statistics.append(
            moments.unpivot(keys, ["mean", "sigma"], "statistic", "value")
        )
    return union_by_name(statistics)


def _build_fence_bounds(column: str, spec: OutlierSpec) -> tuple[Column, Column]:
    """Build a column's lower and upper bounds as aggregate expressions over :func:`_compute_fence_statistics`."""

    def get_statistic(feature: str, name: str) -> Column:
        return F.max(
            when((col("feature") == feature) & (col("statistic") == name), col("value"))
        )

    def log_normal_bound(feature: str, sigmas: float) -> Column:
        return round_half_even(
            exp(
                get_statistic(feature, "mean")
                + sigmas * get_statistic(feature, "sigma")
            )
        )

    if column in _quartile_columns(spec):
        return quartile_fence(
            get_statistic(column, "q1"), get_statistic(column, "q3"), column
        )
    max_spend = log_normal_bound(_get_total_spend_column(column), SIGMAS_ABOVE)
    upper = (
        max_spend
        if column == _get_total_spend_column(column)
        else round_half_even(max_spend / SPEND_TO_DAILY_FENCE_RATIO)
    )
    return log_normal_bound(column, -SIGMAS_BELOW), upper
