"""Recency, frequency and monetary (RFM) measures over a customer's active days.

Sales are pre-aggregated by day before partitioning by customer. This limits skew to at most ``DAY_SHARDS`` rows per
customer, day and slice, and lets the daily totals, purchase gaps and measures share one shuffle by customer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag, lit, pmod, xxhash64

from kinscore.config import TOTALS, Period, require_distinct
from kinscore.functions.measures import sum_money
from kinscore.functions.predicates import day_in_period, coalesce_false
from kinscore.operators.frames import filter_non_negative, explode_slices, zero_fill
from kinscore.operators.partitions import partition_by_keys
from kinscore.operators.totals import add_up, sales_totals

# Number of salt buckets for pre-aggregating a customer's daily receipts, so a skewed key is spread across tasks.
DAY_SHARDS = 32

_DAILY_TOTALS = ("cents", "lines", "receipts")

# SQL aggregate over daily rows for each measure. Aggregates ignore nulls, so nulling a day's values excludes it.
# Averages reuse other measures' aggregates to reduce buffer updates per row. The sum of the gaps equals the span.
_RECEIPT_FORMULAS = {
    "span_days": "datediff(max({day}), min({day}))",
    "recency_days": "datediff({as_of}, max({day}))",
    "max_gap": "max({gap_days})",
    "avg_gap": "try_divide(datediff(max({day}), min({day})), count({day}) - 1)",
    "active_days": "count({day})",
    "spend": "sum({cents}) / 100",
    "avg_daily_spend": "try_divide(sum({cents}), count({cents})) / 100",
    "max_daily_spend": "max({cents} / 100)",
    "min_daily_spend": "min({cents} / 100)",
    "receipts": "sum({receipts})",
}
_LINE_FORMULAS = {
    **_RECEIPT_FORMULAS,
    "lines": "sum({lines})",
    "avg_daily_lines": "try_divide(sum({lines}), count({day}))",
    "max_daily_lines": "max({lines})",
    "min_daily_lines": "min({lines})",
}

RECEIPT_MEASURES = tuple(_RECEIPT_FORMULAS)
LINE_MEASURES = tuple(_LINE_FORMULAS)
TIER_MEASURES = ("active_days", "spend", "lines")


def measure_sql(measure: str, as_of: date | str, suffix: str = "") -> str:
    """Return a measure's SQL over the daily columns ending in ``suffix``. ``as_of`` is a date or a grouping column."""
    columns = {
        name: f"`{name}{suffix}`" for name in ("day", "gap_days", *_DAILY_TOTALS)
    }
    as_of_sql = f"DATE '{as_of}'" if isinstance(as_of, date) else f"`{as_of}`"
    return _LINE_FORMULAS[measure].format(as_of=as_of_sql, **columns)


def required_totals(measures: Iterable[str]) -> list[str]:
    """Return the daily totals that ``measures`` depend on. Spend is always included, as slice validation needs it."""
    formulas = " ".join(_LINE_FORMULAS[measure] for measure in ("spend", *measures))
    return [total for total in _DAILY_TOTALS if f"{{{total}}}" in formulas]


def daily_activity(
    sales: DataFrame,
    group_cols: Sequence[str] = (),
    totals: Sequence[str] = TOTALS,
    copies: float = 1,
) -> DataFrame:
    """Aggregate totals by customer, ``group_cols`` and active day, partitioned by customer.

    Daily rows are nearly as numerous as sales, so both aggregations follow a shuffle sized from the input to keep
    their hash tables bounded. Partitions are sized to allow each daily row to be replicated ``copies`` times.
    """
    keys = ["customer_id", *group_cols, "day"]
    salted = sales.withColumn(
        "_day_shard", pmod(xxhash64("receipt_id"), lit(DAY_SHARDS)).cast("int")
    )
    repartitioned = partition_by_keys(salted, ["customer_id", "day", "_day_shard"])
    partial_totals = sales_totals(repartitioned, [*keys, "_day_shard"], totals)
    return (
        partition_by_keys(partial_totals, ["customer_id"], copies)
        .groupBy(*keys)
        .agg(*map(add_up, totals))
    )


def aggregate_customer_days(
    sales: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = RECEIPT_MEASURES,
    copies: float = 1,
    sized: bool = True,
) -> DataFrame:
    """Aggregate the daily totals required by ``measures``, partitioned by customer.

    If ``sized``, shuffles are sized from the input as in :func:`daily_activity`; otherwise session settings apply.
    """
    if sized:
        return daily_activity(sales, group_cols, required_totals(measures), copies)
    return sales_totals(
        sales, ["customer_id", *group_cols, "day"], required_totals(measures)
    ).repartition("customer_id")


def explode_windows(daily_df: DataFrame, windows: Sequence[Period]) -> DataFrame:
    """Explode each daily row into one row per window containing it, identified by ``window_name``."""
    require_distinct((window.name for window in windows), "window names")
    return explode_slices(
        daily_df,
        {window.name: day_in_period(window) for window in windows},
        "window_name",
    )


def add_purchase_gaps(daily_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_day`` and ``gap_days`` within each customer slice. Both are null on the slice's first day."""
    previous_day = lag("day").over(
        Window.partitionBy("customer_id", *group_cols).orderBy("day")
    )
    return daily_df.withColumn("previous_day", previous_day).withColumn(
        "gap_days", datediff("day", "previous_day")
    )


def aggregate_measures(
    daily_df: DataFrame,
    as_of: date | str,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = RECEIPT_MEASURES,
) -> DataFrame:
    """Aggregate measures (null where undefined) and a ``negative_day`` flag by customer and ``group_cols``."""
    agg_exprs = [expr(f"{measure_sql(name, as_of)} AS {name}") for name in measures]
    negative_day = coalesce_false(
        expr(measure_sql("min_daily_spend", as_of)) < 0
    ).alias("negative_day")
    return (
        add_purchase_gaps(daily_df, group_cols)
        .groupBy("customer_id", *group_cols)
        .agg(*agg_exprs, negative_day)
    )


def rfm(
    daily_df: DataFrame,
    as_of: date | str,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = RECEIPT_MEASURES,
) -> DataFrame:
    """Compute RFM measures, dropping slices with any negative daily spend and filling nulls with 0."""
    measures_df = aggregate_measures(daily_df, as_of, group_cols, measures)
    return zero_fill(
        measures_df.filter(~col("negative_day")).drop("negative_day"), measures
    )


def compute_slice_rfm(
    sales: DataFrame,
    slices: Mapping[str, Column],
    as_of: date,
    measures: Sequence[str] = LINE_MEASURES,
) -> DataFrame:
    """Compute RFM measures per customer and named ``slice``. Slices may overlap and are validated independently."""
    return rfm(
        aggregate_customer_days(explode_slices(sales, slices), ["slice"], measures),
        as_of,
        ["slice"],
        measures,
    )


def rfm_history(
    sales: DataFrame, as_of_dates: Sequence[date], window_days: int
) -> DataFrame:
    """Compute point-in-time receipt measures for several ``as_of`` dates in one scan, each using only earlier days."""
    periods = {as_of: Period.before(as_of, window_days) for as_of in as_of_dates}
    windows_per_day = (
        len(periods) * window_days / Period.covering(periods.values()).days
        if periods
        else 1
    )
    daily_df = aggregate_customer_days(sales, copies=max(windows_per_day, 1))
    window_conditions = {
        as_of: day_in_period(period) for as_of, period in periods.items()
    }
    history = rfm(
        explode_slices(daily_df, window_conditions, "as_of"), "as_of", ["as_of"]
    )
    return history.select("as_of", "customer_id", *RECEIPT_MEASURES)


def compute_tier_totals(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate active days, exact spend and lines by customer and group, dropping negative or null total spend."""
    totals = (
        daily_activity(sales, group_cols, ["spend", "lines"])
        .groupBy("customer_id", *group_cols)
        .agg(
            count("*").alias("active_days"),
            sum_money("spend").alias("spend"),
            F.sum("lines").alias("lines"),
        )
    )
    return filter_non_negative(totals, ["spend"])
