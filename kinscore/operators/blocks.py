"""Behavioural feature blocks.

All blocks derived from the same fact table are computed in a single scan. Slices and time windows overlap, so they
are computed as conditional aggregates, which avoids duplicating rows and pivoting the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, when

from kinscore.config import FeatureSpec, Period
from kinscore.functions.lookups import lookup_ids_by_name
from kinscore.functions.predicates import (
    any_of,
    day_in_period,
    format_in,
    price_tier_in,
)
from kinscore.operators.catalogue import get_related_products, group_by_ancestors
from kinscore.operators.extracts import filter_by_store_format, valid_sales
from kinscore.operators.joins import join_dimension
from kinscore.operators.rfm import (
    LINE_MEASURES,
    RECEIPT_MEASURES,
    TIER_MEASURES,
    measure_sql,
    required_totals,
)
from kinscore.operators.totals import sales_totals
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SalesSlice:
    """The subset of sales for a feature group, defined by store formats or a category level and optional price tier."""

    name: str = ""
    formats: tuple[str, ...] = ()
    level: int | None = None
    tier: int | None = None

    @property
    def measures(self) -> tuple[str, ...]:
        if self.formats:
            return RECEIPT_MEASURES
        return LINE_MEASURES if self.tier is None else TIER_MEASURES

    def covers(self) -> Column:
        if self.formats:
            return format_in(self.formats)
        in_category = col(f"under_{self.level}")
        return (
            in_category
            if self.tier is None
            else in_category & price_tier_in([self.tier])
        )


@dataclass(frozen=True)
class WindowedSlice:
    """A sales slice restricted to a time window, i.e. one cell of the slice-by-window grid."""

    slice: SalesSlice
    window: Period

    @property
    def suffix(self) -> str:
        return f"{self.slice.name}_{self.window.name}".lstrip("_")

    @property
    def columns(self) -> list[str]:
        return [f"{measure}_{self.suffix}" for measure in self.slice.measures]


def general_slices(spec: FeatureSpec) -> list[WindowedSlice]:
    """Return the slices for receipt features across all main store formats, such as ``spend_3m``."""
    return [
        WindowedSlice(SalesSlice(formats=tuple(spec.main_formats)), window)
        for window in spec.windows
    ]


def store_format_slices(spec: FeatureSpec) -> list[WindowedSlice]:
    """Return the slices for receipt features per store format, such as ``receipts_md_1m``."""
    slices = [SalesSlice(name.lower(), formats=(name,)) for name in spec.store_formats]
    return [
        WindowedSlice(sales_slice, window)
        for sales_slice in slices
        for window in spec.format_periods
    ]


def category_slices(spec: FeatureSpec) -> list[WindowedSlice]:
    """Return the slices for line features in a campaign's ancestor categories, such as ``lines_gr1_3m``."""
    slices = [SalesSlice(f"gr{level}", level=level) for level in spec.category_levels]
    return [
        WindowedSlice(sales_slice, window)
        for sales_slice in slices
        for window in spec.category_periods
    ]


def price_tier_slices(spec: FeatureSpec) -> list[WindowedSlice]:
    """Return the slices for line features per ancestor category and price tier, such as ``spend_gr1_4_3m``."""
    slices = [
        SalesSlice(f"gr{level}_{tier}", level=level, tier=tier)
        for tier in spec.price_tiers
        for level in spec.category_levels
    ]
    return [
        WindowedSlice(sales_slice, window)
        for sales_slice in slices
        for window in spec.category_periods
    ]


def receipt_slices(spec: FeatureSpec) -> list[WindowedSlice]:
    return general_slices(spec) + store_format_slices(spec)


def line_slices(spec: FeatureSpec) -> list[WindowedSlice]:
    return category_slices(spec) + price_tier_slices(spec)


def receipt_features(
    warehouse: Warehouse, spec: FeatureSpec, cells: Sequence[WindowedSlice]
) -> DataFrame:
    """Compute general and store format features, with one row per customer who has at least one valid cell."""
    return select_valid_features(receipt_measures(warehouse, spec, cells), cells)


def receipt_measures(
    warehouse: Warehouse, spec: FeatureSpec, cells: Sequence[WindowedSlice]
) -> DataFrame:
    """Compute receipt measures for all customers with sales, with a ``sound_<suffix>`` validity flag per cell."""
    formats = sorted({name for cell in cells for name in cell.slice.formats})
    sales = filter_by_store_format(
        valid_sales(warehouse["receipts"], _get_covering_period(cells)),
        warehouse["stores"],
        formats,
    )
    return _aggregate_slices(sales, spec, cells, by=[])


def select_valid_features(
    measures_df: DataFrame, cells: Sequence[WindowedSlice], by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with at least one valid cell and set the features of invalid cells to zero."""
    feature_exprs = [
        f"if(`sound_{cell.suffix}`, coalesce(`{name}`, 0), 0) AS `{name}`"
        for cell in cells
        for name in cell.columns
    ]
    valid_df = measures_df.filter(any_of(col(f"sound_{cell.suffix}") for cell in cells))
    return valid_df.selectExpr("customer_id", *by, *feature_exprs)


def filter_active_customers(receipt_blocks: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep customers with active days in the first general window. For features, this implies the cell is valid."""
    return receipt_blocks.filter(col(f"active_days_{spec.windows[0].name}") > 0)


def line_features(
    warehouse: Warehouse,
    spec: FeatureSpec,
    cells: Sequence[WindowedSlice],
    categories: Mapping[int, Iterable[str]],
) -> DataFrame:
    """Compute category and price tier features per customer and ``category_set`` (a key of ``categories``).

    Category sets with the same ancestors have identical features, so each group is aggregated once and the results
    are replicated to its members.
    """
    groups = group_by_ancestors(
        warehouse["products"], categories, spec.category_levels, spec.category_column
    )
    distinct_sets = {first_id: categories[first_id] for first_id, *_ in groups}
    related_products = get_related_products(
        warehouse["products"], distinct_sets, spec.category_levels, spec.category_column
    )
    level_columns = [f"under_{level}" for level in spec.category_levels]
    category_set = col("campaign_id").alias("category_set")
    lookup = materialize(
        related_products.select(
            "product_id", category_set, "price_tier", *level_columns
        )
    )
    sales = join_dimension(
        valid_sales(warehouse["receipt_lines"], _get_covering_period(cells)),
        lookup,
        "product_id",
    )
    features = select_valid_features(
        _aggregate_slices(sales, spec, cells, by=["category_set"]),
        cells,
        by=["category_set"],
    )
    if len(distinct_sets) == len(categories):
        return features
    member_ids = lookup_ids_by_name(
        "_first",
        {member_id: [str(group[0])] for group in groups for member_id in group},
    )
    keyed_df = features.withColumn("_first", col("category_set").cast("string"))
    return keyed_df.withColumn("category_set", explode(member_ids)).drop("_first")


def _get_covering_period(cells: Sequence[WindowedSlice]) -> Period:
    return Period.covering(cell.window for cell in cells)


def _aggregate_slices(
    sales: DataFrame,
    spec: FeatureSpec,
    cells: Sequence[WindowedSlice],
    by: Sequence[str],
) -> DataFrame:
    keys = ["customer_id", *by]
    slices = list(dict.fromkeys(cell.slice for cell in cells))
    totals = required_totals(measure for s in slices for measure in s.measures)
    daily_totals = sales_totals(
        sales, [*keys, "day"], totals, {s.name: s.covers() for s in slices}
    )

    daily_columns = {
        name: column
        for cell in cells
        for name, column in _build_daily_series(cell).items()
    }
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_columns = {
        f"gap_days_in_{cell.suffix}": datediff(
            f"day_in_{cell.suffix}",
            F.max(f"day_in_{cell.suffix}").over(preceding_window),
        )
        for cell in cells
        if "max_gap" in cell.slice.measures
    }
    return (
        daily_totals.repartition("customer_id")
        .withColumns(daily_columns)
        .withColumns(gap_columns)
        .groupBy(*keys)
        .agg(
            *(
                aggregate
                for cell in cells
                for aggregate in _build_aggregates(cell, spec.as_of)
            )
        )
    )


def _build_daily_series(cell: WindowedSlice) -> dict[str, Column]:
    """Build ``<name>_in_<suffix>`` columns for the day and slice totals, null on days when the cell has no sales."""
    totals = {
        total: col(f"{total}_{cell.slice.name}")
        for total in required_totals(cell.slice.measures)
    }
    is_active = day_in_period(cell.window) & (
        totals["receipts" if "receipts" in totals else "lines"] > 0
    )
    values = {"day": col("day"), **totals}
    return {
        f"{name}_in_{cell.suffix}": when(is_active, value)
        for name, value in values.items()
    }


def _build_aggregates(cell: WindowedSlice, as_of: date) -> list[Column]:
    """Build the aggregate expressions for a cell's measures and validity flag.

    A cell is valid if it has an active day and no day with negative spend. Price tiers report only totals, so they
    are valid if total spend is non-null and non-negative.
    """

    def build_sql(measure: str) -> str:
        return measure_sql(measure, as_of, f"_in_{cell.suffix}")

    if cell.slice.tier is None:
        is_valid_sql = f"{build_sql('active_days')} > 0 AND coalesce({build_sql('min_daily_spend')}, 0) >= 0"
    else:
        is_valid_sql = f"{build_sql('spend')} >= 0"
    measures = [
        expr(f"{build_sql(measure)} AS `{name}`")
        for measure, name in zip(cell.slice.measures, cell.columns)
    ]
    return [*measures, expr(f"{is_valid_sql} AS `sound_{cell.suffix}`")]
