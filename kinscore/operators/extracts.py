"""Filters and extracts that select a job's input sales."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinscore.config import MAIN_FORMATS, Campaign, LabelSpec, Period
from kinscore.functions.predicates import (
    category_in,
    day_in_period,
    format_in,
    is_valid_sale,
    timestamp_in_period,
)
from kinscore.operators.catalogue import filter_by_top_level_category
from kinscore.operators.cohorts import filter_facts_by_cohort
from kinscore.operators.joins import is_broadcastable, join_dimension
from kinscore.operators.partitions import partition_by_ranges
from kinscore.sources.schemas import SCHEMAS
from kinscore.sources.warehouse import Warehouse

RECEIPT_COLUMNS = ("customer_id", "receipt_id", "amount", "day")
LINE_COLUMNS = ("customer_id", "receipt_id", "product_id", "amount", "day")
PRODUCT_ATTRIBUTES = tuple(
    column for column in SCHEMAS["products"] if column != "product_id"
)


def filter_by_period(facts: DataFrame, period: Period | None) -> DataFrame:
    """Keep rows within ``period``, or all rows with a timestamp if it is ``None``, adding ``day`` if missing.

    Facts that already have a ``day`` column are also filtered on it to enable partition pruning.
    """
    filtered_df = facts.filter(
        timestamp_in_period(period) if period else col("ts").isNotNull()
    )
    if "day" not in facts.columns:
        return filtered_df.withColumn("day", col("ts").cast("date"))
    return filtered_df.filter(day_in_period(period)) if period else filtered_df


def valid_sales(facts: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep sales made with a loyalty card at a real store. Accepts either fact table, batch or streaming."""
    return filter_by_period(facts.filter(is_valid_sale()), period)


def filter_by_store_format(
    sales: DataFrame, stores: DataFrame, formats: Iterable[str] | None = MAIN_FORMATS
) -> DataFrame:
    """Keep sales at known stores of the given formats (any format if ``None``) and add ``store_format``."""
    selected_stores = stores if formats is None else stores.filter(format_in(formats))
    return join_dimension(
        sales, selected_stores.select("store_id", "store_format"), "store_id"
    )


def extract_label_lines(
    warehouse: Warehouse,
    spec: LabelSpec,
    brand_campaigns: Sequence[Campaign] | None = None,
) -> DataFrame:
    """Extract eligible customers' receipt lines for labelling, with store format and product attributes.

    If ``brand_campaigns`` is given, only lines in their categories are included. Otherwise all categories are
    included, as category mode requires.
    """
    formats = spec.store_formats
    products = warehouse["products"]
    if brand_campaigns is None:
        formats = formats or MAIN_FORMATS
    else:
        category_names = sorted(
            {name for campaign in brand_campaigns for name in campaign.category_names}
        )
        products = products.filter(category_in(category_names, spec.category_column))
    sales = filter_by_store_format(
        valid_sales(warehouse["receipt_lines"], spec.period),
        warehouse["stores"],
        formats,
    )
    return _filter_and_partition_sales(
        sales.select(*LINE_COLUMNS, "store_format"), warehouse["eligible"], products
    )


def cohort_lines(
    warehouse: Warehouse,
    cohort: DataFrame,
    period: Period,
    categories: Iterable[str],
    category_column: str = "cat_l2",
) -> DataFrame:
    """Extract a cohort's receipt lines under the top-level ancestors of ``categories``, with product attributes."""
    related_products = filter_by_top_level_category(
        warehouse["products"], categories, category_column
    )
    return _filter_and_partition_sales(
        valid_sales(warehouse["receipt_lines"], period).select(*LINE_COLUMNS),
        cohort,
        related_products,
    )


def cohort_receipts(
    warehouse: Warehouse,
    cohort: DataFrame,
    period: Period,
    formats: Iterable[str] = MAIN_FORMATS,
) -> DataFrame:
    """Extract a cohort's receipts for the given store formats."""
    sales = filter_by_store_format(
        valid_sales(warehouse["receipts"], period), warehouse["stores"], formats
    )
    return _filter_and_partition_sales(
        sales.select(*RECEIPT_COLUMNS, "store_format"), cohort
    )


def _filter_and_partition_sales(
    sales: DataFrame, cohort: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Filter sales to the cohort and optional products, then partition and sort them for writing.

    Range partitioning by customer, day and receipt keeps each customer's rows contiguous, with skewed customers
    spanning consecutive files. Product attributes are long strings, so they are joined after the shuffle when they
    can be broadcast. The partition count scales with the input, so the sort size per task stays bounded.
    """
    sort_columns = ["customer_id", "day", "receipt_id"]

    def filter_and_partition(df: DataFrame) -> DataFrame:
        return partition_by_ranges(filter_facts_by_cohort(df, cohort), sort_columns)

    if products is None:
        return filter_and_partition(sales).sortWithinPartitions(*sort_columns)
    if is_broadcastable(products):
        matching_sales = join_dimension(
            sales, products.select("product_id"), "product_id", "left_semi"
        )
        enriched_df = join_dimension(
            filter_and_partition(matching_sales), products, "product_id"
        )
    else:
        enriched_df = filter_and_partition(
            join_dimension(sales, products, "product_id")
        )
    return enriched_df.sortWithinPartitions(*sort_columns).select(
        *sales.columns, *PRODUCT_ATTRIBUTES
    )
