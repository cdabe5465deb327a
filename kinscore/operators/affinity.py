"""Compute affinity: the share of each customer's purchases that goes to a campaign's target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    explode,
    lit,
    size,
    when,
)

from kinscore.config import MAIN_FORMATS, TOTALS, Campaign, LabelSpec
from kinscore.functions.lookups import id_array_literal
from kinscore.functions.measures import coalesce_zero, share
from kinscore.functions.predicates import all_of, format_in, coalesce_false
from kinscore.operators.catalogue import map_products_to_campaigns
from kinscore.operators.cohorts import prefilter_by_cohort, semi_join_cohort
from kinscore.operators.extracts import filter_by_store_format, valid_sales
from kinscore.operators.joins import join_dimension
from kinscore.operators.totals import add_up, sales_totals
from kinscore.sources.warehouse import Warehouse

KEYS = ("campaign_id", "customer_id")


def get_campaign_sales(
    lines_df: DataFrame,
    stores_df: DataFrame,
    products_df: DataFrame,
    campaigns: Sequence[Campaign],
    spec: LabelSpec,
) -> DataFrame:
    """Return the label period's sales lines (batch or streaming), once per ``campaign_id`` covering their category.

    ``in_base``, ``in_target`` and ``in_product_line`` flag which campaign totals a row contributes to. All
    category-mode campaigns use total purchases as their base, so it is emitted only once, with a null campaign id;
    :func:`add_shared_base_totals` later adds its totals to each of those campaigns.
    """
    brand_campaign_ids = [
        campaign.campaign_id for campaign in campaigns if campaign.brand_mode
    ]
    product_campaigns_df = map_products_to_campaigns(products_df, campaigns, spec)
    if len(brand_campaign_ids) < len(campaigns):
        product_campaigns_df = product_campaigns_df.withColumn(
            "category_of", array_append("category_of", lit(None).cast("bigint"))
        )
    campaign_id = col("campaign_id")
    sales_df = join_dimension(
        valid_sales(lines_df, spec.period),
        product_campaigns_df.filter(size("category_of") > 0),
        "product_id",
    )
    sales_df = filter_by_store_format(
        sales_df, stores_df, spec.store_formats
    ).withColumn("campaign_id", explode("category_of"))
    if spec.store_formats is None:
        sales_df = sales_df.filter(
            campaign_id.isin(brand_campaign_ids) | format_in(MAIN_FORMATS)
        )
    membership_flags = {
        "in_base": campaign_id.isNull() | campaign_id.isin(brand_campaign_ids),
        "in_target": array_contains("target_of", campaign_id),
        "in_product_line": array_contains("product_line_of", campaign_id),
    }
    return sales_df.withColumns(membership_flags).drop(
        "category_of", "target_of", "product_line_of"
    )


def build_affinity_filters(spec: LabelSpec) -> dict[str, Column]:
    """Return a filter condition for each subset of :func:`get_campaign_sales` rows to aggregate."""
    subsets = (
        ["base", "target", "product_line"] if spec.product_lines else ["base", "target"]
    )
    return {subset: col(f"in_{subset}") for subset in subsets}


def add_shared_base_totals(
    totals_df: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Add each customer's shared base totals (null ``campaign_id``) to every category-mode campaign."""
    category_campaign_ids = [
        campaign.campaign_id for campaign in campaigns if not campaign.brand_mode
    ]
    if not category_campaign_ids:
        return totals_df
    campaign_ids = when(
        col("campaign_id").isNull(), id_array_literal(category_campaign_ids)
    ).otherwise(array("campaign_id"))
    sum_exprs = [add_up(column) for column in totals_df.columns if column not in KEYS]
    return (
        totals_df.withColumn("campaign_id", explode(campaign_ids))
        .groupBy(*KEYS)
        .agg(*sum_exprs)
    )


def compute_affinity_totals(
    warehouse: Warehouse,
    campaigns: Sequence[Campaign],
    spec: LabelSpec,
    metrics: Sequence[str] = TOTALS,
    extra_parts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute totals per campaign and eligible customer with base lines, using a single scan for all campaigns.

    ``usable`` is false if any spend is negative or no base line has an amount. ``extra_parts`` defines additional
    filters on base lines to report totals for; these do not affect ``usable``.
    """
    lines_df = prefilter_by_cohort(warehouse["receipt_lines"], warehouse["eligible"])
    sales_df = get_campaign_sales(
        lines_df, warehouse["stores"], warehouse["products"], campaigns, spec
    )
    affinity_filters = build_affinity_filters(spec)
    filters = {
        **affinity_filters,
        **{
            name: col("in_base") & condition
            for name, condition in (extra_parts or {}).items()
        },
    }
    totals_df = add_shared_base_totals(
        semi_join_cohort(
            sales_totals(sales_df, KEYS, metrics, filters), warehouse["eligible"]
        ),
        campaigns,
    )
    totals_df = totals_df.withColumns(
        {
            f"spend_{subset}": coalesce_zero(f"spend_{subset}")
            for subset in filters
            if subset != "base"
        }
    )
    is_usable = coalesce_false(
        all_of(col(f"spend_{subset}") >= 0 for subset in affinity_filters)
    )
    return totals_df.select(
        *KEYS,
        *(column for column in totals_df.columns if column not in KEYS),
        is_usable.alias("usable"),
    )


def with_shares(totals_df: DataFrame) -> DataFrame:
    """Add the target and product line shares of the base for each metric present."""
    suffixes = {"target": "share", "product_line": "product_line_share"}
    return totals_df.withColumns(
        {
            f"{metric}_{suffix}": share(
                col(f"{metric}_{subset}"), col(f"{metric}_base")
            )
            for subset, suffix in suffixes.items()
            for metric in TOTALS
            if f"{metric}_{subset}" in totals_df.columns
        }
    )


def affinity(
    warehouse: Warehouse,
    campaigns: Sequence[Campaign],
    spec: LabelSpec,
    metrics: Sequence[str] = TOTALS,
    extra_parts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the usable rows of :func:`compute_affinity_totals` with share columns added."""
    return with_shares(
        compute_affinity_totals(warehouse, campaigns, spec, metrics, extra_parts)
        .filter("usable")
        .drop("usable")
    )


def rename_affinity_columns(df: DataFrame, **suffixes: str) -> DataFrame:
    """Rename column suffixes for reporting, e.g. ``target="brand"`` renames ``spend_target`` to ``spend_brand``."""
    renames = {
        f"{metric}_{old}": f"{metric}_{new}"
        for old, new in suffixes.items()
        for metric in TOTALS
    }
    return df.withColumnsRenamed(renames)
