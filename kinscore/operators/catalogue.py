"""Mappings between campaigns and the product catalogue."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from kinscore.config import CATEGORY_COLUMNS, Campaign, LabelSpec
from kinscore.functions.lookups import id_array_literal, lookup_ids_by_name
from kinscore.functions.predicates import category_in


def map_campaigns_to_category_sets(campaigns: Iterable[Campaign]) -> dict[int, int]:
    """Map each campaign id to the id of the first campaign with the same categories, whose features it shares."""
    first_id_by_categories: dict[tuple[str, ...], int] = {}
    return {
        c.campaign_id: first_id_by_categories.setdefault(
            c.category_names, c.campaign_id
        )
        for c in campaigns
    }


def map_products_to_campaigns(
    products: DataFrame, campaigns: Sequence[Campaign], spec: LabelSpec
) -> DataFrame:
    """Return each product's matching campaign ids as three arrays, each a subset of the previous one.

    ``category_of`` matches on category. ``target_of`` also requires a brand match for campaigns in brand mode.
    ``product_line_of`` also requires a product line match.
    """
    brand_campaigns = [campaign for campaign in campaigns if campaign.brand_mode]
    category_mode_ids = id_array_literal(
        campaign.campaign_id for campaign in campaigns if not campaign.brand_mode
    )
    category_matches = lookup_ids_by_name(
        spec.category_column, {c.campaign_id: c.category_names for c in campaigns}
    )
    brand_matches = lookup_ids_by_name(
        spec.brand_column, {c.campaign_id: c.brand_names for c in brand_campaigns}
    )
    product_lines = {
        c.campaign_id: [c.product_line]
        for c in brand_campaigns
        if c.product_line is not None
    }
    target_matches = array_intersect(
        category_matches, array_union(brand_matches, category_mode_ids)
    )
    return products.select(
        "product_id",
        category_matches.alias("category_of"),
        target_matches.alias("target_of"),
        array_intersect(
            target_matches, lookup_ids_by_name(spec.product_line_column, product_lines)
        ).alias("product_line_of"),
    )


def filter_by_top_level_category(
    products: DataFrame, categories: Iterable[str], column: str = "cat_l2"
) -> DataFrame:
    """Keep products that share a top-level category with any product in ``categories``."""
    top_level_column = CATEGORY_COLUMNS[0]
    ancestors = products.filter(category_in(categories, column)).select(
        top_level_column
    )
    return products.join(ancestors, top_level_column, "left_semi").select(
        *products.columns
    )


def get_category_ancestors(
    products: DataFrame,
    categories: Mapping[int, Iterable[str]],
    levels: Sequence[int],
    column: str = "cat_l2",
) -> DataFrame:
    """Return every ``ancestor`` of each campaign's categories at each ``level``.

    ``own_products`` counts the campaign's products under the ancestor; ``all_products`` counts all products under it.
    The hierarchy need not be a tree, so one category may have several ancestors at a level.
    """
    campaign_products = products.withColumn(
        "campaign_id", explode(lookup_ids_by_name(column, categories))
    )
    keys = ["level", "ancestor"]
    ancestors = (
        _explode_category_levels(campaign_products, levels)
        .groupBy("campaign_id", *keys)
        .agg(count("*").alias("own_products"))
    )
    product_counts = (
        _explode_category_levels(products, levels)
        .groupBy(*keys)
        .agg(count("*").alias("all_products"))
    )
    return ancestors.join(product_counts, keys).select(
        *ancestors.columns, "all_products"
    )


def group_by_ancestors(
    products: DataFrame,
    categories: Mapping[int, Iterable[str]],
    levels: Sequence[int],
    column: str = "cat_l2",
) -> list[list[int]]:
    """Return sorted groups of the ids in ``categories`` that have the same :func:`get_related_products` result."""
    if len(categories) < 2:
        return [[campaign_id] for campaign_id in categories]
    level_columns = [CATEGORY_COLUMNS[level] for level in sorted({0, *levels})]
    campaign_products = products.withColumn(
        "campaign_id", explode(lookup_ids_by_name(column, categories))
    )
    ancestors = campaign_products.groupBy("campaign_id").agg(
        *(sort_array(collect_set(name)).alias(name) for name in level_columns)
    )
    groups_df = ancestors.groupBy(*level_columns).agg(
        collect_list("campaign_id").alias("ids")
    )
    groups = [row.ids for row in groups_df.select("ids").collect()]
    unmatched_ids = set(categories).difference(*groups)
    return sorted(sorted(group) for group in [*groups, unmatched_ids] if group)


def get_related_products(
    products: DataFrame,
    categories: Mapping[int, Iterable[str]],
    levels: Sequence[int],
    column: str = "cat_l2",
) -> DataFrame:
    """Return the products under each campaign's top-level ancestors, with one row per product and ``campaign_id``.

    ``under_<level>`` flags products that are also under one of the campaign's ancestors at that level. Matching on
    the top level first excludes categories with the same name in unrelated branches of the catalogue.
    """
    campaign_products = products.withColumn(
        "campaign_id", explode(lookup_ids_by_name(column, categories))
    )

    def get_ancestors(level: int) -> DataFrame:
        return (
            campaign_products.select("campaign_id", CATEGORY_COLUMNS[level])
            .distinct()
            .withColumn(f"under_{level}", lit(True))
        )

    related_products = products.join(get_ancestors(0), CATEGORY_COLUMNS[0])
    for level in sorted(set(levels) - {0}):
        related_products = related_products.join(
            get_ancestors(level), ["campaign_id", CATEGORY_COLUMNS[level]], "left"
        )
    return related_products


def _explode_category_levels(products: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each product into one row per ``level`` with a non-null category, stored in ``ancestor``."""
    return products.select("*", inline(array(*map(_category_at, levels)))).dropna(
        subset="ancestor"
    )


def _category_at(level: int) -> Column:
    return struct(
        lit(level).alias("level"), col(CATEGORY_COLUMNS[level]).alias("ancestor")
    )
