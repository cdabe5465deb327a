"""Queries for brand affinity, category affinity and heavy-buyer labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinscore.config import TOTALS, Campaign
from kinscore.operators import labels
from kinscore.operators.affinity import affinity, rename_affinity_columns
from kinscore.plans.training import save_labels
from kinscore.queries.standard import (
    HOT_DRINKS,
    LABELS,
    brand_campaigns,
    category_campaigns,
    output,
)
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase totals, the two target brands' share and a heavy-buyer label per coffee or cocoa buyer."""
    labels_df = labels.campaign_labels(
        Warehouse.from_folder(spark, data_dir), [HOT_DRINKS], LABELS
    )
    return rename_affinity_columns(labels_df, base="category", target="brand").drop(
        "campaign_id", "threshold"
    )


def product_line_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign product line's share of each buyer's category purchases."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    campaigns = [
        campaign
        for campaign in brand_campaigns(warehouse)
        if campaign.product_line is not None
    ]
    affinity_df = affinity(warehouse, campaigns, replace(LABELS, product_lines=True))
    product_line_df = affinity_df.drop(*(f"{total}_share" for total in TOTALS))
    return rename_affinity_columns(
        product_line_df, base="category", target="brand", product_line_share="share"
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target categories' share of each customer's total purchases, per category campaign."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return rename_affinity_columns(
        affinity(warehouse, category_campaigns(warehouse), LABELS),
        base="total",
        target="category",
    )


def maker_share_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label buyers by loyalty rather than volume: one manufacturer's share of hot drinks spend in two store formats."""
    campaign = Campaign(1, categories=("Hot drinks",), brands=("Drovanth",))
    column_overrides = {"category_column": "cat_l1", "brand_column": "maker"}
    spec = replace(
        LABELS, measure="spend_share", store_formats=("MD", "MK"), **column_overrides
    )
    labels_df = labels.campaign_labels(
        Warehouse.from_folder(spark, data_dir), [campaign], spec, totals=["spend"]
    )
    return rename_affinity_columns(labels_df, base="category", target="maker").drop(
        "campaign_id"
    )


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heavy-buyer labels for all campaigns and save them as a new dataset version."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    campaigns = warehouse.campaigns()
    labels_df = labels.campaign_labels(
        warehouse, campaigns, LABELS, totals=["spend"]
    ).drop("spend_share")
    with output(spark, data_dir, "campaign_labels").create() as version:
        return save_labels(version, labels_df, campaigns)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's class balance and the number of customers dropped for negative spend."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return labels.compute_class_balance(warehouse, warehouse.campaigns(), LABELS)


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heavy-buyer threshold per category and brand."""
    return labels.compute_brand_thresholds(
        Warehouse.from_folder(spark, data_dir), LABELS
    )


def approx_label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's approximate spend threshold at every decile."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    spend_df = affinity(warehouse, warehouse.campaigns(), LABELS, ["spend"]).filter(
        "spend_target > 0"
    )
    buyers_df = materialize(spend_df.select("campaign_id", "spend_target"))
    return labels.approx_thresholds(
        buyers_df, "spend_target", range(10, 100, 10), ["campaign_id"]
    )
