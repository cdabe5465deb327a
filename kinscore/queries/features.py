"""Daily aggregates, recency-frequency-monetary (RFM) measures and the feature blocks derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from kinscore.config import MAIN_FORMATS, Period
from kinscore.functions.predicates import (
    category_in,
    format_in,
    coalesce_false,
    price_tier_in,
)
from kinscore.operators import blocks, catalogue, clustering, rfm
from kinscore.operators.extracts import filter_by_store_format, valid_sales
from kinscore.operators.joins import join_dimension
from kinscore.plans.incremental import DailyActivityTable, HistoryTable
from kinscore.queries.standard import (
    HOT_DRINKS,
    SCORING,
    SCORING_AS_OF,
    SCORING_MONTH,
    SCORING_WINDOW,
    for_audience,
    output_folder,
)
from kinscore.sources.scratch import new_scratch_path
from kinscore.sources.warehouse import Warehouse
from kinscore.streaming.landing import split_by_load_time

FEATURES = SCORING.features


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, line count and receipt count per customer and day."""
    return rfm.daily_activity(
        valid_sales(
            Warehouse.from_folder(spark, data_dir)["receipt_lines"], SCORING_WINDOW
        )
    )


def daily_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches into the daily activity table, replaying the second batch to exercise idempotency."""
    lines = Warehouse.from_folder(spark, data_dir)["receipt_lines"]
    batches = split_by_load_time(lines, cuts=[date(2023, 9, 12), date(2023, 9, 14)])
    table = DailyActivityTable(spark, new_scratch_path(spark, "daily_activity"))
    for batch_id in (1, 2, 2, 3):
        table.merge(batch_id, valid_sales(batches[batch_id - 1]))
    return table.read()


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's consecutive purchase dates, per store format and overall."""
    sales = read_main_receipts(Warehouse.from_folder(spark, data_dir))
    visits = sales.select("customer_id", "store_format", "day").distinct()
    slice_col = explode(array("store_format", lit("ALL"))).alias("slice")
    purchase_days = (
        visits.repartition("customer_id")
        .select("customer_id", slice_col, "day")
        .distinct()
    )
    return rfm.add_purchase_gaps(purchase_days, ["slice"])


def receipt_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten receipt-level RFM measures for all customers."""
    return rfm.rfm(
        rfm.aggregate_customer_days(
            read_main_receipts(Warehouse.from_folder(spark, data_dir))
        ),
        SCORING_AS_OF,
    )


def line_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fourteen line-level RFM measures per customer and mid-level category."""
    sales = product_lines(Warehouse.from_folder(spark, data_dir)).dropna(
        subset="cat_l1"
    )
    daily_totals = rfm.aggregate_customer_days(sales, ["cat_l1"], rfm.LINE_MEASURES)
    return rfm.rfm(daily_totals, SCORING_AS_OF, ["cat_l1"], rfm.LINE_MEASURES)


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active days, spend and line count per customer, mid-level category and price tier."""
    sales = product_lines(Warehouse.from_folder(spark, data_dir)).dropna(
        subset="cat_l1"
    )
    return rfm.compute_tier_totals(
        sales.filter(price_tier_in(FEATURES.price_tiers)), ["cat_l1", "price_tier"]
    )


def stack_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipt-level RFM measures for three windows, one row per customer, window and main store format."""
    windows = [SCORING_WINDOW, Period(date(2023, 7, 14), SCORING_AS_OF), SCORING_MONTH]
    daily_totals = rfm.aggregate_customer_days(
        read_main_receipts(Warehouse.from_folder(spark, data_dir)), ["store_format"]
    )
    return rfm.rfm(
        rfm.explode_windows(daily_totals, windows),
        SCORING_AS_OF,
        ["window_name", "store_format"],
    )


def custom_slice_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-level RFM measures for three overlapping user-defined slices."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    slice_predicates = {
        "md_drinks": category_in(["Drinks"], "cat_l0") & format_in(["MD"]),
        "dear": price_tier_in([3, 4]),
        "rival_coffee": category_in(HOT_DRINKS.category_names)
        & ~coalesce_false(col("brand").isin(*HOT_DRINKS.brand_names)),
    }
    sales = join_dimension(
        product_lines(warehouse), warehouse["stores"], "store_id", "left"
    )
    return rfm.compute_slice_rfm(sales, slice_predicates, SCORING_AS_OF)


def rfm_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time receipt-level RFM measures for eleven weekly as-of dates and save them by date."""
    as_of_dates = [date(2023, 8, 3) + timedelta(weeks=week) for week in range(11)]
    source_period = Period.covering(
        Period.before(as_of, SCORING_WINDOW.days) for as_of in as_of_dates
    )
    sales = read_main_receipts(Warehouse.from_folder(spark, data_dir), source_period)
    history = HistoryTable(spark, output_folder(spark, data_dir, "rfm_history"))
    history.replace_dates(
        as_of_dates, rfm.rfm_history(sales, as_of_dates, SCORING_WINDOW.days)
    )
    return history.read()


def refit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit six behavioural segments per store format with k-means."""
    sales = read_main_receipts(Warehouse.from_folder(spark, data_dir))
    group_cols = ["store_format"]
    # K-means samples initial centroids by row position, so changing partitioning or row order would change the segments.
    daily_totals = rfm.aggregate_customer_days(
        sales, group_cols, clustering.COORDINATES, sized=False
    )
    measures = rfm.rfm(daily_totals, SCORING_AS_OF, group_cols, clustering.COORDINATES)
    return clustering.refit_segments(measures, MAIN_FORMATS)


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broader categories above each campaign's own, which its category and price features cover."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    categories = {
        campaign.campaign_id: campaign.category_names
        for campaign in warehouse.campaigns()
    }
    return catalogue.get_category_ancestors(
        warehouse["products"], categories, FEATURES.category_levels
    )


def general_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience's receipt-level features over the long and short windows."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    features_df = for_audience(
        warehouse, blocks.receipt_features, FEATURES, blocks.general_slices(FEATURES)
    )
    return blocks.filter_active_customers(features_df, FEATURES)


def format_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience's receipt-level features per store format over the short window."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return for_audience(
        warehouse,
        blocks.receipt_features,
        FEATURES,
        blocks.store_format_slices(FEATURES),
    )


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience's line measures in the two category levels above coffee and cocoa."""
    return _hot_drinks_block(
        Warehouse.from_folder(spark, data_dir), blocks.category_slices(FEATURES)
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience's totals per price tier in the two category levels above coffee and cocoa."""
    return _hot_drinks_block(
        Warehouse.from_folder(spark, data_dir), blocks.price_tier_slices(FEATURES)
    )


def read_main_receipts(
    warehouse: Warehouse, period: Period = SCORING_WINDOW
) -> DataFrame:
    return filter_by_store_format(
        valid_sales(warehouse["receipts"], period), warehouse["stores"]
    )


def product_lines(warehouse: Warehouse) -> DataFrame:
    return join_dimension(
        valid_sales(warehouse["receipt_lines"], SCORING_WINDOW),
        warehouse["products"],
        "product_id",
    )


def _hot_drinks_block(
    warehouse: Warehouse, slices: Sequence[blocks.WindowedSlice]
) -> DataFrame:
    categories = {HOT_DRINKS.campaign_id: HOT_DRINKS.category_names}
    return for_audience(
        warehouse, blocks.line_features, FEATURES, slices, categories
    ).drop("category_set")
