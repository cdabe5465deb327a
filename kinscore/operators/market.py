"""Market sizing: category and brand reach, sales over time, and prospect selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    size,
    transform,
)

from kinscore.config import Campaign, LabelSpec, Period, require, require_distinct
from kinscore.functions.measures import decimal_literal, sum_money
from kinscore.operators.catalogue import map_products_to_campaigns
from kinscore.operators.cohorts import semi_join_cohort
from kinscore.operators.extracts import valid_sales
from kinscore.operators.frames import merge_feature_blocks
from kinscore.operators.joins import join_dimension
from kinscore.operators.ranking import with_rank
from kinscore.sources.warehouse import Warehouse

REACH_LEVELS = ("cat_l0", "cat_l1", "cat_l2", "maker", "brand")

# Sketches of 2**13 registers have a standard error of about 1.2%.
SKETCH_BITS = 13


def approx_reach(
    sales: DataFrame, products: DataFrame, levels: Sequence[str] = REACH_LEVELS
) -> DataFrame:
    """Count lines exactly and estimate distinct buyers and receipts per catalogue ``level`` and ``name``.

    Builds one pair of HyperLogLog sketches per combination of level values, then merges them to roll up each level.
    The final union of each sketch with itself makes its estimate independent of row order.
    """
    id_columns = {"buyers": "customer_id", "receipts": "receipt_id"}
    sketches = [
        hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in id_columns.items()
    ]
    # Sketch aggregation is sort-based, and one numeric surrogate key is much cheaper to sort than five strings.
    keyed_products = products.select(
        "product_id",
        *levels,
        F.min("product_id").over(Window.partitionBy(*levels)).alias("kind"),
    )
    leaf_sketches = (
        join_dimension(sales, keyed_products.select("product_id", "kind"), "product_id")
        .groupBy(col("kind").alias("product_id"))
        .agg(count("*").alias("lines"), *sketches)
        .join(products, "product_id")
    )
    estimates = [
        hll_sketch_estimate(hll_union(name, name)).alias(name) for name in id_columns
    ]
    return (
        leaf_sketches.unpivot(["lines", *id_columns], list(levels), "level", "name")
        .dropna(subset="name")
        .groupBy("level", "name")
        .agg(
            F.sum("lines").alias("lines"),
            *(hll_union_agg(name).alias(name) for name in id_columns),
        )
        .select("level", "name", "lines", *estimates)
    )


def explode_periods(df: DataFrame, span: Period, lengths: Sequence[int]) -> DataFrame:
    """Explode each row into consecutive periods of each length in days, truncating the last at the end of ``span``."""
    require(
        all(length > 0 for length in lengths),
        f"periods must be at least a day long, got {lengths}",
    )
    require_distinct(lengths, "period lengths")
    offsets = explode(sequence(lit(0), lit(span.days - 1), "period_days"))
    return (
        df.withColumn("period_days", explode(lit(list(lengths))))
        .withColumn("period_start", offsets)
        .withColumn("period_start", date_add(lit(span.begin), "period_start"))
        .withColumn(
            "period_end", least(date_add("period_start", "period_days"), lit(span.end))
        )
    )


def aggregate_regional_sales(
    receipts: DataFrame, stores: DataFrame, span: Period, lengths: Sequence[int]
) -> DataFrame:
    """Aggregate customers, receipts and spend per region and :func:`explode_periods` period, zero-filling gaps.

    Sales are pre-aggregated per region into daily spend and the active days of each customer and receipt. Periods
    are derived from those aggregates, so the number of ``lengths`` does not multiply the shuffle volume.
    """
    regions = stores.select("store_id", "region").dropna()
    sales = join_dimension(valid_sales(receipts, span), regions, "store_id")
    exploded_lengths = explode(lit(list(lengths)))
    keys = ["period_days", "period_start", "region"]

    def get_period_start(day: Column) -> Column:
        return date_sub(day, datediff(day, lit(span.begin)) % col("period_days"))

    def count_distinct(column: str, alias: str) -> DataFrame:
        active_days = sales.groupBy("region", column).agg(
            collect_set("day").alias("days")
        )
        period_starts = explode(array_distinct(transform("days", get_period_start)))
        periods = active_days.withColumn("period_days", exploded_lengths).withColumn(
            "period_start", period_starts
        )
        return periods.groupBy(*keys).agg(count("*").alias(alias))

    spend = (
        sales.groupBy("region", "day")
        .agg(sum_money("amount").alias("spend"))
        .withColumn("period_days", exploded_lengths)
        .withColumn("period_start", get_period_start(col("day")))
        .groupBy(*keys)
        .agg(sum_money("spend").alias("spend"))
    )
    date_spine = explode_periods(regions.select("region").distinct(), span, lengths)
    totals = [
        count_distinct("customer_id", "customers"),
        count_distinct("receipt_id", "receipts"),
        spend,
    ]
    zero_filled = merge_feature_blocks([date_spine, *totals], keys)
    return zero_filled.select(
        "period_days",
        "period_start",
        "period_end",
        "region",
        "customers",
        "receipts",
        "spend",
    )


def get_target_buyers(
    warehouse: Warehouse, campaigns: Sequence[Campaign], spec: LabelSpec
) -> DataFrame:
    """Return the customers who bought each campaign's target in the period, regardless of amount or store."""
    targets = map_products_to_campaigns(warehouse["products"], campaigns, spec).filter(
        size("target_of") > 0
    )
    purchases = join_dimension(
        valid_sales(warehouse["receipt_lines"], spec.period), targets, "product_id"
    )
    return purchases.select(
        explode("target_of").alias("campaign_id"), "customer_id"
    ).distinct()


def select_top_prospects(
    scores: DataFrame, audience: DataFrame, buyers: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Select the top-scoring ``fraction`` (rounded up) of the audience's non-buyers for each campaign."""
    candidates = semi_join_cohort(scores, audience).join(
        buyers, ["campaign_id", "customer_id"], "left_anti"
    )
    rank_order = [desc("score"), "customer_id"]
    ranked = with_rank(
        candidates.select("campaign_id", "customer_id", "score"),
        ["campaign_id"],
        rank_order,
    )
    return ranked.filter(
        col("place") <= ceil(col("place_total") * decimal_literal(fraction))
    ).drop("place_total")
