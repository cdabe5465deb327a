"""Heavy-buyer labels based on percentile thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from kinscore.config import TOTALS, Campaign, LabelSpec
from kinscore.functions.predicates import coalesce_false
from kinscore.operators.affinity import affinity, compute_affinity_totals, with_shares
from kinscore.operators.cohorts import prefilter_by_cohort, semi_join_cohort
from kinscore.operators.extracts import filter_by_store_format, valid_sales
from kinscore.operators.frames import merge_feature_blocks
from kinscore.operators.joins import attach_summary, join_dimension
from kinscore.operators.quantiles import exact_quantiles
from kinscore.operators.totals import sales_totals
from kinscore.sources.parameters import campaign_tags
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse


def with_percentile_label(
    df: DataFrame, measure: str, percentile: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``threshold`` (the group's percentile of positive ``measure`` values) and ``label`` (1 at or above it).

    Groups with no positive values get a null threshold and all-zero labels. Scans ``df`` three times.
    """
    quantiles = exact_quantiles(
        df.filter(col(measure) > 0), measure, [Decimal(str(percentile)) / 100], by
    )
    thresholds = quantiles.select(
        *by, col("quantile").alias("threshold"), "first_at_or_above"
    )
    label = coalesce_false(col(measure) >= col("first_at_or_above")).cast("int")
    return attach_summary(df, thresholds, by).select(
        *df.columns, "threshold", label.alias("label")
    )


def campaign_labels(
    warehouse: Warehouse,
    campaigns: Sequence[Campaign],
    spec: LabelSpec,
    totals: Sequence[str] = TOTALS,
) -> DataFrame:
    """Compute affinity, threshold and label per campaign and customer. Requesting fewer ``totals`` is cheaper."""
    affinity_df = materialize(
        affinity(warehouse, campaigns, spec, _get_required_totals(spec, totals))
    )
    return with_percentile_label(
        affinity_df, spec.measure, spec.percentile, ["campaign_id"]
    )


def compute_class_balance(
    warehouse: Warehouse, campaigns: Sequence[Campaign], spec: LabelSpec
) -> DataFrame:
    """Count the dropped customers, heavy buyers, light buyers and non-buyers in each campaign's cohort."""
    affinity_df = with_shares(
        compute_affinity_totals(warehouse, campaigns, spec, _get_required_totals(spec))
    )
    values = materialize(
        affinity_df.select(
            "campaign_id", when(col("usable"), col(spec.measure)).alias("value")
        )
    )
    value = col("value")
    is_heavy_buyer = col("label") == 1
    counts = (
        with_percentile_label(values, "value", spec.percentile, ["campaign_id"])
        .groupBy("campaign_id")
        .agg(
            count("*").alias("cohort"),
            count_if(value.isNull()).alias("dropped"),
            count_if(is_heavy_buyer).alias("positives"),
            count_if(~is_heavy_buyer & (value > 0)).alias("light_buyers"),
            count_if(value == 0).alias("non_buyers"),
        )
    )
    class_counts = merge_feature_blocks(
        [campaign_tags(warehouse.spark, campaigns).select("campaign_id"), counts],
        ["campaign_id"],
    )
    return class_counts.withColumn(
        "positive_rate", try_divide("positives", col("cohort") - col("dropped"))
    )


def compute_brand_thresholds(warehouse: Warehouse, spec: LabelSpec) -> DataFrame:
    """Compute buyers, spend threshold and heavy buyers per category and brand, treating each pair as a campaign."""
    brand_keys = [spec.category_column, spec.brand_column]
    products = (
        warehouse["products"]
        .select("product_id", *brand_keys)
        .dropna(subset=spec.category_column)
    )
    lines = prefilter_by_cohort(warehouse["receipt_lines"], warehouse["eligible"])
    sales = join_dimension(valid_sales(lines, spec.period), products, "product_id")
    brand_spend = sales_totals(
        filter_by_store_format(sales, warehouse["stores"], spec.store_formats),
        ["customer_id", *brand_keys],
        ["spend"],
    )
    category_spend = F.sum("spend").over(
        Window.partitionBy("customer_id", spec.category_column)
    )
    buyers = (
        semi_join_cohort(brand_spend, warehouse["eligible"])
        .withColumn("category_spend", category_spend)
        .filter(
            (col("spend") > 0)
            & (col("category_spend") >= 0)
            & col(spec.brand_column).isNotNull()
        )
    )
    return (
        with_percentile_label(
            materialize(buyers.select(*brand_keys, "spend")),
            "spend",
            spec.percentile,
            brand_keys,
        )
        .groupBy(*brand_keys)
        .agg(
            count("*").alias("buyers"),
            F.max("threshold").alias("threshold"),
            F.sum("label").alias("heavy_buyers"),
        )
    )


def approx_thresholds(
    df: DataFrame,
    measure: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate thresholds within a rank error of ``1 / accuracy``, with the exact ``positives`` count for each.

    All percentiles share one sketch per group. Scans ``df`` twice.
    """
    value = col(measure)
    buyers = df.filter(value > 0).select(*by, measure)
    thresholds = percentile_approx(
        measure, [percentile / 100 for percentile in percentiles], accuracy
    )
    buyers_with_thresholds = attach_summary(
        buyers, buyers.groupBy(*by).agg(thresholds.alias("cuts")), by
    )
    estimates = [
        struct(
            lit(percentile).alias("percentile"),
            count("*").alias("buyers"),
            F.max(get("cuts", index)).alias("threshold"),
            count_if(value >= get("cuts", index)).alias("positives"),
        )
        for index, percentile in enumerate(percentiles)
    ]
    return (
        buyers_with_thresholds.groupBy(*by)
        .agg(array(*estimates).alias("estimates"))
        .select(*by, inline("estimates"))
    )


def _get_required_totals(spec: LabelSpec, requested: Sequence[str] = ()) -> list[str]:
    """Return the totals to compute. Spend is always included because it determines which customers are usable."""
    return [
        total
        for total in TOTALS
        if total in ("spend", *requested) or spec.measure.startswith(total)
    ]
