"""Data quality reports for sources, campaigns, audiences and features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
    when,
)

from kinscore.config import Campaign, LabelSpec, Period
from kinscore.functions.measures import sum_money, coalesce_zero
from kinscore.functions.predicates import (
    at_real_store,
    has_loyalty_card,
    coalesce_false,
    is_sale,
    timestamp_in_period,
)
from kinscore.operators.catalogue import map_products_to_campaigns
from kinscore.operators.cohorts import get_distinct_customer_ids
from kinscore.operators.extracts import valid_sales
from kinscore.operators.frames import merge_feature_blocks, union_by_name
from kinscore.sources.parameters import campaign_tags, parameter_frame
from kinscore.sources.warehouse import Warehouse

# Foreign keys as (table, column, referenced table).
FOREIGN_KEYS = (
    ("receipt_lines", "receipt_id", "receipts"),
    ("receipt_lines", "customer_id", "customers"),
    ("receipt_lines", "product_id", "products"),
    ("receipt_lines", "store_id", "stores"),
    ("receipts", "customer_id", "customers"),
    ("receipts", "store_id", "stores"),
    ("eligible", "customer_id", "customers"),
    ("audience", "customer_id", "customers"),
    ("segments", "external_id", "customers"),
)


def build_foreign_key_report(warehouse: Warehouse) -> DataFrame:
    """Count rows, nulls, distinct values, and unmatched rows and values for each foreign key."""
    reports = []
    for table, column, referenced_table in FOREIGN_KEYS:
        referenced_keys_df = (
            warehouse[referenced_table]
            .select(column)
            .dropna()
            .distinct()
            .withColumn("known", lit(True))
        )
        key_counts_df = (
            warehouse[table]
            .groupBy(column)
            .count()
            .join(referenced_keys_df, column, "left")
        )
        row_count = col("count")
        is_null = col(column).isNull()
        is_unmatched = ~is_null & col("known").isNull()
        reports.append(
            key_counts_df.agg(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                coalesce_zero(F.sum(row_count)).alias("row_count"),
                coalesce_zero(F.sum(when(is_null, row_count))).alias("null_rows"),
                count(column).alias("distinct_values"),
                coalesce_zero(F.sum(when(is_unmatched, row_count))).alias(
                    "unmatched_rows"
                ),
                count_if(is_unmatched).alias("unmatched_values"),
            )
        )
    return union_by_name(reports)


def build_sales_report(facts_df: DataFrame, period: Period) -> DataFrame:
    """Aggregate rows, receipts and amount by ``status``: the first validation check a row fails, or ``valid``."""
    status = (
        when(col("ts").isNull(), "no_time")
        .when(~timestamp_in_period(period), "outside_window")
        .when(~coalesce_false(is_sale()), "not_sale")
        .when(~coalesce_false(has_loyalty_card()), "no_customer")
        .when(~coalesce_false(at_real_store()), "no_store")
        .otherwise("valid")
    )
    return facts_df.groupBy(status.alias("status")).agg(
        count("*").alias("row_count"),
        count_distinct("receipt_id").alias("receipts"),
        coalesce_zero(sum_money("amount")).alias("amount"),
    )


def build_audience_report(audience_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return one row per audience customer with its row count (``mentions``) and whether the id exists (``known``)."""
    audience_counts_df = (
        audience_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("mentions"))
    )
    known_ids_df = get_distinct_customer_ids(customers_df).withColumn(
        "known", lit(True)
    )
    return audience_counts_df.join(known_ids_df, "customer_id", "left").fillna(
        False, ["known"]
    )


def build_campaign_report(
    warehouse: Warehouse, campaigns: Sequence[Campaign], spec: LabelSpec
) -> DataFrame:
    """Count each campaign's names missing from the catalogue, covered products, and target lines in the label period."""
    products_df = warehouse["products"]
    category_names = {
        campaign.campaign_id: campaign.category_names for campaign in campaigns
    }
    category_matches_df = _count_name_matches(
        products_df, spec.category_column, category_names
    )
    brand_matches_df = _count_name_matches(
        products_df,
        spec.brand_column,
        {campaign.campaign_id: campaign.brand_names for campaign in campaigns},
    )
    line_counts_df = (
        valid_sales(warehouse["receipt_lines"], spec.period)
        .groupBy("product_id")
        .count()
    )
    target_counts_df = (
        map_products_to_campaigns(products_df, campaigns, spec)
        .select("product_id", explode("target_of").alias("campaign_id"))
        .join(line_counts_df, "product_id", "left")
        .groupBy("campaign_id")
        .agg(count("*").alias("target_products"), F.sum("count").alias("target_lines"))
    )
    sections = [
        campaign_tags(warehouse.spark, campaigns).select(
            "campaign_id", "mode", "model_key"
        ),
        category_matches_df.toDF(
            "campaign_id", "unknown_categories", "category_products"
        ),
        brand_matches_df.select("campaign_id", col("unknown").alias("unknown_brands")),
        target_counts_df,
    ]
    count_cols = [
        "unknown_categories",
        "unknown_brands",
        "category_products",
        "target_products",
        "target_lines",
    ]
    return merge_feature_blocks(sections, ["campaign_id"]).select(
        "campaign_id", "mode", "model_key", *count_cols
    )


def compute_feature_drift(
    training_stats_df: DataFrame, audience_stats_df: DataFrame
) -> DataFrame:
    """Compute each feature's mean shift from training to audience data, in training standard deviations.

    Both inputs are outputs of :func:`summarise_features`.
    """

    def prefix_stat_columns(stats_df: DataFrame, prefix: str) -> DataFrame:
        return stats_df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("mean", "deviation", "zero_share")}
        )

    shift = try_divide(col("audience_mean") - col("train_mean"), "train_deviation")
    joined_df = prefix_stat_columns(training_stats_df, "train").join(
        prefix_stat_columns(audience_stats_df, "audience"), ["campaign_id", "feature"]
    )
    return joined_df.select(
        "campaign_id",
        "feature",
        "train_mean",
        "audience_mean",
        "train_deviation",
        shift.alias("shift"),
        "train_zero_share",
        "audience_zero_share",
    )


def summarise_features(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean, standard deviation and fraction of zeros per campaign in one vector aggregation."""
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="vector"
    ).transform(matrix)
    statistics = ["mean", "std", "min", "max", "numNonZeros"]
    summary = Summarizer.metrics("count", *statistics).summary(col("vector"))
    feature_arrays = [
        lit(list(features)).alias("feature"),
        *(vector_to_array(name).alias(name) for name in statistics),
    ]
    row_count = col("count")
    stddev = when(col("min") < col("max"), col("std")).when(row_count > 1, 0.0)
    return (
        vectors_df.groupBy("campaign_id")
        .agg(summary.alias("summary"))
        .select("campaign_id", "summary.*")
        .select("campaign_id", "count", inline(arrays_zip(*feature_arrays)))
        .select(
            "campaign_id",
            "feature",
            "mean",
            stddev.alias("deviation"),
            ((row_count - col("numNonZeros")) / row_count).alias("zero_share"),
        )
    )


def _count_name_matches(
    products_df: DataFrame, column: str, names_by_campaign: Mapping[int, Iterable[str]]
) -> DataFrame:
    """Count, per campaign, the names that match no product and the products that match one of its names."""
    pairs = [
        (campaign_id, name)
        for campaign_id, names in names_by_campaign.items()
        for name in names
    ]
    campaign_names_df = parameter_frame(
        products_df.sparkSession, pairs, f"campaign_id bigint, {column} string"
    )
    return (
        campaign_names_df.join(products_df.groupBy(column).count(), column, "left")
        .groupBy("campaign_id")
        .agg(
            count_if(col("count").isNull()).alias("unknown"),
            F.sum("count").alias("products"),
        )
    )
