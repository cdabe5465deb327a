"""Queries for customer profiles, categorical encodings and the complete feature matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinscore.config import Campaign
from kinscore.operators import audits, encoding, profile
from kinscore.operators.cohorts import (
    get_distinct_customer_ids,
    compute_for_cohort,
    semi_join_cohort,
)
from kinscore.operators.labels import campaign_labels
from kinscore.operators.matrix import FeatureEncoding, get_feature_names
from kinscore.plans import training
from kinscore.plans.audience_matrix import AudienceMatrix
from kinscore.queries.standard import SCORING, TRAINING, for_audience, output
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse


def home_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audience customer's most frequent shopping region over the last 60 days."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return for_audience(warehouse, profile.home_region, SCORING.features.region_period)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender, home region, age and tenure of each audience customer."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return for_audience(warehouse, profile.customer_profile, SCORING.features)


def segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the audience's source segment codes into one column per store format."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return for_audience(warehouse, profile.segment_pivot)


def segment_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fallback codes on eligible customers, save them and use them to impute the audience's missing segments."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    segments = materialize(profile.segment_pivot(warehouse))
    fallback_codes = encoding.get_fallback_codes(
        semi_join_cohort(segments, warehouse["eligible"]), profile.segment_columns()
    )
    saved_codes = output(spark, data_dir, "segment_fillers").save(fallback_codes)
    known_customers = semi_join_cohort(
        get_distinct_customer_ids(warehouse["customers"]), warehouse["audience"]
    )
    return encoding.impute_segments(
        profile.with_segments(known_customers, segments), saved_codes
    )


def frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a frequency encoding for the 100 most common home regions among eligible customers."""
    region_codes = _fit_region_codes(
        Warehouse.from_folder(spark, data_dir), coverage=1.0
    )
    return (
        output(spark, data_dir, "region_codes")
        .save(region_codes)
        .withColumnRenamed("code", "region_code")
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the audience's home regions using a saved frequency encoding truncated at 80% coverage."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    region_codes = output(spark, data_dir, "common_region_codes").save(
        _fit_region_codes(warehouse, coverage=0.8)
    )
    regions = for_audience(
        warehouse, profile.customer_profile, SCORING.features
    ).select("customer_id", "region")
    return encoding.frequency_encode(regions, region_codes, "region")


def training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and all 109 features for each campaign's training cohort."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return build_training_matrix(warehouse, warehouse.campaigns())[0]


def scoring_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 109 audience features per campaign, using the encoding fitted on that campaign's training cohort."""
    return build_audience_matrix(Warehouse.from_folder(spark, data_dir)).rows()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between each campaign's training cohort and the audience."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    campaigns = warehouse.campaigns()
    training_df, feature_encoding = build_training_matrix(warehouse, campaigns)
    audience = AudienceMatrix.describe(
        warehouse, campaigns, SCORING, feature_encoding
    ).materialized()
    training_stats = audits.summarise_features(
        training_df, get_feature_names(TRAINING.features)
    )
    return audits.compute_feature_drift(
        training_stats, audience.per_feature(audits.summarise_features)
    )


def build_audience_matrix(warehouse: Warehouse) -> AudienceMatrix:
    campaigns = warehouse.campaigns()
    feature_encoding = training.fit_encoding(warehouse, campaigns, TRAINING)
    return AudienceMatrix.describe(warehouse, campaigns, SCORING, feature_encoding)


def build_training_matrix(
    warehouse: Warehouse, campaigns: Sequence[Campaign]
) -> tuple[DataFrame, FeatureEncoding]:
    labels = campaign_labels(warehouse, campaigns, TRAINING.labels, totals=["spend"])
    return training.build_training_set(warehouse, labels, campaigns, TRAINING)


def _fit_region_codes(warehouse: Warehouse, coverage: float) -> DataFrame:
    eligible_profiles = compute_for_cohort(
        warehouse, warehouse["eligible"], profile.customer_profile, TRAINING.features
    )
    return encoding.fit_frequency_codes(eligible_profiles, "region", coverage=coverage)
